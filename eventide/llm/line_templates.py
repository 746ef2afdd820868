"""Dropping lines that follow a template which recurs across documents.

A fixed-depth tree sorts lines as log parsers do: by the number of tokens, then by their leading
tokens, with tokens that hold a digit as variable fields. Below that, a line belongs to one leaf for
each quarter of its remaining tokens, in which that quarter is a variable field too; lines that
differ in one place, such as a name or a title, share a leaf. In short lines each single token takes
the place of a quarter. A leaf met in enough documents is a template.

Near copies of one document count once: what only they have in common is their own text. So leaves
are counted twice, first by document, which leaves few of them, and then by class of near copies.
Template lines go everywhere but in the first class that has them, and in all members of a class alike, so
that document-level de-duplication still finds the copies and no wording is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.near_dedup import near_duplicate_classes
from eventide.llm.quality import bound, words_of
from eventide.llm.staging import saved

#: Shorter lines recur by chance.
MIN_TOKENS = 4
#: In lines with fewer tokens a single token varies instead of a quarter.
VARIABLE_TOKENS = 12
LEADING = 2
QUARTERS = 4
#: Such short lines may differ in one token by chance: their template needs this many different
#: tokens there, and more documents by this factor.
MIN_VALUES = 8
SHORT_FACTOR = 2
#: Lines with this many tokens are passages, which don't recur by chance: the second class is enough.
LONG_TOKENS = 50
#: Documents share more than this part of their text with others before their near copies are looked
#: for. What less than that loses can't part it from its copies.
MIN_SHARED = 0.15


def leaves_of(line: Column) -> Column:
    """The tree's leaves for one line, as hashes; none for a short line. Where a single token varies,
    ``value`` is one of 64 numbers for that token; in a long line it is -1, elsewhere null."""

    def leaf(value: Column, *parts: Column) -> Column:
        return F.struct(F.xxhash64(*parts).alias("leaf"), value.cast("tinyint").alias("value"))

    def paths(tokens: Column) -> Column:
        n = F.size(tokens)
        width = F.ceil((n - LEADING) / F.lit(QUARTERS)).cast("int")

        def by_quarter(quarters: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), F.lit(QUARTERS - 1)),
                lambda varied: leaf(F.when(n >= LONG_TOKENS, -1), n, F.slice(tokens, 1, LEADING), varied, F.transform(quarters, lambda q, i: F.when(i != varied, q))),
            )

        quarters = F.transform(F.sequence(F.lit(0), F.lit(QUARTERS - 1)), lambda i: F.xxhash64(F.slice(tokens, LEADING + 1 + i * width, width)))
        by_token = F.transform(
            tokens, lambda t, i: leaf(F.pmod(F.xxhash64(t), F.lit(64)), n, i, F.slice(tokens, 1, i), F.slice(tokens, i + 2, n))
        )
        return (
            F.when(n < MIN_TOKENS, F.array().cast("array<struct<leaf:bigint,value:tinyint>>"))
            .when(n < VARIABLE_TOKENS, F.concat(F.array(leaf(F.lit(None), n, tokens)), by_token))
            .otherwise(bound(quarters, by_quarter))
        )

    return bound(F.transform(words_of(F.lower(line)), lambda t: F.when(t.rlike("[0-9]"), "").otherwise(t)), paths)


def recurring(leaves: DataFrame, min_docs: int, *extra: Column) -> DataFrame:
    """Leaves that enough rows of ``leaves (leaf, value)`` hold to be templates, with ``extra`` aggregates."""
    bit = F.when(F.col("value") >= 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("value").cast("int")))
    counted = leaves.groupBy("leaf").agg(F.count("*").alias("n"), F.bit_count(F.bit_or(bit)).alias("values"), F.min("value").alias("least"), *extra)
    enough = (
        F.when(F.col("least") < 0, F.col("n") >= 2)
        .when(F.col("values").isNull(), F.col("n") >= min_docs)
        .otherwise((F.col("n") >= SHORT_FACTOR * min_docs) & (F.col("values") >= MIN_VALUES))
    )
    return counted.filter(enough).drop("n", "values", "least")


def without_templates(docs: DataFrame, min_docs: int = 8) -> DataFrame:
    """``docs`` with template lines removed from ``text``, ``n_lines`` before and ``n_dropped``.

    A template recurs in at least ``min_docs`` classes of near copies (a document without copies is its own
    class), in twice as many where one token of a short line varies, and in two if it is a whole passage.
    A null text stays null with no lines. Repeated rows are treated alike and count once. Columns of
    ``docs`` with the added names are replaced.
    """
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(F.length(x).alias("chars"), leaves_of(x).alias("leaves")))
    keyed = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("_text"), F.length("text").alias("chars"), lines.alias("lines")
    )
    keyed = saved(keyed, "lines")

    # Joins with tables that grow with the corpus merge at every size, so the plan is the same at every size.
    each = keyed.select(F.explode(F.array_distinct(F.flatten("lines.leaves"))).alias("of")).select("of.*")
    common = recurring(each, min_docs).hint("merge")
    held = keyed.select("doc_id", "_text", F.posexplode("lines").alias("line", "of"))
    held = saved(held.select("doc_id", "_text", "line", F.explode("of.leaves").alias("of")).select("doc_id", "_text", "line", "of.*").join(common, "leaf"), "held")

    shared = held.groupBy("doc_id", "_text").agg(F.collect_set("line").alias("shared")).join(keyed.select("doc_id", "_text", "chars", "lines.chars").toDF("doc_id", "_text", "chars", "of").hint("merge"), ["doc_id", "_text"])
    part = F.aggregate("shared", F.lit(0), lambda total, i: total + F.get("of", i) + 1) / (F.col("chars") + 1)
    alike = shared.filter(part > MIN_SHARED).select("doc_id").distinct()
    classes = near_duplicate_classes(saved(docs.select("doc_id", "text").join(alike.hint("merge"), "doc_id", "left_semi"), "alike"))
    held = held.join(saved(classes, "classes").hint("merge"), "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    held = saved(held, "classed")
    by_class = held.groupBy("leaf", "class_id").agg(F.min("value").alias("value"))
    templates = recurring(by_class, min_docs, F.min("class_id").alias("first"))
    gone = held.join(templates.hint("merge"), "leaf").filter("class_id <> first").groupBy("doc_id", "_text").agg(F.collect_set("line").alias("_gone"))

    gone = gone.select(F.col("doc_id").alias("_doc"), F.col("_text").alias("_hash"), "_gone").hint("merge")
    out = docs.select(*own).join(gone, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left")
    all_lines = F.split(F.col("text"), "\n")
    left = F.array_join(F.filter(all_lines, lambda x, i: ~F.array_contains("_gone", i)), "\n")
    return out.select(
        *(F.when(F.col("_gone").isNotNull(), left).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in own),
        F.coalesce(F.size(all_lines), F.lit(0)).alias("n_lines"),
        F.when(F.col("_gone").isNotNull(), F.size("_gone")).otherwise(0).alias("n_dropped"),
    )
