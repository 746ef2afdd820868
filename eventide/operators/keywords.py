"""Keyword dictionary from a changelog, and matching of texts against it.

The dictionary is a changelog ``(id, word, status, ts, seq)``: per id the change with the
largest (ts, seq) at or before a time decides; status true enables the word, false or null
deletes it. Each enabling change is valid from its ts until the id's next change, so history is
matched against the dictionary of its own time.

Matching cleans texts and words of noise characters and looks for the cleaned word as a
substring. An index files each word under one fragment of its characters. A text looks up the
fragments it holds, and only the words found there are compared with it, so the cost follows the
length of the texts, not the size of the dictionary.
"""

from __future__ import annotations

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import clean_text, occurrences
from eventide.session import fresh_dir

# Characters of a fragment; a shorter word is its own fragment.
FRAGMENT = 3
# Bits of the filter that tells which fragments the index may hold. A fixed size: with more words it
# lets more fragments pass that the join then drops.
FILTER_BITS = 1 << 16
# End of an interval that is still open.
OPEN_END = (1 << 63) - 1


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Re-sent changes carry the same seq and are identical: keep one."""
    return changes.dropDuplicates(["seq"])


def snapshot(changes: DataFrame, at=None) -> DataFrame:
    """Enabled entries at time ``at`` (a timestamp Column or literal; None: after the last change).

    One row per enabled id: ``id, word, ts, seq`` of the deciding change.
    """
    c = distinct_changes(changes)
    if at is not None:
        c = c.where(F.col("ts") <= at)
    last = c.groupBy("id").agg(F.max_by(F.struct("word", "status", "ts", "seq"), F.struct("ts", "seq")).alias("_c"))
    return last.where(F.col("_c.status") == F.lit(True)).select(
        "id", F.col("_c.word").alias("word"), F.col("_c.ts").alias("ts"), F.col("_c.seq").alias("seq"))


def validity(changes: DataFrame) -> DataFrame:
    """One interval per enabling change: ``id, word, seq, valid_from, valid_to`` (null: open)."""
    c = distinct_changes(changes)
    w = Window.partitionBy("id").orderBy("ts", "seq")
    return c.withColumn("valid_to", F.lead("ts").over(w)).where(F.col("status") == F.lit(True)) \
        .select("id", "word", "seq", F.col("ts").alias("valid_from"), "valid_to")


def cleaned_intervals(changes: DataFrame) -> DataFrame:
    """The times, in epoch ms, at which any entry enables a cleaned word; words left empty are dropped.

    Many entries may enable the same word, again and again: intervals that meet are joined, so a text is not
    compared with each of them."""
    v = validity(changes)
    words = v.select(
        clean_text("word").alias("word"),
        F.unix_millis("valid_from").alias("from_ms"),
        F.coalesce(F.unix_millis("valid_to"), F.lit(OPEN_END)).alias("to_ms"),
    ).where((F.length("word") > 0) & (F.col("from_ms") < F.col("to_ms")))
    by_start = Window.partitionBy("word").orderBy("from_ms")
    latest = F.max("to_ms").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = words.withColumn("_apart", F.coalesce(F.col("from_ms") > latest, F.lit(True)).cast("int"))
    runs = apart.withColumn("_run", F.sum("_apart").over(by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("word", "_run").agg(F.min("from_ms").alias("from_ms"), F.nullif(F.max("to_ms"), F.lit(OPEN_END)).alias("to_ms")).drop("_run")


def fragment_index(words: DataFrame) -> DataFrame:
    """Distinct ``words``, each with the ``fragment`` it is filed under: of its fragments, the one that fewest words hold."""
    size = F.least(F.length("word"), F.lit(FRAGMENT))
    starts = F.sequence(F.lit(1), F.length("word") - size + 1)
    parts = words.withColumn("fragment", F.explode(F.array_distinct(F.transform(starts, lambda i: F.substring(F.col("word"), i, size)))))
    held = parts.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("fragment")))
    return held.groupBy(*words.columns).agg(F.min_by("fragment", F.struct("_n", F.xxhash64("fragment"))).alias("fragment"))


def _slot(fragment: Column) -> tuple[Column, Column]:
    """Number of the filter's integer and of the bit in it."""
    return F.hash(fragment).bitwiseAND(F.lit(FILTER_BITS // 64 - 1)), F.ascii(fragment).bitwiseAND(F.lit(63))


def fragments_held(text: Column, index: DataFrame) -> Column:
    """The distinct fragments of ``text`` that ``index`` may hold: all that it does, and few others."""
    at, bit = _slot(F.col("fragment"))
    slots = index.select(at.alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"), F.length("fragment").alias("length"))
    found = slots.groupBy("at").agg(F.bit_or("bit").alias("bits"), F.collect_set("length").alias("lengths")).collect()
    bits = {r["at"]: r["bits"] for r in found}
    known = F.lit(np.array([bits.get(i, 0) for i in range(FILTER_BITS // 64)], np.int64))

    def may_be_held(fragment: Column) -> Column:
        at, bit = _slot(fragment)
        return F.getbit(F.get(known, at), bit) == 1

    # A look-ahead matches at every character without taking it, so fragments overlap.
    lengths = sorted({n for r in found for n in r["lengths"]}) or [FRAGMENT]
    parts = F.concat(*(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in lengths))
    return F.array_distinct(F.filter(parts, may_be_held))


def matches(texts: DataFrame, words: DataFrame, text_col: str, time_col: str | None = None) -> DataFrame:
    """Pairs of a text row and a word it contains: ``texts`` columns plus ``word``.

    ``texts[text_col]`` must already be cleaned. ``words`` has ``word`` and, when ``time_col``
    is given, the validity bounds ``from_ms`` and ``to_ms`` checked against ``texts[time_col]``.
    Repeated rows of ``words`` count once.
    """
    # Written once: the filter and the join read it, and Spark knows its size when it plans the join.
    path = fresh_dir(words.sparkSession, "keyword-index")
    if time_col is not None:
        words = words.groupBy("word").agg(F.collect_set(F.struct("from_ms", "to_ms")).alias("spans"))
    fragment_index(words).write.parquet(path)
    index = words.sparkSession.read.parquet(path)
    filed = index.alias("w")
    t = texts.withColumn("_fragment", F.explode(fragments_held(F.col(text_col), index))).alias("t")
    cond = (F.col("t._fragment") == F.col("w.fragment")) & F.col(f"t.{text_col}").contains(F.col("w.word"))
    found = t.join(filed, cond)
    if time_col is not None:
        at = F.col(f"t.{time_col}")
        holds = lambda span: (at >= span["from_ms"]) & (span["to_ms"].isNull() | (at < span["to_ms"]))
        found = found.withColumn("_span", F.explode(F.filter("w.spans", holds)))
    return found.select(*[F.col(f"t.{c}") for c in texts.columns], F.col("w.word").alias("word"))


def hit_counts(texts: DataFrame, words: DataFrame, text_col: str) -> DataFrame:
    """Per text row and distinct word it contains, the number of (overlapping) occurrences."""
    distinct_words = words.select("word").distinct()
    pairs = matches(texts, distinct_words, text_col)
    return pairs.withColumn("hits", occurrences(F.col(text_col), F.col("word")).cast("long"))
