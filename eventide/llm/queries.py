"""The corpus jobs over a folder of stored tables, one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import extraction, licenses, line_templates, mixture, near_dedup, packing, quality, repeats, sharding, vector_dedup, warc
from eventide.sources.tables import read_table

#: Vocabulary file in the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def source_tree() -> list[Column]:
    """Domain, language and source. A source's domain is its name without the closing number."""
    return [F.regexp_replace("source", "[0-9]+$", ""), F.col("lang"), F.col("source")]


#: Target weights of the languages within each domain. Others weigh by their size.
LANGUAGE_WEIGHTS = (("en", 0.6), ("de", 0.15), ("fr", 0.15), ("es", 0.1))


def language_targets(docs: DataFrame) -> DataFrame:
    """The targets of ``LANGUAGE_WEIGHTS`` for every domain of ``docs``."""
    weights = F.array(*(F.struct(F.lit(lang).alias("lang"), F.lit(weight).alias("weight")) for lang, weight in LANGUAGE_WEIGHTS))
    domains = docs.select(F.coalesce(source_tree()[0], F.lit("")).alias("domain")).distinct()
    return domains.select("domain", F.inline(weights)).select(F.array("domain", "lang").alias("path"), "weight")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and line-first verdict of every document."""
    judged = quality.measured(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*").drop("cleaned")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, and whether it is the one of its class to keep."""
    classes = near_dedup.near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return classes.withColumn("kept", classes.doc_id == classes.class_id)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_scan(read_table(spark, tables_dir, "documents"))


def template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that follow a template recurring across documents."""
    return line_templates.without_templates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    return packing.packed(read_table(spark, tables_dir, "documents"), vocabulary_path())


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a mixture with target weights for languages, evened out over domains and sources, with their epochs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return mixture.mixed(docs, source_tree(), targets=language_targets(docs)).select("doc_id", "lang", "source", "epochs")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near-duplicate vectors within each label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's size, digest and kind of record."""
    records = warc.archived(read_table(spark, tables_dir, "pages"))
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"), "target_uri",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extracted(read_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps without passages of earlier documents."""
    return repeats.without_repeats(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 16 with near equal bytes; documents of equal text share one."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("name")
    )
    placed = sharding.sharded(sized, ["name", "text_crc32", "size"], "size", shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
