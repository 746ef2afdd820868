"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import line_templates, mixture, near_dedup, packing, quality
from eventide.llm.queries import language_targets, source_tree, vocabulary_path
from eventide.llm.staging import saved


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    return quality.cleaned(docs)


def drop_template_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that follow a template recurring across them."""
    return _recounted(line_templates.without_templates(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.deduplicated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources asks for, one row for each time."""
    mixed = mixture.mixed(docs, source_tree(), targets=language_targets(docs))
    return mixed.withColumn("epochs", F.explode(F.sequence(F.lit(1), "epochs"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences."""
    return packing.packed(docs, vocabulary_path())


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_template_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
