"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import fresh_dir

#: Spark's setting for removing a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once to a new folder of the shared checkpoint location and read back.

    Later steps start from the files, so a lost executor costs only the tasks it was running, and
    the shuffle files behind ``rows`` are freed at once."""
    spark = rows.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)
