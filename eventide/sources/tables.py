"""Typed readers for the stored input tables.

Every reader takes the folder holding the tables and returns a DataFrame with the stored schema,
so Catalyst can prune columns and push filters down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_ordered_table(spark: SparkSession, base: str, name: str, order_col: str = "row_order") -> DataFrame:
    """Read a table with its stored row order as a column.

    The order is (file, row index within the file), both from Parquet's hidden metadata, so no
    sort or single-partition pass is needed to recover the order the rows were stored in.
    """
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
    cols = df.columns
    return df.select(
        *cols,
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.col("_metadata.row_index").alias("row")).alias(order_col),
    )
