"""Ranking, sorting and top-k.

Per-group top-N uses ``row_number() <= N``; Spark plans it as a partial ``WindowGroupLimit``
before the exchange and a final one after it, so each group ships at most N rows per task
instead of all its keys. Global positions use a range exchange plus per-partition offsets,
never a window without a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import fresh_dir


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties must be broken by ``order``)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_all(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Dense positions 1, 2, 3, ... within each group by ``order``."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of the whole table by ``order``, numbered 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k and a k-row merge, so only k rows per
    task move; the numbering then runs over at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Number every row 1..n by a total order ``order``.

    Rows are range-partitioned and sorted by ``order``; a monotonically increasing id then
    carries (partition, row-in-partition). Per-partition counts (one row per partition, a
    bounded table) give each partition's offset, which is broadcast back.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    # Written once: a second run of the range exchange could cut the partitions elsewhere.
    path = fresh_dir(spark, "positions")
    ranged.withColumn("_mid", F.monotonically_increasing_id()).write.parquet(path)
    tagged = spark.read.parquet(path)
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)) \
                   .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(pos_col, F.col("_offset") + F.col("_local") + F.lit(1)).drop("_mid", "_part", "_local", "_offset")
