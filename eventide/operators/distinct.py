"""Distinct counts: bitmap, sketch and exact.

* ``bitmap_distinct`` counts distinct non-negative offsets with Spark's bitmap aggregates: one
  32768-bit chunk per (group, chunk number), then the chunks' bit counts are summed. Memory per
  aggregation buffer is one chunk, and a group's chunks spread over tasks.
* ``approx_distinct`` uses a HyperLogLog sketch of fixed size per group (``hll_sketch_agg``).
  Sketches merge across partial aggregates, so a group of any size costs the same memory. The
  sketch keeps exact coupons while a group is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap_distinct(df: DataFrame, group_cols: Sequence[str], offset_col: str, out: str = "uv") -> DataFrame:
    pos = F.col(offset_col) + F.lit(1)  # bitmap positions start at 1
    chunks = (
        df.where(F.col(offset_col).isNotNull())
        .groupBy(*group_cols, F.bitmap_bucket_number(pos).alias("_chunk"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(pos)).alias("_bits"))
    )
    return chunks.groupBy(*group_cols).agg(F.sum(F.bitmap_count("_bits")).cast("long").alias(out))


def approx_distinct(df: DataFrame, group_cols: Sequence[str], value_col: str, out: str = "uv",
                    lg_k: int = 14) -> DataFrame:
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value_col), lg_k)).cast("double").alias(out))
    )
