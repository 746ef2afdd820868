"""Comparison of two large summaries that should be equal.

Both are cut into parts by day and by a hash of their keys, and each part's rows are summed up in a
count and two checksums. Only parts whose sums differ are compared row by row, so a check that finds
little moves little: the summaries' rows stay where they are but for the parts at fault. That reads each
summary twice. One that is costly to make is better compared whole, in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts of each day.
BUCKETS = 256


def _hash(seed: int, columns: Sequence[Column]) -> Column:
    """A hash in which a null differs from everything else, wherever it stands."""
    return F.xxhash64(F.lit(seed), *(F.struct(c.isNull(), c) for c in columns))


def _compared_whole(left: DataFrame, right: DataFrame, keys: Sequence[str], value: str, left_name: str, right_name: str) -> DataFrame:
    """Both sides' rows in one grouping by key, in which a side that lacks the key leaves its value null."""
    one = left.select(*keys, F.col(value).alias(left_name))
    two = right.select(*keys, F.col(value).alias(right_name))
    both = one.unionByName(two, allowMissingColumns=True).groupBy(*keys).agg(F.max(left_name).alias(left_name), F.max(right_name).alias(right_name))
    return both.where(~F.col(left_name).eqNullSafe(F.col(right_name)))


def differences(left: DataFrame, right: DataFrame, keys: Sequence[str], value: str, left_name: str, right_name: str,
                day: str | None = None, buckets: int = BUCKETS, once: bool = False) -> DataFrame:
    """Keys whose ``value`` differs between two summaries, or that one side lacks: ``keys``, and each side's value.

    ``keys`` must be unique on both sides; nulls equal each other. ``day`` names a key to cut parts by as well.
    With ``once`` there are no parts: each side is computed once, and all its rows are compared.
    """
    if once:
        return _compared_whole(left, right, keys, value, left_name, right_name)

    def parted(rows: DataFrame, name: str, side: str) -> DataFrame:
        own = [F.col(k) for k in keys]
        return rows.select(*[F.col(k).alias(side + k) for k in keys], F.col(value).alias(name),
                           F.struct((F.col(day).cast("string") if day else F.lit("")).alias("day"), F.pmod(_hash(0, own), F.lit(buckets)).alias("bucket")).alias(side))

    def summed(rows: DataFrame, name: str, side: str) -> DataFrame:
        row = [F.col(side + k) for k in keys] + [F.col(name)]
        return rows.groupBy(side).agg(F.struct(F.count(F.lit(1)), F.bit_xor(_hash(1, row)), F.bit_xor(_hash(2, row))).alias(f"{side}sum"))

    one, two = parted(left, left_name, "_l_"), parted(right, right_name, "_r_")
    sums = summed(one, left_name, "_l_").join(summed(two, right_name, "_r_"), F.col("_l_") == F.col("_r_"), "full_outer")
    # At most a row for each day and bucket, however large the summaries are.
    unequal = F.broadcast(sums.where(~F.col("_l_sum").eqNullSafe(F.col("_r_sum"))).select(F.coalesce("_l_", "_r_").alias("part")))
    one, two = (rows.join(unequal, F.col(side) == F.col("part"), "left_semi").drop(side) for rows, side in ((one, "_l_"), (two, "_r_")))
    same = reduce(lambda a, b: a & b, [F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    found = one.join(two, same, "full_outer").select(*[F.coalesce(f"_l_{k}", f"_r_{k}").alias(k) for k in keys], left_name, right_name)
    return found.where(~F.col(left_name).eqNullSafe(F.col(right_name)))
