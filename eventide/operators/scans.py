"""Prefix scans that stay parallel when one key holds a large share of the rows.

A running aggregate in a total order (arrival order, a key's event order) is a prefix scan. A
window partitioned only by the key would put a hot key in one task. Instead rows are cut into
blocks by a column that never decreases along the order (an id range, a time slot):

1. summarise each (key, block), a table far smaller than the input;
2. carry the aggregate of all earlier blocks across the summaries, a small window;
3. finish inside each (key, block) with an ordinary window and add the carry.

Each task then holds one block, whose size the caller bounds by choosing the block width.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def block_width(df: DataFrame, col: Column, rows_per_block: int) -> tuple[int, int]:
    """(origin, width) so that ``(col - origin) div width`` gives blocks of about
    ``rows_per_block`` rows when values spread evenly. One small aggregate over one column."""
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    if row is None:
        return 0, 1
    return width_for(row["lo"], row["hi"], row["n"], rows_per_block)


def width_for(lo, hi, n, rows_per_block: int) -> tuple[int, int]:
    """(origin, width) for ``n`` values spread over [lo, hi] in blocks of about ``rows_per_block``."""
    if not n or lo is None:
        return 0, 1
    lo, hi, n = int(lo), int(hi), int(n)
    blocks = max(1, -(-n // max(1, rows_per_block)))
    width = max(1, -(-(hi - lo + 1) // blocks))
    return lo, width


def block_of(col: Column, origin: int, width: int) -> Column:
    return F.floor((col - F.lit(origin)) / F.lit(width)).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{k}" for k in keys])


def blocked_running(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    block_col: str,
    value: Column,
    out: str,
    agg: str = "sum",
    frame: str = "rows_through",
) -> DataFrame:
    """Running ``agg`` of ``value`` per partition in ``order``.

    ``frame``: ``rows_before`` (rows strictly before), ``rows_through`` (up to and including
    the row) or ``range_through`` (up to and including all rows equal in ``order``).
    ``block_col`` must be non-decreasing along ``order`` within a partition, and rows equal in
    ``order`` must share a block.
    """
    return blocked_running_many(df, partition_cols, order, block_col, [(value, agg, frame, out)])


def _frame(w, frame: str):
    if frame == "rows_before":
        return w.rowsBetween(Window.unboundedPreceding, -1)
    if frame == "rows_through":
        return w.rowsBetween(Window.unboundedPreceding, 0)
    if frame == "range_through":
        return w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    raise ValueError(frame)


def blocked_running_many(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    block_col: str,
    specs: Sequence[tuple[Column, str, str, str]],
) -> DataFrame:
    """Several running aggregates ``(value, agg, frame, out)`` over the same order in one pass.

    Block totals are partial-aggregated on the map side straight from the input, so their
    shuffle carries one row per (key, block) and task; the input stage itself is shared with the
    in-block windows (Spark reuses its exchange), so rows are scanned once and shuffled by block
    once.
    """
    keys = list(partition_cols) + [block_col]
    staged = df
    for i, (value, _, _, _) in enumerate(specs):
        staged = staged.withColumn(f"_val{i}", value)
    inner_w = Window.partitionBy(*keys).orderBy(*order)
    inner = staged
    for i, (_, a, frame, _) in enumerate(specs):
        inner = inner.withColumn(f"_inner{i}", _AGGS[a](f"_val{i}").over(_frame(inner_w, frame)))
    summary = staged.groupBy(*keys).agg(*[_AGGS[a](f"_val{i}").alias(f"_bagg{i}") for i, (_, a, _, _) in enumerate(specs)])
    over_blocks = Window.partitionBy(*partition_cols).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, *[_AGGS[a](f"_bagg{i}").over(over_blocks).alias(f"_carry{i}")
                                    for i, (_, a, _, _) in enumerate(specs)])
    joined = _null_safe_join(inner, carry, keys)
    drops = []
    for i, (_, a, _, out) in enumerate(specs):
        c, n = F.col(f"_carry{i}"), F.col(f"_inner{i}")
        if a == "sum":
            result = F.coalesce(c, F.lit(0)) + F.coalesce(n, F.lit(0))
        elif a == "max":
            result = F.greatest(c, n)
        else:
            result = F.least(c, n)
        joined = joined.withColumn(out, result)
        drops += [f"_val{i}", f"_inner{i}", f"_carry{i}"]
    return joined.drop(*drops)
