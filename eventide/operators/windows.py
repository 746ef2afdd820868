"""Event-time windows over epoch-millisecond columns.

Sliding windows are computed from panes: rows are first aggregated per key and slide-sized
pane (map-side partial aggregation absorbs hot keys), and only the pane totals are expanded to
the size/slide windows that contain them. The expansion therefore multiplies aggregated rows,
not raw events, which keeps the per-event cost flat as the window grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import floor_to


def sliding_window_sums(
    df: DataFrame,
    ms_col: str,
    keys: Sequence[str],
    size_ms: int,
    slide_ms: int,
    measure: Column | None = None,
    out: str = "value",
    offset_ms: int = 0,
) -> DataFrame:
    """Sum of ``measure`` (count of rows when None) per key and sliding window.

    Windows are half-open [start, end), start every ``slide_ms`` at epoch + ``offset_ms`` and
    last ``size_ms``. Returns ``keys + [window_start_ms, window_end_ms, out]`` for windows that
    hold at least one row.
    """
    pane = gcd(size_ms, slide_ms)
    per_window = size_ms // pane
    value = F.lit(1).cast("long") if measure is None else measure
    panes = (
        df.select(*keys, (floor_to(F.col(ms_col) - F.lit(offset_ms), pane) + F.lit(offset_ms)).alias("_pane"),
                  value.alias("_v"))
        .groupBy(*keys, "_pane")
        .agg(F.sum("_v").alias("_v"), F.count(F.lit(1)).alias("_n"))
    )
    # A window ends at every slide boundary after the pane start, up to size later.
    ends = panes.select(
        *keys, "_v", "_n",
        F.explode(F.sequence(F.lit(1), F.lit(per_window))).alias("_i"),
        "_pane",
    ).select(*keys, "_v", "_n", (F.col("_pane") + F.col("_i") * F.lit(pane)).alias("window_end_ms"))
    # Keep only ends on the slide grid.
    ends = ends.where(F.pmod(F.col("window_end_ms") - F.lit(offset_ms), F.lit(slide_ms)) == 0)
    return (
        ends.groupBy(*keys, "window_end_ms")
        .agg(F.sum("_v").alias(out))
        .select(*keys, (F.col("window_end_ms") - F.lit(size_ms)).alias("window_start_ms"), "window_end_ms", out)
    )


def tumbling_start(ms_col, size_ms: int, offset_ms: int = 0) -> Column:
    """Start (epoch ms) of the tumbling window holding ``ms_col``."""
    c = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    return floor_to(c - F.lit(offset_ms), size_ms) + F.lit(offset_ms)
