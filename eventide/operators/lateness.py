"""Late-row classification in arrival order.

A stream's watermark at a row is the largest event time among rows that arrived before it,
minus a delay. A row is on time for a window when ``watermark < end - 1 ms``, accepted late
when ``watermark < end - 1 ms + lateness`` and dropped otherwise. The watermark is a prefix
maximum over arrival order, computed as a blocked prefix scan, so no single task sees the whole
input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scans import block_of, blocked_running_many

ON_TIME = "on_time"
ACCEPTED = "accepted"
DROPPED = "dropped"


def arrival_watermarks(df: DataFrame, order: Sequence[Column], block: Column, event_ms: str, delay_ms: int,
                       out: str = "watermark", once: bool = False) -> DataFrame:
    """Add ``out``: max event time of strictly earlier arrivals minus ``delay_ms`` (null for the first).

    ``block`` must never decrease along ``order``; it bounds how many rows one task scans. With ``once``
    the first column of ``order`` identifies a row, and of its copies only one stays.
    """
    staged = df.withColumn("_ablk", block)
    specs = [(F.col(event_ms), "max", "rows_before", "_prior")]
    if once:
        specs.append((order[0], "max", "rows_before", "_last"))
    scanned = blocked_running_many(staged, [], order, "_ablk", specs)
    if once:
        scanned = scanned.where(F.col("_last").isNull() | (F.col("_last") < order[0])).drop("_last")
    return scanned.withColumn(out, F.try_subtract(F.col("_prior"), F.lit(delay_ms))).drop("_prior", "_ablk")


def id_order_watermarks(df: DataFrame, id_col: str, event_ms: str, delay_ms: int, out: str = "watermark",
                        block_ids: int = 1 << 20) -> DataFrame:
    """Watermarks for rows arriving in the order of a numeric id; blocks are ranges of
    ``block_ids`` consecutive ids (about that many rows per task when ids are dense)."""
    return arrival_watermarks(df, [F.col(id_col)], block_of(F.col(id_col), 0, block_ids), event_ms, delay_ms, out)


def lateness_status(watermark, window_end_ms, lateness_ms: int) -> Column:
    """'on_time', 'accepted' or 'dropped' for a row of the window ending at ``window_end_ms``."""
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    end = F.col(window_end_ms) if isinstance(window_end_ms, str) else window_end_ms
    return (
        F.when(wm.isNull() | (wm < end - F.lit(1)), F.lit(ON_TIME))
        .when(wm < end - F.lit(1) + F.lit(lateness_ms), F.lit(ACCEPTED))
        .otherwise(F.lit(DROPPED))
    )
