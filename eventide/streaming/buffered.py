"""Streams that ignore late rows and emit results once they can no longer change.

A row is late when its event time is below the watermark (largest event time among earlier
arrivals minus the delay); late rows are ignored. Kept rows are buffered in a batch-partitioned
table that survives restarts. After each batch, results whose inputs are complete (their
event time is at least ``horizon`` behind the watermark) are computed from the buffer and
written once. ``finish`` emits the rest when the input has ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY
from eventide.operators.lateness import arrival_watermarks
from eventide.operators.scans import block_of, width_for
from eventide.streaming.state import BatchTables

# (buffered rows, lower bound ms or None, upper bound ms or None) -> results for items in range
Emitter = Callable[[DataFrame, "int | None", "int | None"], DataFrame]


class LateFilteredBuffer:
    """foreachBatch handler: drop late rows, buffer the rest, emit final results in event-time order.

    ``emit(rows, lo, hi)`` must return the results of items with event time in ``(lo, hi]``,
    computed from ``rows`` (buffered rows with event time above ``lo - reach``). Rows without an event
    time go to the rejects table with their ``reject_columns``, if any are named. With ``once`` the first
    column of ``order`` identifies a row, which is kept once however often it comes.
    """

    def __init__(self, root: str, event_ms: str, order: Sequence[str], delay_ms: int, horizon_ms: int, reach_ms: int,
                 columns: Sequence[str], schema: str, emit: Emitter, result_schema: str,
                 rows_per_block: int = 1 << 14, reject_columns: Sequence[str] = (), once: bool = False):
        self.tables = BatchTables(root)
        self.event_ms = event_ms
        self.order = list(order)
        self.delay_ms = delay_ms
        self.horizon_ms = horizon_ms
        self.reach_ms = reach_ms
        self.columns = list(columns)
        self.schema = schema
        self.emit = emit
        self.result_schema = result_schema
        self.rows_per_block = rows_per_block
        self.reject_columns = list(reject_columns)
        self.once = once

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = self.tables.stored(batch, batch_id)
        if self.reject_columns:
            self.tables.write("rejects", batch.where(F.col(self.event_ms).isNull()).select(*self.reject_columns), batch_id)
        rows = batch.where(F.col(self.event_ms).isNotNull())
        prev_hwm = self.tables.last_value(spark, "hwm", "hwm", batch_id)
        first = F.col(self.order[0])
        lo, hi, n, batch_max = rows.agg(F.min(first), F.max(first), F.count(first), F.max(self.event_ms)).first()
        origin, width = width_for(lo, hi, n, self.rows_per_block)
        rows, last = self.tables.unseen(rows, self.order[0], lo, hi, batch_id) if self.once else (rows, None)
        wm = arrival_watermarks(rows, [F.col(c) for c in self.order], block_of(first, origin, width),
                                self.event_ms, self.delay_ms, out="_inbatch", once=self.once)
        carried = F.lit(None).cast("long") if prev_hwm is None else F.lit(prev_hwm - self.delay_ms)
        wm = wm.withColumn("_wm", F.greatest(F.col("_inbatch"), carried))
        kept = wm.where(F.col("_wm").isNull() | (F.col(self.event_ms) >= F.col("_wm"))).select(*self.columns)
        kept = kept.withColumn("_eday", F.floor(F.col(self.event_ms) / F.lit(MS_PER_DAY)).cast("long"))
        self.tables.write("kept", kept, batch_id, ("_eday",))
        known = [v for v in (prev_hwm, batch_max) if v is not None]
        hwm = max(known) if known else None
        self.tables.write("hwm", spark.createDataFrame([(hwm, last)], "hwm long, last long"), batch_id)
        if hwm is not None:
            lo = None if prev_hwm is None else prev_hwm - self.delay_ms - self.horizon_ms
            hi = hwm - self.delay_ms - self.horizon_ms
            self._write_results(spark, batch_id, lo, hi, before=batch_id + 1)

    def _write_results(self, spark: SparkSession, batch_id: int, lo, hi, before: int | None) -> None:
        buffered = self.tables.read(spark, "kept", self.schema + ", _eday long", before=before)
        if lo is not None:
            first_day = (lo - self.reach_ms) // MS_PER_DAY
            buffered = buffered.where(F.col("_eday") >= F.lit(first_day)).where(F.col(self.event_ms) > F.lit(lo - self.reach_ms))
        buffered = buffered.drop("batch_id", "_eday")
        self.tables.write("results", self.emit(buffered, lo, hi), batch_id)

    def finish(self, spark: SparkSession) -> None:
        last = self.tables.last_batch(spark, "hwm")
        if last is None:
            return
        hwm = self.tables.last_value(spark, "hwm", "hwm", last + 1)
        lo = None if hwm is None else hwm - self.delay_ms - self.horizon_ms
        self._write_results(spark, last + 1, lo, None, before=None)

    def results(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "results", self.result_schema).drop("batch_id")

    def rejects(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.tables.read(spark, "rejects", schema).drop("batch_id")


def in_range(col: str, lo, hi):
    c = F.col(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c > F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond
