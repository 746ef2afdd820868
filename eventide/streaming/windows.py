"""Windowed aggregation of a stream with a row-level watermark and allowed lateness.

For each micro-batch:

1. The row's watermark is the largest event time among all rows that arrived before it (earlier
   batches through the carried high-water mark, earlier rows of this batch through a prefix
   maximum in arrival order) minus the delay.
2. Each row is expanded to its windows; a (row, window) pair is dropped when
   ``watermark >= window end - 1 ms + lateness`` and goes to the late table, otherwise it
   counts. Counted pairs are aggregated per key and window and added to the kept totals of the open
   windows (for distinct counts, to their distinct values), which are written anew with each batch. So a
   batch reads the last batch's totals, never the day's history.
3. Windows the watermark has now closed leave these totals and are emitted once, whole or as the
   ranking of their keys. A window closes in one batch, so its ranking is complete when it is written
   and never changes.

``finish`` closes the remaining windows when the input has ended.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.lateness import DROPPED, arrival_watermarks, lateness_status
from eventide.operators.ranking import top_n
from eventide.operators.scans import block_of, width_for
from eventide.streaming.state import BatchTables


@dataclass
class WindowSpec:
    size_ms: int
    slide_ms: int
    offset_ms: int = 0

    def ends(self, ms_col: str):
        """Array of the ends of every window holding the event."""
        n = self.size_ms // self.slide_ms
        first = (F.floor((F.col(ms_col) - F.lit(self.offset_ms)) / F.lit(self.slide_ms)).cast("long")
                 * F.lit(self.slide_ms) + F.lit(self.offset_ms) + F.lit(self.slide_ms))
        return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: first + i.cast("long") * F.lit(self.slide_ms))


class WatermarkedWindows:
    """foreachBatch handler: exact row-level watermark windowed counts or distinct counts.

    ``rows`` of each batch must carry ``keys``, ``event_ms`` (epoch ms) and the arrival-order
    columns ``order`` (the first numeric). With ``distinct`` the value counted per key and
    window is the number of distinct values of that column; with ``measure`` it is that column's sum, or
    its minimum if ``least``. With ``top`` only the ``top`` keys with
    the largest values are emitted (ties by key), with their ``rank`` and the window's ``total``.
    Rows without an event time go to the rejects table with their ``reject_columns``, if any are named.
    With ``once`` the first column of ``order`` identifies a row, which counts once however often it comes.
    """

    def __init__(self, root: str, keys: Sequence[str], event_ms: str, order: Sequence[str], window: WindowSpec,
                 delay_ms: int, lateness_ms: int = 0, distinct: str | None = None, late_columns: Sequence[str] = (),
                 key_types: str = "", rows_per_block: int = 1 << 14, count_if: str | None = None,
                 emit_updates: bool = False, top: int | None = None, measure: str | None = None,
                 least: bool = False, reject_columns: Sequence[str] = (), once: bool = False):
        self.tables = BatchTables(root)
        self.keys = list(keys)
        self.event_ms = event_ms
        self.order = list(order)
        self.window = window
        self.delay_ms = delay_ms
        self.lateness_ms = lateness_ms
        self.distinct = distinct
        self.late_columns = list(late_columns)
        self.key_types = key_types
        self.rows_per_block = rows_per_block
        self.count_if = count_if
        self.emit_updates = emit_updates
        self.top = top
        self.measure = measure
        self.reject_columns = list(reject_columns)
        self.once = once
        self.combine = F.min if least else F.sum

    def _open_schema(self) -> str:
        """Kept for each open window: the totals of its keys, or their distinct values."""
        return self._schema("value string" if self.distinct else "n long")

    def _schema(self, value: str) -> str:
        return ", ".join(x for x in (self.key_types, "window_end_ms long", value) if x)

    def _closes_at(self):
        return F.col("window_end_ms") - F.lit(1) + F.lit(self.lateness_ms)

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
        # Kept before a row is expanded to its windows, of which there may be many.
        wm = wm.withColumn("watermark", F.greatest(F.col("_inbatch"), carried)).drop("_inbatch").persist()
        pairs = wm.withColumn("window_end_ms", F.explode(self.window.ends(self.event_ms)))
        pairs = pairs.withColumn("_status", lateness_status("watermark", "window_end_ms", self.lateness_ms))
        counted = pairs.where(F.col("_status") != DROPPED)
        if self.count_if:
            counted = counted.where(F.col(self.count_if))
        if self.distinct:
            new = counted.select(*self.keys, "window_end_ms", F.col(self.distinct).cast("string").alias("value"))
        else:
            value = self.combine(self.measure) if self.measure else F.count(F.lit(1))
            new = counted.groupBy(*self.keys, "window_end_ms").agg(value.cast("long").alias("n"))
        late = pairs.where(F.col("_status") == DROPPED)
        if self.count_if:
            late = late.where(F.col(self.count_if))
        late = late.select(
            *self.order, *self.late_columns, self.event_ms, "window_end_ms", "watermark")
        self.tables.write("late", late, batch_id)
        hwm = max(v for v in (prev_hwm, batch_max) if v is not None) if (prev_hwm, batch_max) != (None, None) else None
        self.tables.write("hwm", spark.createDataFrame([(hwm, last)], "hwm long, last long"), batch_id)
        old = self.tables.latest(spark, "open", self._open_schema(), batch_id)
        marked = old.withColumn("_changed", F.lit(False)).unionByName(new.withColumn("_changed", F.lit(True)))
        same = marked.groupBy(*self.keys, "window_end_ms", *(["value"] if self.distinct else []))
        kept = same.agg(F.max("_changed").alias("_changed"), *([] if self.distinct else [self.combine("n").alias("n")])).persist()
        closed = self._closes_at() <= F.lit(hwm - self.delay_ms) if hwm is not None else F.lit(False)
        self.tables.write("open", kept.where(~closed).drop("_changed"), batch_id)
        self.tables.write("closed", self._results(kept.where(closed).drop("_changed")), batch_id)
        if self.emit_updates:
            self.tables.write("updates", self._totals(kept, F.max("_changed").alias("_changed")).where("_changed").drop("_changed"), batch_id)
        kept.unpersist()
        wm.unpersist()

    def updates(self, spark: SparkSession) -> DataFrame:
        """Every refresh: ``keys, window_end_ms, value, batch_id`` (the running total at that batch)."""
        return self.tables.read(spark, "updates", self._schema("value long"))

    def _totals(self, kept: DataFrame, *more) -> DataFrame:
        """One row per key and window with its ``value``; distinct values are counted, with ``more`` aggregates of their rows."""
        if self.distinct:
            return kept.groupBy(*self.keys, "window_end_ms").agg(F.count("value").alias("value"), *more)
        return kept.withColumnRenamed("n", "value")

    def _results(self, kept: DataFrame) -> DataFrame:
        """What closed windows emit. The total is an aggregate of its own, so ranking can prune before it shuffles."""
        totals = self._totals(kept)
        if self.top is None:
            return totals
        whole = totals.groupBy("window_end_ms").agg(F.sum("value").alias("total"))
        return top_n(totals, ["window_end_ms"], [F.col("value").desc(), *map(F.col, self.keys)], self.top).join(whole, "window_end_ms")

    def finish(self, spark: SparkSession) -> None:
        """Close every window not yet emitted (the input has ended)."""
        last = self.tables.last_batch(spark, "hwm")
        if last is not None:
            self.tables.write("closed", self._results(self.tables.latest(spark, "open", self._open_schema(), last + 1)), last + 1)
            self.tables.write("open", spark.createDataFrame([], self._open_schema()), last + 1)

    def closed(self, spark: SparkSession) -> DataFrame:
        """What every closed window emitted: ``keys, window_end_ms, value``, with ``top`` also ``rank, total``."""
        schema = "value long, rank int, total long" if self.top is not None else "value long"
        return self.tables.read(spark, "closed", self._schema(schema)).drop("batch_id")

    def so_far(self, spark: SparkSession) -> DataFrame:
        """Totals of every window as of the last batch, open ones included: ``keys, window_end_ms, value``."""
        return self.closed(spark).unionByName(self._totals(self.tables.latest(spark, "open", self._open_schema(), 1 << 62)))

    def rejects(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.tables.read(spark, "rejects", schema).drop("batch_id")

    def late(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.tables.read(spark, "late", schema).drop("batch_id")
