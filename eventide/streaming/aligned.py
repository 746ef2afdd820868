"""Two streams aligned by time: items that need a changelog's state of their own time.

Changes come in the order of their times, so once one later than an item has come, all that applies
to the item is known. Until then the item waits in a stored buffer, and a change that arrives after it still
counts. Each item is resolved once, for good, whatever the order in which the two streams arrive
or are cut into batches; everything is stored by batch, so a restart goes on where it stopped.

A changelog that is quiet for long should carry heartbeats: changes that only move the time on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY
from eventide.streaming.state import BatchTables


class AlignedItems:
    """``resolve(items, changes)`` gives the results of items whose time the changelog has passed.

    ``items`` have their time in the column ``ms``, changes in ``change_ms``; both are epoch milliseconds.
    """

    def __init__(self, root: str, item_schema: str, ms: str, change_schema: str, change_ms: str,
                 resolve: Callable[[DataFrame, DataFrame], DataFrame]):
        self.tables = BatchTables(root)
        self.item_schema = item_schema
        self.ms = ms
        self.change_schema = change_schema
        self.change_ms = change_ms
        self.resolve = resolve

    def add(self, items: DataFrame, changes: DataFrame, batch_id: int) -> None:
        """Store a batch's new items and changes, and resolve the items that the changelog passes with it."""
        spark = items.sparkSession
        self.tables.write("changes", changes, batch_id)
        before = self.tables.last_value(spark, "clock", "clock", batch_id)
        latest = changes.agg(F.max(self.change_ms)).first()[0]
        clock = max((t for t in (before, latest) if t is not None), default=None)
        self.tables.write("clock", spark.createDataFrame([(clock,)], "clock long"), batch_id)
        passed = F.col(self.ms) < F.lit(clock) if clock is not None else F.lit(False)
        # Only items that have to wait are stored; the others are resolved as they come.
        day = F.floor(F.col(self.ms) / F.lit(MS_PER_DAY)).cast("long")
        self.tables.write("items", items.where(F.col(self.ms).isNotNull() & ~passed).withColumn("_day", day), batch_id, ("_day",))
        self._release(spark, batch_id, before, passed, items.where(passed))

    def _release(self, spark: SparkSession, batch_id: int, before: int | None, passed, new: DataFrame | None = None) -> None:
        """Resolve the stored items that are ``passed`` now and were not at the time ``before``, and ``new`` ones."""
        waiting = self.tables.read(spark, "items", self.item_schema + ", _day long", before=batch_id).where(passed)
        if before is not None:
            waiting = waiting.where((F.col("_day") >= F.lit(before // MS_PER_DAY)) & (F.col(self.ms) >= F.lit(before)))
        waiting = waiting.drop("batch_id", "_day")
        log = self.tables.read(spark, "changes", self.change_schema, before=batch_id + 1).drop("batch_id")
        self.tables.write("results", self.resolve(waiting if new is None else waiting.unionByName(new), log), batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Resolve the items that still wait: no more changes will come."""
        last = self.tables.last_batch(spark, "clock")
        if last is not None:
            self._release(spark, last + 1, self.tables.last_value(spark, "clock", "clock", last + 1), F.lit(True))

    def results(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.tables.read(spark, "results", schema).drop("batch_id")
