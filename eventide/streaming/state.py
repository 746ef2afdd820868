"""Per-batch state kept in batch-partitioned Parquet tables under a job folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.batches import committed_batches, read_batches, write_batch


class BatchTables:
    """Named tables ``<root>/<name>`` written one ``batch_id`` partition at a time."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
        write_batch(df, self.path(name), batch_id, partition_cols)

    def read(self, spark: SparkSession, name: str, schema: str, before: int | None = None) -> DataFrame:
        """Committed batches of a table (only those with id < ``before`` when given)."""
        return read_batches(spark, self.path(name), schema, before=before)

    def stored(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """A micro-batch's rows, written once and read back: joined with itself, a stream's own batch would be
        computed again for each side, the stateful steps of the stream included."""
        self.write("batch", batch, batch_id)
        return read_batches(batch.sparkSession, self.path("batch"), None, only=batch_id).drop("batch_id")

    def unseen(self, rows: DataFrame, key: str, lo: int | None, hi: int | None, batch_id: int) -> tuple[DataFrame, int | None]:
        """``rows`` of a stored batch without those whose ``key`` an earlier batch held, and the highest key so far.
        Their keys go from ``lo`` to ``hi``: where the stream follows its keys all are new, and no earlier row is read."""
        highest = self.last_value(rows.sparkSession, "hwm", "last", batch_id)
        if lo is None or highest is None or lo > highest:
            return rows, highest if hi is None else hi
        earlier = self.read(rows.sparkSession, "batch", f"{key} long", before=batch_id).where(F.col(key).between(lo, highest))
        return rows.join(earlier.select(key), key, "left_anti"), max(highest, hi)

    def latest(self, spark: SparkSession, name: str, schema: str, before: int) -> DataFrame:
        """What the latest batch before ``before`` wrote: normally batch ``before - 1``, whose folder alone is
        listed; only if it is missing are earlier batches listed."""
        committed = committed_batches(spark, self.path(name), before - 1) or committed_batches(spark, self.path(name))
        last = max((b for b in committed if b < before), default=-1)
        return read_batches(spark, self.path(name), schema, only=last).drop("batch_id")

    def last_value(self, spark: SparkSession, name: str, column: str, before: int):
        """The ``column`` value written by the latest batch before ``before`` (None if none)."""
        row = self.latest(spark, name, f"{column} long", before).first()
        return row[0] if row else None

    def last_batch(self, spark: SparkSession, name: str) -> int | None:
        df = self.read(spark, name, "hwm long")
        row = df.agg(F.max("batch_id")).first()
        return row[0] if row else None
