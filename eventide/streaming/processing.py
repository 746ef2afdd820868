"""Counts in processing-time days, the way a job sees messages arrive.

Each row is stamped with the micro-batch time when it lands (``current_timestamp()``), and a
native streaming aggregation counts per key and UTC+8 processing day in update mode. Every
trigger's changed totals are upserted into a keyed, batch-partitioned table; reading it keeps
the latest total per key, so a replayed batch sets the same values again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sinks.batches import write_batch

BUSINESS_DAY_START = "16 hours"  # UTC+8 midnight is 16:00 UTC


def processing_day_counts(rows: DataFrame, keys: Sequence[str], out: str = "pv") -> DataFrame:
    """Streaming counts per key and processing-time day (update mode)."""
    stamped = rows.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", "1 day")
    agg = stamped.groupBy(F.window("_arrival", "1 day", "1 day", BUSINESS_DAY_START).alias("_w"), *keys) \
        .agg(F.count(F.lit(1)).alias(out))
    return agg.select(*keys, out, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"))


def upsert_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return write


def start_upserts(counts: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run the counts in update mode, upserting each trigger's changed rows into ``path``."""
    return (counts.writeStream.outputMode("update").foreachBatch(upsert_sink(path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start())


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The keyed table's current content: per key, the row of the latest batch."""
    from eventide.sinks.batches import read_batches

    t = read_batches(spark, path, schema)
    others = [c for c in t.columns if c not in keys and c != "batch_id"]
    best = t.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])
