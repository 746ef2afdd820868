"""Room summaries kept in a keyed table that each micro-batch upserts.

A native streaming aggregation counts distinct group messages per (talker, chat date, sender)
in update mode; each trigger emits only the keys it changed, with their new totals, and those
rows replace the stored ones. The keyed table is batch-partitioned Parquet read as "latest
batch per key" (:func:`eventide.streaming.processing.latest_rows`); with a database, the same
rows go through :func:`eventide.sinks.jdbc.upsert`, one MERGE per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY, date_start_ms, local_date

SUMMARY_KEYS = ["talker", "chat_date", "sender", "window_start"]
SUMMARY_SCHEMA = "talker string, chat_date date, sender string, window_start timestamp, pv long, window_end timestamp"


def summary_counts(messages: DataFrame) -> DataFrame:
    """Streaming room summary from typed messages (``id, talker, sender, chat_create_time``)."""
    m = messages.where(F.col("chat_create_time").isNotNull()).dropDuplicates(["id"]) \
        .where(F.col("talker").contains("@chatroom"))
    m = m.select("talker", F.coalesce("sender", F.lit("")).alias("sender"), local_date("chat_create_time").alias("chat_date"))
    counts = m.groupBy("talker", "chat_date", "sender").agg(F.count(F.lit(1)).alias("pv"))
    start = date_start_ms("chat_date")
    return counts.select("talker", "chat_date", "sender", F.timestamp_millis(start).alias("window_start"), "pv",
                         F.timestamp_millis(start + F.lit(MS_PER_DAY)).alias("window_end"))
