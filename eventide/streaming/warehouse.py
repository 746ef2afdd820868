"""The chat warehouse as a stream: every micro-batch of raw topic records lands in all layers.

Per batch (records in arrival order: kafka_ts, partition, offset):

* re-delivered records (same partition and offset) are removed on the stream with
  :func:`dedupe` (state-store backed), and again within the batch;
* JSON objects land in the raw table as a string map; other records and records without an
  integer event time go to the rejects table with their raw value and reason;
* each accepted record's watermark (largest event time of earlier arrivals minus the delay,
  carried across batches) decides whether its UTC+8 day window has expired; expired records go
  to the late table only;
* the others become normalized detail rows, without nulls in their texts and ids;
* group records among them with a sender add to the daily summary (per-batch partial counts,
  summed when read).

Every table is written to the batch's own partition, so replaying a batch after a failure, or
restarting the query, leaves every table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY, MS_PER_MINUTE, MS_PER_SECOND, local_date, local_day_start_ms
from eventide.operators.lateness import DROPPED, arrival_watermarks, lateness_status
from eventide.operators.scans import block_of, width_for
from eventide.sources.feed import FEED_COORDS, as_written, reject_reason, typed_messages, with_fields
from eventide.streaming.state import BatchTables

SUMMARY_SCHEMA = "day date, wx_id string, talker string, sender string, messages long"
ACCEPTED_SCHEMA = ("kafka_partition int, kafka_offset long, kafka_ts timestamp, id long, wx_id string, talker string, "
                 "type int, is_send int, chat_create_time long, sender string, msg_id long, msg_svr_id long, "
                 "content string, status int, talker_id string, msg_seq string, create_time string, update_time string")
LATE_SCHEMA = ACCEPTED_SCHEMA + ", watermark long"
DETAIL_SCHEMA = ACCEPTED_SCHEMA.replace("msg_id long", "msg_id string") + ", chat_date string"
REJECT_SCHEMA = "kafka_partition int, kafka_offset long, value string, reason string"


def dedupe(records: DataFrame) -> DataFrame:
    """Drop re-delivered records across the whole stream."""
    return records.dropDuplicates(FEED_COORDS)


def normalized(accepted: DataFrame) -> DataFrame:
    """Detail rows: empty text for missing sender, content and ids, plus the UTC+8 chat date."""
    filled = ["content", "sender", "msg_id", "talker_id", "msg_seq"]
    rows = accepted.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in filled})
    return rows.withColumn("chat_date", local_date("chat_create_time").cast("string"))


class WarehouseLoader:
    def __init__(self, root: str, delay_ms: int = 30 * MS_PER_SECOND, lateness_ms: int = 5 * MS_PER_MINUTE):
        self.tables = BatchTables(root)
        self.delay_ms = delay_ms
        self.lateness_ms = lateness_ms

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.dropDuplicates(FEED_COORDS)
        parsed = with_fields(records).withColumn("_reason", reject_reason()).persist()
        try:
            self.tables.write("raw", parsed.where(F.col("fields").isNotNull())
                              .select(*FEED_COORDS, "kafka_ts", as_written("fields", "value").alias("fields")), batch_id)
            self.tables.write("rejects", parsed.where(F.col("_reason").isNotNull())
                              .select(*FEED_COORDS, "value", F.col("_reason").alias("reason")), batch_id)
            accepted = typed_messages(parsed.where(F.col("_reason").isNull())).persist()
            prev_hwm = self.tables.last_value(spark, "hwm", "hwm", batch_id)
            order_ms = F.unix_millis("kafka_ts")
            lo, hi, n, batch_max = accepted.agg(F.min(order_ms), F.max(order_ms), F.count(order_ms),
                                              F.max("chat_create_time")).first()
            origin, width = width_for(lo, hi, n, 1 << 20)
            wm = arrival_watermarks(accepted, [F.col("kafka_ts"), F.col("kafka_partition"), F.col("kafka_offset")],
                                    block_of(order_ms, origin, width), "chat_create_time", self.delay_ms, out="_in")
            carried = F.lit(None).cast("long") if prev_hwm is None else F.lit(prev_hwm - self.delay_ms)
            wm = wm.withColumn("watermark", F.greatest("_in", carried)).drop("_in")
            end = local_day_start_ms("chat_create_time") + F.lit(MS_PER_DAY)
            tagged = wm.withColumn("_status", lateness_status("watermark", end, self.lateness_ms))
            self.tables.write("late", tagged.where(F.col("_status") == DROPPED).drop("_status"), batch_id)
            kept = tagged.where(F.col("_status") != DROPPED)
            self.tables.write("detail", normalized(kept.drop("_status", "watermark")), batch_id)
            group = kept.where(F.col("talker").contains("@chatroom") & F.col("sender").isNotNull() & (F.length("sender") > 0))
            self.tables.write("summary", group.groupBy(local_date("chat_create_time").alias("day"), "wx_id", "talker", "sender")
                              .agg(F.count(F.lit(1)).alias("messages")), batch_id)
            known = [v for v in (prev_hwm, batch_max) if v is not None]
            self.tables.write("hwm", spark.createDataFrame([(max(known) if known else None,)], "hwm long"), batch_id)
            accepted.unpersist()
        finally:
            parsed.unpersist()

    def summary(self, spark: SparkSession) -> DataFrame:
        """The daily summary table: partial counts of all batches summed per key."""
        parts = self.tables.read(spark, "summary", SUMMARY_SCHEMA)
        return parts.groupBy("day", "wx_id", "talker", "sender").agg(F.sum("messages").alias("messages"))

    def targets(self, spark: SparkSession) -> DataFrame:
        """The table that holds each record: 'reject', 'late' or 'detail', with its UTC+8 day."""
        held = lambda name, schema, target, day: self.table(spark, name, schema).select(
            *FEED_COORDS, F.lit(target).alias("target"), day.cast("date").alias("day"))
        day = local_date("chat_create_time")
        return (held("rejects", REJECT_SCHEMA, "reject", F.lit(None))
                .union(held("late", LATE_SCHEMA, "late", day)).union(held("detail", DETAIL_SCHEMA, "detail", day)))

    def table(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return self.tables.read(spark, name, schema).drop("batch_id")
