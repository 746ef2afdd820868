"""The chat warehouse: raw landing, typed detail rows, rejects, late routing and daily summary.

Input is the raw chat topic (``message_feed``). Re-delivered records share a (partition,
offset). Arrival order is (kafka_ts, kafka_partition, kafka_offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY, MS_PER_MINUTE, MS_PER_SECOND, local_date, local_day_start_ms
from eventide.operators.lateness import DROPPED, arrival_watermarks, lateness_status
from eventide.operators.scans import block_of
from eventide.sources.feed import as_written, distinct_records, replay_from, split_feed, with_fields
from eventide.sources.tables import read_table


def json_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Typed chat rows from the raw JSON records; malformed records are set aside."""
    accepted, _ = split_feed(read_table(spark, tables, "message_feed"))
    return accepted.select("kafka_partition", "kafka_offset", "id", "wx_id", "talker", "type", "is_send",
                           "chat_create_time", "sender", "msg_id", "msg_svr_id", "content")


_FEED = "(SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM message_feed)"
_INT = "CASE WHEN regexp_full_match(json_extract_string(value, '$.{k}'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(value, '$.{k}') AS {t}) END"


def _i(k, t="BIGINT"):
    return _INT.format(k=k, t=t)


_OBJ = "(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END)"

JSON_INGEST_SQL = f"""
SELECT kafka_partition, kafka_offset, {_i('id')} AS id, json_extract_string(value, '$.wxId') AS wx_id,
       json_extract_string(value, '$.talker') AS talker, {_i('type', 'INTEGER')} AS type, {_i('isSend', 'INTEGER')} AS is_send,
       {_i('chatCreateTime')} AS chat_create_time, json_extract_string(value, '$.roomMsgWxId') AS sender,
       {_i('msgId')} AS msg_id, {_i('msgSvrId')} AS msg_svr_id, json_extract_string(value, '$.content') AS content
FROM {_FEED} WHERE trim(value) <> '' AND {_OBJ} AND {_i('chatCreateTime')} IS NOT NULL
"""


def feed_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Records that cannot become messages, with the reason: empty, not_object or bad_time."""
    return split_feed(read_table(spark, tables, "message_feed"))[1]


FEED_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, value,
       CASE WHEN trim(value) = '' THEN 'empty' WHEN NOT {_OBJ} THEN 'not_object' ELSE 'bad_time' END AS reason
FROM {_FEED} WHERE CASE WHEN trim(value) = '' OR NOT {_OBJ} THEN true ELSE {_i('chatCreateTime')} IS NULL END
"""


def raw_landing(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct record that is a JSON object, with all its top-level fields as text."""
    parsed = with_fields(distinct_records(read_table(spark, tables, "message_feed")))
    return parsed.where(F.col("fields").isNotNull()).select("kafka_partition", "kafka_offset", "kafka_ts", as_written("fields", "value").alias("fields"))


def feed_replay(spark: SparkSession, tables: str, start="earliest") -> DataFrame:
    """The records a reader starting at ``start`` sees (default: earliest, i.e. all)."""
    return replay_from(read_table(spark, tables, "message_feed"), start)


FEED_REPLAY_SQL = "SELECT topic, kafka_partition, kafka_offset, kafka_ts::TIMESTAMP AS kafka_ts, value FROM message_feed"


def classify_arrivals(accepted: DataFrame, delay_ms: int = 30 * MS_PER_SECOND, lateness_ms: int = 5 * MS_PER_MINUTE,
                      block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Add ``watermark`` (arrival-order prefix max of event time minus delay) and ``status`` for
    the record's UTC+8 day window. Blocks are ``block_ms`` slots of arrival time."""
    wm = arrival_watermarks(accepted, [F.col("kafka_ts"), F.col("kafka_partition"), F.col("kafka_offset")],
                            block_of(F.unix_millis("kafka_ts"), 0, block_ms), "chat_create_time", delay_ms)
    end = local_day_start_ms("chat_create_time") + F.lit(MS_PER_DAY)
    return wm.withColumn("status", lateness_status("watermark", end, lateness_ms))


def daily_group_summary(detail: DataFrame) -> DataFrame:
    """Group messages with a sender per UTC+8 day, account, group and sender."""
    g = detail.where(F.col("talker").contains("@chatroom") & F.col("sender").isNotNull() & (F.length("sender") > 0))
    return g.groupBy(local_date("chat_create_time").alias("day"), "wx_id", "talker", "sender") \
        .agg(F.count(F.lit(1)).alias("messages"))


def chat_warehouse(spark: SparkSession, tables: str, delay_ms: int = 30 * MS_PER_SECOND,
                   lateness_ms: int = 5 * MS_PER_MINUTE, block_ms: int = MS_PER_MINUTE) -> DataFrame:
    """The warehouse's daily summary: non-late group messages per day, account, group, sender."""
    accepted, _ = split_feed(read_table(spark, tables, "message_feed"))
    classified = classify_arrivals(accepted, delay_ms, lateness_ms, block_ms)
    return daily_group_summary(classified.where(F.col("status") != DROPPED))


CHAT_WAREHOUSE_SQL = f"""
WITH a AS (SELECT kafka_partition, kafka_offset, kafka_ts, json_extract_string(value, '$.wxId') AS wx_id,
                  json_extract_string(value, '$.talker') AS talker, json_extract_string(value, '$.roomMsgWxId') AS sender,
                  {_i('chatCreateTime')} AS ms
           FROM {_FEED} WHERE trim(value) <> '' AND {_OBJ} AND {_i('chatCreateTime')} IS NOT NULL),
w AS (SELECT *, max(ms) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS wm,
             (floor((ms + 28800000) / 86400000)::BIGINT + 1) * 86400000 - 28800000 AS end_ms FROM a)
SELECT ('1970-01-01'::DATE + CAST(floor((ms + 28800000) / 86400000) AS INTEGER)) AS day, wx_id, talker, sender,
       count(*) AS messages
FROM w WHERE (wm IS NULL OR wm < end_ms - 1 + 300000)
  AND contains(talker, '@chatroom') AND sender IS NOT NULL AND sender <> ''
GROUP BY ALL
"""


def backfilled(summary: DataFrame, late: DataFrame) -> DataFrame:
    """The daily ``summary`` with the ``late`` detail rows added to their own days: ``messages``, of which ``added`` came late.

    Starts from the summary without late rows, so doing it again changes nothing."""
    keys = ["day", "wx_id", "talker", "sender"]
    parts = summary.withColumn("added", F.lit(0).cast("long")).unionByName(daily_group_summary(late).withColumn("added", F.col("messages")))
    return parts.groupBy(*keys).agg(F.sum("messages").alias("messages"), F.sum("added").alias("added"))


def summary_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """The warehouse's daily summary made complete with its late records."""
    accepted, _ = split_feed(read_table(spark, tables, "message_feed"))
    classified = classify_arrivals(accepted)
    return backfilled(daily_group_summary(classified.where(F.col("status") != DROPPED)), classified.where(F.col("status") == DROPPED))


SUMMARY_BACKFILL_SQL = f"""
WITH a AS MATERIALIZED (SELECT '1970-01-01'::DATE + CAST(floor(({_i('chatCreateTime')} + 28800000) / 86400000) AS INTEGER) AS day,
                  json_extract_string(value, '$.wxId') AS wx_id, json_extract_string(value, '$.talker') AS talker, json_extract_string(value, '$.roomMsgWxId') AS sender
           FROM {_FEED} WHERE trim(value) <> '' AND {_OBJ} AND {_i('chatCreateTime')} IS NOT NULL),
n AS (SELECT day, wx_id, talker, sender, count(*) AS messages FROM a WHERE contains(talker, '@chatroom') AND sender <> '' GROUP BY ALL),
k AS ({CHAT_WAREHOUSE_SQL})
SELECT n.*, n.messages - coalesce(k.messages, 0) AS added
FROM n LEFT JOIN k ON n.day = k.day AND n.wx_id IS NOT DISTINCT FROM k.wx_id AND n.talker = k.talker AND n.sender = k.sender
"""
