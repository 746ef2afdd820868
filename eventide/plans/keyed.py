"""Keyed storage jobs over chat messages: wide-table cells, lookups, bucketed row keys, detail rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.hashing import storage_bucket
from eventide.functions.time import local_date
from eventide.operators.dedup import unique_messages
from eventide.operators.keyed import cell_puts, latest_cells, lookup
from eventide.sources.tables import read_table


def message_cell_puts(messages: DataFrame) -> DataFrame:
    """Puts of the content, status and update_time cells under the message's server id."""
    m = messages.where(F.col("msgSvrId").isNotNull())
    return cell_puts(
        m, F.col("msgSvrId").cast("string"),
        {"content": F.col("content"), "status": F.col("status"), "update_time": F.col("updateTime")},
        [F.col("updateTime"), F.col("id")],
    )


def keyed_cells_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Latest snapshot of the wide message table: one row per row key and written cell."""
    return latest_cells(message_cell_puts(read_table(spark, tables, "messages")))


KEYED_CELLS_UPSERT_SQL = """
WITH m AS (SELECT * FROM messages WHERE msgSvrId IS NOT NULL),
p AS (SELECT msgSvrId::VARCHAR AS row_key, 'content' AS cell, content AS value, updateTime, id FROM m
      UNION ALL SELECT msgSvrId::VARCHAR, 'status', status::VARCHAR, updateTime, id FROM m
      UNION ALL SELECT msgSvrId::VARCHAR, 'update_time', updateTime, updateTime, id FROM m)
SELECT row_key, cell, arg_max(value, (coalesce(updateTime, ''), id)) AS value FROM p WHERE value IS NOT NULL GROUP BY ALL
"""


def keyed_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """The stored content cell for every message key (null when no content was ever written)."""
    msgs = read_table(spark, tables, "messages")
    keys = msgs.where(F.col("msgSvrId").isNotNull()).select(F.col("msgSvrId").cast("string").alias("row_key")).distinct()
    return lookup(keys, latest_cells(message_cell_puts(msgs)), "content", "content")


KEYED_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT msgSvrId::VARCHAR AS row_key FROM messages WHERE msgSvrId IS NOT NULL),
c AS (SELECT msgSvrId::VARCHAR AS row_key, arg_max(content, (coalesce(updateTime, ''), id)) AS content FROM messages
      WHERE msgSvrId IS NOT NULL AND content IS NOT NULL GROUP BY 1)
SELECT k.row_key, c.content FROM k LEFT JOIN c USING (row_key)
"""


def bucketed_row_keys(spark: SparkSession, tables: str, buckets: int = 21) -> DataFrame:
    """Storage bucket and row key ``bucket_yyyyMMdd_md5hex_id`` of every message."""
    m = unique_messages(read_table(spark, tables, "messages"), ["wxId", "talker", "chatCreateTime"])
    s = F.concat(F.coalesce("wxId", F.lit("")), F.coalesce("talker", F.lit("")))
    staged = m.select("id", "chatCreateTime", s.alias("_s"))
    staged = staged.select("id", storage_bucket("_s", buckets).alias("bucket"), F.md5("_s").alias("_d"),
                           F.date_format(local_date("chatCreateTime"), "yyyyMMdd").alias("_day"))
    key = F.concat_ws("_", F.lpad(F.col("bucket").cast("string"), 3, "0"), "_day", "_d", F.col("id").cast("string"))
    return staged.select("id", "bucket", key.alias("row_key"))


def write_bucketed(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows partitioned by day and bucket (``day=yyyyMMdd/bucket=N``)."""
    rows.withColumn("day", F.split("row_key", "_").getItem(1)).write.mode(mode).partitionBy("day", "bucket").parquet(path)


_HEX = "'0123456789abcdef'"
_BYTE = (f"((instr({_HEX}, substr(d, i * 2 + 1, 1)) - 1) * 16 + instr({_HEX}, substr(d, i * 2 + 2, 1)) - 1)")

BUCKETED_ROW_KEYS_SQL = f"""
WITH m AS (SELECT DISTINCT id, coalesce(wxId, '') || coalesce(talker, '') AS s, chatCreateTime FROM messages
           WHERE chatCreateTime IS NOT NULL),
d AS (SELECT id, md5(s) AS d, chatCreateTime FROM m),
h AS (SELECT id, d, chatCreateTime,
        list_reduce(list_prepend(1::BIGINT, list_transform(range(16), lambda i:
            CASE WHEN {_BYTE} >= 128 THEN {_BYTE} - 256 ELSE {_BYTE} END)),
          lambda h, b: ((h * 31 + b) % 4294967296 + 4294967296) % 4294967296) AS u FROM d),
b AS (SELECT id, d, chatCreateTime,
        abs((CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) % 21)::INTEGER AS bucket FROM h)
SELECT id, bucket,
       lpad(bucket::VARCHAR, 3, '0') || '_' ||
       strftime('1970-01-01'::DATE + CAST(floor((chatCreateTime + 28800000) / 86400000) AS INTEGER), '%Y%m%d')
       || '_' || d || '_' || id::VARCHAR AS row_key
FROM b
"""


def _normalize(messages: DataFrame) -> DataFrame:
    day = local_date("chatCreateTime")
    return messages.select(
        "id", F.col("wxId").alias("wx_id"), "talker", F.coalesce("content", F.lit("")).alias("content"), "type",
        "status", F.col("isSend").alias("is_send"), F.col("chatCreateTime").alias("chat_create_time"),
        F.date_format(day, "yyyy-MM-dd").alias("chat_date"),
        F.coalesce("roomMsgWxId", F.lit("")).alias("sender"),
        F.coalesce(F.col("msgId").cast("string"), F.lit("")).alias("msg_id"),
        F.col("msgSvrId").alias("msg_svr_id"), F.coalesce("talkerId", F.lit("")).alias("talker_id"),
        F.coalesce("msgSeq", F.lit("")).alias("msg_seq"), F.col("createTime").alias("create_time"),
        F.col("updateTime").alias("update_time"),
    )


# Chat dates are written as four-digit years; times outside them cannot be formatted.
_FORMATTABLE_MS = (-62135596800000, 253402300799999)


def split_normalized(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(detail rows, rejects): rows whose time is outside years 1-9999 are rejects."""
    t = F.col("chatCreateTime")
    ok = t.isNull() | t.between(*_FORMATTABLE_MS)
    tagged = messages.withColumn("_ok", ok)
    return _normalize(tagged.where("_ok")), tagged.where(~F.col("_ok")).drop("_ok")


def chat_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Detail rows: empty text for missing sender, content and ids, plus the UTC+8 chat date."""
    return split_normalized(read_table(spark, tables, "messages"))[0]


CHAT_NORMALIZE_SQL = """
SELECT id, wxId AS wx_id, talker, coalesce(content, '') AS content, type, status, isSend AS is_send,
       chatCreateTime AS chat_create_time,
       strftime('1970-01-01'::DATE + CAST(floor((chatCreateTime + 28800000) / 86400000) AS INTEGER), '%Y-%m-%d') AS chat_date,
       coalesce(roomMsgWxId, '') AS sender, coalesce(msgId::VARCHAR, '') AS msg_id, msgSvrId AS msg_svr_id,
       coalesce(talkerId, '') AS talker_id, coalesce(msgSeq, '') AS msg_seq, createTime AS create_time, updateTime AS update_time
FROM messages
"""
