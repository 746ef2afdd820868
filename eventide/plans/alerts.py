"""Sensitive-word alerts on chat messages against a changing keyword dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import clean_text
from eventide.operators.keywords import cleaned_intervals, hit_counts, matches, snapshot, validity
from eventide.plans.chat import messages
from eventide.sources.tables import read_table

ALERT_COLUMNS = ["id", "wx_id", "talker", "sender", "chat_create_time", "content", "is_send"]


def keyword_snapshot(spark: SparkSession, tables: str, at=None) -> DataFrame:
    """Entries enabled at ``at`` (default: after the last change) with their deciding change."""
    return snapshot(read_table(spark, tables, "keyword_changes"), at)


KEYWORD_SNAPSHOT_SQL = """
WITH c AS (SELECT DISTINCT * FROM keyword_changes),
l AS (SELECT id, arg_max(word, (ts, seq)) AS word, arg_max(status, (ts, seq)) AS status, max((ts, seq)) AS k
      FROM c GROUP BY id)
SELECT id, word, k[1]::TIMESTAMP AS ts, k[2] AS seq FROM l WHERE status
"""


def keyword_validity(spark: SparkSession, tables: str) -> DataFrame:
    """Validity interval of every enabling change of each dictionary entry."""
    return validity(read_table(spark, tables, "keyword_changes"))


KEYWORD_VALIDITY_SQL = """
WITH c AS (SELECT DISTINCT * FROM keyword_changes),
v AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS valid_to FROM c)
SELECT id, word, seq, ts::TIMESTAMP AS valid_from, valid_to::TIMESTAMP AS valid_to FROM v WHERE status
"""


def _texts(spark: SparkSession, tables: str, require_time: bool = True) -> DataFrame:
    m = messages(spark, tables, ["wxId", "talker", "roomMsgWxId", "chatCreateTime", "content", "isSend"],
                 require_time=require_time)
    return m.where(F.col("content").isNotNull() & (F.length("content") > 0)) \
        .withColumn("_clean", clean_text("content"))


def _matched(spark: SparkSession, tables: str) -> DataFrame:
    words = cleaned_intervals(read_table(spark, tables, "keyword_changes"))
    return matches(_texts(spark, tables), words, "_clean", "chatCreateTime")


def _alert_rows(df: DataFrame) -> DataFrame:
    return df.select("id", F.col("wxId").alias("wx_id"), "talker", F.col("roomMsgWxId").alias("sender"),
                     F.col("chatCreateTime").alias("chat_create_time"), "content", F.col("isSend").alias("is_send"))


def keyword_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """One alert per message whose cleaned text contains a word enabled at the message's time."""
    return _alert_rows(_matched(spark, tables).drop("word").dropDuplicates(["id"]))


_WORDS_AT = """
WITH c AS (SELECT DISTINCT * FROM keyword_changes),
v AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS valid_to FROM c),
w AS (SELECT regexp_replace(word, '[^\\p{L}\\p{Nd}]', '', 'g') AS word, epoch_ms(ts) AS from_ms, epoch_ms(valid_to) AS to_ms
      FROM v WHERE status),
m AS (SELECT DISTINCT * FROM messages WHERE chatCreateTime IS NOT NULL AND content IS NOT NULL AND content <> ''),
hit AS (SELECT m.id, w.word FROM m JOIN w ON w.word <> ''
          AND contains(regexp_replace(m.content, '[^\\p{L}\\p{Nd}]', '', 'g'), w.word)
          AND m.chatCreateTime >= w.from_ms AND (w.to_ms IS NULL OR m.chatCreateTime < w.to_ms))
"""

KEYWORD_ALERTS_SQL = _WORDS_AT + """
SELECT id, wxId AS wx_id, talker, roomMsgWxId AS sender, chatCreateTime AS chat_create_time, content, isSend AS is_send
FROM m WHERE id IN (SELECT id FROM hit)
"""


def flagged_message_store(spark: SparkSession, tables: str) -> DataFrame:
    """Each alerting message with the sorted distinct cleaned words it matched."""
    hits = _matched(spark, tables).select("id", "word")
    return hits.groupBy("id").agg(F.sort_array(F.collect_set("word")).alias("words")) \
        .select("id", "words", F.size("words").alias("match_count"))


FLAGGED_MESSAGE_STORE_SQL = _WORDS_AT + """
SELECT id, list_sort(list(DISTINCT word)) AS words, count(DISTINCT word)::INTEGER AS match_count FROM hit GROUP BY id
"""


def alert_json_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts as JSON records ``(id, value)`` ready for a topic; null fields are JSON null."""
    alerts = keyword_alerts(spark, tables)
    body = F.struct(F.col("wx_id").alias("wxId"), "talker", F.col("sender").alias("roomMsgWxId"),
                    F.col("chat_create_time").alias("chatCreateTime"), "content", F.col("is_send").alias("isSend"))
    return alerts.select("id", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def keyword_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences (overlapping and nested included) of each currently enabled cleaned word in
    each message's cleaned text. The dictionary is the one after the last change, so messages
    without an event time are matched too."""
    words = snapshot(read_table(spark, tables, "keyword_changes")).select(clean_text("word").alias("word")) \
        .where(F.length("word") > 0)
    texts = _texts(spark, tables, require_time=False).select("id", "_clean")
    return hit_counts(texts, words, "_clean").select("id", "word", "hits")


KEYWORD_HITS_SQL = """
WITH c AS (SELECT DISTINCT * FROM keyword_changes),
l AS (SELECT id, arg_max(word, (ts, seq)) AS word, arg_max(status, (ts, seq)) AS status FROM c GROUP BY id),
w AS (SELECT DISTINCT regexp_replace(word, '[^\\p{L}\\p{Nd}]', '', 'g') AS word FROM l WHERE status),
m AS (SELECT DISTINCT id, regexp_replace(content, '[^\\p{L}\\p{Nd}]', '', 'g') AS t FROM messages
      WHERE content IS NOT NULL AND content <> ''),
p AS (SELECT m.id, w.word, m.t FROM m JOIN w ON w.word <> '' AND contains(m.t, w.word))
SELECT id, word, (SELECT count(*) FROM range(1, length(t) - length(word) + 2) r(i)
                  WHERE substring(t, i::INTEGER, length(word)) = word) AS hits
FROM p
"""
