"""Keyword alerts on a message stream while the dictionary changes on a second stream.

Both streams are unioned into one query, tagged by ``kind``, so one micro-batch handler sees
changes and messages in a single order and there is no race between two writers. A message waits
until the changelog has passed its time (:mod:`eventide.streaming.aligned`), so changes that arrive after
it still count, deletes included. Then its alert is written, once and for good, with the JSON record
for the output topic. A heartbeat is a change with ``ts`` and ``seq`` and no ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import clean_text
from eventide.operators.keywords import cleaned_intervals, matches
from eventide.streaming.aligned import AlignedItems

MESSAGE_COLUMNS = "id long, wx_id string, talker string, sender string, chat_create_time long, content string, is_send int"
CHANGE_COLUMNS = "id string, word string, status boolean, ts timestamp, seq long"
ALERT_COLUMNS = MESSAGE_COLUMNS + ", words array<string>, value string"


def tag_messages(messages: DataFrame) -> DataFrame:
    """Typed messages -> the union layout (``kind = 'm'``); those without a time or a text raise no alert and are left out."""
    return messages.where(F.col("chat_create_time").isNotNull() & (F.length("content") > 0)).select(F.lit("m").alias("kind"), F.col("id").alias("msg_id"), "wx_id", "talker", "sender",
                           "chat_create_time", "content", "is_send", F.lit(None).cast("string").alias("kw_id"),
                           F.lit(None).cast("string").alias("word"), F.lit(None).cast("boolean").alias("status"),
                           F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("long").alias("seq"))


def tag_changes(changes: DataFrame) -> DataFrame:
    """Keyword changes -> the union layout (``kind = 'c'``)."""
    return changes.select(F.lit("c").alias("kind"), F.lit(None).cast("long").alias("msg_id"),
                          *[F.lit(None).cast(t).alias(c) for c, t in
                            [("wx_id", "string"), ("talker", "string"), ("sender", "string"),
                             ("chat_create_time", "long"), ("content", "string"), ("is_send", "int")]],
                          F.col("id").alias("kw_id"), "word", "status", "ts", "seq")


def dedupe(tagged: DataFrame) -> DataFrame:
    """Drop re-delivered messages and re-sent changes across the whole stream."""
    return tagged.dropDuplicates(["kind", "msg_id", "seq"])


def _alerts(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Messages that hold a word enabled at their time, with these words and the record to publish."""
    texts = messages.where(F.col("content").isNotNull() & (F.length("content") > 0)).withColumn("_clean", clean_text("content"))
    words = cleaned_intervals(changes.where(F.col("id").isNotNull()))
    found = matches(texts, words, "_clean", "chat_create_time").groupBy(*messages.columns).agg(F.sort_array(F.collect_set("word")).alias("words"))
    body = F.struct(F.col("wx_id").alias("wxId"), "talker", F.col("sender").alias("roomMsgWxId"),
                    F.col("chat_create_time").alias("chatCreateTime"), "content", F.col("is_send").alias("isSend"))
    return found.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))


class KeywordAlertStream:
    def __init__(self, root: str):
        self.items = AlignedItems(root, MESSAGE_COLUMNS, "chat_create_time", CHANGE_COLUMNS + ", ms long", "ms", _alerts)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            changes = batch.where((F.col("kind") == "c") & F.col("ts").isNotNull()).select(
                F.col("kw_id").alias("id"), "word", "status", "ts", "seq", F.unix_millis("ts").alias("ms")).dropDuplicates(["seq"])
            messages = batch.where(F.col("kind") == "m").select(
                F.col("msg_id").alias("id"), "wx_id", "talker", "sender", "chat_create_time", "content", "is_send")
            self.items.add(messages, changes, batch_id)
        finally:
            batch.unpersist()

    def finish(self, spark: SparkSession) -> None:
        self.items.finish(spark)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return self.items.results(spark, ALERT_COLUMNS)

    def flagged(self, spark: SparkSession) -> DataFrame:
        """Each alerting message with the words it matched."""
        return self.alerts(spark).select("id", "words", F.size("words").alias("match_count"))
