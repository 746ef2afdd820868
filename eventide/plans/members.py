"""Group membership jobs: member additions over sliding windows and the daily group report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY, MS_PER_HOUR, integer_text, local_date, millis_ts
from eventide.operators.ranking import top_n
from eventide.operators.windows import sliding_window_sums
from eventide.plans.chat import has_sender, is_group, messages
from eventide.sources.tables import read_table


def member_additions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (room, member, addTime) additions with a room id and an integer epoch-ms addTime."""
    rm = read_table(spark, tables, "room_members")
    rm = rm.select(F.col("roomId").alias("room_id"), "wxid", integer_text("addTime").alias("add_ms"))
    return rm.where(F.col("room_id").isNotNull() & (F.length("room_id") > 0) & F.col("add_ms").isNotNull()) \
        .dropDuplicates(["room_id", "wxid", "add_ms"])


def room_member_activity(spark: SparkSession, tables: str, n: int = 10, size_ms: int = MS_PER_DAY,
                         slide_ms: int = MS_PER_HOUR) -> DataFrame:
    """Additions per group per sliding window, the window's total, and the top ``n`` groups.

    The total is a separate aggregate joined to the kept ranks, so ranking can prune each
    window to ``n`` rows before its exchange.
    """
    adds = member_additions(spark, tables)
    per_room = sliding_window_sums(adds, "add_ms", ["room_id"], size_ms, slide_ms, out="added")
    totals = per_room.groupBy("window_end_ms").agg(F.sum("added").alias("total"))
    ranked = top_n(per_room, ["window_end_ms"], [F.col("added").desc(), F.col("room_id").asc()], n)
    return ranked.join(totals, "window_end_ms").select(
        millis_ts("window_end_ms").alias("window_end"), "room_id", "added", "total", "rank")


_ADDS = """(SELECT DISTINCT roomId, wxid, addTime::BIGINT AS ms FROM room_members
           WHERE roomId IS NOT NULL AND roomId <> '' AND regexp_full_match(addTime, '[+-]?[0-9]+'))"""

ROOM_MEMBER_ACTIVITY_SQL = f"""
WITH w AS (SELECT roomId, (floor(ms / 3600000)::BIGINT + i) * 3600000 AS end_ms FROM {_ADDS}, range(1, 25) t(i)),
c AS (SELECT end_ms, roomId AS room_id, count(*) AS added FROM w GROUP BY ALL),
r AS (SELECT *, sum(added) OVER (PARTITION BY end_ms) AS total,
             row_number() OVER (PARTITION BY end_ms ORDER BY added DESC, room_id) AS rank FROM c)
SELECT make_timestamp(end_ms * 1000) AS window_end, room_id, added, total::BIGINT AS total, rank::INTEGER AS rank
FROM r WHERE rank <= 10
"""


def new_member_activation(spark: SparkSession, tables: str, within_ms: int = 7 * MS_PER_DAY) -> DataFrame:
    """Members who joined each group per UTC+8 day, and those who wrote there within ``within_ms`` of joining.

    A member joins once, at the earliest addition. Messages meet members on group and sender.
    """
    member = ["room_id", "wxid"]
    joined = member_additions(spark, tables).groupBy(*member).agg(F.min("add_ms").alias("since"))
    written = messages(spark, tables, ["talker", "roomMsgWxId", "chatCreateTime"]).where(has_sender()).select(
        F.col("talker").alias("room_id"), F.col("roomMsgWxId").alias("wxid"), F.col("chatCreateTime").alias("ms"))
    soon = (F.col("ms") >= F.col("since")) & (F.try_subtract("ms", "since") < within_ms)
    active = joined.join(written, member).where(soon).select(*member, "since").distinct()
    both = joined.withColumn("active", F.lit(False)).union(active.withColumn("active", F.lit(True)))
    return both.groupBy(local_date("since").alias("day"), "room_id").agg(
        F.count_if(~F.col("active")).alias("joined"), F.count_if("active").alias("active"))


NEW_MEMBER_ACTIVATION_SQL = f"""
WITH j AS (SELECT roomId, wxid, min(ms) AS since FROM {_ADDS} GROUP BY ALL)
SELECT '1970-01-01'::DATE + CAST(floor((since + 28800000) / 86400000) AS INTEGER) AS day, roomId AS room_id, count(*) AS joined,
       count(*) FILTER (EXISTS (SELECT 1 FROM messages m WHERE m.talker = j.roomId AND m.roomMsgWxId = j.wxid
                                AND m.chatCreateTime >= since AND m.chatCreateTime < since + 604800000)) AS active
FROM j GROUP BY ALL
"""


def room_daily_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC+8 day, account and group: messages, active senders, top sender, new members."""
    m = messages(spark, tables, ["wxId", "talker", "roomMsgWxId", "chatCreateTime"]).where(is_group())
    m = m.select(local_date("chatCreateTime").alias("day"), F.col("wxId").alias("wx_id"), "talker",
                 F.when(has_sender(), F.col("roomMsgWxId")).alias("sender"))
    per_sender = m.groupBy("day", "wx_id", "talker", "sender").agg(F.count(F.lit(1)).alias("_n"))
    report = per_sender.groupBy("day", "wx_id", "talker").agg(
        F.sum("_n").alias("messages"),
        F.count("sender").alias("senders"),
        # Highest count first, then the smallest sender: the minimum of (-count, sender).
        F.min(F.when(F.col("sender").isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("sender").alias("s"))))
        .alias("_top"),
    )
    adds = member_additions(spark, tables).groupBy(F.col("room_id").alias("talker"), local_date("add_ms").alias("day")) \
        .agg(F.count(F.lit(1)).alias("new_members"))
    out = report.join(adds, ["talker", "day"], "left")
    return out.select("day", "wx_id", "talker", "messages", "senders",
                      F.col("_top.s").alias("top_sender"), F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("top_messages"),
                      F.coalesce("new_members", F.lit(0)).cast("long").alias("new_members"))


ROOM_DAILY_REPORT_SQL = f"""
WITH m AS (SELECT {"('1970-01-01'::DATE + CAST(floor((chatCreateTime + 28800000) / 86400000) AS INTEGER))"} AS day,
                  wxId, talker, CASE WHEN roomMsgWxId <> '' THEN roomMsgWxId END AS sender
           FROM (SELECT DISTINCT * FROM messages WHERE chatCreateTime IS NOT NULL) WHERE contains(talker, '@chatroom')),
s AS (SELECT day, wxId, talker, sender, count(*) AS n FROM m GROUP BY ALL),
g AS (SELECT day, wxId, talker, sum(n)::BIGINT AS messages, count(sender) AS senders,
             arg_min(sender, (-n, sender)) FILTER (WHERE sender IS NOT NULL) AS top_sender,
             coalesce(max(n) FILTER (WHERE sender IS NOT NULL), 0)::BIGINT AS top_messages
      FROM s GROUP BY ALL),
a AS (SELECT roomId, ('1970-01-01'::DATE + CAST(floor((ms + 28800000) / 86400000) AS INTEGER)) AS day, count(*) AS n
      FROM {_ADDS} GROUP BY ALL)
SELECT g.day, g.wxId AS wx_id, g.talker, messages, senders, top_sender, top_messages, coalesce(a.n, 0)::BIGINT AS new_members
FROM g LEFT JOIN a ON a.roomId = g.talker AND a.day = g.day
"""
