"""Chat analytics jobs over the landed chat messages.

A message is one distinct ``id`` (re-deliveries are exact copies). Event time is
``chatCreateTime`` in epoch ms, UTC. Business days are UTC+8 calendar days. A conversation
(``talker``) is a group when it contains '@chatroom'; ``roomMsgWxId`` is the sender in a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import (MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, MS_PER_SECOND, date_start_ms,
                                     local_date, local_day_start_ms, millis_ts)
from eventide.operators.dedup import unique_messages
from eventide.operators.distinct import approx_distinct
from eventide.operators.lateness import DROPPED, id_order_watermarks, lateness_status
from eventide.operators.ranking import rank_all, top_n
from eventide.operators.scans import block_of, block_width, blocked_running
from eventide.operators.sequences import idle_runs, next_within, runs_within
from eventide.operators.windows import sliding_window_sums, tumbling_start
from eventide.sources.tables import read_table

GROUP_MARK = "@chatroom"
KEY = ["wxId", "talker", "roomMsgWxId"]


def is_group(talker: str = "talker") -> Column:
    return F.col(talker).contains(GROUP_MARK)


def has_sender(col: str = "roomMsgWxId") -> Column:
    return F.col(col).isNotNull() & (F.length(F.col(col)) > 0)


def messages(spark: SparkSession, tables: str, columns=None, require_time: bool = True) -> DataFrame:
    return unique_messages(read_table(spark, tables, "messages"), columns, require_time)


# --------------------------------------------------------------------------- top talkers

def hot_talkers(spark: SparkSession, tables: str, n: int = 5, size_ms: int = 60 * MS_PER_SECOND,
                slide_ms: int = 5 * MS_PER_SECOND) -> DataFrame:
    """The ``n`` busiest conversations per sliding window, ties by talker (binary order)."""
    m = messages(spark, tables, ["talker", "chatCreateTime"])
    counts = sliding_window_sums(m, "chatCreateTime", ["talker"], size_ms, slide_ms, out="messages")
    ranked = top_n(counts, ["window_end_ms"], [F.col("messages").desc(), F.col("talker").asc()], n)
    return ranked.select(millis_ts("window_end_ms").alias("window_end"), "rank", "talker", "messages")


_MSG = "(SELECT DISTINCT * FROM messages WHERE chatCreateTime IS NOT NULL)"
_DAY = "('1970-01-01'::DATE + CAST(floor((chatCreateTime + 28800000) / 86400000) AS INTEGER))"

HOT_TALKERS_SQL = f"""
WITH m AS (SELECT id, talker, chatCreateTime AS ms FROM {_MSG}),
w AS (SELECT talker, (floor(ms / 5000)::BIGINT + i) * 5000 AS end_ms FROM m, range(1, 13) t(i)),
c AS (SELECT end_ms, talker, count(*) AS messages FROM w GROUP BY end_ms, talker),
r AS (SELECT *, row_number() OVER (PARTITION BY end_ms ORDER BY messages DESC, talker) AS rank FROM c)
SELECT make_timestamp(end_ms * 1000) AS window_end, rank::INTEGER AS rank, talker, messages FROM r WHERE rank <= 5
"""


# --------------------------------------------------------------------------- daily counts

def daily_chat_pv(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per UTC+8 day, account, conversation and sender; private chats included."""
    m = messages(spark, tables, ["wxId", "talker", "roomMsgWxId", "chatCreateTime"])
    return m.groupBy(local_date("chatCreateTime").alias("day"), F.col("wxId").alias("wx_id"), "talker",
                     F.col("roomMsgWxId").alias("sender")).agg(F.count(F.lit(1)).alias("messages"))


DAILY_CHAT_PV_SQL = f"""
SELECT {_DAY} AS day, wxId AS wx_id, talker, roomMsgWxId AS sender, count(*) AS messages
FROM {_MSG} GROUP BY ALL
"""


def salted_counts(df: DataFrame, keys: list[str], salts: int, id_col: str = "id", out: str = "count") -> DataFrame:
    """Row count per key, split over ``salts`` partial groups by a hash of ``id_col`` and summed.

    The salt is deterministic, so a retried task recomputes the same partial counts, and the sum
    of partials always equals the plain count.
    """
    salted = df.groupBy(*keys, F.pmod(F.xxhash64(F.col(id_col)), F.lit(salts)).alias("_salt")) \
        .agg(F.count(F.lit(1)).alias("_part"))
    return salted.groupBy(*keys).agg(F.sum("_part").alias(out))


def room_message_summary(spark: SparkSession, tables: str, salts: int = 20) -> DataFrame:
    """Group-chat messages per chat date (UTC+8), room and sender, counted over 20 salts."""
    m = messages(spark, tables, ["talker", "roomMsgWxId", "chatCreateTime"]).where(is_group())
    m = m.select("id", "talker", F.coalesce("roomMsgWxId", F.lit("")).alias("sender"),
                 local_date("chatCreateTime").alias("chat_date"))
    counts = salted_counts(m, ["talker", "chat_date", "sender"], salts, out="pv")
    start = date_start_ms("chat_date")
    return counts.select("talker", "chat_date", "sender", "pv", millis_ts(start).alias("window_start"),
                         millis_ts(start + F.lit(MS_PER_DAY)).alias("window_end"))


ROOM_MESSAGE_SUMMARY_SQL = f"""
SELECT talker, {_DAY} AS chat_date, coalesce(roomMsgWxId, '') AS sender, count(*) AS pv,
       make_timestamp((epoch({_DAY})::BIGINT * 1000 - 28800000) * 1000) AS window_start,
       make_timestamp((epoch({_DAY})::BIGINT * 1000 - 28800000 + 86400000) * 1000) AS window_end
FROM {_MSG} WHERE contains(talker, '@chatroom') GROUP BY talker, 2, 3
"""


def salted_count(spark: SparkSession, tables: str, salts: int = 20) -> DataFrame:
    """Messages per conversation over all distinct ids (null times included), 20-way salted."""
    m = messages(spark, tables, ["talker"], require_time=False)
    return salted_counts(m, ["talker"], salts, out="messages")


SALTED_COUNT_SQL = """
SELECT talker, count(DISTINCT id) AS messages FROM messages GROUP BY talker
"""


def message_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per message id with all columns of that message, unchanged."""
    return unique_messages(read_table(spark, tables, "messages"), require_time=False)


MESSAGE_DEDUP_SQL = "SELECT DISTINCT * FROM messages"


def chat_routing(spark: SparkSession, tables: str) -> DataFrame:
    """Every message routed to exactly one of 'room' (group chats) and 'private'."""
    m = messages(spark, tables, ["talker"], require_time=False)
    return m.select("id", "talker", F.when(is_group(), F.lit("room")).otherwise(F.lit("private")).alias("route"))


CHAT_ROUTING_SQL = """
SELECT DISTINCT id, talker, CASE WHEN contains(talker, '@chatroom') THEN 'room' ELSE 'private' END AS route
FROM messages
"""


def write_routes(routed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each route to its own folder (``route=room``, ``route=private``)."""
    routed.write.mode(mode).partitionBy("route").parquet(path)


def _group_senders(spark: SparkSession, tables: str) -> DataFrame:
    m = messages(spark, tables, ["wxId", "talker", "roomMsgWxId", "chatCreateTime"])
    return m.where(is_group() & has_sender()).select(
        "id", local_date("chatCreateTime").alias("day"), F.col("wxId").alias("wx_id"), "talker",
        F.col("roomMsgWxId").alias("sender"), "chatCreateTime")


def room_active_users(spark: SparkSession, tables: str, days: int = 7) -> DataFrame:
    """Distinct senders per account and group for each day and the ``days`` days ending with it.

    Distinct (day, group, sender) rows are expanded to the ``days`` days whose span holds them and
    de-duplicated per (span day, group, sender), remembering whether the sender was active on
    the span day itself. Counting is then two plain aggregates: the de-duplication shuffles by
    sender, so a big room spreads over tasks, and the final count is partial-aggregated.
    """
    active = _group_senders(spark, tables).select("day", "wx_id", "talker", "sender").distinct()
    spread = active.select("wx_id", "talker", "sender", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k"), "day") \
        .select("wx_id", "talker", "sender", F.date_add("day", F.col("_k")).alias("span_day"),
                (F.col("_k") == 0).cast("int").alias("_same"))
    per_sender = spread.groupBy("span_day", "wx_id", "talker", "sender").agg(F.max("_same").alias("_same"))
    return per_sender.groupBy(F.col("span_day").alias("day"), "wx_id", "talker").agg(
        F.sum("_same").cast("long").alias("uv_1d"), F.count(F.lit(1)).alias("uv_7d"))


ROOM_ACTIVE_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT {_DAY} AS day, wxId, talker, roomMsgWxId AS sender FROM {_MSG}
           WHERE contains(talker, '@chatroom') AND roomMsgWxId IS NOT NULL AND roomMsgWxId <> ''),
d AS (SELECT DISTINCT day + k::INTEGER AS day, wxId, talker FROM a, range(0, 7) t(k))
SELECT d.day, d.wxId AS wx_id, d.talker,
       (SELECT count(DISTINCT sender) FROM a WHERE a.wxId IS NOT DISTINCT FROM d.wxId AND a.talker = d.talker AND a.day = d.day) AS uv_1d,
       (SELECT count(DISTINCT sender) FROM a WHERE a.wxId IS NOT DISTINCT FROM d.wxId AND a.talker = d.talker
          AND a.day BETWEEN d.day - 6 AND d.day) AS uv_7d
FROM d
"""


def room_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Every sender of a group ranked by messages that day; ties by sender (binary order)."""
    g = _group_senders(spark, tables)
    counts = g.groupBy("day", "wx_id", "talker", "sender").agg(F.count(F.lit(1)).alias("messages"))
    ranked = rank_all(counts, ["day", "wx_id", "talker"], [F.col("messages").desc(), F.col("sender").asc()])
    return ranked.select("day", "wx_id", "talker", "rank", "sender", "messages")


ROOM_LEADERBOARD_SQL = f"""
WITH c AS (SELECT {_DAY} AS day, wxId AS wx_id, talker, roomMsgWxId AS sender, count(*) AS messages
           FROM {_MSG} WHERE contains(talker, '@chatroom') AND roomMsgWxId IS NOT NULL AND roomMsgWxId <> ''
           GROUP BY ALL)
SELECT day, wx_id, talker,
       (row_number() OVER (PARTITION BY day, wx_id, talker ORDER BY messages DESC, sender))::INTEGER AS rank,
       sender, messages FROM c
"""


def daily_room_uv_approx(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct senders per group and UTC+8 day, from a fixed-size sketch per group."""
    g = _group_senders(spark, tables)
    return approx_distinct(g, ["day", "talker"], "sender", out="uv", lg_k=lg_k)


DAILY_ROOM_UV_EXACT_SQL = f"""
SELECT {_DAY} AS day, talker, count(DISTINCT roomMsgWxId)::DOUBLE AS uv FROM {_MSG}
WHERE contains(talker, '@chatroom') AND roomMsgWxId IS NOT NULL AND roomMsgWxId <> '' GROUP BY ALL
"""


# --------------------------------------------------------------------------- running totals

def running_daily_counts(spark: SparkSession, tables: str, tick_ms: int = 10 * MS_PER_SECOND) -> DataFrame:
    """Running daily totals per account, conversation and sender at every event-time tick that
    holds one of the group's messages (the totals a 10-second trigger would emit)."""
    from pyspark.sql import Window
    m = messages(spark, tables, ["wxId", "talker", "roomMsgWxId", "chatCreateTime"])
    ticks = m.groupBy(local_date("chatCreateTime").alias("day"), F.col("wxId").alias("wx_id"), "talker",
                      F.col("roomMsgWxId").alias("sender"),
                      (tumbling_start("chatCreateTime", tick_ms) + F.lit(tick_ms)).alias("tick_ms")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("day", "wx_id", "talker", "sender").orderBy("tick_ms") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return ticks.select("day", "wx_id", "talker", "sender", millis_ts("tick_ms").alias("tick_end"),
                        F.sum("_n").over(w).alias("running"))


RUNNING_DAILY_COUNTS_SQL = f"""
WITH t AS (SELECT {_DAY} AS day, wxId AS wx_id, talker, roomMsgWxId AS sender,
                  (floor(chatCreateTime / 10000)::BIGINT + 1) * 10000 AS tick_ms, count(*) AS n
           FROM {_MSG} GROUP BY ALL)
SELECT day, wx_id, talker, sender, make_timestamp(tick_ms * 1000) AS tick_end,
       (sum(n) OVER (PARTITION BY day, wx_id, talker, sender ORDER BY tick_ms))::BIGINT AS running
FROM t
"""


def count_deltas(spark: SparkSession, tables: str, tick_ms: int = 2 * MS_PER_MINUTE) -> DataFrame:
    """Per firing tick: a group sender's messages since the previous firing and the day total."""
    from pyspark.sql import Window
    g = _group_senders(spark, tables)
    ticks = g.groupBy("day", "wx_id", "talker", "sender",
                      (tumbling_start("chatCreateTime", tick_ms) + F.lit(tick_ms)).alias("tick_ms")) \
        .agg(F.count(F.lit(1)).alias("delta"))
    w = Window.partitionBy("day", "wx_id", "talker", "sender").orderBy("tick_ms") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return ticks.select("day", "wx_id", "talker", "sender", millis_ts("tick_ms").alias("tick_end"), "delta",
                        F.sum("delta").over(w).alias("total"))


COUNT_DELTAS_SQL = f"""
WITH t AS (SELECT {_DAY} AS day, wxId AS wx_id, talker, roomMsgWxId AS sender,
                  (floor(chatCreateTime / 120000)::BIGINT + 1) * 120000 AS tick_ms, count(*) AS delta
           FROM {_MSG} WHERE contains(talker, '@chatroom') AND roomMsgWxId IS NOT NULL AND roomMsgWxId <> ''
           GROUP BY ALL)
SELECT day, wx_id, talker, sender, make_timestamp(tick_ms * 1000) AS tick_end, delta,
       (sum(delta) OVER (PARTITION BY day, wx_id, talker, sender ORDER BY tick_ms))::BIGINT AS total
FROM t
"""


def idle_expiring_counts(spark: SparkSession, tables: str, idle_ms: int = 30 * MS_PER_MINUTE) -> DataFrame:
    """Running count per group sender key that restarts after ``idle_ms`` without a message."""
    m = messages(spark, tables, KEY + ["chatCreateTime"]).where(is_group())
    return idle_runs(m, KEY, "chatCreateTime", "id", idle_ms).select("id", "running")


IDLE_EXPIRING_COUNTS_SQL = f"""
WITH m AS (SELECT id, wxId, talker, roomMsgWxId, chatCreateTime AS ms FROM {_MSG} WHERE contains(talker, '@chatroom')),
p AS (SELECT *, lag(ms) OVER (PARTITION BY wxId, talker, roomMsgWxId ORDER BY ms, id) AS prev,
             row_number() OVER (PARTITION BY wxId, talker, roomMsgWxId ORDER BY ms, id) AS pos FROM m),
s AS (SELECT *, max(CASE WHEN prev IS NULL OR ms - prev >= 1800000 THEN pos END)
                OVER (PARTITION BY wxId, talker, roomMsgWxId ORDER BY ms, id ROWS UNBOUNDED PRECEDING) AS ls FROM p)
SELECT id, (pos - ls + 1)::BIGINT AS running FROM s
"""


# --------------------------------------------------------------------------- patterns

def message_bursts(spark: SparkSession, tables: str, length: int = 10, span_ms: int = 5 * MS_PER_HOUR) -> DataFrame:
    """Runs of ``length`` consecutive messages of one (account, conversation, sender) within
    strictly less than ``span_ms``; every message may start a match and matches overlap."""
    m = messages(spark, tables, KEY + ["chatCreateTime"])
    runs = runs_within(m, KEY, "chatCreateTime", "id", length, span_ms).where("complete")
    return runs.select(F.col("id").alias("match_id"), F.posexplode("members").alias("_p", "_m")).select(
        "match_id", (F.col("_p") + 1).alias("position"), F.col("_m.id").alias("id"),
        F.col("_m.ms").alias("chat_create_time"))


_ORDERED = f"""o AS (SELECT id, wxId, talker, roomMsgWxId, chatCreateTime AS ms,
             row_number() OVER (PARTITION BY wxId, talker, roomMsgWxId ORDER BY chatCreateTime, id) AS rn
           FROM {_MSG})"""
_SAMEKEY = ("a.wxId IS NOT DISTINCT FROM b.wxId AND a.talker IS NOT DISTINCT FROM b.talker "
            "AND a.roomMsgWxId IS NOT DISTINCT FROM b.roomMsgWxId")

MESSAGE_BURSTS_SQL = f"""
WITH {_ORDERED},
s AS (SELECT a.* FROM o a JOIN o b ON {_SAMEKEY} AND b.rn = a.rn + 9 WHERE b.ms - a.ms < 18000000)
SELECT a.id AS match_id, (b.rn - a.rn + 1)::INTEGER AS position, b.id, b.ms AS chat_create_time
FROM s a JOIN o b ON {_SAMEKEY} AND b.rn BETWEEN a.rn AND a.rn + 9
"""


def pattern_timeouts(spark: SparkSession, tables: str, length: int = 10, span_ms: int = 5 * MS_PER_HOUR) -> DataFrame:
    """Messages that started the burst pattern but did not complete it, once its time is over."""
    m = messages(spark, tables, KEY + ["chatCreateTime"])
    last = m.agg(F.max("chatCreateTime")).scalar()
    runs = runs_within(m, KEY, "chatCreateTime", "id", length, span_ms)
    late = runs.where(~F.col("complete") & ((F.col("chatCreateTime") + F.lit(span_ms)) <= last))
    return late.select("id", F.col("wxId").alias("wx_id"), "talker", F.col("roomMsgWxId").alias("sender"),
                       F.col("chatCreateTime").alias("chat_create_time"))


PATTERN_TIMEOUTS_SQL = f"""
WITH {_ORDERED},
c AS (SELECT a.id FROM o a JOIN o b ON {_SAMEKEY} AND b.rn = a.rn + 9 WHERE b.ms - a.ms < 18000000)
SELECT id, wxId AS wx_id, talker, roomMsgWxId AS sender, ms AS chat_create_time FROM o
WHERE id NOT IN (SELECT id FROM c) AND ms + 18000000 <= (SELECT max(ms) FROM o)
"""


def image_pairs(spark: SparkSession, tables: str, span_ms: int = 10 * MS_PER_SECOND, image_type: int = 3) -> DataFrame:
    """An image followed by the key's next image strictly within ``span_ms``."""
    m = messages(spark, tables, KEY + ["chatCreateTime", "type"]).where(F.col("type") == image_type)
    pairs = next_within(m, KEY, "chatCreateTime", "id", span_ms).where(F.col("next_id").isNotNull())
    return pairs.select(F.col("id").alias("first_id"), F.col("chatCreateTime").alias("first_time"),
                        "next_id", F.col("next_ms").alias("next_time"))


IMAGE_PAIRS_SQL = f"""
WITH i AS (SELECT id, chatCreateTime AS ms,
             lead(id) OVER (PARTITION BY wxId, talker, roomMsgWxId ORDER BY chatCreateTime, id) AS nid,
             lead(chatCreateTime) OVER (PARTITION BY wxId, talker, roomMsgWxId ORDER BY chatCreateTime, id) AS nms
           FROM {_MSG} WHERE type = 3)
SELECT id AS first_id, ms AS first_time, nid AS next_id, nms AS next_time FROM i
WHERE nms IS NOT NULL AND nms - ms < 10000
"""


# --------------------------------------------------------------------------- lateness

def late_events(spark: SparkSession, tables: str, delay_ms: int = 30 * MS_PER_SECOND,
                lateness_ms: int = 5 * MS_PER_MINUTE, block_ids: int = 1 << 20) -> DataFrame:
    """Each message's watermark in id (arrival) order and its status for its UTC+8 day window."""
    m = messages(spark, tables, ["chatCreateTime"])
    wm = id_order_watermarks(m, "id", "chatCreateTime", delay_ms, block_ids=block_ids)
    end = local_day_start_ms("chatCreateTime") + F.lit(MS_PER_DAY)
    return wm.select("id", F.col("chatCreateTime").alias("chat_create_time"), local_date("chatCreateTime").alias("day"),
                     "watermark", lateness_status("watermark", end, lateness_ms).alias("status"))


_WATERMARKED = f"""w AS (SELECT *, max(chatCreateTime) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
                   FROM {_MSG})"""

LATE_EVENTS_SQL = f"""
WITH {_WATERMARKED},
x AS (SELECT id, chatCreateTime, prior - 30000 AS wm,
             (floor((chatCreateTime + 28800000) / 86400000)::BIGINT + 1) * 86400000 - 28800000 AS end_ms FROM w)
SELECT id, chatCreateTime AS chat_create_time, {_DAY} AS day, wm AS watermark,
       CASE WHEN wm IS NULL OR wm < end_ms - 1 THEN 'on_time'
            WHEN wm < end_ms - 1 + 300000 THEN 'accepted' ELSE 'dropped' END AS status
FROM x
"""


def write_late_split(events: DataFrame, counted_path: str, late_path: str, mode: str = "errorifexists") -> None:
    """Write classified messages: dropped ones to the late table, the rest to the counted table."""
    events.where(F.col("status") == DROPPED).drop("status").write.mode(mode).parquet(late_path)
    events.where(F.col("status") != DROPPED).write.mode(mode).parquet(counted_path)


def dropped_late_events(spark: SparkSession, tables: str, **kw) -> DataFrame:
    """Only the dropped messages: the late table's content."""
    return late_events(spark, tables, **kw).where(F.col("status") == DROPPED).drop("status")


def lateness_window_counts(spark: SparkSession, tables: str, size_ms: int = MS_PER_MINUTE,
                           delay_ms: int = 5 * MS_PER_SECOND, lateness_ms: int = 5 * MS_PER_SECOND,
                           block_ids: int = 1 << 20) -> DataFrame:
    """Final per-window counts per conversation when rows past the allowed lateness are dropped."""
    m = messages(spark, tables, ["talker", "chatCreateTime"])
    wm = id_order_watermarks(m, "id", "chatCreateTime", delay_ms, block_ids=block_ids)
    end = tumbling_start("chatCreateTime", size_ms) + F.lit(size_ms)
    kept = wm.withColumn("_end", end).where(lateness_status("watermark", "_end", lateness_ms) != DROPPED)
    return kept.groupBy(millis_ts("_end").alias("window_end"), "talker").agg(F.count(F.lit(1)).alias("count"))


LATENESS_WINDOW_COUNTS_SQL = f"""
WITH w AS (SELECT *, max(chatCreateTime) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
                  (floor(chatCreateTime / 60000)::BIGINT + 1) * 60000 AS end_ms FROM {_MSG})
SELECT make_timestamp(end_ms * 1000) AS window_end, talker, count(*) AS count FROM w
WHERE wm IS NULL OR wm < end_ms - 1 + 5000 GROUP BY ALL
"""


def staff_response_times(spark: SparkSession, tables: str, rows_per_block: int = 1 << 20) -> DataFrame:
    """How long contacts wait for a reply in private chats, per account and UTC+8 day of the wait's start.

    A wait runs from the first message received since the account last wrote to the next one sent.
    The row before each message comes from a blocked running maximum, so a busy conversation is
    split into blocks; among the rows where the direction changes, an answer follows its start.
    """
    conversation, order = ["wxId", "talker"], [F.col("ms"), F.col("id")]
    m = messages(spark, tables, ["wxId", "talker", "isSend", "chatCreateTime"])
    m = m.where(~F.col("talker").contains("@chatroom") & F.col("isSend").isin(0, 1)).withColumnRenamed("chatCreateTime", "ms")
    origin, width = block_width(m, F.col("ms"), rows_per_block)
    row = F.struct("ms", "id", "isSend")
    before = lambda rows, out: blocked_running(rows, conversation, order, "_blk", row, out, agg="max", frame="rows_before")

    m = before(m.withColumn("_blk", block_of(F.col("ms"), origin, width)), "previous")
    sent_before = F.col("previous.isSend")
    turns = m.where(F.when(F.col("isSend") == 0, F.coalesce(sent_before, F.lit(1)) == 1).otherwise(sent_before == 0)).drop("previous")
    turns = before(turns, "start")
    answer = F.col("isSend") == 1
    waits = turns.select("wxId", F.when(answer, F.col("start.ms")).otherwise(F.col("ms")).alias("since"),
                         F.when(answer, F.col("ms") - F.col("start.ms")).alias("length"), answer.alias("answer"))
    return waits.groupBy(local_date("since").alias("day"), F.col("wxId").alias("wx_id")).agg(
        F.count_if(~F.col("answer")).alias("waits"), F.count("length").alias("answered"),
        F.median("length").alias("median_ms"), F.max("length").alias("max_ms"))


STAFF_RESPONSE_TIMES_SQL = """
WITH m AS (SELECT DISTINCT id, wxId, talker, isSend, chatCreateTime AS ms FROM messages
           WHERE chatCreateTime IS NOT NULL AND NOT contains(talker, '@chatroom') AND isSend IN (0, 1)),
p AS (SELECT *, lag(isSend) OVER (PARTITION BY wxId, talker ORDER BY ms, id) AS previous FROM m),
t AS (SELECT *, lead(ms) OVER (PARTITION BY wxId, talker ORDER BY ms, id) AS answered FROM p
      WHERE (isSend = 0 AND coalesce(previous, 1) = 1) OR (isSend = 1 AND previous = 0))
SELECT '1970-01-01'::DATE + CAST(floor((ms + 28800000) / 86400000) AS INTEGER) AS day, wxId AS wx_id, count(*) AS waits,
       count(answered) AS answered, median(answered - ms) AS median_ms, max(answered - ms) AS max_ms
FROM t WHERE isSend = 0 GROUP BY ALL
"""
