"""Stream jobs: each reads a stream of raw rows in arrival order and feeds an exact handler.

Every builder takes the streaming DataFrame of raw rows (with an ``arrival`` sequence column
where the source has no natural order) and a job folder on shared storage, and returns the
handler; :func:`start` attaches it to the stream with a checkpoint in the job folder, so a
restarted query resumes after its last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import (BUSINESS_OFFSET_MS, MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, MS_PER_SECOND,
                                     event_millis, floor_to, local_date, millis_ts)
from eventide.sources.feed import typed_messages, with_fields
from eventide.sources.lines import tagged_ad_clicks, tagged_app_events
from eventide.streaming.windows import WatermarkedWindows, WindowSpec


_DAY = WindowSpec(MS_PER_DAY, MS_PER_DAY, offset_ms=MS_PER_DAY - BUSINESS_OFFSET_MS)


def start(rows: DataFrame, handler, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Run ``handler.process`` on every micro-batch of ``rows``; checkpoint under ``root``."""
    writer = rows.writeStream.foreachBatch(adaptively(handler.process, rows.sparkSession)).option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def adaptively(process: Callable[[DataFrame, int], None], session: SparkSession) -> Callable[[DataFrame, int], None]:
    """``process`` with adaptive execution as ``session`` has it. A stateful stream turns it off for all that its
    batches run, but only its own state needs fixed partitions: a handler's many small steps, those that keep
    rows for several outputs included, would each take as many tasks."""
    wanted = dict.fromkeys(["spark.sql.adaptive.enabled", "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"], session.conf.get("spark.sql.adaptive.enabled"))

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = {key: conf.get(key) for key in wanted}
        try:
            for key, value in wanted.items():
                conf.set(key, value)
            process(batch, batch_id)
        finally:
            for key, value in before.items():
                conf.set(key, value)

    return run


def run_available(rows: DataFrame, handler, root: str) -> None:
    """Process everything available now, however long it takes, then return."""
    # Files are packed into about as many tasks as there are cores. One task more, and all cores wait for it.
    conf, packing = rows.sparkSession.conf, "spark.sql.files.minPartitionNum"
    own = conf.get(packing, None) is None
    if own:
        conf.set(packing, str(4 * rows.sparkSession.sparkContext.defaultParallelism))
    try:
        q = start(rows, handler, root)
        try:
            q.awaitTermination()
        finally:
            if q.isActive:
                q.stop()
    finally:
        if own:
            conf.unset(packing)
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def drain(query: StreamingQuery, poll_s: float = 0.5) -> None:
    """Wait until a query has committed all available input, then stop it.

    For queries that keep running after their input is exhausted (stateful operators in
    processing-time mode keep scheduling empty batches for state expiry). Batches run in order,
    so once no data is pending and an empty batch has completed, every data batch is committed.
    """
    import time

    while query.isActive:
        progress = query.lastProgress
        if not query.status["isDataAvailable"] and progress is not None and progress["numInputRows"] == 0:
            break
        time.sleep(poll_s)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def messages_from_json(raw: DataFrame) -> DataFrame:
    """Typed chat rows from a stream of JSON message records (``value``)."""
    parsed = with_fields(raw.withColumn("kafka_partition", F.lit(0)).withColumn("kafka_offset", F.lit(0).cast("long"))
                         .withColumn("kafka_ts", F.lit(None).cast("timestamp")))
    return typed_messages(parsed)


# --------------------------------------------------------------------------- shop behaviour

def hot_items_handler(root: str, n: int = 3) -> WatermarkedWindows:
    """Each window emits its ``n`` most viewed items once, when it closes."""
    return WatermarkedWindows(root, ["item_id"], "event_ms", ["arrival"], WindowSpec(60 * MS_PER_MINUTE, 5 * MS_PER_MINUTE),
                              delay_ms=0, lateness_ms=2 * MS_PER_SECOND, key_types="item_id long", count_if="_view", top=n)


def behaviour_rows(raw: DataFrame) -> DataFrame:
    """Behaviour rows with event time; every timed row advances the watermark, views count."""
    return raw.select("arrival", F.col("itemId").alias("item_id"), F.col("userId").alias("user_id"),
                      (F.col("timestamp") * 1000).alias("event_ms"),
                      ((F.col("behavior") == "pv") & F.col("itemId").isNotNull()).alias("_view"),
                      ((F.col("behavior") == "pv") & F.col("userId").isNotNull()).alias("_viewer"))


def hot_items_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    return handler.closed(spark).select(millis_ts("window_end_ms").alias("window_end"), "rank", "item_id", F.col("value").alias("views"))


def hourly_uv_handler(root: str) -> WatermarkedWindows:
    return WatermarkedWindows(root, [], "event_ms", ["arrival"], WindowSpec(MS_PER_HOUR, MS_PER_HOUR),
                              delay_ms=10 * MS_PER_SECOND, distinct="user_id", count_if="_viewer")


def hourly_uv_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    return handler.closed(spark).select(millis_ts("window_end_ms").alias("window_end"), F.col("value").alias("uv"))


def visitor_curve_handler(root: str) -> WatermarkedWindows:
    """Views of each user in each minute, over the UTC+8 day."""
    return WatermarkedWindows(root, ["minute", "user_id"], "event_ms", ["arrival"], _DAY, delay_ms=10 * MS_PER_SECOND,
                              key_types="minute long, user_id long", count_if="_pv")


def visitor_rows(raw: DataFrame) -> DataFrame:
    """Behaviour rows with event time and its minute; every timed row advances the watermark, views count."""
    ms = F.col("timestamp") * 1000
    return raw.select("arrival", F.col("userId").alias("user_id"), ms.alias("event_ms"), floor_to(ms, MS_PER_MINUTE).alias("minute"),
                      F.coalesce(F.col("behavior") == "pv", F.lit(False)).alias("_pv"))


def visitor_curve_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    """Views and distinct viewers since midnight, a point for each minute with a view, open days included."""
    seen = handler.so_far(spark)
    first = seen.groupBy("window_end_ms", "user_id").agg(F.min("minute").alias("minute")).groupBy("window_end_ms", "minute").agg(F.count("user_id").alias("new"))
    points = seen.groupBy("window_end_ms", "minute").agg(F.sum("value").alias("n")).join(first, ["window_end_ms", "minute"], "left")
    day = Window.partitionBy("window_end_ms").orderBy("minute")  # at most 1,440 points
    return points.select(local_date(F.col("window_end_ms") - 1).alias("day"), millis_ts(F.col("minute") + MS_PER_MINUTE).alias("minute_end"),
                         F.sum("n").over(day).alias("views"), F.coalesce(F.sum("new").over(day), F.lit(0)).alias("visitors"))


# --------------------------------------------------------------------------- chat

def chat_rows(raw_json: DataFrame) -> DataFrame:
    """Timed messages from the JSON message stream, ordered by id. One that is delivered again comes again: the
    handlers, which scan the rows in this order anyway, take each ``id`` once, so the stream itself keeps no ids."""
    m = messages_from_json(raw_json).where(F.col("chat_create_time").isNotNull() & F.col("id").isNotNull())
    return m.select("id", "wx_id", "talker", "sender", F.col("chat_create_time").alias("event_ms"))


def hot_talkers_handler(root: str, n: int = 5) -> WatermarkedWindows:
    """Each window emits its ``n`` busiest conversations once, when it closes."""
    return WatermarkedWindows(root, ["talker"], "event_ms", ["id"], WindowSpec(60 * MS_PER_SECOND, 5 * MS_PER_SECOND),
                              delay_ms=0, lateness_ms=0, key_types="talker string", top=n, once=True)


def hot_talkers_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    return handler.closed(spark).select(millis_ts("window_end_ms").alias("window_end"), "rank", "talker", F.col("value").alias("messages"))


def daily_chat_pv_handler(root: str) -> WatermarkedWindows:
    """Daily counts; each trigger (every 10 s in production) also refreshes the running totals
    of the open days it changed."""
    return WatermarkedWindows(root, ["wx_id", "talker", "sender"], "event_ms", ["id"], _DAY, delay_ms=5 * MS_PER_SECOND,
                              key_types="wx_id string, talker string, sender string", emit_updates=True, once=True)


REFRESH_EVERY = {"processingTime": "10 seconds"}


def daily_chat_pv_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    t = handler.closed(spark)
    return t.select(local_date(F.col("window_end_ms") - 1).alias("day"), "wx_id", "talker", "sender",
                    F.col("value").alias("messages"))


def late_events_handler(root: str) -> WatermarkedWindows:
    return WatermarkedWindows(root, ["wx_id", "talker", "sender"], "event_ms", ["id"], _DAY, delay_ms=30 * MS_PER_SECOND,
                              lateness_ms=5 * MS_PER_MINUTE, key_types="wx_id string, talker string, sender string", once=True)


def late_events_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    late = handler.late(spark, "id long, event_ms long, window_end_ms long, watermark long")
    return late.select("id", F.col("event_ms").alias("chat_create_time"), local_date("event_ms").alias("day"), "watermark")


# --------------------------------------------------------------------------- group members

_MEMBERS = WindowSpec(MS_PER_DAY, MS_PER_HOUR)


def member_rows(raw: DataFrame) -> DataFrame:
    """Member additions of a stream carrying ``arrival``; those without a group advance the watermark only."""
    return raw.select("arrival", F.col("roomId").alias("room_id"), event_millis("addTime").alias("event_ms"),
                      F.to_json(F.struct("wxid", event_millis("addTime").alias("at"))).alias("member"), F.coalesce(F.length("roomId") > 0, F.lit(False)).alias("_added"))


def member_activity_handler(root: str, n: int = 10) -> WatermarkedWindows:
    """Each 24-hour window emits its total and its ``n`` groups with the most additions once, when it
    closes. A repeated addition is the same member at the same time, so it counts once."""
    return WatermarkedWindows(root, ["room_id"], "event_ms", ["arrival"], _MEMBERS, delay_ms=30 * MS_PER_MINUTE,
                              lateness_ms=30 * MS_PER_MINUTE, distinct="member", late_columns=["room_id", "member"],
                              key_types="room_id string", count_if="_added", top=n)


def member_activity_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    return handler.closed(spark).select(millis_ts("window_end_ms").alias("window_end"), "room_id", F.col("value").alias("added"), "total", "rank")


def members_too_late(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    """Additions that came too late for all their windows, the last one included."""
    late = handler.late(spark, "arrival long, room_id string, member string, event_ms long, window_end_ms long, watermark long")
    last = F.floor(F.col("event_ms") / F.lit(_MEMBERS.slide_ms)).cast("long") * _MEMBERS.slide_ms + _MEMBERS.size_ms
    return late.where(F.col("window_end_ms") == last).drop("window_end_ms")


# --------------------------------------------------------------------------- app events

REJECTED_LINES = "arrival long, value string, reason string"


def app_rows(raw_lines: DataFrame) -> DataFrame:
    """App events of a line stream carrying ``arrival``. Uninstalls advance the watermark but are not
    counted; lines that are no event have no ``event_ms``, for the handler's rejects."""
    tagged = tagged_app_events(raw_lines)
    return tagged.select("arrival", "value", "reason", "channel", "behavior", F.col("user_id").alias("key"),
                         F.unix_millis("event_time").alias("event_ms"), (F.col("behavior") != "uninstall").alias("_counted"))


def channel_counts_handler(root: str) -> WatermarkedWindows:
    return WatermarkedWindows(root, ["channel", "behavior"], "event_ms", ["arrival"],
                              WindowSpec(60 * MS_PER_SECOND, 10 * MS_PER_SECOND), delay_ms=10 * MS_PER_SECOND,
                              key_types="channel string, behavior string", count_if="_counted", reject_columns=["arrival", "value", "reason"])


def earliest_handler(root: str) -> WatermarkedWindows:
    """The earliest event of each user in each 5-second window, emitted once when it closes."""
    return WatermarkedWindows(root, ["key"], "event_ms", ["arrival"], WindowSpec(5 * MS_PER_SECOND, 5 * MS_PER_SECOND), delay_ms=5 * MS_PER_SECOND,
                              key_types="key string", measure="event_ms", least=True, reject_columns=["arrival", "value", "reason"])


def earliest_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    return handler.closed(spark).select(millis_ts("window_end_ms").alias("window_end"), "key", F.col("value").alias("millis"))


def ad_click_rows(raw_lines: DataFrame) -> DataFrame:
    """Ad clicks of a line stream carrying ``arrival``; other lines have no ``event_ms``."""
    time = F.when(F.col("reason").isNull(), F.unix_millis("reach_time"))
    return tagged_ad_clicks(raw_lines).select("arrival", "value", "reason", "theme_id", "item_id", "clk_cnt", time.alias("event_ms"))


def ad_click_totals_handler(root: str) -> WatermarkedWindows:
    return WatermarkedWindows(root, ["theme_id", "item_id"], "event_ms", ["arrival"], WindowSpec(10 * MS_PER_MINUTE, 5 * MS_PER_MINUTE),
                              delay_ms=10 * MS_PER_SECOND, key_types="theme_id string, item_id string", measure="clk_cnt",
                              reject_columns=["arrival", "value", "reason"])


def ad_click_totals_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    return handler.closed(spark).select(millis_ts("window_end_ms").alias("window_end"), "theme_id", "item_id", F.col("value").alias("clicks"))


def channel_counts_result(spark: SparkSession, handler: WatermarkedWindows) -> DataFrame:
    t = handler.closed(spark)
    return t.select(millis_ts(F.col("window_end_ms") - 60 * MS_PER_SECOND).alias("window_start"),
                    millis_ts("window_end_ms").alias("window_end"), "channel", "behavior", F.col("value").alias("events"))


# --------------------------------------------------------------------------- buffered patterns

BURST_RESULT_SCHEMA = "match_id long, position int, id long, chat_create_time long"


def _bursts_in(rows: DataFrame, lo, hi, length: int = 10, span_ms: int = 5 * MS_PER_HOUR) -> DataFrame:
    from eventide.operators.sequences import runs_within
    from eventide.streaming.buffered import in_range

    m = rows.select("id", F.col("wx_id").alias("wxId"), "talker", F.col("sender").alias("roomMsgWxId"),
                    F.col("event_ms").alias("chatCreateTime"))
    runs = runs_within(m, ["wxId", "talker", "roomMsgWxId"], "chatCreateTime", "id", length, span_ms)
    done = runs.where(F.col("complete") & in_range("chatCreateTime", lo, hi))
    return done.select(F.col("id").alias("match_id"), F.posexplode("members").alias("_p", "_m")).select(
        "match_id", (F.col("_p") + 1).alias("position"), F.col("_m.id").alias("id"), F.col("_m.ms").alias("chat_create_time"))


def message_bursts_handler(root: str, span_ms: int = 5 * MS_PER_HOUR):
    from eventide.streaming.buffered import LateFilteredBuffer

    return LateFilteredBuffer(root, "event_ms", ["id"], delay_ms=5 * MS_PER_SECOND, horizon_ms=span_ms, reach_ms=0,
                              columns=["id", "wx_id", "talker", "sender", "event_ms"],
                              schema="id long, wx_id string, talker string, sender string, event_ms long",
                              emit=_bursts_in, result_schema=BURST_RESULT_SCHEMA, once=True)


def _timeouts_in(rows: DataFrame, lo, hi, length: int = 10, span_ms: int = 5 * MS_PER_HOUR) -> DataFrame:
    from eventide.operators.sequences import runs_within
    from eventide.streaming.buffered import in_range

    runs = runs_within(rows, ["wx_id", "talker", "sender"], "event_ms", "id", length, span_ms)
    open_ = runs.where(~F.col("complete") & in_range("event_ms", lo, hi))
    return open_.select("id", "wx_id", "talker", "sender", F.col("event_ms").alias("chat_create_time"))


def pattern_timeouts_handler(root: str, span_ms: int = 5 * MS_PER_HOUR):
    """Messages whose burst did not complete, each reported once the watermark is ``span_ms`` past it."""
    from eventide.streaming.buffered import LateFilteredBuffer

    return LateFilteredBuffer(root, "event_ms", ["id"], delay_ms=5 * MS_PER_SECOND, horizon_ms=span_ms, reach_ms=0,
                              columns=["id", "wx_id", "talker", "sender", "event_ms"],
                              schema="id long, wx_id string, talker string, sender string, event_ms long",
                              emit=_timeouts_in, result_schema="id long, wx_id string, talker string, sender string, chat_create_time long", once=True)


RISK_RESULT_SCHEMA = "city string, ts timestamp, level int, other string, cases long, outbreaks long"


def _levels_in(rows: DataFrame, lo, hi) -> DataFrame:
    from eventide.plans.risk import rolling_levels
    from eventide.streaming.buffered import in_range

    reports = rows.select("city", F.timestamp_millis("event_ms").alias("ts"), "cn", "type", "other")
    levels = rolling_levels(reports).withColumn("_ms", F.unix_millis("ts"))
    return levels.where(in_range("_ms", lo, hi)).drop("_ms")


def report_rows(raw: DataFrame) -> DataFrame:
    """Case reports of a stream carrying ``arrival``: ``arrival, city, event_ms, cn, type, other``; those
    without a valid time or a city have no ``event_ms``, for the handler's rejects."""
    from eventide.functions.time import parse_local_time

    time = F.when(F.col("city").isNotNull(), F.unix_millis(parse_local_time("ts")))
    return raw.select("arrival", "ts", "city", time.alias("event_ms"), "cn", "type", "other")


def city_risk_handler(root: str):
    from eventide.streaming.buffered import LateFilteredBuffer

    return LateFilteredBuffer(root, "event_ms", ["arrival"], delay_ms=5 * MS_PER_SECOND, horizon_ms=1,
                              reach_ms=14 * MS_PER_DAY,
                              columns=["city", "event_ms", "cn", "type", "other"],
                              schema="city string, event_ms long, cn int, type int, other string",
                              emit=_levels_in, result_schema=RISK_RESULT_SCHEMA, reject_columns=["arrival", "ts", "city"])
