"""App marketing and ad click jobs over raw comma-separated event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_MINUTE, MS_PER_SECOND, local_date, millis_ts, ts_millis
from eventide.operators.windows import sliding_window_sums, tumbling_start
from eventide.sources.lines import parse_ad_clicks, parse_app_events
from eventide.sources.tables import read_table


def app_event_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Valid app event lines as typed rows; see :func:`app_event_rejects` for the rest."""
    return parse_app_events(read_table(spark, tables, "app_event_lines"))[0]


def app_event_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return parse_app_events(read_table(spark, tables, "app_event_lines"))[1]


_APP = """(SELECT list_transform(string_split(value, ','), lambda x: trim(x)) AS f FROM app_event_lines)"""
_APP_OK = "len(f) = 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL"

APP_EVENT_INGEST_SQL = f"""
SELECT f[1] AS user_id, f[2] AS behavior, f[3] AS channel, make_timestamp(f[4]::BIGINT * 1000) AS event_time
FROM {_APP} WHERE {_APP_OK}
"""


def ad_click_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ad click lines as typed rows with the reach time read as UTC+8."""
    return parse_ad_clicks(read_table(spark, tables, "ad_click_lines"))[0]


def ad_click_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return parse_ad_clicks(read_table(spark, tables, "ad_click_lines"))[1]


_AD = """(SELECT f, CASE WHEN len(f) = 7 AND regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN TRY_STRPTIME(f[7] || ' +0800', '%Y-%m-%d %H:%M:%S %z') END AS t
         FROM (SELECT list_transform(string_split(value, ','), lambda x: trim(x)) AS f FROM ad_click_lines))"""
_AD_OK = "len(f) = 7 AND regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL AND t IS NOT NULL"

AD_CLICK_INGEST_SQL = f"""
SELECT f[1] AS user_id, f[2] AS theme_id, f[3] AS item_id, f[4] AS leaf_cate_id, f[5] AS cate_level1_id,
       f[6]::INTEGER AS clk_cnt, t AS reach_time
FROM {_AD} WHERE {_AD_OK}
"""


def channel_counts(spark: SparkSession, tables: str, size_ms: int = 60 * MS_PER_SECOND,
                   slide_ms: int = 10 * MS_PER_SECOND) -> DataFrame:
    """App events per channel and behaviour per sliding window, uninstalls excluded."""
    events = app_event_ingest(spark, tables).where(F.col("behavior") != "uninstall")
    events = events.select("channel", "behavior", ts_millis("event_time").alias("ms"))
    counts = sliding_window_sums(events, "ms", ["channel", "behavior"], size_ms, slide_ms, out="events")
    return counts.select(millis_ts("window_start_ms").alias("window_start"), millis_ts("window_end_ms").alias("window_end"),
                         "channel", "behavior", "events")


CHANNEL_COUNTS_SQL = f"""
WITH e AS (SELECT f[2] AS behavior, f[3] AS channel, f[4]::BIGINT AS ms FROM {_APP} WHERE {_APP_OK} AND f[2] <> 'uninstall'),
w AS (SELECT channel, behavior, (floor(ms / 10000)::BIGINT + i) * 10000 AS end_ms FROM e, range(1, 7) t(i))
SELECT make_timestamp((end_ms - 60000) * 1000) AS window_start, make_timestamp(end_ms * 1000) AS window_end,
       channel, behavior, count(*) AS events
FROM w GROUP BY ALL
"""


#: Steps of the marketing funnel, in order.
FUNNEL = ("click", "download", "install", "uninstall")


def app_channel_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Users per channel who clicked, then downloaded, installed and uninstalled, by UTC+8 day of their first click.

    A step counts from its earliest event at or after the step before it. Each step is a join and a
    minimum per user and channel, so no user's events have to fit in one task.
    """
    key = ["user_id", "channel"]
    events = app_event_ingest(spark, tables).select(*key, "behavior", ts_millis("event_time").alias("ms"))
    of = lambda step: events.where(F.col("behavior") == step)
    reached = of(FUNNEL[0]).groupBy(*key).agg(F.min("ms").alias("first")).withColumn("at", F.col("first"))
    steps = reached.withColumn("step", F.lit(FUNNEL[0]))
    for step in FUNNEL[1:]:
        later = of(step).join(reached, key).where(F.col("ms") >= F.col("at"))
        reached = later.groupBy(*key, "first").agg(F.min("ms").alias("at"))
        steps = steps.unionByName(reached.withColumn("step", F.lit(step)))
    users = lambda step, name: F.count_if(F.col("step") == step).alias(name)
    return steps.groupBy(local_date("first").alias("day"), "channel").agg(
        users("click", "clicked"), users("download", "downloaded"), users("install", "installed"), users("uninstall", "uninstalled"))


APP_CHANNEL_FUNNEL_SQL = f"""
WITH e AS (SELECT f[1] AS u, f[3] AS channel, f[2] AS b, f[4]::BIGINT AS ms FROM {_APP} WHERE {_APP_OK}),
c AS (SELECT u, channel, min(ms) AS c FROM e WHERE b = 'click' GROUP BY ALL),
d AS (SELECT u, channel, min(ms) AS d FROM e JOIN c USING (u, channel) WHERE b = 'download' AND ms >= c GROUP BY ALL),
i AS (SELECT u, channel, min(ms) AS i FROM e JOIN d USING (u, channel) WHERE b = 'install' AND ms >= d GROUP BY ALL),
x AS (SELECT u, channel, min(ms) AS x FROM e JOIN i USING (u, channel) WHERE b = 'uninstall' AND ms >= i GROUP BY ALL)
SELECT '1970-01-01'::DATE + CAST(floor((c + 28800000) / 86400000) AS INTEGER) AS day, channel,
       count(*) AS clicked, count(d) AS downloaded, count(i) AS installed, count(x) AS uninstalled
FROM c LEFT JOIN d USING (u, channel) LEFT JOIN i USING (u, channel) LEFT JOIN x USING (u, channel) GROUP BY ALL
"""


def ad_click_totals(spark: SparkSession, tables: str, size_ms: int = 10 * MS_PER_MINUTE,
                    slide_ms: int = 5 * MS_PER_MINUTE) -> DataFrame:
    """Sum of clicks per theme and item per sliding window (10 min every 5 min)."""
    clicks = ad_click_ingest(spark, tables).select("theme_id", "item_id", "clk_cnt",
                                                   ts_millis("reach_time").alias("ms"))
    sums = sliding_window_sums(clicks, "ms", ["theme_id", "item_id"], size_ms, slide_ms,
                               measure=F.col("clk_cnt").cast("long"), out="clicks")
    return sums.select(millis_ts("window_end_ms").alias("window_end"), "theme_id", "item_id", "clicks")


AD_CLICK_TOTALS_SQL = f"""
WITH c AS (SELECT f[2] AS theme_id, f[3] AS item_id, f[6]::INTEGER AS clk, epoch_ms(t) AS ms FROM {_AD} WHERE {_AD_OK}),
w AS (SELECT theme_id, item_id, clk, (floor(ms / 300000)::BIGINT + i) * 300000 AS end_ms FROM c, range(1, 3) t(i))
SELECT make_timestamp(end_ms * 1000) AS window_end, theme_id, item_id, sum(clk)::BIGINT AS clicks
FROM w GROUP BY ALL
"""


#: Clicks of a user on one ad that count in a day.
MOST_CLICKS = 5


def daily_ad_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Clicks of each user on each ad by UTC+8 day."""
    clicks = ad_click_ingest(spark, tables).where(F.col("clk_cnt") >= 1)
    return clicks.groupBy(local_date(ts_millis("reach_time")).alias("day"), "theme_id", "item_id", "user_id").agg(F.sum("clk_cnt").alias("clicks"))


def blacklisted_users(spark: SparkSession, tables: str, most: int = MOST_CLICKS) -> DataFrame:
    """The blacklist: users with more than ``most`` clicks on one ad in a day."""
    return daily_ad_clicks(spark, tables).where(F.col("clicks") > most)


def ad_click_blacklist(spark: SparkSession, tables: str, most: int = MOST_CLICKS) -> DataFrame:
    """Daily clicks of each ad, the clicks left when a user counts ``most`` times at most, and how many users that stops."""
    return daily_ad_clicks(spark, tables).groupBy("day", "theme_id", "item_id").agg(
        F.sum("clicks").alias("clicks"), F.sum(F.least("clicks", F.lit(most))).alias("counted"), F.count_if(F.col("clicks") > most).alias("blacklisted"))


AD_CLICK_BLACKLIST_SQL = f"""
WITH u AS (SELECT '1970-01-01'::DATE + CAST(floor((epoch_ms(t) + 28800000) / 86400000) AS INTEGER) AS day, f[2] AS theme_id, f[3] AS item_id,
                  f[1] AS user_id, sum(f[6]::INTEGER)::BIGINT AS n
           FROM {_AD} WHERE {_AD_OK} AND f[6]::INTEGER >= 1 GROUP BY ALL)
SELECT day, theme_id, item_id, sum(n)::BIGINT AS clicks, sum(least(n, 5))::BIGINT AS counted, count(*) FILTER (n > 5) AS blacklisted FROM u GROUP BY ALL
"""


def earliest_per_window(spark: SparkSession, tables: str, size_ms: int = 5 * MS_PER_SECOND) -> DataFrame:
    """The earliest record per user key in each tumbling window."""
    events = app_event_ingest(spark, tables).select(F.col("user_id").alias("key"), ts_millis("event_time").alias("millis"))
    end = tumbling_start("millis", size_ms) + F.lit(size_ms)
    return events.groupBy(millis_ts(end).alias("window_end"), "key").agg(F.min("millis").alias("millis"))


EARLIEST_PER_WINDOW_SQL = f"""
SELECT make_timestamp(((floor(f[4]::BIGINT / 5000)::BIGINT + 1) * 5000) * 1000) AS window_end, f[1] AS key,
       min(f[4]::BIGINT) AS millis
FROM {_APP} WHERE {_APP_OK} GROUP BY ALL
"""
