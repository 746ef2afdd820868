"""Shop behaviour jobs: hot items, unique visitors per hour, bitmap offsets.

Input is the shop behaviour log (``userId, itemId, categoryId, behavior, timestamp``), epoch
seconds. A view is a row whose behaviour is exactly 'pv'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.hashing import BITMAP_BITS, bitmap_offset
from eventide.functions.time import MS_PER_HOUR, MS_PER_MINUTE, local_date, millis_ts
from eventide.operators.distinct import approx_distinct, bitmap_distinct
from eventide.operators.ranking import top_n
from eventide.operators.scans import block_of, block_width, blocked_running
from eventide.operators.windows import sliding_window_sums, tumbling_start
from eventide.sources.avro import decoded_records, read_avro
from eventide.sources.feed import FEED_COORDS, distinct_records
from eventide.sources.tables import read_table

# Column order of the headerless behaviour CSV files.
BEHAVIOR_SCHEMA = "userId long, itemId long, categoryId int, behavior string, timestamp long"

BEHAVIOR_AVRO_SCHEMA = """{"type": "record", "name": "UserBehavior", "fields": [
  {"name": "userId", "type": ["null", "long"]}, {"name": "itemId", "type": ["null", "long"]},
  {"name": "categoryId", "type": ["null", "int"]}, {"name": "behavior", "type": ["null", "string"]},
  {"name": "timestamp", "type": ["null", "long"]}]}"""


# One message of the behaviour topic.
BEHAVIOR_RECORD_SCHEMA = """{"type": "record", "name": "UserBehavior", "fields": [
  {"name": "userId", "type": "long"}, {"name": "itemId", "type": "long"}, {"name": "categoryId", "type": "int"},
  {"name": "behavior", "type": "string"}, {"name": "timestamp", "type": "long"}]}"""


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """Behaviour log from headerless CSV in the fixed five-column order (typed, not inferred)."""
    return spark.read.schema(BEHAVIOR_SCHEMA).option("header", "false").option("mode", "PERMISSIVE").csv(path)


def read_behavior_avro(spark: SparkSession, path: str) -> DataFrame:
    """Behaviour records from Avro files, decoded with the declared record schema."""
    return read_avro(spark, path, BEHAVIOR_AVRO_SCHEMA).select("userId", "itemId", "categoryId", "behavior", "timestamp")


def behavior_topic(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """(behaviour records, rejects with raw value and reason) of the distinct messages of the Avro topic."""
    feed = read_table(spark, tables, "behavior_avro_feed").select(*FEED_COORDS, "kafka_ts", "value")
    decoded = decoded_records(distinct_records(feed), BEHAVIOR_RECORD_SCHEMA)
    records = decoded.where(F.col("reason").isNull()).drop("value", "reason")
    return records, decoded.where(F.col("reason").isNotNull()).select(*FEED_COORDS, "value", "reason")


def avro_user_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Behaviour records off the Avro topic; messages that are no record are set aside."""
    return behavior_topic(spark, tables)[0]


def views(behavior: DataFrame) -> DataFrame:
    """Rows that are page views with a user, item and time; 'PV' and '' are not views."""
    return behavior.where((F.col("behavior") == "pv") & F.col("timestamp").isNotNull())


def hot_items(spark: SparkSession, tables: str, n: int = 3, size_ms: int = 60 * MS_PER_MINUTE,
              slide_ms: int = 5 * MS_PER_MINUTE) -> DataFrame:
    """The ``n`` most viewed items per sliding window (60 min every 5 min), ties by item id."""
    v = views(read_table(spark, tables, "user_behavior")).where(F.col("itemId").isNotNull())
    v = v.select(F.col("itemId").alias("item_id"), (F.col("timestamp") * 1000).alias("ms"))
    counts = sliding_window_sums(v, "ms", ["item_id"], size_ms, slide_ms, out="views")
    ranked = top_n(counts, ["window_end_ms"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return ranked.select(millis_ts("window_end_ms").alias("window_end"), "rank", "item_id", "views")


HOT_ITEMS_SQL = """
WITH v AS (
  SELECT itemId, "timestamp" AS s FROM user_behavior
  WHERE behavior = 'pv' AND itemId IS NOT NULL AND "timestamp" IS NOT NULL),
w AS (SELECT itemId, (floor(s / 300)::BIGINT + i) * 300 AS end_s FROM v, range(1, 13) t(i)),
c AS (SELECT end_s, itemId, count(*) AS views FROM w GROUP BY end_s, itemId),
r AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY views DESC, itemId) AS rank FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, rank::INTEGER AS rank, itemId AS item_id, views
FROM r WHERE rank <= 3
"""


def _hourly_views(spark: SparkSession, tables: str) -> DataFrame:
    v = views(read_table(spark, tables, "user_behavior")).where(F.col("userId").isNotNull())
    return v.select(
        "userId", "itemId", "timestamp",
        (tumbling_start(F.col("timestamp") * 1000, MS_PER_HOUR) + F.lit(MS_PER_HOUR)).alias("window_end_ms"),
    )


def hourly_uv(spark: SparkSession, tables: str, bits: int = BITMAP_BITS) -> DataFrame:
    """Unique viewers per hour as one single-hash bitmap of ``bits`` bits counts them.

    Users whose ids hash to the same offset count once, so the result never exceeds the exact
    count. The bitmap is built per (hour, 32768-bit chunk), so memory per group is bounded.
    """
    v = _hourly_views(spark, tables)
    v = v.select("window_end_ms", bitmap_offset(F.col("userId").cast("string"), size=bits).alias("offset"))
    uv = bitmap_distinct(v, ["window_end_ms"], "offset", out="uv")
    return uv.select(millis_ts("window_end_ms").alias("window_end"), "uv")


_OFFSET_SQL = ("list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(userId AS VARCHAR), ''), "
               "lambda x: ascii(x)::BIGINT)), lambda h, c: (h * 61 + c) % 536870912)")

HOURLY_UV_SQL = f"""
SELECT make_timestamp(((floor("timestamp" / 3600)::BIGINT + 1) * 3600) * 1000000) AS window_end,
       count(DISTINCT {_OFFSET_SQL}) AS uv
FROM user_behavior
WHERE behavior = 'pv' AND userId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1
"""


def hourly_uv_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct viewing users per hour."""
    v = _hourly_views(spark, tables)
    uv = v.groupBy("window_end_ms").agg(F.count_distinct("userId").alias("uv"))
    return uv.select(millis_ts("window_end_ms").alias("window_end"), "uv")


HOURLY_UV_EXACT_SQL = """
SELECT make_timestamp(((floor("timestamp" / 3600)::BIGINT + 1) * 3600) * 1000000) AS window_end,
       count(DISTINCT userId) AS uv
FROM user_behavior
WHERE behavior = 'pv' AND userId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1
"""


def hourly_uv_approx(spark: SparkSession, tables: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct viewing users per hour from a fixed-size HyperLogLog sketch per hour."""
    v = _hourly_views(spark, tables)
    uv = approx_distinct(v, ["window_end_ms"], "userId", out="uv", lg_k=lg_k)
    return uv.select(millis_ts("window_end_ms").alias("window_end"), "uv")


def distinct_so_far(views: DataFrame, rows_per_block: int = 1 << 20, known: DataFrame | None = None) -> DataFrame:
    """``views (window_end_ms, userId, itemId, timestamp)`` with ``uv``, the distinct users seen so far in the window.

    Order within a window is (timestamp, userId, itemId nulls first); identical rows tie. Each
    user's first view of the window is found by aggregation and added as a +1 marker row with the
    same order key; the running sum of markers then gives the count, computed as a blocked prefix
    scan over blocks of about ``rows_per_block`` views so a busy hour is not one task. Users in ``known
    (window_end_ms, userId)`` were seen before all of these views.
    """
    v = views.select("window_end_ms", "userId", "itemId", "timestamp")
    firsts = v.groupBy("window_end_ms", "userId").agg(F.min(F.struct("timestamp", "itemId")).alias("_f"))
    if known is not None:
        firsts = firsts.join(known, ["window_end_ms", "userId"], "left_anti")
    markers = firsts.select("window_end_ms", "userId", F.col("_f.itemId").alias("itemId"),
                            F.col("_f.timestamp").alias("timestamp"), F.lit(1).alias("_w"), F.lit(True).alias("_m"))
    rows = v.withColumn("_w", F.lit(0)).withColumn("_m", F.lit(False))
    origin, width = block_width(v, F.col("timestamp"), rows_per_block)
    both = rows.unionByName(markers).withColumn("_blk", block_of(F.col("timestamp"), origin, width))
    order = [F.col("timestamp").asc(), F.col("userId").asc(), F.col("itemId").asc_nulls_first()]
    scanned = blocked_running(both, ["window_end_ms"], order, "_blk", F.col("_w").cast("long"), "uv",
                              agg="sum", frame="range_through").where(~F.col("_m"))
    if known is not None:
        scanned = scanned.join(known.groupBy("window_end_ms").agg(F.count(F.lit(1)).alias("_k")), "window_end_ms", "left") \
            .withColumn("uv", F.col("uv") + F.coalesce("_k", F.lit(0)))
    return scanned.select(*v.columns, "uv")


def running_uv(spark: SparkSession, tables: str, rows_per_block: int = 1 << 20) -> DataFrame:
    """For every view, the distinct users seen so far in its hour."""
    return distinct_so_far(_hourly_views(spark, tables), rows_per_block).select(
        millis_ts("window_end_ms").alias("window_end"), F.col("userId").alias("user_id"), "timestamp", "uv")


RUNNING_UV_SQL = """
WITH v AS (
  SELECT userId, itemId, "timestamp" AS ts, (floor("timestamp" / 3600)::BIGINT + 1) * 3600 AS end_s
  FROM user_behavior WHERE behavior = 'pv' AND userId IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT make_timestamp(end_s * 1000000) AS window_end, userId AS user_id, ts AS "timestamp",
       count(DISTINCT userId) OVER (PARTITION BY end_s ORDER BY ts, userId, itemId NULLS FIRST
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS uv
FROM v
"""


def filter_group(spark: SparkSession, tables: str, user_id: int | None = None) -> DataFrame:
    """Distinct behaviours of one user (default: the smallest user id), through the DataFrame API."""
    ub = read_table(spark, tables, "user_behavior")
    target = F.lit(user_id) if user_id is not None else ub.agg(F.min("userId")).scalar()
    return ub.where(F.col("userId") == target).select(F.col("userId").alias("user_id"), "behavior").distinct()


def filter_group_sql(spark: SparkSession, tables: str, user_id: int | None = None) -> DataFrame:
    """The same rows as :func:`filter_group`, through Spark SQL over a temporary view."""
    from eventide.sources.topic import register_views

    register_views(spark, tables, ["user_behavior"])
    target = str(int(user_id)) if user_id is not None else "(SELECT min(userId) FROM user_behavior)"
    return spark.sql(f"SELECT DISTINCT userId AS user_id, behavior FROM user_behavior WHERE userId = {target}")


FILTER_GROUP_SQL = """
SELECT DISTINCT userId AS user_id, behavior FROM user_behavior
WHERE userId = (SELECT min(userId) FROM user_behavior)
"""


def user_bitmap_offsets(spark: SparkSession, tables: str, bits: int = BITMAP_BITS) -> DataFrame:
    """Bitmap offset of every distinct user id under the single 61-multiplier hash."""
    ub = read_table(spark, tables, "user_behavior").where(F.col("userId").isNotNull())
    users = ub.select(F.col("userId").alias("user_id")).distinct()
    return users.select("user_id", bitmap_offset(F.col("user_id").cast("string"), size=bits).alias("offset"))


USER_BITMAP_OFFSETS_SQL = f"""
SELECT userId AS user_id, {_OFFSET_SQL} AS "offset"
FROM (SELECT DISTINCT userId FROM user_behavior WHERE userId IS NOT NULL)
"""


def visitor_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Of the users first seen on a UTC+8 day, how many are active on each later day, and their share."""
    rows = read_table(spark, tables, "user_behavior").where(F.col("timestamp").isNotNull())
    active = rows.select("userId", local_date(F.col("timestamp") * 1000).alias("day")).distinct()
    first = active.groupBy("userId").agg(F.min("day").alias("cohort_day"))
    counts = active.join(first, "userId").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("users"))
    size = F.max("users").over(Window.partitionBy("cohort_day"))  # on its first day the whole cohort is active
    return counts.withColumn("share", F.col("users") / size)


VISITOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT userId, CAST(floor((timestamp + 28800) / 86400) AS INTEGER) AS d FROM user_behavior WHERE timestamp IS NOT NULL),
f AS (SELECT userId, min(d) AS c FROM a GROUP BY userId),
n AS (SELECT c, d - c AS days_later, count(*) AS users FROM a JOIN f USING (userId) GROUP BY ALL)
SELECT '1970-01-01'::DATE + c AS cohort_day, days_later, users, users / (SELECT count(*) FROM f WHERE f.c = n.c) AS share FROM n
"""


#: Users who bought more items are busy: their baskets are compared by groups of items, as pairs would grow with the square.
BUSY_ITEMS = 1000
#: Pairs of items that one task counts.
PAIRS_PER_TASK = 1 << 22


def bought_together(spark: SparkSession, tables: str, n: int = 10, busy_items: int = BUSY_ITEMS) -> DataFrame:
    """For each item, the ``n`` other items that most of its buyers also bought, ties by item id.

    Pairs that meet in the basket of a user with up to ``busy_items`` items are counted one by one. Items with
    the same busy buyers form a group; an item's best others by busy buyers alone are the same for its whole
    group. Any other item either shares a further buyer, and so is among the counted pairs, or ranks behind these.
    """
    buys = read_table(spark, tables, "user_behavior").where((F.col("behavior") == "buy") & F.col("itemId").isNotNull() & F.col("userId").isNotNull())
    buys = buys.select("userId", F.col("itemId").alias("item_id")).distinct()
    baskets = buys.groupBy("userId").agg(F.count(F.lit(1)).alias("items"))
    busy = baskets.where(F.col("items") > busy_items).select("userId")
    # The item's busy buyers; an item has one set of them, so its smallest item names a group.
    crowds = buys.join(busy, "userId", "left_semi").groupBy("item_id").agg(F.sort_array(F.collect_list("userId")).alias("crowd"))

    counted = baskets.where(F.col("items") <= busy_items).agg(F.sum(F.col("items") * F.col("items"))).first()[0] or 0
    held = buys.join(busy, "userId", "left_anti").join(crowds, "item_id", "left").repartition(counted // PAIRS_PER_TASK + 1, "userId")
    met = held.join(held.select("userId", F.col("item_id").alias("other_item_id"), F.col("crowd").alias("other_crowd")), "userId")
    shared = F.coalesce(F.size(F.array_intersect("crowd", "other_crowd")), F.lit(0))
    pairs = met.where(F.col("item_id") != F.col("other_item_id")).groupBy("item_id", "other_item_id").agg((F.count(F.lit(1)) + F.max(shared)).alias("buyers"))

    # One more than asked for, as an item is among its own group's best.
    leading = top_n(crowds, ["crowd"], [F.col("item_id")], n + 1).groupBy("crowd").agg(F.sort_array(F.collect_list("item_id")).alias("first"))
    groups = leading.select(F.explode("crowd").alias("userId"), F.get("first", 0).alias("group"), "first")
    common = groups.select("userId", "group").join(groups.select("userId", F.col("group").alias("other")), "userId").groupBy("group", "other").agg(F.count(F.lit(1)).alias("buyers"))
    others = leading.select(F.get("first", 0).alias("other"), F.explode("first").alias("other_item_id"))
    best = top_n(common.join(others, "other"), ["group"], [F.col("buyers").desc(), F.col("other_item_id")], n + 1).select("group", "other_item_id", "buyers")
    members = crowds.join(leading.select("crowd", F.get("first", 0).alias("group")), "crowd").select("item_id", "group")
    alike = members.join(best, "group").where(F.col("item_id") != F.col("other_item_id")).select("item_id", "other_item_id", "buyers")

    found = pairs.unionByName(alike).groupBy("item_id", "other_item_id").agg(F.max("buyers").alias("buyers"))
    return top_n(found, ["item_id"], [F.col("buyers").desc(), F.col("other_item_id")], n).select("item_id", "rank", "other_item_id", "buyers")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT userId, itemId FROM user_behavior WHERE behavior = 'buy' AND itemId IS NOT NULL),
p AS (SELECT a.itemId AS item_id, b.itemId AS other_item_id, count(*) AS buyers FROM b a JOIN b ON a.userId = b.userId AND a.itemId <> b.itemId GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank FROM p)
SELECT item_id, rank::INTEGER AS rank, other_item_id, buyers FROM r WHERE rank <= 10
"""
