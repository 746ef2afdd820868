"""Rolling city risk levels from case reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.risk import risk_level
from eventide.functions.time import MS_PER_DAY, parse_local_time
from eventide.operators.scans import block_of, block_width, blocked_running_many
from eventide.sources.tables import read_table


def parse_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports with a real 'yyyy-MM-dd HH:mm:ss' UTC+8 time and a city, and the rejects."""
    staged = reports.withColumn("_ts", parse_local_time("ts"))
    ok = F.col("_ts").isNotNull() & F.col("city").isNotNull()
    rows = staged.where(ok).select("city", F.col("_ts").alias("ts"), "cn", "type", "other")
    rejects = staged.where(~ok).select(
        "ts", "city", "cn", "type", "other",
        F.when(F.col("_ts").isNull(), F.lit("bad_time")).otherwise(F.lit("no_city")).alias("reason"))
    return rows, rejects


def rolling_levels(reports: DataFrame, span_ms: int = 14 * MS_PER_DAY, rows_per_block: int = 1 << 20,
                   outbreak_weight: str = "type") -> DataFrame:
    """Risk level of each report from its city's sums over [ts - span, ts], ends included.

    Every report adds its numbers at its time and takes them back just after ``span``. One running
    sum over both kinds of rows then holds the rolling sums, at a cost that grows with the reports
    alone; a busy city is split into blocks of time of about ``rows_per_block`` rows.
    ``outbreak_weight`` 'type' sums the outbreak flag; 'cases' sums cases of outbreak reports.
    """
    outbreak = F.coalesce(F.col("type"), F.lit(0)).cast("long")
    if outbreak_weight == "cases":
        outbreak = outbreak * F.coalesce(F.col("cn"), F.lit(0)).cast("long")
    enter = reports.select("city", "ts", "other", F.unix_millis("ts").alias("_ms"),
                           F.coalesce(F.col("cn"), F.lit(0)).cast("long").alias("_cn"), outbreak.alias("_ob"), F.lit(True).alias("_in"))
    leave = enter.groupBy("city", (F.col("_ms") + F.lit(span_ms + 1)).alias("_ms")).agg(
        (-F.sum("_cn")).alias("_cn"), (-F.sum("_ob")).alias("_ob"), F.lit(False).alias("_in"))
    origin, width = block_width(enter, F.col("_ms"), rows_per_block)
    rows = enter.unionByName(leave, allowMissingColumns=True).withColumn("_blk", block_of(F.col("_ms"), origin, width))
    summed = blocked_running_many(rows, ["city"], [F.col("_ms")], "_blk", [
        (F.col("_cn"), "sum", "range_through", "cases"), (F.col("_ob"), "sum", "range_through", "outbreaks")])
    return summed.where("_in").select("city", "ts", risk_level("cases", "outbreaks").alias("level"), "other", "cases", "outbreaks")


def city_risk_level(spark: SparkSession, tables: str) -> DataFrame:
    """Risk level 1 to 4 for every valid report from its city's trailing 14-day sums."""
    rows, _ = parse_reports(read_table(spark, tables, "case_reports"))
    return rolling_levels(rows)


def city_risk_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return parse_reports(read_table(spark, tables, "case_reports"))[1]


def risk_level_append(spark: SparkSession, tables: str) -> DataFrame:
    """The rows appended to the risk table: city, ts, level, other."""
    return city_risk_level(spark, tables).select("city", "ts", "level", "other")


CITY_RISK_LEVEL_SQL = """
WITH r AS (SELECT city, TRY_STRPTIME(ts || ' +0800', '%Y-%m-%d %H:%M:%S %z') AS t, cn, type, other FROM case_reports
           WHERE regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
v AS (SELECT * FROM r WHERE t IS NOT NULL AND city IS NOT NULL),
s AS (SELECT city, t, other,
        sum(coalesce(cn, 0)) OVER (PARTITION BY city ORDER BY t RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND CURRENT ROW) AS cases,
        sum(coalesce(type, 0)) OVER (PARTITION BY city ORDER BY t RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND CURRENT ROW) AS outbreaks
      FROM v)
SELECT city, t::TIMESTAMP AS ts,
       CASE WHEN cases >= 100 OR outbreaks >= 20 THEN 1 WHEN cases >= 10 OR outbreaks >= 5 THEN 2
            WHEN cases >= 1 OR outbreaks >= 1 THEN 3 ELSE 4 END AS level,
       other, cases::BIGINT AS cases, outbreaks::BIGINT AS outbreaks
FROM s
"""

RISK_LEVEL_APPEND_SQL = f"SELECT city, ts, level, other FROM ({CITY_RISK_LEVEL_SQL})"
