"""Currency rate versions, as-of conversions, and simple value jobs over the probe table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ranking import global_positions, top_k
from eventide.operators.scans import block_of, blocked_running
from eventide.operators.temporal import as_of_join, latest_versions, version_intervals
from eventide.sources.tables import read_table


def rate_validity(spark: SparkSession, tables: str) -> DataFrame:
    """Every rate version as an interval from its start to the currency's next version."""
    v = version_intervals(read_table(spark, tables, "rates"), "r_currency")
    return v.select("r_currency", "seq", "r_rate", "valid_from", "valid_to")


RATE_VALIDITY_SQL = """
SELECT r_currency, seq, r_rate, ts::TIMESTAMP AS valid_from,
       (lead(ts) OVER (PARTITION BY r_currency ORDER BY ts, seq))::TIMESTAMP AS valid_to
FROM rates
"""


def rates_latest(spark: SparkSession, tables: str) -> DataFrame:
    """The latest rate of each currency with its version start."""
    return latest_versions(read_table(spark, tables, "rates"), "r_currency").select("r_currency", "r_rate", "ts")


RATES_LATEST_SQL = """
SELECT r_currency, arg_max(r_rate, (ts, seq)) AS r_rate, max(ts)::TIMESTAMP AS ts FROM rates GROUP BY r_currency
"""


def rates_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """For each probe, the rate of its currency valid at the probe's time (null if none)."""
    iv = version_intervals(read_table(spark, tables, "rates"), "r_currency")
    probes = read_table(spark, tables, "fx_probes").select("probe_id", "r_currency", "ts")
    return as_of_join(probes, iv, "r_currency", "ts", ["r_rate"]).select("probe_id", "r_currency", "ts", "r_rate")


RATES_AS_OF_SQL = """
SELECT p.probe_id, p.r_currency, p.ts::TIMESTAMP AS ts,
       (SELECT arg_max(r.r_rate, (r.ts, r.seq)) FROM rates r WHERE r.r_currency = p.r_currency AND r.ts <= p.ts) AS r_rate
FROM fx_probes p
"""


def pair_average(spark: SparkSession, tables: str, block_ids: int = 1 << 20) -> DataFrame:
    """Floor of the mean of each two consecutive amounts per currency, in probe order.

    The row position per currency is a blocked running count over probe-id ranges, so a busy
    currency does not become one task.
    """
    p = read_table(spark, tables, "fx_probes").where(F.col("r_currency").isNotNull()) \
        .select(F.col("r_currency").alias("key"), "probe_id", "amount")
    p = p.withColumn("_blk", block_of(F.col("probe_id"), 0, block_ids))
    pos = blocked_running(p, ["key"], [F.col("probe_id")], "_blk", F.lit(1).cast("long"), "_pos")
    pairs = pos.groupBy("key", F.expr("(_pos + 1) div 2").alias("pair")) \
        .agg(F.sum("amount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return pairs.where(F.col("_n") == 2).select("key", "pair", F.expr("(_s - pmod(_s, 2)) div 2").alias("mean"))


PAIR_AVERAGE_SQL = """
WITH o AS (SELECT r_currency AS key, amount, row_number() OVER (PARTITION BY r_currency ORDER BY probe_id) AS rn
           FROM fx_probes WHERE r_currency IS NOT NULL)
SELECT key, ((rn + 1) // 2)::BIGINT AS pair, floor(sum(amount) / 2)::BIGINT AS mean
FROM o GROUP BY key, (rn + 1) // 2 HAVING count(*) = 2
"""


def sorted_values(spark: SparkSession, tables: str) -> DataFrame:
    """Every probe with its 1-based position by amount, ties by probe id."""
    p = read_table(spark, tables, "fx_probes").select("probe_id", "amount")
    return global_positions(p, [F.col("amount").asc(), F.col("probe_id").asc()]).select("position", "probe_id", "amount")


SORTED_VALUES_SQL = """
SELECT row_number() OVER (ORDER BY amount, probe_id) AS position, probe_id, amount FROM fx_probes
"""


def top_values(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` probes with the largest amounts, ties by probe id."""
    p = read_table(spark, tables, "fx_probes").select("probe_id", "amount")
    return top_k(p, [F.col("amount").desc(), F.col("probe_id").asc()], k).select("rank", "probe_id", "amount")


TOP_VALUES_SQL = """
SELECT (row_number() OVER (ORDER BY amount DESC, probe_id))::INTEGER AS rank, probe_id, amount
FROM fx_probes ORDER BY amount DESC, probe_id LIMIT 3
"""


def doubled_values(spark: SparkSession, tables: str) -> DataFrame:
    """Each amount as decimal text and doubled."""
    p = read_table(spark, tables, "fx_probes")
    return p.select("probe_id", F.col("amount").cast("string").alias("amount_text"),
                    (F.col("amount") * 2).alias("doubled"))


DOUBLED_VALUES_SQL = "SELECT probe_id, amount::VARCHAR AS amount_text, amount * 2 AS doubled FROM fx_probes"
