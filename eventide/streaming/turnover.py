"""Daily turnover per currency: amounts converted at the rate of their own time, while rates change on a second stream."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import local_date
from eventide.operators.temporal import as_of_join, version_intervals
from eventide.streaming.aligned import AlignedItems

PROBES = "probe_id long, r_currency string, ts timestamp, amount long"
RATES = "r_currency string, r_rate long, ts timestamp, seq long"
#: Products are summed in two halves, so that only a total over 38 digits is out of range.
HALF = Decimal(10**19)
PARTS = "day date, r_currency string, probes long, unconverted long, upper decimal(38,0), lower decimal(38,0)"


def tagged(probes: DataFrame, rates: DataFrame) -> DataFrame:
    """Both streams as one; repeated rates count once."""
    both = probes.withColumn("kind", F.lit("probe")).unionByName(rates.withColumn("kind", F.lit("rate")), allowMissingColumns=True)
    return both.dropDuplicates(["kind", "probe_id", "seq"])


def _converted(probes: DataFrame, rates: DataFrame) -> DataFrame:
    """Numbers and sums of these probes by day and currency."""
    at = as_of_join(probes, version_intervals(rates, "r_currency"), "r_currency", "ts", ["r_rate"])
    product = F.col("amount").cast("decimal(19,0)") * F.col("r_rate").cast("decimal(19,0)")
    upper = F.call_function("div", product, F.lit(HALF)).cast("decimal(20,0)")
    lower = (product - upper * F.lit(HALF)).cast("decimal(20,0)")
    return at.groupBy(local_date(F.unix_millis("ts")).alias("day"), "r_currency").agg(
        F.count(F.lit(1)).alias("probes"), F.count_if(F.col("r_rate").isNull()).alias("unconverted"),
        F.sum(upper).cast("decimal(38,0)").alias("upper"), F.sum(lower).cast("decimal(38,0)").alias("lower"))


class TurnoverStream:
    """foreachBatch handler over :func:`tagged` rows."""

    def __init__(self, root: str):
        self.items = AlignedItems(root, PROBES + ", ms long", "ms", RATES + ", ms long", "ms", _converted)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("ms", F.unix_millis("ts")).persist()
        try:
            self.items.add(batch.where("kind = 'probe'").select("probe_id", "r_currency", "ts", "amount", "ms"),
                           batch.where("kind = 'rate'").select("r_currency", "r_rate", "ts", "seq", "ms"), batch_id)
        finally:
            batch.unpersist()

    def finish(self, spark: SparkSession) -> None:
        self.items.finish(spark)

    def turnover(self, spark: SparkSession) -> DataFrame:
        """Totals so far: ``day, r_currency, probes, unconverted, turnover`` (null over 38 digits or without a rate)."""
        sums = self.items.results(spark, PARTS).groupBy("day", "r_currency").agg(*(F.sum(c).alias(c) for c in ("probes", "unconverted", "upper", "lower")))
        total = F.try_add(F.try_multiply(F.col("upper"), F.lit(HALF)), F.col("lower"))
        return sums.select("day", "r_currency", "probes", "unconverted", total.cast("decimal(38,0)").alias("turnover"))
