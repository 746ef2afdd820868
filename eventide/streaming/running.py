"""Running visitors on a stream: every view brings the number of distinct users so far in its hour.

The users seen in each hour are stored by batch, partitioned by day. A batch counts on from those of its
own hours, so each view gives one row at once, and views in the order of their times give the rows of the batch job
however the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import MS_PER_DAY, MS_PER_HOUR
from eventide.operators.windows import tumbling_start
from eventide.plans.shop import distinct_so_far
from eventide.streaming.state import BatchTables

SEEN = "window_end_ms long, userId long"
POINTS = "window_end_ms long, userId long, itemId long, timestamp long, uv long"


class RunningVisitors:
    """foreachBatch handler over behaviour rows."""

    def __init__(self, root: str):
        self.tables = BatchTables(root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        views = batch.where((F.col("behavior") == "pv") & F.col("userId").isNotNull() & F.col("timestamp").isNotNull())
        end = tumbling_start("_ms", MS_PER_HOUR) + F.lit(MS_PER_HOUR)
        views = views.withColumn("_ms", F.col("timestamp") * 1000).withColumn("window_end_ms", end).persist()
        try:
            day = F.floor(F.col("window_end_ms") / F.lit(MS_PER_DAY)).cast("long")
            first, last = views.agg(F.min(day), F.max(day)).first()
            known = self.tables.read(spark, "seen", SEEN + ", _day long", before=batch_id)
            known = known.where(F.col("_day").between(F.lit(first or 0), F.lit(last or 0))).select("window_end_ms", "userId")
            self.tables.write("points", distinct_so_far(views, known=known), batch_id)
            fresh = views.select("window_end_ms", "userId").distinct().join(known, ["window_end_ms", "userId"], "left_anti")
            self.tables.write("seen", fresh.withColumn("_day", day), batch_id, ("_day",))
        finally:
            views.unpersist()

    def points(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "points", POINTS).drop("batch_id")
