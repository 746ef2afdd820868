"""Parsers for comma-separated event lines (no quoting).

Each parser returns ``(rows, rejects)``. A malformed line never fails the job: it lands in the
rejects DataFrame with its raw text and a reason. Both outputs come from one tagged projection,
so the raw lines are scanned once per action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import trimmed
from eventide.functions.time import event_millis, parse_local_time

INTEGER_PATTERN = r"^[+-]?\d+$"


def line_fields(value: str = "value") -> Column:
    return F.transform(F.split(F.col(value), ",", -1), trimmed)


def field_at(i: int) -> Column:
    return F.get(F.col("_f"), i)


def tagged_app_events(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with the fields of ``userId,behavior,channel,epoch_ms``: ``user_id, behavior, channel, event_time``.

    ``reason`` tells why a line is no event, and is null for events. A time outside the calendar is as
    bad as one that is no number."""
    staged = lines.withColumn("_f", line_fields(value)).withColumn("_ms", event_millis(field_at(3)))
    reason = F.when(F.coalesce(F.size("_f"), F.lit(0)) != 4, "field_count").when(F.col("_ms").isNull(), "bad_time")
    return staged.select(*lines.columns, field_at(0).alias("user_id"), field_at(1).alias("behavior"), field_at(2).alias("channel"),
                         F.when(reason.isNull(), F.timestamp_millis("_ms")).alias("event_time"), reason.alias("reason"))


def parse_app_events(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """App events ``user_id, behavior, channel, event_time``, and rejected lines with their reason."""
    return _split(tagged_app_events(lines.select(F.col(value).alias("value"))))


def _split(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    return tagged.where(F.col("reason").isNull()).drop("value", "reason"), tagged.where(F.col("reason").isNotNull()).select("value", "reason")


AD_CLICK_FIELDS = ["user_id", "theme_id", "item_id", "leaf_cate_id", "cate_level1_id"]


def tagged_ad_clicks(lines: DataFrame, value: str = "value") -> DataFrame:
    """``lines`` with the fields of ``userId,theme,item,leaf_cate,cate_level1,clk_cnt,yyyy-MM-dd HH:mm:ss`` (UTC+8) and ``reason``."""
    staged = lines.withColumn("_f", line_fields(value))
    staged = staged.withColumn("_t", F.when(F.size("_f") == 7, parse_local_time(field_at(6))))
    clk = F.when(field_at(5).rlike(INTEGER_PATTERN), field_at(5).try_cast("int"))
    staged = staged.withColumn("_clk", F.when(F.size("_f") == 7, clk))
    reason = (F.when(F.coalesce(F.size("_f"), F.lit(0)) != 7, F.lit("field_count"))
              .when(F.col("_clk").isNull(), F.lit("bad_count")).when(F.col("_t").isNull(), F.lit("bad_time")))
    return staged.select(*lines.columns, *[field_at(i).alias(n) for i, n in enumerate(AD_CLICK_FIELDS)],
                         F.col("_clk").alias("clk_cnt"), F.col("_t").alias("reach_time"), reason.alias("reason"))


def parse_ad_clicks(lines: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Ad clicks, and rejected lines with their reason."""
    return _split(tagged_ad_clicks(lines.select(F.col(value).alias("value"))))
