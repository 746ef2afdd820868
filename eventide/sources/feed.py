"""The raw chat topic: JSON records with Kafka coordinates.

Records are parsed as a ``map<string,string>`` with an explicit type, never inferred: every
top-level key keeps its value as text (numbers and booleans as JSON text, nested values as
compact JSON, JSON null as null). Typed fields are then read from the map, accepting integers
sent as JSON strings. A record that is not a JSON object is a reject, never a failure.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import trimmed
from eventide.functions.time import event_millis, integer_text

FEED_COORDS = ["kafka_partition", "kafka_offset"]

EMPTY = "empty"
NOT_OBJECT = "not_object"
BAD_TIME = "bad_time"


def distinct_records(feed: DataFrame) -> DataFrame:
    """Re-delivered records share (partition, offset) and are identical: keep one."""
    return feed.dropDuplicates(FEED_COORDS)


def with_fields(feed: DataFrame) -> DataFrame:
    """Add ``fields`` (the parsed map, null when the value is not one JSON object)."""
    # The value and then its own hash as the items of an array. Text behind the object, or a second
    # one, then breaks the array, ends it early or adds an item. The hash is no key: parsers keep the keys they met.
    end = F.xxhash64("value").cast("string")
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), "value", F.lit(',{"end":"'), end, F.lit('"}]')), "array<map<string,string>>", strict)
    whole = lambda found: (F.size(found) == 2) & (F.try_element_at(F.get(found, 1), F.lit("end")) == end)
    parsed = F.transform(F.array(items), lambda found: F.when(whole(found), F.get(found, 0)))
    # As the one item of an exploded array a record is parsed once, however many filters and columns read its fields.
    return feed.withColumn("fields", F.explode(parsed))


def as_written(fields, value) -> Column:
    """``fields`` with fractions and exponents as they stand in ``value``: parsing turns 1.50 into 1.5 and 1e3 into 1000.0."""
    name = lambda key: F.concat(F.lit('"\\Q'), F.regexp_replace(key, r"\\E", r"\\E\\\\E\\Q"), F.lit(r'\E"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    text = lambda key: F.call_function("regexp_extract", F.col(value), name(key), F.lit(1))
    same = lambda key, parsed: text(key).try_cast("double") == parsed.try_cast("double")
    return F.transform_values(fields, lambda key, parsed: F.when(parsed.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$") & same(key, parsed), text(key)).otherwise(parsed))


def field(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(name))


def int_field(name: str, as_type: str = "long") -> Column:
    return integer_text(field(name)).try_cast(as_type)


def reject_reason() -> Column:
    """'empty', 'not_object', 'bad_time' or null (not a reject), in that order of precedence."""
    return (
        F.when(trimmed(F.coalesce(F.col("value"), F.lit(""))) == "", F.lit(EMPTY))
        .when(F.col("fields").isNull(), F.lit(NOT_OBJECT))
        .when(event_millis(field("chatCreateTime")).isNull(), F.lit(BAD_TIME))
    )


def typed_messages(parsed: DataFrame) -> DataFrame:
    """Typed chat rows from parsed accepted records (keeps the Kafka coordinates and time)."""
    return parsed.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        int_field("id").alias("id"), field("wxId").alias("wx_id"), field("talker").alias("talker"),
        int_field("type", "int").alias("type"), int_field("isSend", "int").alias("is_send"),
        event_millis(field("chatCreateTime")).alias("chat_create_time"), field("roomMsgWxId").alias("sender"),
        int_field("msgId").alias("msg_id"), int_field("msgSvrId").alias("msg_svr_id"),
        field("content").alias("content"),
        int_field("status", "int").alias("status"), field("talkerId").alias("talker_id"),
        field("msgSeq").alias("msg_seq"), field("createTime").alias("create_time"),
        field("updateTime").alias("update_time"),
    )


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed accepted messages, rejects with raw value and reason) of distinct records."""
    parsed = with_fields(distinct_records(feed)).withColumn("_reason", reject_reason())
    accepted = typed_messages(parsed.where(F.col("_reason").isNull()))
    rejects = parsed.where(F.col("_reason").isNotNull()).select(*FEED_COORDS, "value", F.col("_reason").alias("reason"))
    return accepted, rejects


def replay_from(feed: DataFrame, start="earliest") -> DataFrame:
    """Records a reader starting at ``start`` would see, unchanged and with repeats kept.

    ``start``: 'earliest' (everything), 'latest' (nothing already present), a ``datetime``
    (records with kafka_ts at or after it) or a dict partition -> first offset (unmapped
    partitions start at the earliest offset).
    """
    if start == "earliest":
        return feed
    if start == "latest":
        return feed.where(F.lit(False))
    if isinstance(start, datetime):
        return feed.where(F.col("kafka_ts") >= F.lit(start))
    if isinstance(start, dict):
        if not start:
            return feed
        m = F.create_map(*[x for p, o in start.items() for x in (F.lit(int(p)), F.lit(int(o)).cast("long"))])
        first = F.coalesce(F.try_element_at(m, F.col("kafka_partition")), F.lit(None).cast("long"))
        return feed.where(first.isNull() | (F.col("kafka_offset") >= first))
    raise ValueError(f"unknown start {start!r}")
