"""Topic and text sources.

``read_topic`` reads a Kafka topic as the raw chat records the jobs consume (``topic,
kafka_partition, kafka_offset, kafka_ts, value``). The start option applies only to a new
query: a restarted query resumes after the offsets in its checkpoint. It needs Spark's Kafka
connector on the classpath.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_start_options(start="latest") -> dict:
    """Reader options for a start: 'earliest', 'latest', a datetime, or {partition: offset}."""
    if start in ("earliest", "latest"):
        return {"startingOffsets": start}
    if isinstance(start, datetime):
        return {"startingTimestamp": str(int(start.timestamp() * 1000))}
    if isinstance(start, dict):
        raise ValueError("per-partition offsets need the topic name; use kafka_partition_offsets")
    raise ValueError(f"unknown start {start!r}")


def kafka_partition_offsets(topic: str, offsets: dict[int, int]) -> dict:
    """``startingOffsets`` JSON for explicit per-partition offsets (-2 means earliest)."""
    return {"startingOffsets": json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})}


def read_topic(spark: SparkSession, servers: str, topic: str, options: dict | None = None,
               stream: bool = True) -> DataFrame:
    """Records of a Kafka topic in the raw-feed layout, as a stream (default) or a batch."""
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """One row per text line (``value``), from files or, with ``stream``, a growing folder."""
    return spark.readStream.text(path) if stream else spark.read.text(path)


def register_views(spark: SparkSession, tables: str, names: list[str]) -> None:
    """Expose stored tables as temporary views under their names, for ``spark.sql``."""
    from eventide.sources.tables import read_table

    for name in names:
        read_table(spark, tables, name).createOrReplaceTempView(name)
