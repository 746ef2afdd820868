"""Publishing records to a topic or a folder, and printing a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_kafka(records: DataFrame, servers: str, topic: str, key_col: str = "id") -> None:
    """Write ``(key_col, value)`` records to a Kafka topic (batch); needs the Kafka connector."""
    (records.selectExpr(f"CAST({key_col} AS STRING) AS key", "value")
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_folder(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write the ``value`` text of each record as one line in files under ``path``."""
    records.select("value").write.mode(mode).text(path)


def print_stream(rows: DataFrame, mode: str = "update", truncate: bool = False):
    """Print a streaming result to the console (debugging)."""
    return rows.writeStream.format("console").outputMode(mode).option("truncate", str(truncate).lower()).start()
