"""A versioned keyed table on Parquet: puts are appended per batch, reads resolve the latest.

``put`` writes cell puts as batch ``n`` (idempotent per batch id, see
:mod:`eventide.sinks.batches`). ``snapshot`` keeps the value with the largest (version, batch)
per (row_key, cell). ``compact`` writes the snapshot to a new location so reads stay cheap as
batches accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.batches import read_batches, table_exists, write_batch


def put(puts: DataFrame, path: str, batch_id: int) -> None:
    """Write puts ``row_key, cell, value, version`` of one batch (the table is created if missing)."""
    write_batch(puts, path, batch_id)


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest put of each cell with its version, whatever the order in which batches came."""
    newest = F.max_by(F.struct("value", "version"), F.struct("version", "batch_id")).alias("_put")
    return read_batches(spark, path, None).groupBy("row_key", "cell").agg(newest).select("row_key", "cell", "_put.*")


def snapshot(spark: SparkSession, path: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], "row_key string, cell string, value string")
    return _latest(spark, path).drop("version")


def compact(spark: SparkSession, path: str, target: str) -> None:
    """Write the current cells, with their versions, as a single batch table at a new location ``target``."""
    write_batch(_latest(spark, path), target, 0)
