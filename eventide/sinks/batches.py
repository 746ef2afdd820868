"""Idempotent writes keyed by batch id, without deleting anything.

Every attempt at writing batch ``n`` goes to a new folder ``batch_id=<n>/attempt=<time>``.
Spark marks a finished write with ``_SUCCESS``; readers take, per batch, the newest committed
attempt. A batch replayed after a failure therefore replaces what that batch contributed, an
interrupted attempt is never read, and no file is ever removed. Superseded attempts can be
dropped by copying the committed ones to a new table (:func:`copy_committed`).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a new attempt of batch ``batch_id`` of the table at ``path``."""
    target = f"{path.rstrip('/')}/batch_id={int(batch_id)}/attempt={time.time_ns()}"
    writer = df.write.mode("errorifexists")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(target)


def committed_batches(spark: SparkSession, path: str, only: int | None = None) -> dict[int, str]:
    """batch id -> folder of its newest committed attempt; lists one batch's folder if it is the ``only`` one asked for."""
    fs, root, jvm = _path(spark, path)
    if not fs.exists(root):
        return {}
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/batch_id={'*' if only is None else only}/attempt=*/_SUCCESS")) or []
    best: dict[int, tuple[int, str]] = {}
    for status in found:
        attempt_dir = status.getPath().getParent()
        attempt = int(attempt_dir.getName().split("=", 1)[1])
        batch = int(attempt_dir.getParent().getName().split("=", 1)[1])
        if batch not in best or attempt > best[batch][0]:
            best[batch] = (attempt, attempt_dir.toString())
    return {b: d for b, (_, d) in best.items()}


def read_batches(spark: SparkSession, path: str, schema: str | None, before: int | None = None,
                 only: int | None = None) -> DataFrame:
    """Committed batches of a table with a ``batch_id`` column (ids below ``before``, or just ``only``).

    ``schema`` declares the data columns; None reads the schema the table's files carry (the
    table must then have at least one committed batch)."""
    dirs = committed_batches(spark, path, only)
    chosen = [d for b, d in sorted(dirs.items()) if before is None or b < before]
    reader = spark.read.option("basePath", path.rstrip("/"))
    if schema is None:
        return reader.parquet(*chosen).drop("attempt")
    full = schema + ", batch_id long, attempt long"
    if not chosen:
        return spark.createDataFrame([], full).drop("attempt")
    return reader.schema(full).parquet(*chosen).drop("attempt")


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(committed_batches(spark, path))


def copy_committed(spark: SparkSession, path: str, target: str, schema: str) -> None:
    """Copy the committed content of a batch table to a new table (one attempt per batch)."""
    for b, d in sorted(committed_batches(spark, path).items()):
        part = spark.read.schema(schema).parquet(d)
        write_batch(part, target, b)
