"""Wide keyed tables: cells put by row key, last write per cell wins.

A put is a row ``(row_key, cell, value, version)``. The latest snapshot keeps, per (row_key,
cell), the value with the largest version, an aggregate that merges partial results on the
map side, so a hot row key costs one small state per task. Applying the same puts twice, or in
another order, gives the same snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_puts(df: DataFrame, row_key: Column, cells: dict[str, Column], version: Sequence[Column]) -> DataFrame:
    """One put per row and non-null cell value: ``row_key, cell, value, version``."""
    entries = F.array(*[F.struct(F.lit(name).alias("cell"), col.cast("string").alias("value")) for name, col in cells.items()])
    puts = df.select(row_key.alias("row_key"), F.struct(*version).alias("version"), F.explode(entries).alias("_e"))
    return puts.where(F.col("_e.value").isNotNull()).select("row_key", F.col("_e.cell").alias("cell"),
                                                            F.col("_e.value").alias("value"), "version")


def latest_cells(puts: DataFrame) -> DataFrame:
    """Snapshot ``row_key, cell, value``: the value of the largest version per cell."""
    return puts.groupBy("row_key", "cell").agg(F.max_by("value", "version").alias("value"))


def lookup(keys: DataFrame, snapshot: DataFrame, cell: str, out: str) -> DataFrame:
    """Left lookup of one cell for each key: ``row_key, out`` (null when never written)."""
    c = snapshot.where(F.col("cell") == cell).select("row_key", F.col("value").alias(out))
    return keys.join(c, "row_key", "left")
