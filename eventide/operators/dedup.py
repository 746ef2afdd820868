"""Removal of re-delivered rows.

Re-deliveries are exact copies of one record, so distinct rows are distinct records. With the id
among the columns this is a hash aggregate without values: one shuffle on a near-unique key, which
spreads evenly however skewed the other columns are, and no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key; the input must hold identical copies per key."""
    return df.dropDuplicates(list(keys))


def unique_messages(df: DataFrame, columns: Sequence[str] | None = None, require_time: bool = True) -> DataFrame:
    """Chat messages with one row per ``id``.

    ``columns`` prunes before the shuffle (``id`` is always kept). With ``require_time`` rows
    without ``chatCreateTime`` are left out first, so the filter reaches the Parquet scan.
    """
    if require_time:
        df = df.where(F.col("chatCreateTime").isNotNull())
    if columns is not None:
        keep = ["id"] + [c for c in columns if c != "id"]
        df = df.select(*keep)
    return df.distinct()
