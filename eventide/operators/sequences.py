"""Ordered event patterns per key: bursts, next-event pairs, session runs.

A window over a key would put a busy key in one task. Keys with many rows are cut into chunks instead, at
quantiles of their rows' times, so the chunks hold about as many rows each wherever the rows cluster. A
pattern that starts near the end of a chunk needs the few rows behind the cut: these come from a
small table with one row for each chunk, never from copies of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.scans import _null_safe_join

ROWS_PER_CHUNK = 1 << 20
#: Quantiles that a key's cuts are chosen from; a key has at most this many chunks and one more.
QUANTILES = 1023


def row_chunks(df: DataFrame, key_cols: Sequence[str], ms_col: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> tuple[DataFrame, bool]:
    """``df`` with ``_chunk``, which never falls as a key's time rises, and whether any key has several chunks.

    Rows of a key with the same time share a chunk. At most one key in ``rows_per_chunk`` rows is busy, so
    the table of cuts is small at any size."""
    keys = list(key_cols)
    busy = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_chunk)
    found = busy.collect()
    if not found:
        return df.withColumn("_chunk", F.lit(0)), False
    busy = df.sparkSession.createDataFrame(found, busy.schema)
    shares = F.array(*[F.lit(i / (QUANTILES + 1)) for i in range(1, QUANTILES + 1)])
    held = _null_safe_join(df.select(*keys, ms_col), F.broadcast(busy), keys).where(F.col("_n").isNotNull())
    cuts = held.groupBy(*keys, "_n").agg(F.percentile_approx(ms_col, shares, 10 * QUANTILES).alias("_q"))
    step = F.greatest(F.floor(F.lit((QUANTILES + 1) * rows_per_chunk) / F.col("_n")), F.lit(1)).cast("int")
    cuts = cuts.select(*keys, F.array_distinct(F.filter("_q", lambda q, i: F.pmod(i + 1, step) == 0)).alias("_cuts"))
    chunked = _null_safe_join(df, F.broadcast(cuts), keys)
    number = F.size(F.filter("_cuts", lambda cut: cut <= F.col(ms_col)))
    return chunked.withColumn("_chunk", F.coalesce(number, F.lit(0))).drop("_cuts"), True


def _behind_cuts(chunked: DataFrame, keys: list[str], row: Column, count: int) -> DataFrame:
    """For every chunk, the key's next ``count`` rows behind it as ``_after``."""
    heads = top_n(chunked.select(*keys, "_chunk", row.alias("_row")), [*keys, "_chunk"], [F.col("_row")], count, rank_col="_r")
    heads = heads.groupBy(*keys, "_chunk").agg(F.sort_array(F.collect_list("_row")).alias("_head"))
    later = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(1, count)
    return heads.select(*keys, "_chunk", F.slice(F.flatten(F.collect_list("_head").over(later)), 1, count).alias("_after"))


def _followed(df: DataFrame, key_cols: Sequence[str], ms_col: str, id_col: str, count: int, rows_per_chunk: int) -> DataFrame:
    """``df`` with ``_run``: the row and up to ``count`` next ones of its key as ``(ms, id)`` structs."""
    keys = list(key_cols)
    row = F.struct(F.col(ms_col).alias("ms"), F.col(id_col).alias("id"))
    chunked, cut = row_chunks(df, keys, ms_col, rows_per_chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(F.col(ms_col), F.col(id_col)).rowsBetween(0, count)
    framed = chunked.withColumn("_run", F.collect_list(row).over(w))
    if cut:
        framed = _null_safe_join(framed, _behind_cuts(chunked, keys, row, count), [*keys, "_chunk"])
        framed = framed.withColumn("_run", F.slice(F.concat("_run", F.coalesce("_after", F.slice("_run", 1, 0))), 1, count + 1)).drop("_after")
    return framed.drop("_chunk")


def runs_within(df: DataFrame, key_cols: Sequence[str], ms_col: str, id_col: str, length: int, span_ms: int,
                rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """For every row, whether it starts a run of ``length`` consecutive rows of its key (in
    (time, id) order) whose last row is strictly under ``span_ms`` later.

    Returns the input columns plus ``complete`` (bool) and ``members``, the run's
    ``(id, ms)`` structs in order (null when incomplete). Null key values equal each other.
    """
    framed = _followed(df, key_cols, ms_col, id_col, length - 1, rows_per_chunk)
    complete = (F.size("_run") == length) & ((F.element_at("_run", length)["ms"] - F.col(ms_col)) < F.lit(span_ms))
    members = F.transform("_run", lambda r: F.struct(r["id"].alias("id"), r["ms"].alias("ms")))
    return framed.withColumn("complete", complete).withColumn("members", F.when(complete, members)).drop("_run")


def next_within(df: DataFrame, key_cols: Sequence[str], ms_col: str, id_col: str, span_ms: int,
                rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Each row with the next row of its key (in (time, id) order) when that row is strictly under
    ``span_ms`` later: adds ``next_id`` and ``next_ms`` (null when there is none)."""
    framed = _followed(df, key_cols, ms_col, id_col, 1, rows_per_chunk).withColumn("_next", F.get("_run", 1))
    ok = (F.col("_next.ms") - F.col(ms_col)) < F.lit(span_ms)
    return framed.withColumn("next_id", F.when(ok, F.col("_next.id"))).withColumn("next_ms", F.when(ok, F.col("_next.ms"))).drop("_run", "_next")


def idle_runs(df: DataFrame, key_cols: Sequence[str], ms_col: str, id_col: str, gap_ms: int,
              rows_per_chunk: int = ROWS_PER_CHUNK, out: str = "running") -> DataFrame:
    """Running count per key that restarts after ``gap_ms`` or more without a row.

    Within a chunk the count is the row's distance from the latest restart. Rows before a chunk's first
    restart go on counting from the chunk before, whose number comes from the table of chunks.
    """
    keys = list(key_cols)
    chunked, cut = row_chunks(df, keys, ms_col, rows_per_chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(F.col(ms_col), F.col(id_col))
    rows = chunked.withColumn("_gap", F.col(ms_col) - F.lag(ms_col).over(w)).withColumn("_pos", F.row_number().over(w).cast("long"))
    restart = F.when(F.col("_gap") >= F.lit(gap_ms), F.col("_pos"))
    rows = rows.withColumn("_last", F.max(restart).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    own = F.col("_pos") - F.coalesce("_last", F.lit(1)) + 1
    if not cut:
        return rows.withColumn(out, own).drop("_chunk", "_gap", "_pos", "_last")
    # By chunk: its times, and its row count up to the end, since the latest restart in it or in all.
    ends = rows.groupBy(*keys, "_chunk").agg(
        F.min(ms_col).alias("_from"), F.max(ms_col).alias("_to"), F.count(F.lit(1)).alias("_n"), F.max("_last").alias("_last"))
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    ends = ends.withColumn("_joined", F.coalesce(F.col("_from") - F.lag("_to").over(by_chunk) < F.lit(gap_ms), F.lit(False)))
    ends = ends.withColumn("_before", F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # The key-wide position of the latest restart up to each chunk's end, and up to its start.
    start = F.coalesce(F.col("_before") + F.col("_last"), F.when(~F.col("_joined"), F.col("_before") + 1))
    ends = ends.withColumn("_start", start).withColumn("_open", F.max("_start").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)))
    carry = ends.select(*keys, "_chunk", F.when(F.col("_joined"), F.col("_before") + 1 - F.col("_open")).otherwise(0).alias("_carried"))
    rows = _null_safe_join(rows, carry, [*keys, "_chunk"])
    return rows.withColumn(out, own + F.when(F.col("_last").isNull(), F.col("_carried")).otherwise(0)) \
        .drop("_chunk", "_gap", "_pos", "_last", "_carried")
