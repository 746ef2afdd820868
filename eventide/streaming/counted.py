"""Count windows on streams: at every so many rows of a key, its last rows.

A stateful operator (``transformWithStateInPandas``): each key keeps how many rows it has had, and its last
values as a ring in list state. Windows go by the rows' order, not by batches, so results are the
same however the stream is cut. A micro-batch brings a key's rows together once; set the source's
limit per trigger to bound it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

WINDOWS = "key string, number long, at long, last array<long>"


class LastRows(StatefulProcessor):
    def __init__(self, every: int, size: int):
        self.every, self.size = every, size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "n long")
        self.ring = handle.getListState("ring", "value long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["first", "second"], kind="stable")
        seen = int(self.seen.get()[0]) if self.seen.exists() else 0
        values = [int(v[0]) for v in self.ring.get()] if self.ring.exists() else []
        held = len(values)
        values += batch["value"].astype("int64").tolist()
        at = batch["at"].astype("int64").tolist()
        out = []
        for i in range(len(at)):
            if (seen + i + 1) % self.every == 0:
                end = held + i + 1
                out.append((key[0], seen + i + 1, at[i], values[max(0, end - self.size) : end]))
        self.seen.update((seen + len(at),))
        self.ring.put([(v,) for v in values[-self.size :]])
        yield pd.DataFrame(out, columns=["key", "number", "at", "last"])

    def close(self) -> None:
        pass


def count_windows(rows: DataFrame, every: int, size: int) -> DataFrame:
    """For every ``every``-th row of a key in a stream, the values of its last ``size`` rows.

    ``rows`` have ``key`` (string), the order ``first`` and ``second``, ``value`` and ``at`` (longs, never
    null). The result has ``key``, the row's ``number`` from 1, its ``at``, and ``last``, the oldest first. Needs the RocksDB
    state store provider.
    """
    own = rows.select("key", *(F.col(c).cast("long").alias(c) for c in ("first", "second", "value", "at")))
    return own.groupBy("key").transformWithStateInPandas(LastRows(every, size), WINDOWS, "Append", "None")
