"""Dealing rows to shards of near-equal size without separating the rows of a group.

Groups, largest first, each enter the shard that they fill most, which a balanced tree of free space
finds. Groups of one size go in runs: after the first, the same shard is still the tightest, until it is full. So
the plan needs only how many groups there are of each size, and rows never pass through the driver.
Different sizes are few: n of them take at least n * n / 2 bytes.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.staging import saved
from eventide.operators.ranking import global_positions
from eventide.operators.scans import blocked_running

#: A group with more than this share of all rows is one of at most as many, so their table can be broadcast.
LARGE_GROUPS = 1000
#: Rows of a shard that one task numbers at a time, as a power of two.
BLOCK_BITS = 20

#: A run of groups in falling order of size: their size, first place, place after the last, shard.
Run = tuple[int, int, int, int]


class FreeSpace:
    """Open shards by free space, in a search tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root: list | None = None
        self.priority = random.Random(0).random

    def add(self, free: int, shard: int) -> None:
        node = [(free, shard), self.priority(), None, None]
        below, above = _split(self.root, node[0])
        self.root = _joined(_joined(below, node), above)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the shard with the least free space that still holds ``size``."""
        below, above = _split(self.root, (size, -1))
        node = above
        while node and node[2]:
            node = node[2]
        if node:
            above = _split(above, (node[0][0], node[0][1] + 1))[1]
        self.root = _joined(below, above)
        return node[0] if node else None


def _split(node: list | None, key: tuple[int, int]) -> tuple[list | None, list | None]:
    """The parts of a tree below ``key`` and from it on."""
    if node is None:
        return None, None
    if node[0] < key:
        node[3], above = _split(node[3], key)
        return node, above
    below, node[2] = _split(node[2], key)
    return below, node


def _joined(below: list | None, above: list | None) -> list | None:
    """One tree of two whose keys don't overlap."""
    if below is None or above is None:
        return below or above
    if below[1] > above[1]:
        below[3] = _joined(below[3], above)
        return below
    above[2] = _joined(below, above[2])
    return above


def best_fit_decreasing(sizes: Sequence[tuple[int, int]], capacity: int, at_most: int | None = None) -> list[Run] | None:
    """Shards of ``capacity`` for groups given as ``(size, how many)`` in falling order of size.

    A group over the capacity has a shard of its own. None if that takes more than ``at_most`` shards.
    """
    space, opened, place, runs = FreeSpace(), 0, 0, []
    for size, count in sizes:
        while count:
            free, shard = space.take(size) or (max(capacity, size), opened)
            if shard == opened:
                opened += 1
                if at_most is not None and opened > at_most:
                    return None
            fit = min(count, free // size) if size else count
            runs.append((size, place, place + fit, shard))
            place, count = place + fit, count - fit
            space.add(free - fit * size, shard)
    return runs


def evened_out(sizes: Sequence[tuple[int, int]], shards: int, precision: float = 1e-5) -> list[Run]:
    """Runs over at most ``shards`` shards whose largest is as small as best fit can make it, up to ``precision``.

    A group over the even share of what is left has a shard of its own."""
    total, left, alone, rest = sum(s * n for s, n in sizes), shards, [], list(sizes)
    while rest and left > 1 and rest[0][0] * left > total:
        size, count = rest[0]
        alone.append((size, len(alone), len(alone) + 1, shards - left))
        rest[0:1] = [(size, count - 1)] if count > 1 else []
        total, left = total - size, left - 1
    if not rest:
        return alone
    low = max(rest[0][0], -(-total // left))
    step = max(1, int(low * precision))
    high, runs = low, best_fit_decreasing(rest, low, left)
    while runs is None:
        low, high = high, high + step
        step *= 2
        runs = best_fit_decreasing(rest, high, left)
    while high - low > max(1, int(high * precision)):
        middle = (low + high) // 2
        tried = best_fit_decreasing(rest, middle, left)
        low, high, runs = (middle, high, runs) if tried is None else (low, middle, tried)
    return alone + [(size, first + len(alone), end + len(alone), shard + len(alone)) for size, first, end, shard in runs]


def sharded(rows: DataFrame, group: Sequence[str], size: str, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the row's place in its shard from 0 without gaps.

    Give either ``shards``, to spread the column ``size`` evenly over that many, or ``capacity``, to
    fill as few shards of that total size as best fit needs. Rows equal in the columns ``group``, nulls included, stay
    together, so a group larger than an even share makes its shard larger. Repeated rows count one by one; a
    null or negative size counts as 0. Input columns called ``shard`` or ``slot`` are replaced.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    spark = rows.sparkSession
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    # 128 bits name a group, null values included.
    keys = [F.xxhash64(F.lit(i), *(F.struct(F.col(c).isNull(), F.col(c)) for c in group)).alias(f"_key{i}") for i in range(2)]
    held = saved(rows.select(*own, F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("_size"), *keys), "rows")
    key = ["_key0", "_key1"]
    groups = held.groupBy(*key).agg(F.sum("_size").alias("_total"), F.count("*").alias("_rows"))
    groups = global_positions(groups, [F.col("_total").desc(), *map(F.col, key)], "_place")
    sizes = [(r["_total"], r["n"]) for r in groups.groupBy("_total").agg(F.count("*").alias("n")).orderBy(F.desc("_total")).toLocalIterator()]
    runs = evened_out(sizes, shards) if shards is not None else best_fit_decreasing(sizes, capacity)
    plan = spark.createDataFrame(runs, "size long, first long, end long, shard int")
    fits = (F.col("_total") == F.col("size")) & (F.col("_place") > F.col("first")) & (F.col("_place") <= F.col("end"))
    groups = saved(groups.join(F.broadcast(plan), fits).select(*key, "_rows", "shard"), "groups")

    # Rows of large groups find their shard where they are; all others meet their group in a join.
    large = groups.filter(F.col("_rows") * LARGE_GROUPS > held.count())
    small = groups.join(F.broadcast(large.select(*key)), key, "left_anti")
    here = held.join(F.broadcast(large), key)
    there = held.join(F.broadcast(large.select(*key)), key, "left_anti").join(small.hint("merge"), key)
    placed = here.select(*own, "shard").union(there.select(*own, "shard")).withColumn("_at", F.monotonically_increasing_id())
    placed = saved(placed, "placed").withColumn("_block", F.shiftright("_at", BLOCK_BITS))
    numbered = blocked_running(placed, ["shard"], [F.col("_at")], "_block", F.lit(1).cast("long"), "slot", "sum", "rows_before")
    return numbered.select(*own, "shard", "slot")
