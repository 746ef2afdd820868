import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm import sharding


def one_by_one(sizes, capacity):
    """What best fit decreasing puts into each bin, every item by itself into the fullest bin that holds it."""
    held = []
    for size in sorted(sizes, reverse=True):
        fits = [(-h, i) for i, h in enumerate(held) if h + size <= max(capacity, h)]
        if fits:
            held[min(fits)[1]] += size
        else:
            held.append(size)
    return held


def filled(runs):
    total = Counter()
    for size, first, end, shard in runs:
        total[shard] += size * (end - first)
    return total


def test_runs_equal_best_fit_item_by_item():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 2, 3, 5, 8, 13, 40]) for _ in range(rng.randrange(1, 60))]
        counted = sorted(Counter(sizes).items(), reverse=True)
        runs = sharding.best_fit_decreasing(counted, 21)
        assert [end for *_, end, _ in runs][-1] == len(sizes)
        assert sorted(filled(runs).values()) == sorted(one_by_one(sizes, 21))


def test_shards_are_even_and_groups_whole(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(400), rng.randrange(1, 3000), "x") for i in range(3000)]
    rows += [(5000 + i, 1000, 700, None) for i in range(1500)]  # a group with a third of all rows
    rows += [(None, None, None, None), (7, None, 5, ""), (7, None, 5, ""), (8, 1, -4, "")]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id long, g int, size long, slot string").repartition(7), ["g"], "size", shards=8)
    assert found.columns == ["doc_id", "g", "size", "shard", "slot"]
    got = found.collect()
    assert Counter((r[0], r[1], r[2]) for r in got) == Counter(r[:3] for r in rows)
    shard_of, slots, bytes_of = defaultdict(set), defaultdict(list), Counter()
    for r in got:
        shard_of[r.g].add(r.shard)
        slots[r.shard].append(r.slot)
        bytes_of[r.shard] += max(r["size"] or 0, 0)
    assert all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    large = next(iter(shard_of[1000]))
    rest = [bytes_of[s] for s in range(8) if s != large]
    assert bytes_of[large] == 1500 * 700 and max(rest) - min(rest) < 0.01 * max(rest)


def test_capacity_and_empty_table(spark):
    rows = spark.range(100).select("id", F.lit(30).alias("size"))
    found = sharding.sharded(rows, ["id"], "size", capacity=100).groupBy("shard").count().collect()
    assert sorted(r["count"] for r in found) == [1] + [3] * 33
    assert sharding.sharded(rows.limit(0), ["id"], "size", shards=4).count() == 0
    with pytest.raises(ValueError):
        sharding.sharded(rows, ["id"], "size")
