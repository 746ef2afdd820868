"""Patterns of busy keys: results must not depend on where a key is cut, and its chunks must stay small."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.sequences import idle_runs, next_within, row_chunks, runs_within


@pytest.fixture(scope="module")
def clustered():
    """Rows whose times cluster in a few seconds of one day, with ties, for busy and quiet keys."""
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = rng.choice(["busy"] * 8 + ["other", None])
        at = int(rng.choice([rng.gauss(50_000, 300), rng.gauss(54_000, 40), rng.uniform(0, 86_400_000)]))
        rows.append((i, key, at))
    return rows


def by_key(rows):
    held = {}
    for i, key, at in sorted(rows, key=lambda r: (r[2], r[0])):
        held.setdefault(key, []).append((at, i))
    return held.values()


@pytest.mark.parametrize("rows_per_chunk", [7, 100, 1 << 20])
def test_patterns_equal_a_plain_scan(spark, clustered, rows_per_chunk):
    df = spark.createDataFrame(clustered, "id long, key string, ms long").repartition(5)
    runs = {r.id: [m.id for m in r.members] if r.complete else None for r in runs_within(df, ["key"], "ms", "id", 10, 60, rows_per_chunk).collect()}
    nexts = {r.id: r.next_id for r in next_within(df, ["key"], "ms", "id", 5, rows_per_chunk).collect()}
    running = {r.id: r.running for r in idle_runs(df, ["key"], "ms", "id", 3, rows_per_chunk).collect()}
    want_runs, want_nexts, want_running = {}, {}, {}
    for rows in by_key(clustered):
        count = 0
        for k, (at, i) in enumerate(rows):
            run = rows[k : k + 10]
            want_runs[i] = [j for _, j in run] if len(run) == 10 and run[-1][0] - at < 60 else None
            want_nexts[i] = rows[k + 1][1] if k + 1 < len(rows) and rows[k + 1][0] - at < 5 else None
            count = 1 if k == 0 or at - rows[k - 1][0] >= 3 else count + 1
            want_running[i] = count
    assert runs == want_runs and any(runs.values())
    assert nexts == want_nexts and running == want_running


def test_more_rows_make_more_chunks_not_larger_ones(spark, clustered):
    df = spark.createDataFrame(clustered, "id long, key string, ms long")
    for times in (1, 10):
        more = df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(times)))).withColumn("ms", F.col("ms") * times + F.col("copy"))
        sizes = [r["count"] for r in row_chunks(more, ["key"], "ms", 200)[0].where("key = 'busy'").groupBy("_chunk").count().collect()]
        assert max(sizes) < 400 and len(sizes) > 9 * times
