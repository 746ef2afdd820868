import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives as h


def plainly(rows, anchor, positives=5, negatives=3):
    """The same from every pair of vectors."""
    sound = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            sound[i] = (label, [math.floor(256 * x) for x in v])
    score = lambda a, b: sum(x * y for x, y in zip(sound[a][1], sound[b][1]))
    out = set()
    for a in filter(anchor, sound):
        near = [b for b in sound if len(sound[b][1]) == len(sound[a][1])]
        best = sorted((-score(a, b), b) for b in near if b != a and sound[b][0] == sound[a][0])[:positives]
        others = sorted((-score(a, b), b) for b in near if sound[b][0] != sound[a][0])
        for p, positive in best:
            fitting = [(s, b) for s, b in others if 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(a, positive, rank + 1, b, -p, -s) for rank, (s, b) in enumerate(fitting[:negatives])}
    return out


@pytest.mark.parametrize("block", [4, 1024])
def test_equals_all_pairs(spark, monkeypatch, block):
    rng = random.Random(1)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    near = lambda c: [np.float32(x + rng.gauss(0, 0.3)).item() for x in c]
    rows = [(i, near(rng.choice(centres)), rng.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 3) for i in range(60)]  # copies: ties everywhere
    rows += [(500, None, 1), (510, [], 1), (520, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (530, [math.nan] * 6, 1), (540, [math.inf] * 6, 0)]
    rows += [(550, near(centres[0]), None), (560, [2.0, 1.0], 1), (570, [2.0, 1.5], 1), (580, [1.0, 1.0], 2), (590, [0.0] * 6, 2), (None, near(centres[0]), 1)]
    rows += [(600, [3e6, -2e6, 1e6, 0.0, 5.0, 1.0], 1), (610, [3e6, -2e6, 1e6, 1.0, 0.0, 1.0], 1), (620, [2e6, -2e6, 1e6, 1.0, 0.0, 1.0], 2)]
    monkeypatch.setattr(h, "SLICE_LEAST", 100)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    # Cut blocks where the workers do it, not only here.
    cut = h._blocks
    monkeypatch.setattr(h, "_blocks", lambda batches: cut(b.slice(i, block) for b in batches for i in range(0, b.num_rows, block)))
    found = h.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == plainly(rows, lambda i: i % 10 == 0)
    assert h.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dims)))
        order = [bytes(k) for k in h.hilbert_order(cells, bits)]
        assert len(set(order)) == len(cells)
        walk = cells[sorted(range(len(cells)), key=order.__getitem__)]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
