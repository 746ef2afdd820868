import numpy as np

from eventide.llm.vector_dedup import near_duplicate_vectors


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base] + [base[:20] + rng.normal(size=(20, 16)) * s for s in (0.05, 0.1, 0.2, 0.3)] + [base[:5], base[:5] * 3])
    labels = rng.integers(0, 3, len(vectors))
    labels[40:120] = np.tile(labels[:20], 4)
    rows = [(i, v.tolist(), int(k), 1) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [0.0] * 15]
    odd_rows = [(1000 + i, v, 1, 1) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, 1), (2001, [1.0, 2.0], 1, 1), (2002, [1.0, 2.0], 1, 1)]
    table = spark.createDataFrame(rows + odd_rows + rows[:3] + [(None, vectors[0].tolist(), 1, 1)], "vec_id long, embedding array<double>, label int, n_links int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(near, False)
    component = np.arange(len(vectors))
    for _ in vectors:
        component = np.minimum(component, np.where(near, component[None], len(vectors)).min(axis=1))
    expected = {i: (int(near[i].sum()), int(c), bool(c == i)) for i, c in enumerate(component)}
    expected |= {i: (0, i, True) for i in (*range(1000, 1006), 2000)} | {2001: (1, 2001, True), 2002: (1, 2001, False)}
    assert near.sum() > 40 and found == expected
    assert near_duplicate_vectors(table.limit(0)).count() == 0
