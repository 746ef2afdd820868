import hashlib
import random

from eventide.llm import repeats


def expected(docs):
    """Brute force over every string of 50 bytes."""
    first = {}
    texts = [(i, (t or "").encode()) for i, t in docs]
    for i, t in texts:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(i, first.get(t[k:k + 50], i))
    out = set()
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone[k:k + 50] = [True] * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.add((i, len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdéö") for _ in range(rng.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (6, 9, 12, 40, 200)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 400, "ab" * 300, "ab" * 301]
    for _ in range(60):  # made-up texts that share passages
        texts.append(" ".join(rng.choice(passages) if rng.random() < 0.1 else word() for _ in range(rng.randrange(5, 120))))
    texts += [texts[9], texts[9][:-1], "y" + texts[9], texts[20][30:200]]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    rows = spark.createDataFrame([(i, t, "z") for i, t in docs], "doc_id long, text string, names string")
    assert {tuple(r) for r in repeats.without_repeats(rows.repartition(3)).collect()} == expected(docs)


def test_repeated_rows_and_empty_table(spark):
    text = "A passage that is long enough to be found again in another document of the table."
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in repeats.without_repeats(rows).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert repeats.without_repeats(rows.limit(0)).count() == 0
