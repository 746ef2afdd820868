import random
import re
from collections import Counter

from eventide.llm import near_dedup

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def bag(text):
    words = [w.lower() for w in WORD.findall(text or "")]
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def classes(docs):
    """Brute force: link every pair by the exact similarity, then name each class by its smallest id."""
    parent = {i: i for i, _ in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    bags = [(i, bag(t)) for i, t in docs]
    for n, (i, x) in enumerate(bags):
        for j, y in bags[:n]:
            if x and y and sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                small, large = sorted((root(i), root(j)))
                parent[large] = small
    return {i: root(i) for i in parent}


def test_classes_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", "...", "Short text", "short TEXT!", "a a a a a a a a a a a a", "a " * 200, "a " * 190]
    for _ in range(12):  # made-up texts, each with copies edited more and more
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(30, 400))]
        texts.append(" ".join(words))
        for _ in range(12):
            words = [w if rng.random() > 0.008 else f"x{rng.randrange(10**6)}" for w in words]
            texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs + docs[:9]] + [(None, "lost", 0)], "doc_id long, text string, class_id int")
    found = near_dedup.near_duplicate_classes(rows).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: r.class_id for r in found} == classes(docs)
    kept = near_dedup.deduplicated(rows.filter("doc_id is not null"))
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == set(classes(docs).values())


def test_empty_table(spark):
    assert near_dedup.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
