import random

from pyspark.sql import functions as F

from eventide.llm.mixture import leaf_budgets, mixed


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [(["a", "x"], 100), (["a", "y"], 1000), (["b", "x"], 1000), (["b", "y"], 1000)], "path array<string>, tokens long")
    targets = spark.createDataFrame([(["a"], 1.0), (["b"], 1.0)] + [([d, s], 1.0) for d in "ab" for s in "xy"], "path array<string>, weight double")
    budget = lambda total, **k: {"".join(r.path): round(r.budget, 6) for r in leaf_budgets(leaves, 2, total, targets=targets, **k).collect()}
    assert budget(1000, max_epochs=1) == {"ax": 100, "ay": 400, "bx": 250, "by": 250}
    assert budget(3000, max_epochs=1) == {"ax": 100, "ay": 1000, "bx": 950, "by": 950}
    assert budget(99999, max_epochs=2) == {"ax": 200, "ay": 2000, "bx": 2000, "by": 2000}


def test_budgets_are_met_by_seeded_prefixes(spark):
    rows = [(i, "w " * 10, "hot" if i % 3 else f"s{i % 9}") for i in range(3000)] + [(5000, None, "hot"), (5001, "", None), (5002, "a b", None), (5002, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("epochs", F.lit("z"))
    found = mixed(docs, [F.lit("web"), F.col("source")], total=12000, evenness=1.0, max_epochs=2)
    assert found.columns == docs.columns
    taken = {r.source: r.n for r in found.groupBy("source").agg(F.sum(F.col("epochs") * F.size(F.split(F.trim("text"), " "))).alias("n")).collect()}
    share = (12000 - 8) / 4
    assert taken[None] == 8
    assert all(share <= taken[s] < share + 10 for s in ("hot", "s0", "s3", "s6"))
    again = mixed(docs.repartition(7), [F.lit("web"), F.col("source")], total=12000, evenness=1.0, max_epochs=2)
    assert sorted((r.doc_id, r.epochs) for r in again.collect()) == sorted((r.doc_id, r.epochs) for r in found.collect())
    assert mixed(docs.limit(0), [F.col("source")]).count() == 0


def test_budgets_equal_a_plain_division(spark):
    rng = random.Random(4)
    leaves = {(d, l, s): rng.randrange(1, 1000) for d in "abc" for l in "xyz" for s in "12345" if rng.random() < 0.7}
    targets = {p: rng.choice([0.0, 1.0, 2.0, 5.0]) for p in [("a",), ("b",), ("a", "x"), ("b", "y"), ("c", "z"), ("c", "x", "1")]}

    def divided(path, total):
        """Shares of ``total`` among the leaves below ``path``: what a child can't use goes to its siblings again."""
        if path in leaves:
            return {path: total}
        below = {p[: len(path) + 1] for p in leaves if p[: len(path)] == path}
        size = {c: sum(n for p, n in leaves.items() if p[: len(c)] == c) for c in below}
        weight = {c: targets.get(c, size[c] ** 0.7) for c in below}
        share, open_ = dict.fromkeys(below, 0.0), {c for c in below if weight[c] > 0}
        while open_:
            left = total - sum(share[c] for c in below if c not in open_)
            part = {c: left * weight[c] / sum(weight[o] for o in open_) for c in open_}
            full = {c for c in open_ if part[c] >= 2 * size[c]}
            share |= {c: 2 * size[c] for c in full} if full else part
            open_ = open_ - full if full else set()
        return {p: b for c in below for p, b in divided(c, share[c]).items()}

    table = spark.createDataFrame([(list(p), n) for p, n in leaves.items()], "path array<string>, tokens long")
    weights = spark.createDataFrame([(list(p), w) for p, w in targets.items()], "path array<string>, weight double")
    for total in (500.0, 9000.0, 60000.0):
        found = {tuple(r.path): r.budget for r in leaf_budgets(table, 3, total, 2, weights).collect()}
        want = divided((), total)
        assert found.keys() == want.keys() and all(abs(found[p] - want[p]) < 1e-6 * total for p in want)
