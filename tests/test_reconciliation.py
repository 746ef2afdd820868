import random

from eventide.operators.reconciliation import differences

SCHEMA = "day string, sender string, messages long"


def test_exactly_the_differing_keys(spark):
    rng = random.Random(1)
    rows = {(f"d{i % 5}" if i % 17 else None, f"s{i}" if i % 13 else None): rng.randrange(100) for i in range(2000)}
    other = dict(rows)
    changed = rng.sample(sorted(rows, key=str), 3)
    other[changed[0]] += 1
    del other[changed[1]]
    other[("d9", "new")] = 4
    table = lambda held: spark.createDataFrame([(*k, v) for k, v in held.items()], SCHEMA).repartition(4)
    want = {(*changed[0], rows[changed[0]], rows[changed[0]] + 1), (*changed[1], rows[changed[1]], None), ("d9", "new", None, 4)}
    for day in ("day", None):
        found = differences(table(rows), table(other), ["day", "sender"], "messages", "streamed", "recount", day=day)
        assert {tuple(r) for r in found.collect()} == want
    assert differences(table(rows), table(rows), ["day", "sender"], "messages", "a", "b", "day").count() == 0
    assert differences(table(rows).limit(0), table(other).limit(0), ["day", "sender"], "messages", "a", "b").count() == 0


def test_whole_comparison_computes_each_side_once(spark):
    runs = spark.sparkContext.accumulator(0)

    def computed(held):
        def rows(part):
            for r in part:
                runs.add(1)
                yield r

        return spark.createDataFrame(spark.sparkContext.parallelize(held, 2).mapPartitions(rows), SCHEMA)

    left = [("d1", "a", 1), ("d1", None, 2), (None, "b", 3), ("d2", "c", None), ("d2", "d", 4)]
    right = [("d1", "a", 1), ("d1", None, 5), (None, "b", 3), ("d3", "e", 6)]
    found = differences(computed(left), computed(right), ["day", "sender"], "messages", "streamed", "recount", once=True)
    assert {tuple(r) for r in found.collect()} == {("d1", None, 2, 5), ("d2", "d", 4, None), ("d3", "e", None, 6)}
    assert runs.value == len(left) + len(right)
