import itertools
import random
from collections import Counter

import pytest

from eventide.plans import shop
from tests.tables import write_tables

BEHAVIOR = "userId long, itemId long, categoryId int, behavior string, timestamp long"


def expected(buys, n):
    baskets = {}
    for user, item in buys:
        if user is not None and item is not None:
            baskets.setdefault(user, set()).add(item)
    buyers = Counter(pair for items in baskets.values() for pair in itertools.permutations(items, 2))
    others = {}
    for (item, other), count in buyers.items():
        others.setdefault(item, []).append((-count, other))
    return sorted((item, rank, other, -count) for item, found in others.items() for rank, (count, other) in enumerate(sorted(found)[:n], 1))


@pytest.mark.parametrize("busy_items", [0, 3, 8, 1000])
def test_busy_buyers_count_like_all_others(spark, tmp_path, busy_items):
    draw = random.Random(5)
    buys = [(user, int(draw.paretovariate(0.6)) % 40) for user in range(1, 25) for _ in range(60 // user)]
    buys += buys[:9] + [(None, 1), (None, 2), (1, None)]
    tables = write_tables(spark, tmp_path, {"user_behavior": ([(u, i, 1, "buy", 1) for u, i in buys], BEHAVIOR)})
    found = shop.bought_together(spark, tables, n=3, busy_items=busy_items).collect()
    assert sorted(map(tuple, found)) == expected(buys, 3)
