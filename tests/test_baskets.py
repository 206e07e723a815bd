import itertools
import random
from collections import Counter, defaultdict

import pytest

from ordermill.plans import baskets
from tests.helpers import assert_same_rows, duck


def test_pairs_match_the_statement(spark, odd):
    assert_same_rows(baskets.parts_bought_together(spark, odd).collect(), duck(odd).sql(baskets.PARTS_BOUGHT_TOGETHER_SQL).fetchall())


@pytest.mark.parametrize("min_orders, most_parts", [(1, 1000), (2, 4), (2, 1), (3, 6), (5, 4)])
def test_large_orders_keep_every_frequent_pair(spark, min_orders, most_parts):
    dice, orders = random.Random(9), defaultdict(set)
    for order in range(60):
        orders[order].update(dice.sample(range(25), dice.choice([1, 2, 3, 5, 12])))
    items = spark.createDataFrame([(order, part) for order, parts in orders.items() for part in parts], "order long, part long")
    expected = Counter(pair for parts in orders.values() for pair in itertools.combinations(sorted(parts), 2))
    got = [tuple(row) for row in baskets.pairs_together(items, min_orders, most_parts).collect()]
    assert sorted(got) == sorted((a, b, n) for (a, b), n in expected.items() if n >= min_orders)


def test_rare_parts_form_no_pairs(spark, monkeypatch):
    formed = []
    pairs = baskets._pairs
    monkeypatch.setattr(baskets, "_pairs", lambda items: formed.append({row.part for row in items.collect()}) or pairs(items))
    items = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 4)], "order long, part long")
    assert [tuple(row) for row in baskets.pairs_together(items, 2).collect()] == [(1, 2, 2)]
    assert formed == [{1, 2}]
