"""Items bought together, with baskets of every size."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import permutations

import pytest

from basketry.operators import baskets
from basketry.schema import PURCHASE_SCHEMA


@pytest.mark.parametrize(("large", "block"), [(1000, 2000), (10, 40), (1, 7)])
def test_equal_to_counting_every_pair(spark, monkeypatch, large, block):
    monkeypatch.setattr(baskets, "BLOCK_ITEMS", block)
    monkeypatch.setattr(baskets, "PART_ROWS", 300)
    rng = random.Random(1)
    # Made-up purchases: many small baskets, one buyer with large ones, and one basket of every item.
    bought = [(rng.randint(1, 60), rng.randint(1, 30), rng.randint(1, 3)) for _ in range(900)]
    bought += [(99, rng.randint(1, 150), rng.randint(1, 20)) for _ in range(800)] + [(100, item, 5) for item in range(1, 151)] + [(None, 5, 5)]
    lines = [(user, item, "x", 1.0, 1, datetime(2024, 1, day, rng.randint(0, 23))) for user, item, day in bought]
    held: dict = {}
    for user, item, day in bought:
        if user is not None:
            held.setdefault((user, day), set()).add(item)
    together = Counter(pair for items in held.values() for pair in permutations(items, 2))
    holding = Counter(item for items in held.values() for item in items)
    expected = []
    for item in holding:
        best = sorted((-n, b) for (a, b), n in together.items() if a == item)[:5]
        expected += [(item, rank, b, -n, -n / holding[item]) for rank, (n, b) in enumerate(best, 1)]
    found = baskets.companions(spark.createDataFrame(lines, PURCHASE_SCHEMA), large=large).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_a_huge_basket_gives_few_pairs_per_item(spark):
    # Made-up purchases: one buyer takes 400 items on one day, which makes 79,800 pairs.
    lines = spark.range(1, 401).selectExpr("1L AS user_id", "id AS item_id", "timestamp_ntz'2024-01-05 10:00:00' AS transaction_date")
    found = baskets.companions(lines)
    assert found.count() == 2000
    bought = lines.selectExpr("user_id AS buyer", "to_date(transaction_date) AS day", "item_id AS item")
    none = spark.createDataFrame([], "a long, b long, n long")
    sizes = bought.groupBy("buyer", "day").agg({"item": "count"}).withColumnRenamed("count(item)", "items")
    assert baskets._best_pairs(none, bought, sizes, best=5, large=100).count() == 2000


def test_recommendations_send_companions_to_a_buyer_once(spark):
    rng = random.Random(2)
    # Made-up purchases: forty buyers on three days, and one item that is only bought alone.
    bought = [(rng.randint(1, 40), rng.randint(1, 25), rng.randint(1, 3)) for _ in range(400)] + [(41, 99, 1), (1, 99, 9)]
    lines = spark.createDataFrame([(user, item, "x", 1.0, 1, datetime(2024, 1, day)) for user, item, day in bought], PURCHASE_SCHEMA)
    offers: dict = {}
    for item, _, companion, together, _ in baskets.companions(lines).collect():
        offers.setdefault(item, []).append((companion, together))
    expected = []
    for buyer in range(1, 42):
        items = {item for user, item, _ in bought if user == buyer}
        support, together = Counter(), Counter()
        for companion, n in (offer for item in items for offer in offers.get(item, []) if offer[0] not in items):
            support[companion] += 1
            together[companion] += n
        best = sorted((-support[item], -together[item], item) for item in support)[:5]
        expected += [(buyer, rank, item, -s, -n) for rank, (s, n, item) in enumerate(best, 1)]
    found = baskets.recommend(lines)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert baskets.recommend(lines)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(user_id") == 1
