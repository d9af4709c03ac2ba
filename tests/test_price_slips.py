"""Prices typed in cents: found by item, corrected, and nothing else changed."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime
from statistics import median

from basketry.operators import price_slips
from basketry.schema import PURCHASE_SCHEMA


def test_repairs_slips_and_keeps_every_row(spark):
    rng = random.Random(3)
    day = datetime(2024, 5, 1)
    # Made-up lines: a popular item with slips, an item of even count, and odd prices.
    prices = [(1, rng.choice([9.5, 10.0, 10.5, 1000.0] if n % 9 == 0 else [9.5, 10.0, 10.5])) for n in range(300)]
    prices += [(2, 2.0), (2, 4.0), (2, 150.0), (2, 149.0), (2, 3.0), (2, 3.0), (3, 0.0), (3, 0.0), (3, 5.0)]
    prices += [(1, None), (1, math.inf), (4, None), (None, 9_999.0), (None, None), (5, 7.0)]
    lines = spark.createDataFrame([(1, item, "x", price, 1, day) for item, price in prices], PURCHASE_SCHEMA)
    usual = {i: median(p for item, p in prices if item == i and p is not None and p < math.inf) for i in (1, 2, 3, 5)}

    def corrected(item, price):
        known = usual.get(item, 0) > 0 and price is not None and price < math.inf
        return price / 100 if known and price >= 50 * usual[item] else price

    marked = price_slips.mark_slips(lines)
    found = price_slips.repaired(marked)
    assert found.columns == lines.columns
    assert Counter((r.item_id, r.item_price) for r in found.collect()) == Counter((i, corrected(i, p)) for i, p in prices)
    slips = marked.where("corrected_price IS NOT NULL").collect()
    assert len(slips) == sum(corrected(i, p) != p for i, p in prices) > 0
    assert all(r.usual_price == usual[r.item_id] for r in slips)
