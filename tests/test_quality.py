"""Data-quality reports against brute-force Python."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from basketry.operators import quality, sales
from basketry.plans.queries import enriched_lines


def test_category_variants_match_brute_force(spark, medium_dir):
    lines = enriched_lines(spark, medium_dir)
    got = sorted((r.normalized_category, r.item_category, r.lines) for r in quality.category_variants(lines).collect())
    per_text = {r.item_category: r["count"] for r in lines.groupBy("item_category").count().collect()}
    groups = defaultdict(list)
    for text, n in per_text.items():
        groups[unicodedata.normalize("NFC", text).strip().casefold()].append((text, n))
    expected = sorted((k, t, n) for k, items in groups.items() if len(items) > 1 for t, n in items)
    assert got == expected and got


def test_composed_and_decomposed_accents_share_a_key(spark):
    # Made-up category texts: one accent composed, one decomposed, plus case
    # and white-space variants.
    rows = [("Café",), ("Café",), (" café ",), ("tea",)]
    df = spark.createDataFrame([(r[0], 1.0) for r in rows], "item_category string, total_amount double")
    got = quality.category_variants(df).collect()
    assert {r.normalized_category for r in got} == {"café"}
    assert len(got) == 3


def test_hot_buyers_shares(spark):
    df = sales.with_total_amount(
        spark.createDataFrame(
            [(1, 2.0, 1)] * 50 + [(2, 1.0, 1)] * 49 + [(3, 1.0, 1)],
            "user_id long, item_price double, quantity long",
        )
    )
    got = [(r.user_id, r.lines, r.line_share) for r in quality.hot_buyers(df, 0.05).collect()]
    assert got == [(1, 50, 0.5), (2, 49, 0.49)]


def test_concentration_salting_keeps_the_exact_top(spark, medium_dir, monkeypatch):
    from basketry.operators import quality as qmod

    lines = enriched_lines(spark, medium_dir)
    plain = sorted(map(tuple, qmod.buyer_concentration(lines).collect()))
    monkeypatch.setattr(qmod, "MAX_RANKED_PER_TASK", 7)
    salted = sorted(map(tuple, qmod.buyer_concentration(lines).collect()))
    assert len(plain) == len(salted)
    for a, b in zip(plain, salted):
        assert a[:4] == b[:4]
        for x, y in zip(a[4:], b[4:]):
            assert abs(x - y) < 1e-12


def test_normalized_category_sales_match_brute_force(spark, medium_dir):
    lines = enriched_lines(spark, medium_dir)
    got = {r.normalized_category: (r.variants, r.lines, r.total_amount) for r in quality.normalized_category_sales(lines).collect()}
    per_text = {r.item_category: (r["n"], r["s"]) for r in lines.groupBy("item_category").agg({"*": "count", "total_amount": "sum"}).withColumnRenamed("count(1)", "n").withColumnRenamed("sum(total_amount)", "s").collect()}
    expected = defaultdict(lambda: [0, 0, 0.0])
    for text, (n, s) in per_text.items():
        e = expected[unicodedata.normalize("NFC", text).strip().casefold()]
        e[0] += 1
        e[1] += n
        e[2] += s
    assert set(got) == set(expected)
    for k, (v, n, s) in expected.items():
        assert got[k][0] == v and got[k][1] == n and abs(got[k][2] - s) <= 1e-6 * max(1.0, abs(s))
