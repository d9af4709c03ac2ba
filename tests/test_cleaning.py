"""Outlier filter semantics on tiny tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketry.operators import cleaning
from basketry.schema import PURCHASE_SCHEMA
from tests.fixtures import lines_with


def test_bound_is_inclusive(spark):
    df = lines_with(spark, [(1, 1)] * 9 + [(11, 1)])
    assert cleaning.filter_zscore(df, "item_price", 3.0).count() == 10


def test_population_deviation(spark):
    # Nine 1s, one 4, one 11: z of 11 is 3.022 with the population deviation
    # (removed) and 2.882 with the sample deviation (kept).
    df = lines_with(spark, [(1, 1)] * 9 + [(4, 1), (11, 1)])
    kept = [r.item_price for r in cleaning.filter_zscore(df, "item_price", 3.0).collect()]
    assert 11.0 not in kept and len(kept) == 10


def test_filters_run_in_sequence(spark):
    rows = [(10, 1)] * 9 + [(12, 2)] * 9 + [(1000, 100), (10, 20)]
    df = lines_with(spark, rows)
    after_price = cleaning.filter_zscore(cleaning.drop_incomplete(df), "item_price", 3.0)
    assert after_price.count() == 19
    assert cleaning.cleanse(df).count() == 18


def test_zero_deviation_keeps_nothing(spark):
    assert cleaning.filter_zscore(lines_with(spark, [(5, 1)] * 4), "item_price").count() == 0
    assert cleaning.cleanse(lines_with(spark, [(5, 1)])).count() == 0


def test_nan_price_counts_as_missing(spark):
    from datetime import datetime

    rows = [
        (1, 1, "a", float("nan"), 1, datetime(2024, 1, 1)),
        (1, 1, "a", 2.0, 1, datetime(2024, 1, 1)),
        (1, 1, None, 2.0, 1, datetime(2024, 1, 1)),
        (1, 1, " ", 2.0, 1, datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    assert cleaning.drop_incomplete(df).count() == 2


def test_outlier_audit_and_stats_agree(spark):
    rows = [(10, 1)] * 9 + [(12, 2)] * 9 + [(1000, 100), (10, 20)]
    df = lines_with(spark, rows)
    audit = cleaning.outlier_rows(df).collect()
    assert sorted((r.stage, r.item_price) for r in audit) == [("price", 1000.0), ("quantity", 10.0)]
    price_row = [r for r in audit if r.stage == "price"][0]
    st = cleaning.cleaning_stats(df)
    assert math.isclose(price_row.z_score, (1000 - st.price.mean) / st.price.sd)
    assert (st.rows_complete, st.rows_after_price, st.rows_after_quantity) == (20, 19, 18)


def test_filter_bounds_reach_the_scan(spark, medium_dir):
    from basketry.sources.tables import purchase_lines

    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cleaning.cleanse(purchase_lines(spark, medium_dir)).explain("formatted")
    pushed = [line for line in buf.getvalue().splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(item_price" in pushed[0] and "LessThanOrEqual(quantity" in pushed[0]


def test_deduplicate_by_key_keeps_one_row_per_key_and_null_keys(spark):
    from datetime import datetime

    t = datetime(2024, 1, 1)
    rows = [
        (1, 1, "a", 2.0, 1, t),
        (1, 1, "b", 3.0, 1, t),
        (None, 1, "a", 2.0, 1, t),
        (None, 1, "a", 2.0, 1, t),
        (2, 1, "a", 2.0, 1, t),
    ]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    out = cleaning.deduplicate(df, keys=["user_id", "item_id", "transaction_date"])
    got = out.collect()
    assert len(got) == 4
    keyed = [tuple(r) for r in got if r.user_id == 1]
    assert len(keyed) == 1 and keyed[0] in [tuple(r) for r in rows[:2]]
    assert out.where(F.col("user_id").isNull()).count() == 2


def test_constant_column_can_be_kept(spark):
    df = lines_with(spark, [(5, 1)] * 4)
    assert cleaning.filter_zscore(df, "item_price", on_constant="keep").count() == 4
    assert cleaning.filter_zscore(df, "item_price").count() == 0


def test_deduplicate_by_key_with_order(spark):
    from datetime import datetime

    t = datetime(2024, 1, 1)
    rows = [(1, 1, "late", 9.0, 1, t), (1, 1, "early", 1.0, 5, t)]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    out = cleaning.deduplicate(df, keys=["user_id", "item_id", "transaction_date"], order_by=["item_price"]).collect()
    assert [r.item_category for r in out] == ["early"]


def test_to_timestamps_modes(spark):
    import pytest
    from datetime import datetime

    df = spark.createDataFrame([("2024-01-31",), ("2024-02-30 10:00:00",), (None,)], "ts string")
    with pytest.raises(ValueError):
        cleaning.to_timestamps(df, "ts")
    assert [r.ts for r in cleaning.to_timestamps(df, "ts", "null").collect()] == [datetime(2024, 1, 31), None, None]
    assert cleaning.to_timestamps(df, "ts", "drop").count() == 2


def test_an_infinite_price_costs_only_its_own_row(spark):
    prices = [(10.0 + i % 3, 1 + i % 2) for i in range(30)]
    found = cleaning.cleanse(lines_with(spark, [*prices, (float("inf"), 1), (float("-inf"), 1)]))
    assert sorted((r.item_price, r.quantity) for r in found.collect()) == sorted(prices)
    infinite = cleaning.outlier_rows(lines_with(spark, [*prices, (float("inf"), 1)])).collect()
    assert [(r.stage, r.z_score) for r in infinite] == [("price", float("inf"))]


@pytest.mark.parametrize("threshold", [0.5, 1.5, 3.0])
@pytest.mark.parametrize("ranges", [0.01, 64])
def test_one_scan_gives_the_statistics_of_both_filters(spark, monkeypatch, threshold, ranges):
    # With wide ranges the filter's bounds fall inside them, so their rows are read again.
    monkeypatch.setattr(cleaning, "RANGES_PER_DOUBLING", ranges)
    pairs = [(price, 1 + (7 * i) % 23) for i, price in enumerate([0.0, -3.5, 2.0, 100.0, 100.01, 99.5, 250.0, float("inf"), 7.25] * 5 + [1e6])]
    df = lines_with(spark, pairs, partitions=3)
    price, quantity = cleaning.outlier_stats(df, threshold=threshold)
    first = cleaning.column_stats(df, "item_price")
    second = cleaning.column_stats(cleaning.filter_zscore(df, "item_price", threshold, first), "quantity")
    for got, want in ((price, first), (quantity, second)):
        assert got.rows == want.rows
        assert (got.mean, got.sd) == pytest.approx((want.mean, want.sd))
