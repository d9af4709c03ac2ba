"""Approximate queries within their stated error, the strict date parser and
the wide retention matrix, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from basketry.operators import validation
from basketry.plans import queries as Q
from basketry.sources.tables import purchase_drops


def _by_key(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_approx_cohort_sizes_within_five_percent(spark, medium_dir):
    exact = _by_key(Q.cohort_sizes(spark, medium_dir), ["cohort"], "cohort_size")
    approx = _by_key(Q.approx_cohort_sizes(spark, medium_dir), ["cohort"], "cohort_size")
    assert set(exact) == set(approx)
    assert all(approx[k] > 0 and abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_retention_within_five_percent(spark, medium_dir):
    exact = {(r.cohort, r.period): r for r in Q.retention_monthly(spark, medium_dir).collect()}
    approx = {(r.cohort, r.period): r for r in Q.approx_retention_monthly(spark, medium_dir).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        a = approx[k]
        assert abs(a.retained_users - e.retained_users) <= 0.05 * e.retained_users
        assert abs(a.cohort_size - e.cohort_size) <= 0.05 * e.cohort_size
        assert a.retention_rate == pytest.approx(a.retained_users / a.cohort_size * 100)


def test_approx_daily_buyers(spark, medium_dir):
    lines = Q.enriched_lines(spark, medium_dir)
    exact = {r[0]: r[1] for r in lines.selectExpr("to_date(transaction_date) d", "user_id").distinct().groupBy("d").count().collect()}
    got = {r.transaction_date: r for r in Q.approx_daily_buyers(spark, medium_dir).collect()}
    sales = {r.transaction_date: r.total_sales for r in Q.sales_per_day(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day].buyers >= 1 and abs(got[day].buyers - n) <= 0.05 * n
        assert got[day].total_sales == pytest.approx(sales[day])


def test_approx_segments_mostly_agree(spark, medium_dir):
    exact = _by_key(Q.user_segments(spark, medium_dir), ["user_id"], "segment")
    approx = _by_key(Q.approx_user_segments(spark, medium_dir), ["user_id"], "segment")
    assert set(exact) == set(approx)
    differ = sum(exact[k] != approx[k] for k in exact)
    assert differ <= 0.02 * len(exact)


def test_strict_date_parsing_fails_on_bad_text(spark, medium_dir):
    with pytest.raises(ValueError):
        validation.parse_dates_strict(purchase_drops(spark, medium_dir))


def test_wide_retention_matrix(spark, medium_dir):
    long = Q.retention_monthly(spark, medium_dir).collect()
    wide = Q.retention_matrix_wide(spark, medium_dir)
    rows = {r.cohort: r for r in wide.collect()}
    assert len(rows) == len({r.cohort for r in long})
    for r in long:
        assert rows[r.cohort][f"period_{r.period}"] == pytest.approx(r.retention_rate)
        assert rows[r.cohort].cohort_size == r.cohort_size
    assert all(row.period_0 == 100.0 for row in rows.values())
