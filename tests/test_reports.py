"""Reports on a small hand-built table with known answers."""

from __future__ import annotations

from datetime import date

import pytest

from basketry.operators import cleaning, cohorts, sales, segments
from tests.fixtures import report_lines


@pytest.fixture()
def enriched(spark):
    return sales.with_total_amount(report_lines(spark))


def test_default_cleaning_keeps_every_row(spark):
    assert cleaning.cleanse(report_lines(spark)).count() == 10


def test_deduplicate_removes_the_repeated_line(spark):
    assert cleaning.deduplicate(report_lines(spark)).count() == 9


def test_spend_per_user(enriched):
    got = {r.user_id: r.total_spent for r in sales.user_spend(enriched).collect()}
    assert got == {1: 70.0, 2: 110.0, 3: 80.0, 4: 40.0, 5: 30.0}


def test_sales_per_day_in_day_order(enriched):
    got = [(r.transaction_date, r.total_sales) for r in sales.daily_sales(enriched).collect()]
    assert got == [
        (date(2023, 12, 31), 30.0),
        (date(2024, 1, 1), 10.0),
        (date(2024, 1, 7), 100.0),
        (date(2024, 1, 8), 10.0),
        (date(2024, 1, 31), 100.0),
        (date(2024, 2, 1), 40.0),
        (date(2024, 2, 29), 30.0),
        (date(2024, 4, 10), 10.0),
    ]


def test_top_three_breaks_ties_by_category(enriched):
    got = [(r.item_category, r.total_amount) for r in sales.best_categories(enriched, 3).collect()]
    assert got == [("games", 120.0), ("home", 100.0), ("books", 40.0)]


def test_top_n_rejects_negative(enriched):
    with pytest.raises(ValueError):
        sales.best_categories(enriched, -1)


def test_cut_points_and_segments(enriched):
    segs, cuts = segments.segment_users(enriched)
    assert cuts.users == 5
    assert cuts.cuts[0] == pytest.approx(49.6)
    assert cuts.cuts[1] == pytest.approx(76.4)
    got = {r.user_id: r.segment for r in segs.collect()}
    assert got == {4: "low_spenders", 5: "low_spenders", 1: "medium_spenders", 2: "high_spenders", 3: "high_spenders"}


MONTHLY = [
    (date(2023, 12, 1), 0, 1, 1, 100.0),
    (date(2023, 12, 1), 1, 1, 1, 100.0),
    (date(2024, 1, 1), 0, 3, 3, 100.0),
    (date(2024, 1, 1), 1, 1, 3, 33.33333333333333),
    (date(2024, 1, 1), 3, 1, 3, 33.33333333333333),
    (date(2024, 2, 1), 0, 1, 1, 100.0),
]

WEEKLY = [
    (date(2023, 12, 25), 0, 1, 1, 100.0),
    (date(2023, 12, 25), 1, 1, 1, 100.0),
    (date(2024, 1, 1), 0, 1, 1, 100.0),
    (date(2024, 1, 1), 1, 1, 1, 100.0),
    (date(2024, 1, 29), 0, 2, 2, 100.0),
    (date(2024, 1, 29), 10, 1, 2, 50.0),
    (date(2024, 2, 26), 0, 1, 1, 100.0),
]


@pytest.mark.parametrize("grain,expected", [("M", MONTHLY), ("W", WEEKLY)])
def test_retention(enriched, grain, expected):
    got = sorted(tuple(r) for r in cohorts.retention(enriched, grain).collect())
    assert got == expected


def test_retention_rate_divides_first(enriched):
    rows = cohorts.retention(enriched, "M").collect()
    rates = {(r.cohort, r.period): r.retention_rate for r in rows}
    assert rates[(date(2024, 1, 1), 1)] == (1 / 3) * 100


def test_period_counts_calendar_boundaries(spark, enriched):
    tagged = cohorts.with_cohort(enriched, "M").where("user_id = 1").collect()
    periods = sorted((r.transaction_date.month, r.period) for r in tagged)
    assert periods == [(1, 0), (2, 1), (4, 3)]


def test_unknown_grain_is_rejected(enriched):
    with pytest.raises(ValueError):
        cohorts.retention(enriched, "H")


def test_other_grains(enriched):
    daily = cohorts.retention(enriched, "D").collect()
    assert all(r.retention_rate == 100.0 for r in daily if r.period == 0)
    yearly = sorted(tuple(r)[:4] for r in cohorts.retention(enriched, "Y").collect())
    assert yearly == [(date(2023, 1, 1), 0, 1, 1), (date(2023, 1, 1), 1, 1, 1), (date(2024, 1, 1), 0, 4, 4)]
    quarterly = sorted(tuple(r)[:4] for r in cohorts.retention(enriched, "Q").collect())
    assert quarterly == [(date(2023, 10, 1), 0, 1, 1), (date(2023, 10, 1), 1, 1, 1), (date(2024, 1, 1), 0, 4, 4), (date(2024, 1, 1), 1, 1, 4)]


def test_new_vs_returning_adds_up(enriched):
    split = {r.transaction_date: r for r in cohorts.new_vs_returning_daily_sales(enriched).collect()}
    daily = {r.transaction_date: r.total_sales for r in sales.daily_sales(enriched).collect()}
    for day, total in daily.items():
        assert split[day].new_sales + split[day].returning_sales == pytest.approx(total)
    assert split[date(2024, 1, 8)].returning_buyers == 1
