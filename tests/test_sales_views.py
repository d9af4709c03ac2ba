"""Views of sales over time: effects behind a change, monthly features, dashboard totals, segment changes."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from basketry.operators import buyers, sales, segments
from basketry.schema import PURCHASE_SCHEMA
from tests.fixtures import report_lines


def test_effects_add_up_to_the_change(spark):
    # Item 1 sells more and dearer, item 2 disappears, and nothing is bought in March.
    rows = [(1, 1, "x", 10.0, 2, 1), (1, 2, "x", 5.0, 1, 1), (2, 1, "x", 12.0, 3, 2), (2, 3, "x", 1.0, 1, 4)]
    lines = spark.createDataFrame([(*r[:5], datetime(2024, r[5], 9)) for r in rows], PURCHASE_SCHEMA)
    got = {r.month.month: tuple(r)[1:] for r in sales.sales_change(lines).collect()}
    assert got == {2: (36.0, 11.0, 10.0, 6.0, -5.0), 3: (0.0, -36.0, 0.0, 0.0, -36.0), 4: (1.0, 1.0, 0.0, 0.0, 1.0)}
    assert sales.sales_change(lines.where("item_id = 3")).count() == 0


def test_features_know_nothing_of_later_months(spark):
    lines = sales.with_total_amount(report_lines(spark))
    whole = {(r.user_id, r.month): tuple(r)[2:-1] for r in buyers.month_features(lines).collect()}
    early = {(r.user_id, r.month): tuple(r)[2:-1] for r in buyers.month_features(lines.where("transaction_date < '2024-03-01'")).collect()}
    assert early == {key: known for key, known in whole.items() if key[1] < date(2024, 3, 1)}
    assert whole[1, date(2024, 3, 1)] == (2, 1, 60.0, 2)
    assert buyers.month_features(lines.where("user_id IS NULL")).count() == 0


def test_lines_of_a_view_add_up_over_one_more_label(spark):
    lines = sales.with_total_amount(report_lines(spark))
    found = segments.dashboard_totals(lines, segments.segment_users(lines)[0]).collect()
    total = next(r for r in found if r[:3] == (None, None, None))
    assert (total.lines, total.buyers) == (lines.count(), 5)
    for kept in range(3):
        parts = [r for r in found if [label is not None for label in r[:3]] == [place == kept for place in range(3)]]
        assert sum(r.lines for r in parts) == total.lines
        assert sum(r.total_amount for r in parts) == pytest.approx(total.total_amount)


def test_changes_turn_old_segments_into_new_ones(spark):
    schema = "user_id long, total_amount double, segment string"
    old = {1: "low_spenders", 2: "high_spenders", 3: "medium_spenders"}
    new = {1: "low_spenders", 2: "medium_spenders", 3: "medium_spenders", 4: "high_spenders"}
    before, after = (spark.createDataFrame([(u, 1.0, s) for u, s in labels.items()], schema) for labels in (old, new))
    changes = {r.user_id: r.new_segment for r in segments.segment_changes(before, after).collect()}
    assert changes == {2: "medium_spenders", 4: "high_spenders"}
    assert old | changes == new
