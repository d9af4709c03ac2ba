"""Models by held-out accuracy and plan shape checks."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from basketry.operators import models


def test_forecast_recovers_trend_and_weekly_pattern(spark):
    start = date(2023, 1, 2)
    days = 400
    weekly = [5.0, 0.0, 0.0, 0.0, 10.0, 20.0, -5.0]
    rows = [(start + timedelta(days=i), 100.0 + 0.5 * i + weekly[(start + timedelta(days=i)).weekday()]) for i in range(days)]
    series = spark.createDataFrame(rows, "transaction_date date, total_sales double")
    train = series.where(f"transaction_date < date'{(start + timedelta(days=days - 28)).isoformat()}'")
    forecast, fit = models.forecast_daily_sales(train, horizon=28)
    got = {r.transaction_date: r.forecast_sales for r in forecast.collect()}
    actual = dict(rows[-28:])
    assert len(got) == 28
    err = max(abs(got[d] - actual[d]) for d in actual)
    naive = max(abs(sum(v for _, v in rows[:-28]) / (days - 28) - actual[d]) for d in actual)
    assert err < 5.0 < naive


def test_next_month_model_beats_chance_on_held_out_month(spark, medium_dir):
    from basketry.plans.queries import enriched_lines

    scored, fit = models.next_month_purchase_model(enriched_lines(spark, medium_dir))
    assert fit.holdout_auc > 0.7
    probs = [r.purchase_probability for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["retention_monthly", "user_segments", "top_categories", "quarantine_invalid_lines", "repeated_lines_across_drops"]
)
def test_no_python_in_plans(spark, medium_dir, name):
    from basketry.plans import queries

    plan = _plan(getattr(queries, name)(spark, medium_dir))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cohort_assignment_splits_hot_buyers(spark, medium_dir):
    from basketry.plans.queries import cohort_assignment

    plan = _plan(cohort_assignment(spark, medium_dir))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_top_categories_is_a_top_k(spark, medium_dir):
    from basketry.plans.queries import top_categories

    assert "TakeOrderedAndProject" in _plan(top_categories(spark, medium_dir))


def test_purchase_model_builds_its_features_once(spark, small_dir):
    from basketry.plans.queries import next_month_purchase_model

    # The scores read stored features; they do not rank each buyer's months again.
    assert "Window" not in _plan(next_month_purchase_model(spark, small_dir))


def test_dashboard_totals_copy_no_rows_of_buyers(spark, small_dir):
    from basketry.plans.queries import dashboard_totals

    # Only the few sums by month, category and segment are copied for the coarser views.
    df = dashboard_totals(spark, small_dir)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Expand ") == 1
