"""Laws that hold across reports, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import cohorts, sales
from basketry.operators.joins import attach_per_key
from basketry.plans.queries import enriched_lines


@pytest.fixture(scope="module")
def lines(spark, medium_dir):
    return enriched_lines(spark, medium_dir).cache()


def test_user_day_and_category_totals_agree(lines):
    total = lines.agg(F.sum("total_amount")).first()[0]
    by_user = sales.user_spend(lines).agg(F.sum("total_spent")).first()[0]
    by_day = sales.daily_sales(lines).agg(F.sum("total_sales")).first()[0]
    by_category = sales.category_sales(lines).agg(F.sum("total_amount")).first()[0]
    by_cohort = cohorts.cohort_revenue(lines, "M").agg(F.sum("total_amount")).first()[0]
    for value in (by_user, by_day, by_category, by_cohort):
        assert value == pytest.approx(total, rel=1e-9)


@pytest.mark.parametrize("grain", ["D", "W", "M", "Q", "Y"])
def test_period_zero_is_everyone(lines, grain):
    ret = cohorts.retention(lines, grain)
    zero = ret.where("period = 0")
    assert zero.where("retention_rate != 100.0 OR retained_users != cohort_size").count() == 0
    sizes = cohorts.cohort_sizes(lines, grain)
    assert zero.count() == sizes.count()
    assert sizes.agg(F.sum("cohort_size")).first()[0] == lines.select("user_id").distinct().count()
    assert ret.where("period < 0 OR retained_users > cohort_size").count() == 0


def test_repartitioning_changes_nothing(lines):
    a = sorted(map(tuple, cohorts.retention(lines.coalesce(1), "M").collect()))
    b = sorted(map(tuple, cohorts.retention(lines.repartition(7, "item_id"), "M").collect()))
    assert a == b


def test_hot_key_split_matches_plain_join(spark, lines):
    per_user = lines.groupBy("user_id").agg(F.min("transaction_date").alias("first"), F.count(F.lit(1)).alias("_n"))
    total = lines.count()
    # Many partitions make the threshold small, so several buyers take the
    # broadcast path and the rest the shuffle join.
    split = attach_per_key(lines, per_user, "user_id", "_n", total, partitions=200)
    plain = lines.join(per_user.drop("_n"), "user_id").select(*split.columns)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
    hot = per_user.where(F.col("_n") > total // 400).count()
    assert 0 < hot < per_user.count()
