"""Cohorts and retention.

A buyer's cohort is the period (day, week, month, quarter or year) of their
earliest purchase; a line's period offset counts calendar boundaries from the
cohort. Retention counts, per (cohort, offset), the buyers active in that
period, against the cohort's size.

Plan shape, chosen for skewed data:

1. lines are reduced to distinct (buyer, period) pairs - a hash aggregation
   with map-side partial aggregation, so a buyer with millions of lines
   contributes one row per period per partition;
2. the cohort is the minimum period over a buyer's pairs, a window over the
   reduced table, whose rows per buyer are bounded by the number of periods
   in the time span;
3. pairs are distinct, so a plain count per (cohort, offset) is the retained
   buyer count, and the offset-0 count is the cohort size (every buyer is
   active in their own cohort period) - no distinct count and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.periods import period_offset, period_start
from basketry.operators.joins import attach_per_key
from basketry.schema import AMOUNT, TS, USER


def user_periods(df: DataFrame, grain: str = "M", user: str = USER, ts: str = TS) -> DataFrame:
    """Distinct ``(user, period)`` pairs, ``period`` being the period start."""
    return (
        df.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .select(F.col(user), period_start(ts, grain).alias("period_start"))
        .distinct()
    )


def _with_cohort(reduced: DataFrame, grain: str, user: str) -> DataFrame:
    """Add ``cohort`` (the buyer's first period start) and ``period`` (offset)."""
    by_user = Window.partitionBy(user)
    return reduced.withColumn("cohort", F.min("period_start").over(by_user)).withColumn(
        "period", period_offset("period_start", "cohort", grain)
    )


def first_purchase(df: DataFrame, user: str = USER, ts: str = TS) -> DataFrame:
    """Each buyer's earliest purchase time and its month: ``(user_id,
    first_purchase, cohort_month)``. Arrival order does not matter."""
    firsts = df.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).groupBy(user).agg(F.min(ts).alias("first_purchase"))
    return firsts.withColumn("cohort_month", period_start("first_purchase", "M"))


def cohort_sizes(df: DataFrame, grain: str = "M", user: str = USER, ts: str = TS) -> DataFrame:
    """Distinct buyers per cohort: ``(cohort, cohort_size)``."""
    firsts = (
        df.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(user)
        .agg(F.min(ts).alias("_first"))
    )
    return firsts.groupBy(period_start("_first", grain).alias("cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))


def retained_users(df: DataFrame, grain: str = "M", user: str = USER, ts: str = TS) -> DataFrame:
    """Distinct active buyers per (cohort, period offset)."""
    pairs = _with_cohort(user_periods(df, grain, user, ts), grain, user)
    return pairs.groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("retained_users"))


def _rates(counts: DataFrame, keys=("cohort",)) -> DataFrame:
    size = F.max(F.when(F.col("period") == 0, F.col("retained_users"))).over(Window.partitionBy(*keys))
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_rate", F.col("retained_users") / F.col("cohort_size") * F.lit(100)
    )


def retention(df: DataFrame, grain: str = "M", user: str = USER, ts: str = TS) -> DataFrame:
    """Cohort retention: ``(cohort, period, retained_users, cohort_size,
    retention_rate)``; the rate is ``retained / size * 100``, divided first.

    Periods without buyers have no row; period 0 is always 100.
    """
    counts = retained_users(df, grain, user, ts)
    return _rates(counts).select("cohort", "period", "retained_users", "cohort_size", "retention_rate")


def retention_by_segment(
    df: DataFrame, segments: DataFrame, grain: str = "M", user: str = USER, ts: str = TS, name: str = "segment"
) -> DataFrame:
    """Retention computed separately within each spend segment.

    The reduced (buyer, period) pairs - bounded per buyer - are joined to the
    buyer's segment, so the join is not skewed by hot buyers.
    """
    pairs = _with_cohort(user_periods(df, grain, user, ts), grain, user)
    labelled = pairs.join(segments.select(user, name), user, "inner")
    counts = labelled.groupBy(name, "cohort", "period").agg(F.count(F.lit(1)).alias("retained_users"))
    return _rates(counts, keys=(name, "cohort")).select(
        name, "cohort", "period", "retained_users", "cohort_size", "retention_rate"
    )


def cohort_activity(df: DataFrame, grain: str = "M", user: str = USER, ts: str = TS) -> DataFrame:
    """Lines per (cohort, period, buyer): ``purchase_count``, repeats included."""
    per_period = (
        df.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(user), period_start(ts, grain).alias("period_start"))
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )
    return _with_cohort(per_period, grain, user).select("cohort", "period", user, "purchase_count")


def cohort_revenue(
    df: DataFrame, grain: str = "M", user: str = USER, ts: str = TS, amount: str = AMOUNT
) -> DataFrame:
    """Lines and spend per (cohort, period): revenue retention."""
    per_period = (
        df.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(user), period_start(ts, grain).alias("period_start"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount).alias(amount))
    )
    return (
        _with_cohort(per_period, grain, user)
        .groupBy("cohort", "period")
        .agg(F.sum("lines").alias("lines"), F.sum(amount).alias(amount))
    )


def with_cohort(df: DataFrame, grain: str = "M", user: str = USER, ts: str = TS) -> DataFrame:
    """Every line with its buyer's ``cohort`` and its ``period`` offset.

    Per-buyer first purchases are joined back to the lines with hot buyers
    split off to a broadcast join (see :mod:`basketry.operators.joins`).
    """
    valid = df.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
    per_user = valid.groupBy(user).agg(F.min(ts).alias("_first"), F.count(F.lit(1)).alias("_lines"))
    from basketry.session import materialize

    per_user = materialize(per_user.withColumn("cohort", period_start("_first", grain)).drop("_first"), "user-cohorts")
    total = per_user.agg(F.sum("_lines")).first()[0] or 0
    joined = attach_per_key(valid, per_user, user, "_lines", int(total))
    return joined.withColumn("period", period_offset(period_start(ts, grain), "cohort", grain))


def new_vs_returning_daily_sales(df: DataFrame, user: str = USER, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """Daily buyers and sales split into buyers on their first purchase day and
    buyers who bought before. Lines are first reduced to (buyer, day)."""
    per_day = (
        df.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(user), F.to_date(F.col(ts)).alias("day"))
        .agg(F.sum(amount).alias("sales"))
    )
    first_day = F.min("day").over(Window.partitionBy(user))
    tagged = per_day.withColumn("is_new", F.col("day") == first_day)
    return tagged.groupBy(F.col("day").alias(ts)).agg(
        F.count_if(F.col("is_new")).cast("bigint").alias("new_buyers"),
        F.count_if(~F.col("is_new")).cast("bigint").alias("returning_buyers"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("sales"))), F.lit(0.0)).alias("new_sales"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("sales"))), F.lit(0.0)).alias("returning_sales"),
    )


def retention_matrix(ret: DataFrame) -> DataFrame:
    """Retention as a cohort-by-period matrix: one row per cohort with its size
    and one ``period_<k>`` rate column per offset (null where nobody bought).

    The offsets are read from the (small) retention result, so the pivot is
    planned with explicit values and needs no extra distinct pass.
    """
    max_period = ret.agg(F.max("period")).first()[0]
    periods = list(range(0, (max_period or 0) + 1))
    wide = (
        ret.groupBy("cohort", "cohort_size")
        .pivot("period", periods)
        .agg(F.first("retention_rate"))
    )
    return wide.select("cohort", "cohort_size", *[F.col(str(p)).alias(f"period_{p}") for p in periods]).orderBy("cohort")


def retention_from_periods(pairs: DataFrame, grain: str = "M", user: str = USER) -> DataFrame:
    """Retention from a table of (buyer, ``period_start``) pairs, such as the
    running buyer-month table kept by the stream."""
    distinct_pairs = pairs.select(user, "period_start").distinct()
    counts = _with_cohort(distinct_pairs, grain, user).groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("retained_users")
    )
    return _rates(counts).select("cohort", "period", "retained_users", "cohort_size", "retention_rate")
