"""Line amounts and sales aggregates.

Every aggregate here is a hash aggregation with map-side partial aggregation:
each partition reduces its rows to one row per key before the shuffle, so a
hot account or a hot day costs one row per partition, not a skewed task.
Null group keys are left out and NaN amounts add nothing, so the operators
also behave on uncleaned input; a group whose amounts are all missing sums to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.schema import AMOUNT, CATEGORY, ITEM, PRICE, QUANTITY, TS, USER


def with_total_amount(df: DataFrame, price: str = PRICE, quantity: str = QUANTITY, name: str = AMOUNT) -> DataFrame:
    """Add the line amount ``price * quantity`` as a double."""
    return df.withColumn(name, F.col(price).cast("double") * F.col(quantity))


def _amount_sum(amount: str) -> Column:
    a = F.col(amount)
    return F.coalesce(F.sum(F.when(~F.isnan(a), a)), F.lit(0.0))


def _amount(df: DataFrame, amount: str) -> DataFrame:
    if amount not in df.columns:
        return with_total_amount(df, name=amount)
    return df


def user_spend(df: DataFrame, user: str = USER, amount: str = AMOUNT, name: str = "total_spent") -> DataFrame:
    """Total amount per buyer: ``(user_id, total_spent)``."""
    df = _amount(df, amount)
    return df.where(F.col(user).isNotNull()).groupBy(user).agg(_amount_sum(amount).alias(name))


def daily_sales(df: DataFrame, ts: str = TS, amount: str = AMOUNT, name: str = "total_sales") -> DataFrame:
    """Sales per calendar day of ``ts`` (no time-zone conversion), ordered by day."""
    df = _amount(df, amount)
    day = F.to_date(F.col(ts)).alias(ts)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(day)
        .agg(_amount_sum(amount).alias(name))
        .orderBy(ts)
    )


def category_sales(df: DataFrame, category: str = CATEGORY, amount: str = AMOUNT) -> DataFrame:
    """Sales per category text, compared byte for byte (no trimming or folding)."""
    df = _amount(df, amount)
    return df.where(F.col(category).isNotNull()).groupBy(category).agg(_amount_sum(amount).alias(amount))


def best_categories(df: DataFrame, n: int = 3, category: str = CATEGORY, amount: str = AMOUNT) -> DataFrame:
    """The ``n`` categories with the largest sales, largest first; equal totals
    are ordered by category text. Planned as a top-k (no global sort)."""
    if n < 0:
        raise ValueError("n must not be negative")
    totals = category_sales(df, category, amount)
    return totals.orderBy(F.desc(amount), F.asc(category)).limit(n)


def monthly_sales(df: DataFrame, user: str = USER, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """Sales, lines and exact distinct buyers per calendar month."""
    df = _amount(df, amount)
    month = F.trunc(F.to_date(F.col(ts)), "month").alias("month")
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(month)
        .agg(
            _amount_sum(amount).alias("total_sales"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.col(user)).alias("buyers"),
        )
    )


def category_sales_per_month(df: DataFrame, category: str = CATEGORY, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """Sales and lines per (calendar month, category text)."""
    df = _amount(df, amount)
    month = F.trunc(F.to_date(F.col(ts)), "month").alias("month")
    return (
        df.where(F.col(ts).isNotNull() & F.col(category).isNotNull())
        .groupBy(month, F.col(category))
        .agg(_amount_sum(amount).alias(amount), F.count(F.lit(1)).alias("lines"))
    )


def user_spend_per_month(df: DataFrame, user: str = USER, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """Each buyer's spend and line count per calendar month they bought in."""
    df = _amount(df, amount)
    month = F.trunc(F.to_date(F.col(ts)), "month").alias("month")
    return (
        df.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(user), month)
        .agg(_amount_sum(amount).alias("total_spent"), F.count(F.lit(1)).alias("lines"))
    )


def daily_sales_running_total(df: DataFrame, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """Daily sales with cumulative sales to date, ordered by day.

    A two-level prefix sum: month totals get cumulative offsets (one row per
    month), and days add their running sum within the month - a window
    partitioned by month - so no window gathers the whole series in one task.
    """
    daily = daily_sales(df, ts, amount).withColumn("_month", F.trunc(F.col(ts), "month"))
    months = daily.groupBy("_month").agg(F.sum("total_sales").alias("_m"))
    before = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = months.withColumn("_offset", F.coalesce(F.sum("_m").over(before), F.lit(0.0))).drop("_m")
    in_month = Window.partitionBy("_month").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn("_within", F.sum("total_sales").over(in_month))
    return (
        running.join(offsets, "_month")
        .select(ts, "total_sales", (F.col("_offset") + F.col("_within")).alias("running_total"))
        .orderBy(ts)
    )


#: Size of distinct-count sketches: 2**14 buckets, about 0.8% relative
#: standard error for large counts; small counts are kept as exact hashes.
SKETCH_LG_K = 14


def sketch_count(column: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Approximate distinct count of ``column`` from a mergeable HLL sketch,
    at least 1. The sketch stays exact (a list of hashes) for small counts."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))
    return F.greatest(estimate, F.lit(1)).cast("bigint")


def approx_daily_buyers(df: DataFrame, user: str = USER, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """Exact sales and lines and approximate distinct buyers per day.

    Buyers are counted with an HLL sketch per day, merged from partial sketches
    instead of shuffling (day, buyer) pairs as an exact distinct count must.
    """
    df = _amount(df, amount)
    day = F.to_date(F.col(ts)).alias(ts)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(day)
        .agg(
            _amount_sum(amount).alias("total_sales"),
            F.count(F.lit(1)).alias("lines"),
            sketch_count(user).alias("buyers"),
        )
    )


def stored_daily_sales(df: DataFrame, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """Daily lines and summed stored amounts of a stored purchases table, as is:
    no cleaning; null or NaN amounts add nothing; rows without a date are left out."""
    day = F.to_date(F.col(ts)).alias(ts)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("lines"), _amount_sum(amount).alias("total_sales"))
    )


def _cents(total: Column) -> Column:
    """A sum to two decimals. It is rounded to six first, so that half a cent is rounded up
    in whichever order the amounts were added."""
    return F.round(F.round(total * 1e6) / 1e4) / 100


def sales_change(df: DataFrame, item: str = ITEM, quantity: str = QUANTITY, ts: str = TS, amount: str = AMOUNT) -> DataFrame:
    """Each month's change in sales, split into volume, price and range effects.

    An item sold in this month and the one before changes sales by its units at the old
    mean price (``volume_effect``) and by its mean price at the new units
    (``price_effect``). The whole change of other items is ``range_effect``. The first
    month has no row; months without lines have one.

    An item's month counts once as the present and once, a month later, as the past, so
    one aggregation brings both together without a join.
    """
    df = _amount(df, amount)
    month = F.trunc(F.to_date(ts), "month")
    sold = df.groupBy(item, month.alias("month")).agg(F.sum(amount).alias("a"), F.sum(quantity).alias("q"))
    nothing = [F.lit(0.0), F.lit(0).cast("bigint")]

    def role(month: Column, now: list, past: list) -> Column:
        names = ("month", "a1", "q1", "a0", "q0")
        return F.struct(*[value.alias(name) for name, value in zip(names, [month, *now, *past], strict=True)])

    own = [F.col("a"), F.col("q")]
    roles = F.array(role(F.col("month"), own, nothing), role(F.add_months("month", 1), nothing, own))
    pairs = sold.select(item, F.inline(roles)).groupBy(item, "month").agg(*[F.sum(c).alias(c) for c in ("a1", "q1", "a0", "q0")])
    both = (F.col("q0") > 0) & (F.col("q1") > 0)
    parts = {
        "total_sales": F.col("a1"),
        "sales_change": F.col("a1") - F.col("a0"),
        "volume_effect": F.when(both, (F.col("q1") - F.col("q0")) * F.col("a0") / F.col("q0")),
        "price_effect": F.when(both, F.col("a1") - F.col("q1") * F.col("a0") / F.col("q0")),
        "range_effect": F.when(~both, F.col("a1") - F.col("a0")),
    }
    changes = pairs.groupBy("month").agg(*[F.sum(value).alias(name) for name, value in parts.items()])
    # The months seen end one after the last, where everything is past.
    span = changes.agg(F.min("month").alias("first"), F.max("month").alias("after"))
    months = span.select("first", "after", F.explode(F.expr("sequence(first, after, interval 1 month)")).alias("month"))
    months = months.where("month > first AND month < after").select("month")
    return months.join(changes, "month", "left").select(
        "month", *[_cents(F.coalesce(F.col(name), F.lit(0.0))).alias(name) for name in parts]
    )
