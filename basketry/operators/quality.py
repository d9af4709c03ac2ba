"""Data-quality reports on cleaned purchase lines.

* :func:`hot_buyers` - buyers holding more than a given share of all lines,
  with their line and spend shares: the accounts that skew per-buyer work.
* :func:`category_variants` - category texts that differ only by Unicode
  form, surrounding white space or case, grouped under one normalized key,
  with lines and sales per variant.

Both aggregate first (partial aggregation), so the per-text normalization in
:func:`category_variants` runs once per distinct category text, in Arrow
batches, never per line.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.schema import AMOUNT, CATEGORY, USER


def hot_buyers(lines: DataFrame, min_share: float = 0.01, user: str = USER, amount: str = AMOUNT) -> DataFrame:
    """Buyers with more than ``min_share`` of all lines: ``(user_id, lines,
    line_share, total_spent, spend_share)``, largest first."""
    if not 0 <= min_share < 1:
        raise ValueError("min_share must be in [0, 1)")
    per_user = lines.where(F.col(user).isNotNull()).groupBy(user).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("total_spent")
    )
    totals = per_user.agg(F.sum("lines").alias("n"), F.sum("total_spent").alias("s")).first()
    n, s = totals["n"] or 0, totals["s"]
    if n == 0:
        return per_user.select(
            user, "lines", F.lit(None).cast("double").alias("line_share"), "total_spent",
            F.lit(None).cast("double").alias("spend_share"),
        ).where(F.lit(False))
    spend_share = F.col("total_spent") / F.lit(s) if s else F.lit(None).cast("double")
    return (
        per_user.where(F.col("lines") > F.lit(min_share * n))
        .select(user, "lines", (F.col("lines") / F.lit(n)).alias("line_share"), "total_spent", spend_share.alias("spend_share"))
        .orderBy(F.desc("lines"), user)
    )


def _normalizer():
    """Vectorized key: NFC form, surrounding white space removed, case folded."""

    @F.pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t).strip().casefold())

    return normalize


def category_variants(lines: DataFrame, category: str = CATEGORY, amount: str = AMOUNT) -> DataFrame:
    """Category texts grouped by normalized key, for keys with more than one
    text: ``(normalized_category, item_category, lines, total_amount)``."""
    per_text = lines.where(F.col(category).isNotNull()).groupBy(category).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount).alias(amount)
    )
    keyed = per_text.withColumn("normalized_category", _normalizer()(F.col(category)))
    variants = F.count(F.lit(1)).over(Window.partitionBy("normalized_category"))
    return (
        keyed.withColumn("_variants", variants)
        .where(F.col("_variants") > 1)
        .select("normalized_category", category, "lines", amount)
    )


#: Most buyers ranked in one window task of :func:`buyer_concentration`.
MAX_RANKED_PER_TASK = 200_000


def buyer_concentration(
    lines: DataFrame, tops=(1, 10, 100), user: str = USER, amount: str = AMOUNT, ts: str = "transaction_date"
) -> DataFrame:
    """Per calendar month: buyers, sales, lines, and the share of sales and of
    lines held by the top-N buyers by sales (ties broken by buyer id).

    Lines are reduced to one row per (month, buyer). The top buyers of a month
    are found in two steps so that no window task ranks more than
    :data:`MAX_RANKED_PER_TASK` buyers: buyers are spread over salt groups by a
    hash of their id, each group keeps its own top-N, and the month's top-N is
    taken from those candidates (the month's top-N is always among them).
    """
    tops = sorted(set(int(t) for t in tops))
    if not tops or tops[0] < 1:
        raise ValueError("tops must be positive")
    k = tops[-1]
    month = F.trunc(F.to_date(F.col(ts)), "month").alias("month")
    per_buyer = (
        lines.where(F.col(user).isNotNull() & F.col(ts).isNotNull())
        .groupBy(month, F.col(user))
        .agg(F.sum(amount).alias("sales"), F.count(F.lit(1)).alias("lines"))
    )
    per_month = per_buyer.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("sales").alias("total_sales"), F.sum("lines").alias("lines")
    )
    largest = per_month.agg(F.max("buyers")).first()[0] or 0
    salts = max(1, -(-largest // MAX_RANKED_PER_TASK))
    order = [F.desc("sales"), F.asc(user)]
    salted = per_buyer.withColumn("_salt", F.pmod(F.xxhash64(F.col(user)), F.lit(salts)))
    candidates = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy("month", "_salt").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    shares = ranked.where(F.col("rank") <= k).groupBy("month").agg(
        *[F.sum(F.when(F.col("rank") <= t, F.col("sales"))).alias(f"_s{t}") for t in tops],
        *[F.sum(F.when(F.col("rank") <= t, F.col("lines"))).alias(f"_l{t}") for t in tops],
    )
    out = per_month.join(shares, "month", "left")
    return out.select(
        "month",
        "buyers",
        "total_sales",
        "lines",
        *[(F.col(f"_s{t}") / F.col("total_sales")).alias(f"top{t}_sales_share") for t in tops],
        *[(F.col(f"_l{t}") / F.col("lines")).alias(f"top{t}_line_share") for t in tops],
    )


def normalized_category_sales(lines: DataFrame, category: str = CATEGORY, amount: str = AMOUNT) -> DataFrame:
    """Sales and lines per normalized category (NFC form, trimmed, case folded)
    with the number of distinct texts merged into each: ``(normalized_category,
    variants, lines, total_amount)``. Only distinct texts are normalized."""
    per_text = lines.where(F.col(category).isNotNull()).groupBy(category).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount).alias(amount)
    )
    keyed = per_text.withColumn("normalized_category", _normalizer()(F.col(category)))
    return keyed.groupBy("normalized_category").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("lines").alias("lines"), F.sum(amount).alias(amount)
    )
