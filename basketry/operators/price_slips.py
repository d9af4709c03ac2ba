"""Prices typed in cents: a hundred times what the item usually costs.

Left alone, such lines are lost as outliers, or blow up the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import attach_per_key
from basketry.schema import ITEM, PRICE
from basketry.session import materialize

#: A price is a slip from this many times the usual price; corrected ones are divided by CENTS.
SLIP_FACTOR, CENTS = 50, 100


def _finite(price: str) -> Column:
    return F.abs(F.col(price)) < float("inf")


def usual_prices(lines: DataFrame, item: str = ITEM, price: str = PRICE) -> DataFrame:
    """The exact median price of each item, repeated rows counted, and its number of ``rows``.

    Null, NaN and infinite prices do not count; an item with no other price has no usual
    one. Equal prices are counted first, so an item's window holds its distinct prices.
    """
    known = lines.where(F.col(item).isNotNull())
    counted = known.groupBy(item, price).agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy(item)
    upto = F.sum("n").over(own.orderBy(price).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counted.where(_finite(price)).select(item, price, "n", upto.alias("upto"), F.sum("n").over(own).alias("all"))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col(price)))

    middle = (at(F.floor((F.col("all") + 1) / 2)) + at(F.floor(F.col("all") / 2) + 1)) / 2
    rows = counted.groupBy(item).agg(F.sum("n").alias("rows"))
    return rows.join(placed.groupBy(item).agg(middle.alias("usual_price")), item, "left")


def mark_slips(lines: DataFrame, item: str = ITEM, price: str = PRICE) -> DataFrame:
    """All ``lines`` with ``usual_price`` and, for slips only, ``corrected_price``."""
    usual = materialize(usual_prices(lines, item, price), "usual-prices")
    priced = attach_per_key(lines, usual, item, "rows", lines.count())
    everything = priced.unionByName(lines.where(F.col(item).isNull()), allowMissingColumns=True)
    slip = _finite(price) & (F.col("usual_price") > 0) & (F.col(price) >= SLIP_FACTOR * F.col("usual_price"))
    return everything.withColumn("corrected_price", F.when(slip, F.col(price) / CENTS))


def repaired(marked: DataFrame, price: str = PRICE) -> DataFrame:
    """The lines of :func:`mark_slips` with corrected prices and their own columns."""
    fixed = marked.withColumn(price, F.coalesce("corrected_price", F.col(price)))
    return fixed.drop("usual_price", "corrected_price")
