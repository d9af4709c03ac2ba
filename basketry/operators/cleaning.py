"""Cleaning: incomplete rows, z-score outliers and duplicates.

The outlier filters follow these semantics exactly:

* the statistic is the population standard deviation (divide by n);
* the bound is inclusive: a row stays when ``abs((x - mean) / sd) <= threshold``;
* a zero (or undefined) deviation keeps no row;
* infinite values are outliers: they are dropped and do not enter the statistics;
* filters run in sequence - the quantity statistics come from the rows that
  survived the price filter.

The statistics of both filters come from one scan (:func:`outlier_stats`) and reach
the driver as scalars. The filter then uses literals, and a slightly widened range predicate is added
next to the exact test so Parquet can skip row groups; the exact z test still
decides every row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.schema import PRICE, QUANTITY
from basketry.session import materialize

_FLOAT_TYPES = (T.DoubleType, T.FloatType)


@dataclass(frozen=True)
class ColumnStats:
    """Row count, mean and population standard deviation of one column."""

    rows: int
    mean: float | None
    sd: float | None

    @property
    def usable(self) -> bool:
        """False when the deviation is zero or undefined: such a filter keeps nothing."""
        return self.sd is not None and not math.isnan(self.sd) and self.sd > 0 and self.mean is not None


def _float_columns(df: DataFrame, columns) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if isinstance(types[c], _FLOAT_TYPES)]


def complete_condition(df: DataFrame, subset=None) -> Column:
    """True for rows with no null in ``subset`` (default: all columns) and no NaN
    in its floating-point columns; NaN counts as missing, as in pandas."""
    cols = list(subset or df.columns)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    for c in _float_columns(df, cols):
        cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Drop every row holding a missing value (null, or NaN in a float column).

    Empty or blank text is a value, not a missing one. So is infinity.
    """
    return df.where(complete_condition(df, subset))


def column_stats(df: DataFrame, column: str) -> ColumnStats:
    """Count of rows, and mean and population standard deviation of the finite values
    of ``column`` (one job)."""
    x = F.col(column).cast("double")
    x = F.when(F.abs(x) != float("inf"), x)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("sd"),
    ).first()
    return ColumnStats(int(row["n"]), row["mean"], row["sd"])


#: Ranges per doubling of the price in which :func:`outlier_stats` adds up rows.
RANGES_PER_DOUBLING = 64


def _moments(x: Column, name: str) -> list[Column]:
    """Count, mean and population variance of ``x``, which :func:`_merged` can join."""
    return [F.count(x).alias(f"{name}_n"), F.avg(x).alias(f"{name}_mean"), F.var_pop(x).alias(f"{name}_var")]


def _merged(parts: list[Row], name: str) -> ColumnStats:
    """Statistics of all rows from those of disjoint parts of them."""
    rows = sum(part["rows"] for part in parts)
    known = [(part[f"{name}_n"], part[f"{name}_mean"], part[f"{name}_var"]) for part in parts if part[f"{name}_n"]]
    n = sum(count for count, _, _ in known)
    if not n:
        return ColumnStats(rows, None, None)
    mean = math.fsum(count * own for count, own, _ in known) / n
    squares = math.fsum(count * (variance + (own - mean) ** 2) for count, own, variance in known)
    return ColumnStats(rows, mean, math.sqrt(squares / n))


def outlier_stats(
    df: DataFrame, price: str = PRICE, quantity: str = QUANTITY, threshold: float = 3.0, on_constant: str = "drop"
) -> tuple[ColumnStats, ColumnStats]:
    """Price statistics of all rows, and quantity statistics of those that pass the price filter.

    The price filter is not known before its statistics are, so one scan adds up both
    columns in narrow ranges of the price: at most a few thousand, however many rows there
    are. Ranges that pass or fail as a whole are merged. Only where a bound of the filter
    falls between two prices of one range are that range's rows read again.
    """
    p, q = (F.when(F.abs(F.col(c).cast("double")) != float("inf"), F.col(c).cast("double")) for c in (price, quantity))
    near = F.floor(F.log2(F.abs(p)) * RANGES_PER_DOUBLING)
    counted = [F.count(F.lit(1)).alias("rows"), *_moments(q, "quantity")]
    ranges = (
        df.groupBy(F.signum(p).alias("sign"), near.alias("near"))
        .agg(*counted, *_moments(p, "price"), F.min(p).alias("low"), F.max(p).alias("high"))
        .collect()
    )
    stats = _merged(ranges, "price")
    if not stats.usable:
        return stats, _merged(ranges if on_constant == "keep" else [], "quantity")

    def side(value: float) -> int:
        z = (value - stats.mean) / stats.sd
        return 0 if abs(z) <= threshold else (1 if z > 0 else -1)

    finite = [(part, side(part["low"]), side(part["high"])) for part in ranges if part["low"] is not None]
    kept = [part for part, low, high in finite if low == high == 0]
    cut = [F.col(price).between(part["low"], part["high"]) for part, low, high in finite if low != high]
    if cut:
        again = df.where(reduce(or_, cut)).where(keep_condition(df, price, stats, threshold))
        kept.append(again.agg(*counted).first())
    return stats, _merged(kept, "quantity")


def zscore(column: str, stats: ColumnStats) -> Column:
    """Signed standard score of ``column`` under ``stats`` (null if unusable)."""
    if not stats.usable:
        return F.lit(None).cast("double")
    return (F.col(column).cast("double") - F.lit(stats.mean)) / F.lit(stats.sd)


def _scan_bounds(df: DataFrame, column: str, stats: ColumnStats, threshold: float) -> Column:
    """A range predicate that every kept row satisfies, typed like the column so
    that it reaches the Parquet reader as a pushed filter."""
    lo = stats.mean - threshold * stats.sd
    hi = stats.mean + threshold * stats.sd
    slack = 1e-9 * (abs(stats.mean) + threshold * stats.sd) + 1e-9
    lo, hi = lo - slack, hi + slack
    dtype = dict((f.name, f.dataType) for f in df.schema.fields)[column]
    c = F.col(column)
    bits = {T.LongType: 63, T.IntegerType: 31, T.ShortType: 15, T.ByteType: 7}.get(type(dtype))
    if bits:
        # A bound beyond the type's range excludes nothing and is left out.
        kept = F.lit(True)
        if math.floor(lo) >= -(2**bits):
            kept = kept & (c >= F.lit(math.floor(lo)).cast(dtype))
        if math.ceil(hi) < 2**bits:
            kept = kept & (c <= F.lit(math.ceil(hi)).cast(dtype))
        return kept
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def keep_condition(
    df: DataFrame, column: str, stats: ColumnStats, threshold: float = 3.0, on_constant: str = "drop"
) -> Column:
    """Row predicate of the z-score filter for precomputed statistics.

    With a zero or undefined deviation every z-score is undefined: by default
    no row is kept; ``on_constant="keep"`` keeps them all instead.
    """
    if on_constant not in ("drop", "keep"):
        raise ValueError("on_constant must be 'drop' or 'keep'")
    if not stats.usable:
        return F.lit(on_constant == "keep" and stats.rows > 0)
    exact = F.abs(zscore(column, stats)) <= F.lit(float(threshold))
    return _scan_bounds(df, column, stats, threshold) & exact


def filter_zscore(
    df: DataFrame,
    column: str,
    threshold: float = 3.0,
    stats: ColumnStats | None = None,
    on_constant: str = "drop",
) -> DataFrame:
    """Keep rows whose population z-score on ``column`` is within ``threshold``.

    ``df`` should hold complete rows (see :func:`drop_incomplete`); statistics are
    taken over all of its rows, repeated rows counted each time. A constant
    column keeps no row unless ``on_constant="keep"``.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    stats = stats if stats is not None else column_stats(df, column)
    return df.where(keep_condition(df, column, stats, threshold, on_constant))


def deduplicate(df: DataFrame, keys=None, order_by=None) -> DataFrame:
    """Remove repeated rows.

    Without ``keys``: one copy of each distinct row (null equals null, NaN equals
    NaN, text compared byte for byte). With ``keys``: one row per distinct
    complete key - the row with the smallest ``order_by`` columns (for example
    an arrival time), or else the smallest row of the key; rows with a null key
    column are all kept, since their identity is unknown.

    Both forms are hash aggregations with map-side partial aggregation, so a
    key held by a third of all rows collapses before the shuffle.
    """
    if not keys:
        return df.distinct()
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = df.where(has_key)
    if rest:
        row = F.struct(*[F.col(c) for c in rest])
        if order_by:
            order = F.struct(*[F.col(c) for c in order_by], row)
            chosen = F.min_by(row, order)
        else:
            chosen = F.min(row)
        picked = keyed.groupBy(*keys).agg(chosen.alias("_row"))
        picked = picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
    else:
        picked = keyed.select(*keys).distinct()
    unkeyed = df.where(~has_key)
    return picked.select(*df.columns).unionByName(unkeyed)


@dataclass(frozen=True)
class CleaningStats:
    """Statistics behind the two sequential outlier filters."""

    rows_complete: int
    price: ColumnStats
    rows_after_price: int
    quantity: ColumnStats
    rows_after_quantity: int


def to_timestamps(df: DataFrame, column: str, errors: str = "raise") -> DataFrame:
    """Parse a text column of ISO dates or date-times into zone-less timestamps.

    ``errors="raise"`` fails on the first present text that does not parse;
    ``"null"`` turns such text into null; ``"drop"`` removes those rows (null
    input stays null and is kept in every mode).
    """
    from basketry.functions.text import parse_timestamp

    if errors not in ("raise", "null", "drop"):
        raise ValueError("errors must be 'raise', 'null' or 'drop'")
    parsed = parse_timestamp(F.col(column))
    bad = F.col(column).isNotNull() & parsed.isNull()
    if errors == "raise":
        sample = df.where(bad).select(column).limit(1).collect()
        if sample:
            raise ValueError(f"{column}: cannot parse {sample[0][0]!r} as a date-time")
    elif errors == "drop":
        df = df.where(~bad)
    return df.withColumn(column, parsed)


def cleanse(
    df: DataFrame,
    threshold: float = 3.0,
    dedupe: bool = False,
    price: str = PRICE,
    quantity: str = QUANTITY,
    on_constant: str = "drop",
) -> DataFrame:
    """The cleaning step: drop incomplete rows, optionally collapse repeated
    rows, then remove price outliers and then quantity outliers.

    One scan computes the statistics; the result is a lazy DataFrame whose own
    scan carries the pushed-down bounds of both filters.
    """
    complete = drop_incomplete(df)
    if dedupe:
        # The statistics and the result read the distinct rows; they are shuffled once.
        complete = materialize(deduplicate(complete), "distinct-lines")
    p, q = outlier_stats(complete, price, quantity, threshold, on_constant)
    after_price = filter_zscore(complete, price, threshold, p, on_constant)
    return filter_zscore(after_price, quantity, threshold, q, on_constant)


def cleaning_stats(
    df: DataFrame,
    threshold: float = 3.0,
    price: str = PRICE,
    quantity: str = QUANTITY,
) -> CleaningStats:
    """Counts, means and deviations behind :func:`cleanse`, for auditing."""
    complete = drop_incomplete(df)
    p, q = outlier_stats(complete, price, quantity, threshold)
    after_price = complete.where(keep_condition(complete, price, p, threshold))
    rows_after_quantity = after_price.where(keep_condition(after_price, quantity, q, threshold)).count()
    return CleaningStats(p.rows, p, q.rows, q, rows_after_quantity)


def outlier_rows(
    df: DataFrame,
    threshold: float = 3.0,
    price: str = PRICE,
    quantity: str = QUANTITY,
) -> DataFrame:
    """Audit: complete rows removed by the price or the quantity filter, with the
    stage that removed them and their signed z-score (null when the deviation
    was zero, in which case every row entering that stage is removed)."""
    complete = drop_incomplete(df)
    p, q = outlier_stats(complete, price, quantity, threshold)
    p_keep = keep_condition(complete, price, p, threshold)
    price_out = complete.where(~p_keep).select(
        *df.columns, F.lit("price").alias("stage"), zscore(price, p).alias("z_score")
    )
    after_price = complete.where(p_keep)
    q_keep = keep_condition(after_price, quantity, q, threshold)
    quantity_out = after_price.where(~q_keep).select(
        *df.columns, F.lit("quantity").alias("stage"), zscore(quantity, q).alias("z_score")
    )
    return price_out.unionByName(quantity_out)
