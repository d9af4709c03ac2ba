"""Spend segmentation of buyers.

Buyers are split at the 0.33 and 0.66 quantiles of their total spend: a total
at or below the first cut is ``low_spenders``, at or below the second
``medium_spenders``, above it ``high_spenders``. Equal totals therefore share
a segment, one buyer (or all-equal totals) is ``low_spenders``, and the
segment never falls as spend rises.

Per-buyer totals are a partial-aggregated group-by; they are written once as a
table because the cut points and the labelling both read them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.quantiles import approx_quantiles, exact_quantiles
from basketry.operators.sales import user_spend
from basketry.schema import AMOUNT, CATEGORY, SEGMENT_LABELS, SEGMENT_QUANTILES, TS, USER
from basketry.session import materialize


@dataclass(frozen=True)
class Cutpoints:
    """Number of buyers and the segment cut points (None when there are none)."""

    users: int
    cuts: tuple[float | None, ...]


def user_totals(lines: DataFrame, user: str = USER, amount: str = AMOUNT) -> DataFrame:
    """Per-buyer total spend ``(user_id, total_amount)``."""
    return user_spend(lines, user=user, amount=amount, name=AMOUNT)


def spend_cutpoints(
    totals: DataFrame,
    column: str = AMOUNT,
    quantiles=SEGMENT_QUANTILES,
    exact: bool = True,
    accuracy: int = 10_000,
) -> Cutpoints:
    """Cut points at ``quantiles`` of the per-buyer totals.

    Exact by default (linear interpolation between sorted totals); with
    ``exact=False`` one sketch pass gives cuts within ``1 / accuracy`` in rank.
    """
    if exact:
        n, cuts = exact_quantiles(totals, column, quantiles)
    else:
        n, cuts = approx_quantiles(totals, column, quantiles, accuracy)
    return Cutpoints(n, tuple(cuts))


def label_segments(
    totals: DataFrame, cuts: Cutpoints, column: str = AMOUNT, labels=SEGMENT_LABELS, name: str = "segment"
) -> DataFrame:
    """Add the segment label of each total; a total equal to a cut goes lower."""
    if len(labels) != len(cuts.cuts) + 1:
        raise ValueError("need exactly one more label than cut points")
    if cuts.users == 0:
        return totals.withColumn(name, F.lit(None).cast("string")).where(F.lit(False))
    x = F.col(column)
    expr = None
    for label, cut in zip(labels, cuts.cuts):
        cond = x <= F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return totals.withColumn(name, expr.otherwise(F.lit(labels[-1])))


def segment_users(
    lines: DataFrame,
    user: str = USER,
    amount: str = AMOUNT,
    quantiles=SEGMENT_QUANTILES,
    labels=SEGMENT_LABELS,
    exact: bool = True,
) -> tuple[DataFrame, Cutpoints]:
    """Per-buyer ``(user_id, total_amount, segment)`` and the cut points used."""
    totals = materialize(user_totals(lines, user, amount), "user-totals")
    cuts = spend_cutpoints(totals, AMOUNT, quantiles, exact=exact)
    return label_segments(totals, cuts, AMOUNT, labels), cuts


def segment_summary(segments: DataFrame, amount: str = AMOUNT, name: str = "segment") -> DataFrame:
    """Buyers, total spend and spend range of each segment."""
    return segments.groupBy(name).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(amount).alias(amount),
        F.min(amount).alias("min_total"),
        F.max(amount).alias("max_total"),
    )


def top_categories_per_segment(
    lines: DataFrame,
    segments: DataFrame,
    n: int = 3,
    user: str = USER,
    category: str = CATEGORY,
    amount: str = AMOUNT,
    name: str = "segment",
) -> DataFrame:
    """The ``n`` best-selling categories within each segment, ranked 1..n.

    Lines are first reduced to one row per (buyer, category) - a hot buyer
    keeps only as many rows as categories - and only then joined to the
    buyer's segment.
    """
    per_user = lines.groupBy(user, category).agg(F.sum(amount).alias(amount))
    labelled = per_user.join(segments.select(user, name), user, "inner")
    per_segment = labelled.groupBy(name, category).agg(F.sum(amount).alias(amount))
    order = Window.partitionBy(name).orderBy(F.desc(amount), F.asc(category))
    ranked = per_segment.withColumn("rank", F.row_number().over(order).cast("bigint"))
    return ranked.where(F.col("rank") <= n).select(name, "rank", category, amount)


def dashboard_totals(
    lines: DataFrame, segments: DataFrame, user: str = USER, ts: str = TS, category: str = CATEGORY, amount: str = AMOUNT, name: str = "segment"
) -> DataFrame:
    """Sales, lines and distinct buyers by month, category and segment, and all coarser views.

    A label that a view leaves out is null; ``lines`` must have no null labels. Buyers are
    counted exactly: lines are first added up per buyer, month and category. Of these rows,
    one per buyer is marked for each of the views by month, by category and by neither, so
    that their buyers are counted by adding up marks, and no row is copied for every view.
    """
    month = F.trunc(F.to_date(ts), "month").alias("month")
    sums = [F.sum(c).alias(c) for c in (amount, "lines")]
    per_buyer = lines.groupBy(user, month, category).agg(F.sum(amount).alias(amount), F.count(F.lit(1)).alias("lines"))
    # The last order serves two marks and the join, so that a buyer's rows are sorted twice only.
    once = {
        "of_category": Window.partitionBy(user, category).orderBy("month"),
        "of_month": Window.partitionBy(user, "month").orderBy(category),
        "of_all": Window.partitionBy(user).orderBy("month", category),
    }
    for mark, rows in once.items():
        per_buyer = per_buyer.withColumn(mark, (F.row_number().over(rows) == 1).cast("bigint"))
    labelled = per_buyer.join(segments.select(user, name), user)
    marks = [F.sum(mark).alias(mark) for mark in once]
    split = labelled.groupBy("month", category, name).agg(*sums, *marks, F.count(F.lit(1)).alias("of_both"))
    no_month, no_category = F.grouping("month") == 1, F.grouping(category) == 1
    buyers = (
        F.when(no_month & no_category, F.sum("of_all")).when(no_month, F.sum("of_category"))
        .when(no_category, F.sum("of_month")).otherwise(F.sum("of_both"))
    )
    # Without any line there is no total either.
    views = split.cube("month", category, name).agg(*sums, buyers.alias("buyers")).where("buyers > 0")
    return views.select("month", category, name, F.round(amount, 2).alias(amount), "lines", "buyers")


def stored_segments(stored: DataFrame, path: str) -> DataFrame:
    """Write the segment of every buyer in a stored table, by totals in whole cents, to ``path``."""
    totals = materialize(user_totals(stored).withColumn(AMOUNT, F.round(AMOUNT, 2)), "stored-totals")
    label_segments(totals, spend_cutpoints(totals)).write.parquet(path)
    return stored.sparkSession.read.parquet(path)


def segment_changes(before: DataFrame, after: DataFrame, user: str = USER, amount: str = AMOUNT, name: str = "segment") -> DataFrame:
    """Buyers whose segment in ``after`` is new or differs from that in ``before``.

    Applied to the old segments, the rows returned give the new ones. Buyers that only
    ``before`` knows are left out, as a load removes nobody.
    """
    old = before.select(user, F.col(name).alias("old_segment"), F.col(amount).alias("old_total"))
    new = after.select(user, F.col(name).alias("new_segment"), F.col(amount).alias("new_total"))
    changed = new.join(old, user, "left").where(~F.col("old_segment").eqNullSafe(F.col("new_segment")))
    return changed.select(user, "old_segment", "new_segment", "old_total", "new_total")


@dataclass(frozen=True)
class KMeansResult:
    """Final centers, cluster sizes and the number of assignment rounds."""

    centers: tuple[float, ...]
    sizes: tuple[int, ...]
    iterations: int


def _assign(x, centers):
    """Cluster index of the nearest center; ties go to the lower index."""
    best = F.lit(0)
    best_d = F.abs(x - F.lit(centers[0]))
    for k in range(1, len(centers)):
        d = F.abs(x - F.lit(centers[k]))
        best = F.when(d < best_d, F.lit(k)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


#: Halvings that one split of a block of values makes: it yields at most 2**15 blocks.
SPLIT_BITS = 15


class _Blocks:
    """Values in ascending order as blocks with counts and sums.

    The distinct values lie in a sorted table. The driver holds one row per block of
    neighbouring values (``low``, ``high``, ``n``, ``sum``, ``bits``: the block's width in
    halvings). A question that falls inside a block splits only that block, by a read that
    the table's sort order keeps to few row groups.
    """

    def __init__(self, values: DataFrame):
        counted = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        ordered = counted.repartitionByRange("v").sortWithinPartitions("v")
        self.ordered = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-values")
        bits = max(0, self.ordered.count().bit_length() - SPLIT_BITS)
        self.rows = self._read(F.lit(True), bits)

    def _read(self, where, bits: int) -> np.ndarray:
        blocks = (
            self.ordered.where(where)
            .groupBy(F.shiftright("place", bits))
            .agg(F.min("v"), F.max("v"), F.sum("n"), F.sum(F.col("v") * F.col("n")))
            .collect()
        )
        return np.array(sorted((*block[1:], bits) for block in blocks), dtype=float).reshape(-1, 5)

    def split(self, cut: np.ndarray) -> None:
        """Replace the blocks marked in ``cut`` by narrower ones."""
        finer = [self._read(F.col("v").between(low, high), max(0, int(bits) - SPLIT_BITS)) for low, high, _, _, bits in self.rows[cut]]
        rows = np.vstack([self.rows[~cut], *finer])
        self.rows = rows[np.argsort(rows[:, 0])]

    def at_rank(self, rank: int) -> float:
        """The value at a 0-based rank."""
        while True:
            block = np.searchsorted(np.cumsum(self.rows[:, 2]), rank, side="right")
            if self.rows[block, 0] == self.rows[block, 1]:
                return float(self.rows[block, 0])
            self.split(np.arange(len(self.rows)) == block)

    def clusters(self, centers: list[float]) -> np.ndarray:
        """The nearest center of every block, after splitting those that a border cuts."""
        while True:
            low, high = (np.abs(self.rows[:, side, None] - np.array(centers)).argmin(axis=1) for side in (0, 1))
            if (low == high).all():
                return low
            self.split(low != high)


def kmeans_1d(
    totals: DataFrame, column: str = AMOUNT, k: int = 3
) -> tuple[DataFrame, KMeansResult]:
    """Lloyd's k-means on one numeric column.

    Start centers are the smallest value, the value at rank floor((n-1)/2) and
    the largest (for k = 3; in general k evenly spaced ranks). Each round assigns
    every row to the nearest center (ties to the lower index) and moves each
    center to the mean of its rows; a center without rows keeps its value. It
    stops when no assignment changes.

    In one dimension clusters are intervals, so the rounds work on counts and sums of
    blocks of neighbouring values. The data is passed over to build the blocks, not in each
    round; a round reads again only the few blocks that a cluster border newly cuts.

    Returns the rows with ``cluster`` and ``center`` added, and the result. Rows whose
    value is null or NaN are left out.
    """
    x = F.col(column).cast("double")
    totals = totals.where(x.isNotNull() & ~F.isnan(x))
    blocks = _Blocks(totals.select(x.alias("v")))
    if not len(blocks.rows):
        empty = totals.withColumn("cluster", F.lit(0).cast("bigint")).withColumn("center", F.lit(0.0))
        return empty, KMeansResult(tuple(), tuple(), 0)
    n = int(blocks.rows[:, 2].sum())
    centers = [blocks.at_rank(((n - 1) * j) // (k - 1) if k > 1 else 0) for j in range(k)]
    before = None
    for rounds in count(1):
        cluster = blocks.clusters(centers)
        sizes = tuple(int(blocks.rows[cluster == j, 2].sum()) for j in range(k))
        # The clusters' order on the line and their sizes tell all assignments.
        assignment = [(j, sizes[j]) for j in dict.fromkeys(cluster.tolist())]
        if assignment == before:
            break
        before = assignment
        centers = [math.fsum(blocks.rows[cluster == j, 3]) / sizes[j] if sizes[j] else centers[j] for j in range(k)]
    assigned = _assign(x, centers)
    center_expr = F.element_at(F.array(*[F.lit(c) for c in centers]), assigned + 1)
    out = totals.withColumn("cluster", assigned.cast("bigint")).withColumn("center", center_expr)
    return out, KMeansResult(tuple(centers), sizes, rounds)
