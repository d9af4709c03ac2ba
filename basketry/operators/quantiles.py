"""Exact and approximate quantiles of a numeric column, computed at scale.

Spark's exact ``percentile`` merges every distinct value into one task. Here
exact order statistics are found by selection instead:

1. an approximate quantile sketch (``percentile_approx``) proposes a value
   bracket around each wanted rank;
2. one counting pass proves that the bracket holds the rank
   (``count(x < lo) <= rank < count(x <= hi)``) and measures its size;
3. only the values inside the bracket are ordered, grouped as (value,
   count) pairs - a checked, bounded number, however many rows tie on one
   value - never a global sort.

A bracket that fails the proof is widened, and one that is too large is
re-proposed with a finer sketch, so the answer is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of values (or distinct values in a bracket) ordered in one
#: selection step.
MAX_SELECTION_ROWS = 200_000

#: Smallest allowed selection limit: a bracket always spans a few ranks of
#: safety margin around the wanted ones.
MIN_SELECTION_ROWS = 64


def _clean(values: DataFrame, column: str) -> DataFrame:
    x = F.col(column)
    return values.select(x.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def _select(values: DataFrame, lo: float | None, hi: float | None, offset: int, k: int) -> list[float]:
    v = F.col("v")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    rows = values.where(cond).orderBy("v").offset(offset).limit(k).collect()
    return [r["v"] for r in rows]


def _select_grouped(
    values: DataFrame, lo: float | None, hi: float | None, offset: int, k: int, max_groups: int
) -> list[float] | None:
    """Values at ranks offset..offset+k-1 within [lo, hi] (None: open), walking (value, count)
    groups in value order; None when the bracket holds more than ``max_groups``
    distinct values. Ties cost one group, however many rows share a value."""
    v = F.col("v")
    groups = (
        values.where((v >= F.lit(lo) if lo is not None else F.lit(True)) & (v <= F.lit(hi) if hi is not None else F.lit(True)))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
        .orderBy("v")
        .limit(max_groups + 1)
        .collect()
    )
    if len(groups) > max_groups:
        return None
    out: list[float] = []
    seen = 0
    for g in groups:
        first, last = seen, seen + g["c"] - 1
        for r in range(max(first, offset), min(last, offset + k - 1) + 1):
            out.append(g["v"])
        seen = last + 1
        if len(out) == k:
            break
    return out


def order_statistics(
    values: DataFrame,
    column: str,
    windows: Sequence[tuple[int, int]],
    n: int,
    max_selection_rows: int = MAX_SELECTION_ROWS,
) -> list[list[float]]:
    """For each ``(first, last)`` window of 0-based ranks, the sorted values at
    those ranks among the ``n`` non-null, non-NaN values of ``column``."""
    vals = _clean(values, column)
    max_selection_rows = max(int(max_selection_rows), MIN_SELECTION_ROWS)
    if n <= max_selection_rows:
        return [_select(vals, None, None, a, b - a + 1) for a, b in windows]

    accuracy = max(10_000, math.ceil(8 * n / max_selection_rows))
    results: list[list[float] | None] = [None] * len(windows)
    pending = list(range(len(windows)))
    while pending:
        if accuracy > 2**31 - 1:
            raise RuntimeError("could not bracket the requested ranks")
        margin = 2 * (n // accuracy) + 2
        fractions = []
        for j in pending:
            a, b = windows[j]
            fractions += [max(0, a - margin) / (n - 1), min(n - 1, b + margin) / (n - 1)]
        approx = vals.agg(F.percentile_approx("v", fractions, accuracy)).first()[0]
        brackets = {j: [approx[2 * i], approx[2 * i + 1]] for i, j in enumerate(pending)}
        retry = []
        while brackets:
            counts = vals.agg(
                *[
                    expr
                    for j, (lo, hi) in brackets.items()
                    for expr in (
                        F.count_if(F.col("v") < F.lit(lo)) if lo is not None else F.lit(0),
                        F.count_if(F.col("v") <= F.lit(hi)) if hi is not None else F.lit(n),
                    )
                ]
            ).first()
            widened = {}
            for i, (j, (lo, hi)) in enumerate(brackets.items()):
                below, upto = counts[2 * i], counts[2 * i + 1]
                a, b = windows[j]
                if below > a or upto <= b:
                    widened[j] = [None if below > a else lo, None if upto <= b else hi]
                else:
                    got = _select_grouped(vals, lo, hi, a - below, b - a + 1, max_selection_rows)
                    if got is None:
                        retry.append(j)
                    else:
                        results[j] = got
            brackets = {j: br for j, br in widened.items()}
            # A widened bracket that is unbounded on a side is re-proposed with a
            # finer sketch instead of being ordered whole.
            for j in list(brackets):
                if brackets[j][0] is None and brackets[j][1] is None:
                    retry.append(j)
                    del brackets[j]
        pending = retry
        accuracy *= 4
    return [r if r is not None else [] for r in results]


def exact_quantiles(
    values: DataFrame, column: str, quantiles: Sequence[float], max_selection_rows: int = MAX_SELECTION_ROWS
) -> tuple[int, list[float | None]]:
    """Count and linearly interpolated quantiles of ``column``.

    With the values sorted as v0..v(n-1) and h = q * (n - 1), i = floor(h), the
    quantile is v(i) + (h - i) * (v(i+1) - v(i)), or v(i) when i = n - 1.
    Nulls and NaN are ignored. Returns ``(n, [None, ...])`` when n is 0.
    """
    for q in quantiles:
        if not 0.0 <= q <= 1.0:
            raise ValueError(f"quantile {q} is outside [0, 1]")
    n = _clean(values, column).count()
    if n == 0:
        return 0, [None for _ in quantiles]
    positions = []
    windows = []
    for q in quantiles:
        h = q * (n - 1)
        i = min(int(math.floor(h)), n - 1)
        positions.append((h, i))
        windows.append((i, min(i + 1, n - 1)))
    stats = order_statistics(values, column, windows, n, max_selection_rows)
    out: list[float | None] = []
    for (h, i), got in zip(positions, stats):
        lo = got[0]
        if i == n - 1 or len(got) < 2:
            out.append(lo)
        else:
            out.append(lo + (h - i) * (got[1] - lo))
    return n, out


def approx_quantiles(
    values: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10_000
) -> tuple[int, list[float | None]]:
    """Count and approximate quantiles (rank error at most n / accuracy), one pass."""
    vals = _clean(values, column)
    row = vals.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", list(quantiles), accuracy).alias("q")).first()
    n = int(row["n"])
    if n == 0:
        return 0, [None for _ in quantiles]
    return n, [float(x) for x in row["q"]]
