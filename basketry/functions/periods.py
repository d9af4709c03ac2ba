"""Calendar periods for cohorts.

A period is identified by the first day of the calendar day, week (Monday to
Sunday), month, quarter or year holding a timestamp. Offsets between periods
count calendar boundaries, not elapsed time: 31 January to 1 February is one
month. Everything works on dates, so no session time zone is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Period codes and their names.
GRAINS = {"D": "day", "W": "week", "M": "month", "Q": "quarter", "Y": "year"}


def _check(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"unsupported period grain {grain!r}; use one of {sorted(GRAINS)}")
    return grain


def period_start(ts: Column | str, grain: str = "M") -> Column:
    """First day (a date) of the period holding ``ts``."""
    grain = _check(grain)
    day = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    if grain == "D":
        return day
    return F.trunc(day, GRAINS[grain])


def period_offset(period: Column | str, cohort: Column | str, grain: str = "M") -> Column:
    """Whole periods from ``cohort`` to ``period``; both are period starts."""
    grain = _check(grain)
    p = F.col(period) if isinstance(period, str) else period
    c = F.col(cohort) if isinstance(cohort, str) else cohort
    if grain == "D":
        out = F.datediff(p, c)
    elif grain == "W":
        out = F.floor(F.datediff(p, c) / F.lit(7))
    elif grain == "M":
        out = (F.year(p) - F.year(c)) * 12 + (F.month(p) - F.month(c))
    elif grain == "Q":
        out = (F.year(p) - F.year(c)) * 4 + (F.quarter(p) - F.quarter(c))
    else:
        out = F.year(p) - F.year(c)
    return out.cast("bigint")
