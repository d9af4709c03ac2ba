"""Typing and validation of landed purchase lines.

Input rows hold ``drop_file``, ``line_no`` and the six data fields as text
(see :data:`basketry.schema.RAW_LINE_SCHEMA`). A field is *missing* when it is
null or exactly one of the missing-value tokens; a present field is
*unparseable* when it fails its type (see :mod:`basketry.functions.text`).

A line is valid when no field is missing and every field parses. Otherwise
its rejection reason is the first that applies, in this order:
``missing_field``, ``bad_number`` (ids, quantity or price), ``bad_date``.
Everything here is a projection or a partial-aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import is_missing, parse_decimal, parse_integer, parse_timestamp
from basketry.schema import (
    CATEGORY,
    DROP_FILE,
    ITEM,
    LINE_NO,
    PRICE,
    PURCHASE_COLUMNS,
    QUANTITY,
    REASON_DATE,
    REASON_MISSING,
    REASON_NUMBER,
    TS,
    USER,
)

_INTEGER_FIELDS = (USER, ITEM, QUANTITY)


def typed_value(column: str) -> Column:
    """The typed value of a raw field, null when missing or unparseable."""
    c = F.col(column)
    if column in _INTEGER_FIELDS:
        parsed = parse_integer(c)
    elif column == PRICE:
        parsed = parse_decimal(c)
    elif column == TS:
        parsed = parse_timestamp(c)
    else:
        parsed = c
    return F.when(~is_missing(c), parsed)


def type_lines(raw: DataFrame) -> DataFrame:
    """Declared six-column types for every raw line; missing tokens and
    unparseable text become null. Category text is kept unchanged."""
    keep = [c for c in (DROP_FILE, LINE_NO) if c in raw.columns]
    return raw.select(*keep, *[typed_value(c).alias(c) for c in PURCHASE_COLUMNS])


def any_missing(columns=PURCHASE_COLUMNS) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | is_missing(c)
    return cond


def raw_line_text() -> Column:
    """The six fields joined by commas in file order; a null field is empty."""
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in PURCHASE_COLUMNS])


def classify_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with their typed values and ``reason`` (null when valid).

    Each field is parsed once; the reason is derived from the typed values (a
    present field whose typed value is null did not parse).
    """
    keep = [c for c in (DROP_FILE, LINE_NO) if c in raw.columns]
    typed = raw.select(
        *keep,
        *[typed_value(c).alias(c) for c in PURCHASE_COLUMNS],
        any_missing().alias("_missing"),
        raw_line_text().alias("raw_line"),
    )
    bad_number = F.lit(False)
    for c in _INTEGER_FIELDS + (PRICE,):
        bad_number = bad_number | F.col(c).isNull()
    reason = (
        F.when(F.col("_missing"), F.lit(REASON_MISSING))
        .when(bad_number, F.lit(REASON_NUMBER))
        .when(F.col(TS).isNull(), F.lit(REASON_DATE))
    )
    return typed.select(*keep, *PURCHASE_COLUMNS, reason.alias("reason"), "raw_line")


def valid_lines(raw: DataFrame) -> DataFrame:
    """Typed lines that pass every check (identity columns kept if present)."""
    classified = classify_lines(raw)
    keep = [c for c in (DROP_FILE, LINE_NO) if c in raw.columns]
    return classified.where(F.col("reason").isNull()).select(*keep, *PURCHASE_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Rejected lines: ``(drop_file, line_no, reason, raw_line)``."""
    return (
        classify_lines(raw)
        .where(F.col("reason").isNotNull())
        .select(DROP_FILE, LINE_NO, "reason", "raw_line")
    )


def missing_value_profile(raw: DataFrame) -> DataFrame:
    """Per data column: total lines, missing fields and present-but-unparseable
    fields, in one aggregation pass, unpivoted to one row per column."""
    aggs = [F.count(F.lit(1)).alias("lines")]
    for c in PURCHASE_COLUMNS:
        col = F.col(c)
        aggs.append(F.count_if(is_missing(col)).alias(f"{c}__missing"))
        unparseable = ~is_missing(col) & typed_value(c).isNull() if c != CATEGORY else F.lit(False)
        aggs.append(F.count_if(unparseable).alias(f"{c}__bad"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__missing`, `{c}__bad`" for c in PURCHASE_COLUMNS)
    return wide.select(
        F.col("lines"),
        F.expr(f"stack({len(PURCHASE_COLUMNS)}, {stack}) AS (column_name, missing, unparseable)"),
    ).select(
        "column_name",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("missing").cast("bigint").alias("missing"),
        F.col("unparseable").cast("bigint").alias("unparseable"),
    )


def drop_month(drop_file: Column | str = DROP_FILE) -> Column:
    """First day of the drop month named by the ``YYYY-MM`` folder of a drop file."""
    c = F.col(drop_file) if isinstance(drop_file, str) else drop_file
    ym = F.regexp_extract(c, r"(^|/)([0-9]{4}-[0-9]{2})/[^/]*$", 2)
    return F.when(ym != "", F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per drop month: lines, lines dated in an earlier month (late) and lines
    without a usable date."""
    ts = typed_value(TS)
    month = F.trunc(F.to_date(ts), "month")
    return (
        raw.select(drop_month().alias("drop_month"), month.alias("_m"))
        .groupBy("drop_month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_m") < F.col("drop_month")).cast("bigint").alias("late_lines"),
            F.count_if(F.col("_m").isNull()).cast("bigint").alias("undated_lines"),
        )
    )


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Per drop month: lines and lines whose six raw fields repeat an earlier
    line in (drop_file, line_no) order.

    Every distinct field tuple has exactly one first occurrence, in the file
    that sorts first among its copies, so a month's repeats are its lines minus
    the tuples first seen in it. The tuple aggregation is partial-aggregated,
    so a tuple repeated millions of times is one row per partition.
    """
    per_month = raw.groupBy(drop_month().alias("drop_month")).agg(F.count(F.lit(1)).alias("lines"))
    firsts = (
        raw.groupBy(*PURCHASE_COLUMNS)
        .agg(F.min(DROP_FILE).alias("_first_file"))
        .groupBy(drop_month("_first_file").alias("drop_month"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    return (
        per_month.join(firsts, "drop_month", "left")
        .select(
            "drop_month",
            "lines",
            (F.col("lines") - F.coalesce(F.col("_firsts"), F.lit(0))).cast("bigint").alias("repeated_lines"),
        )
    )


def parse_dates(raw: DataFrame) -> DataFrame:
    """Lenient date parsing: lines with a present date field, and the parsed
    timestamp or null when the text is not a real ISO date-time."""
    return raw.where(~is_missing(TS)).select(DROP_FILE, LINE_NO, parse_timestamp(F.col(TS)).alias(TS))


def parse_dates_strict(raw: DataFrame) -> DataFrame:
    """Strict date parsing: fails when an otherwise complete line holds a date
    that does not parse; lines with other missing fields are dropped."""
    complete = raw.where(~any_missing())
    bad = complete.where(parse_timestamp(F.col(TS)).isNull()).select(DROP_FILE, LINE_NO, TS).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"unparseable transaction_date {r[TS]!r} at {r[DROP_FILE]}:{r[LINE_NO]}")
    return complete.select(DROP_FILE, LINE_NO, parse_timestamp(F.col(TS)).alias(TS))
