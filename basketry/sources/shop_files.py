"""Purchases in CSV files as shops write them, each file held as one text.

Columns go by the header's exact names, in any order. Account ids are text, a file
may bring the extra columns ``channel`` and ``delivery_note``, and each file states
its date format. A file that lacks a purchase column is refused as a whole, so a
renamed column is not mistaken for bad data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import csv_fields, csv_records, is_missing, parse_timestamp
from basketry.operators.validation import typed_value
from basketry.schema import PURCHASE_COLUMNS, TS, USER

EXTRA_COLUMNS = ("channel", "delivery_note")
#: DD/MM/YYYY HH:MM, and its parts in the order of an ISO time.
DAY_FIRST, AS_ISO = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})\z", "$3-$2-$1 $4:00"


def _absent(header: Column) -> Column:
    """The purchase columns that a header lacks."""
    return F.filter(F.array(*map(F.lit, PURCHASE_COLUMNS)), lambda name: ~F.array_contains(header, name))


def _header(records: str) -> Column:
    return csv_fields(F.coalesce(F.get(records, F.lit(0)), F.lit("")))


def check_headers(files: DataFrame, file_id: str = "export_id", text: str = "content") -> DataFrame:
    """Per file: whether its header has every purchase column, which it lacks, which
    others it brings, and how many records follow. A null or empty file lacks them all."""
    parsed = files.select(file_id, F.coalesce(csv_records(text), F.array().cast("array<string>")).alias("records"))
    header = F.when(F.size("records") > 0, _header("records")).otherwise(F.array().cast("array<string>"))
    known = parsed.select(file_id, header.alias("header"), F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint").alias("records"))
    return known.select(
        file_id, (F.size(_absent(F.col("header"))) == 0).alias("accepted"), _absent(F.col("header")).alias("missing_columns"),
        F.filter("header", lambda name: ~name.isin(*PURCHASE_COLUMNS)).alias("extra_columns"), "records",
    )


def read_records(files: DataFrame, file_id: str = "export_id", text: str = "content", date_format: str = "date_format") -> DataFrame:
    """The typed records of all accepted files, numbered from 1 within each file, and
    the ``header`` of their file. Values that are missing or do not parse are null."""
    parsed = files.select(file_id, date_format, csv_records(text).alias("records"))
    accepted = parsed.select("*", _header("records").alias("header")).where(F.size(_absent(F.col("header"))) == 0)
    fields = accepted.select(file_id, date_format, "header", F.posexplode(F.transform("records", csv_fields)).alias("record_no", "fields"))
    named = fields.where("record_no > 0").select(
        file_id, F.col("record_no").cast("bigint").alias("record_no"), date_format, "header",
        *(F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in PURCHASE_COLUMNS + EXTRA_COLUMNS),
    )
    day_first = F.when(F.col(TS).rlike(DAY_FIRST), parse_timestamp(F.regexp_replace(TS, DAY_FIRST, AS_ISO)))
    values = {c: typed_value(c) for c in PURCHASE_COLUMNS} | {c: F.when(~is_missing(c), F.col(c)) for c in (USER, *EXTRA_COLUMNS)}
    values[TS] = F.when(F.col(date_format) == "dmy", day_first).otherwise(values[TS])
    return named.select(file_id, "record_no", *(value.alias(c) for c, value in values.items()), "header")


def is_complete() -> Column:
    """True for records without a missing value in any column that their file has."""
    whole = F.lit(True)
    for c in PURCHASE_COLUMNS:
        whole &= F.col(c).isNotNull()
    for c in EXTRA_COLUMNS:
        whole &= F.col(c).isNotNull() | ~F.array_contains("header", c)
    return whole
