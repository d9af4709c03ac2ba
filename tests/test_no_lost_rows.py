"""Legal but unusual values must survive parsing, cleaning, export and loading."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketry.functions.text import parse_decimal, parse_integer, parse_timestamp
from basketry.operators.cleaning import filter_zscore
from basketry.operators.quantiles import _select_grouped
from basketry.plans.monthly_job import stored_rows
from basketry.schema import STORED_SCHEMA
from basketry.sources.csv import read_exported_csv, write_csv


def test_text_with_a_final_line_break_or_too_large_a_number_does_not_parse(spark):
    row = spark.createDataFrame([("42\n", "12.5\n", "2024-01-01\n", "1e999")], "i string, d string, t string, big string")
    found = row.select(parse_integer("i"), parse_decimal("d"), parse_timestamp("t"), parse_decimal("big")).first()
    assert list(found) == [None] * 4


@pytest.mark.parametrize(("kind", "large"), [("bigint", 9 * 10**18), ("int", 2_147_483_647)])
def test_outlier_filter_keeps_large_values_within_the_threshold(spark, kind, large):
    rows = spark.createDataFrame([(v,) for v in [0] * 5 + [large]], f"quantity {kind}")
    assert filter_zscore(rows, "quantity").count() == 6


def test_export_keeps_line_breaks_markers_and_fractions(spark, workdir):
    rows = [
        (1, 2, "\\N", 1.0, 1, datetime(2024, 1, 1, 10, 0, 0, 250000), 1.0),
        (1, 2, "two\nlines, \"quoted\"", 1.0, 1, datetime(2024, 1, 1), 1.0),
        (1, 2, None, 1.0, 1, datetime(2024, 1, 1), 1.0),
    ]
    lines = spark.createDataFrame(rows, STORED_SCHEMA)
    write_csv(lines, os.path.join(workdir, "export"))
    back = read_exported_csv(spark, os.path.join(workdir, "export"))
    assert sorted(map(str, back.collect())) == sorted(map(str, lines.collect()))


def test_value_selection_works_with_an_open_side(spark):
    values = spark.range(10).select(F.col("id").cast("double").alias("v"))
    assert _select_grouped(values, None, 4.0, 1, 2, 100) == [1.0, 2.0]
    assert _select_grouped(values, 5.0, None, 0, 1, 100) == [5.0]


def test_a_stored_table_that_does_not_exist_yet_is_empty(spark, workdir):
    assert stored_rows(spark, os.path.join(workdir, "absent")).count() == 0
