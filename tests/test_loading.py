"""Appends, replay-safe loads, report tables and CSV export round trips."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from basketry.operators import loading, sales
from basketry.plans.reports import REPORT_NAMES, build_reports, write_reports
from basketry.schema import STORED_SCHEMA
from basketry.sources.csv import read_exported_csv, write_csv
from basketry.sources.store import append_table, read_table
from tests.fixtures import report_lines


def _batch(spark):
    return sales.with_total_amount(report_lines(spark))


def test_append_twice_keeps_every_copy(spark, workdir):
    target = os.path.join(workdir, "stored")
    append_table(_batch(spark), target)
    append_table(_batch(spark), target)
    assert read_table(spark, target).count() == 20


def test_replay_safe_load_adds_nothing_twice(spark, workdir):
    target = os.path.join(workdir, "stored")
    for _ in range(2):
        stored = read_table(spark, target) if os.path.exists(target) else spark.createDataFrame([], _batch(spark).schema)
        fresh = loading.new_rows(_batch(spark), stored).collect()
        append_table(spark.createDataFrame(fresh, _batch(spark).schema), target)
    out = read_table(spark, target)
    assert out.count() == 10
    repeated = out.where((F.col("user_id") == 5)).count()
    assert repeated == 2


def test_new_rows_multiset_difference(spark):
    schema = "k long, v string"
    batch = spark.createDataFrame([(1, "a")] * 3 + [(2, None)] * 2 + [(3, "c")], schema)
    stored = spark.createDataFrame([(1, "a")] * 1 + [(2, None)] * 5, schema)
    got = sorted((r.k, r.v) for r in loading.new_rows(batch, stored).collect())
    assert got == [(1, "a"), (1, "a"), (3, "c")]


def test_replicate_rows_spreads_large_counts(spark):
    df = spark.createDataFrame([("x", 25), ("y", 3), ("z", 0)], "v string, n long")
    out = loading.replicate_rows(df, "n", chunk=4)
    counts = {r.v: r["count"] for r in out.groupBy("v").count().collect()}
    assert counts == {"x": 25, "y": 3}


def test_new_rows_by_key_skips_stored_keys(spark):
    t = datetime(2024, 1, 1)
    schema = "user_id long, item_id long, transaction_date timestamp_ntz, v double"
    batch = spark.createDataFrame([(1, 1, t, 1.0), (1, 1, t, 2.0), (2, 1, t, 1.0), (2, 1, t, 1.0), (None, 1, t, 1.0)], schema)
    stored = spark.createDataFrame([(1, 1, t, 9.0), (None, 1, t, 5.0)], schema)
    got = sorted(tuple(r)[:2] for r in loading.new_rows_by_key(batch, stored, ["user_id", "item_id", "transaction_date"]).collect())
    assert got == [(2, 1), (2, 1)]


def test_report_tables_are_replaced(spark, workdir):
    reports = build_reports(_batch(spark))
    root = os.path.join(workdir, "reports")
    write_reports(reports, root)
    manifest = {r.report: r.row_count for r in write_reports(reports, root).collect()}
    assert set(manifest) == set(REPORT_NAMES)
    assert manifest["top_categories"] == 3 and manifest["spend_per_user"] == 5
    assert read_table(spark, os.path.join(root, "sales_per_day")).count() == 8


def test_csv_export_round_trip(spark, workdir):
    # Made-up rows with awkward category text for the round trip.
    t = datetime(2024, 1, 2, 3, 4, 5)
    rows = [
        (1, 2, 'toys "big", soft', 0.1, 3, t, 0.1 * 3),
        (1, 2, "  padded\t", 1e-7, 1, t, 1e-7),
        (1, 2, "", 123456789.123, -1, t, -123456789.123),
        (1, 2, "Café", 2.5, 2, t, 5.0),
    ]
    df = spark.createDataFrame(rows, STORED_SCHEMA)
    path = os.path.join(workdir, "csv")
    write_csv(df, path)
    write_csv(df, path)
    back = read_exported_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
