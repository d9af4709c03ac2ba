"""Jobs that write again only the part of a stored table that changes."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from basketry.functions.text import parse_integer
from basketry.operators.erasure import erase_accounts
from basketry.operators.loading import month_of, restate_months
from basketry.operators.runs import catch_up
from basketry.schema import PURCHASE_COLUMNS, STORED_SCHEMA


def stored_by_month(spark, path):
    """Made-up stored rows in three months, one of them without a date and one without a buyer."""
    times = [datetime(2024, 1, 5), datetime(2024, 2, 5), datetime(2024, 3, 5), None]
    rows = [(user, 1, "x", 2.0, 1, time, 2.0) for user in (1, 2, None) for time in times if user != 2 or time == times[1]]
    spark.createDataFrame(rows, STORED_SCHEMA).withColumn("month", month_of()).write.partitionBy("month").parquet(path)
    return path


def files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def rows_of(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


def test_only_restated_months_are_written(spark, workdir):
    path = stored_by_month(spark, f"{workdir}/stored")
    before = {f for f in files(path) if "2024-02" not in f and "2024-03" not in f}
    batch = spark.createDataFrame([(9, 1, "new", 1.0, 1, datetime(2024, month, 9), 1.0) for month in (1, 2, 2)], STORED_SCHEMA)
    restate_months(path, batch, [date(2024, 2, 1), date(2024, 3, 1)])
    table = spark.read.parquet(path)
    assert [tuple(r) for r in table.groupBy("month", "user_id").count().where("month > '2024-01-31'").collect()] == [(date(2024, 2, 1), 9, 2)]
    assert table.where("month < '2024-02-01' OR month IS NULL").count() == 4
    assert before <= files(path)
    once = rows_of(spark, path)
    restate_months(path, batch, [date(2024, 2, 1), date(2024, 3, 1)])
    assert rows_of(spark, path) == once


def test_erasing_leaves_other_partitions_alone_and_finds_nothing_again(spark, workdir):
    path = stored_by_month(spark, f"{workdir}/stored")
    landed = spark.createDataFrame([("+002", 1), ("2", 1), ("-2", 1), ("x2", 2), (None, 2), ("1", 2)], "user_id string, day int")
    landed.withColumn("month", F.make_date(F.lit(2024), "day", F.lit(1))).write.partitionBy("month").parquet(f"{workdir}/landed")
    tables = {"stored_rows": (path, "month", F.col("user_id")), "landed_lines": (f"{workdir}/landed", "month", parse_integer("user_id"))}
    requests = spark.createDataFrame([(1, 2), (2, 2), (3, 77), (4, None)], "request_id long, user_id long")
    others = {f for f in files(path) if "2024-02" not in f} | {f for f in files(f"{workdir}/landed") if "2024-02" in f}
    assert sorted(map(tuple, erase_accounts(requests, tables).collect())) == [(2, 1, 2), (77, 0, 0)]
    assert others <= files(path) | files(f"{workdir}/landed")
    left = rows_of(spark, path), rows_of(spark, f"{workdir}/landed")
    assert (len(left[0]), len(left[1])) == (8, 4)
    assert sorted(map(tuple, erase_accounts(requests, tables).collect())) == [(2, 0, 0), (77, 0, 0)]
    assert (rows_of(spark, path), rows_of(spark, f"{workdir}/landed")) == left


def test_missed_runs_are_made_up_for_once(spark, workdir):
    # Made-up drop files; the second one arrives a month late, and the first one twice.
    def lines(name, price, n):
        return [(name, i + 1, str(i), "7", "x", str(price + i % 2), str(1 + i % 2), "2024-01-03") for i in range(n)] + [(name, n + 1, "NA", "7", "x", "1", "1", "2024-01-03")]

    schema = "drop_file string, line_no long, " + ", ".join(f"{c} string" for c in PURCHASE_COLUMNS)
    raw = spark.createDataFrame([*lines("a.csv", 10, 20), *lines("b.csv", 500, 20), *lines("c.csv", 1, 5)], schema)
    deliveries = [(1, "a.csv", datetime(2024, 1, 31, 23)), (2, "b.csv", datetime(2024, 2, 1)), (3, "a.csv", datetime(2024, 2, 9)), (4, "d.csv", None)]
    arrivals = spark.createDataFrame(deliveries, "arrival_id long, drop_file string, arrived_at timestamp_ntz")
    first = catch_up(raw, arrivals.where("arrival_id = 1"), workdir).collect()
    assert [tuple(r)[:6] for r in first] == [(date(2024, 2, 1), 1, 21, 1, 0, 20)]
    kept = files(f"{workdir}/purchases")
    both = sorted(map(tuple, catch_up(raw, arrivals, workdir).collect()))
    assert [r[:6] for r in both] == [(date(2024, 2, 1), 1, 21, 1, 0, 20), (date(2024, 3, 1), 1, 21, 1, 0, 20)]
    assert kept <= files(f"{workdir}/purchases")
    assert spark.read.parquet(f"{workdir}/purchases").agg(F.sum("total_amount")).first()[0] == sum(r[6] for r in both)
    assert spark.read.parquet(f"{workdir}/rejected").count() == 2
    assert sorted(map(tuple, catch_up(raw, arrivals, workdir).collect())) == both
    # A run that stopped before its ledger entry is made again and adds nothing twice.
    other = f"{workdir}/again"
    spark.read.parquet(f"{workdir}/purchases").write.partitionBy("run_date").parquet(f"{other}/purchases")
    assert sorted(map(tuple, catch_up(raw, arrivals, other).collect())) == both
    assert spark.read.parquet(f"{other}/purchases").count() == 40
