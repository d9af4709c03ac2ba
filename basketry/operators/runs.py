"""Monthly runs: which files each takes, what it loads, and what it knew.

A run starts at midnight on the first of a month and takes the drop files that
arrived since the run before. A file belongs to the run after its first arrival;
delivering it again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators import sales, validation
from basketry.operators.joins import attach_per_key
from basketry.schema import AMOUNT, DROP_FILE, LINE_NO, PRICE, PURCHASE_COLUMNS, QUANTITY, STORED_COLUMNS, TS
from basketry.session import materialize
from basketry.sources.store import read_or_none, replace_partitions

RUN = "run_date"


def run_dates(arrivals: DataFrame) -> DataFrame:
    """``drop_file`` and the ``run_date`` that takes it; files without a known arrival have none."""
    first = arrivals.groupBy(DROP_FILE).agg(F.min("arrived_at").alias("_first")).where(f"_first IS NOT NULL AND {DROP_FILE} IS NOT NULL")
    return first.select(DROP_FILE, F.add_months(F.trunc(F.to_date("_first"), "month"), 1).alias(RUN))


def within(lines: DataFrame, column: str, threshold: float) -> DataFrame:
    """The lines whose ``column`` is no outlier among those of their run.

    One aggregation serves all runs. It has one row a month, which every task can hold.
    """
    x = F.col(column).cast("double")
    finite = F.when(F.abs(x) != float("inf"), x)
    stats = lines.groupBy(RUN).agg(F.avg(finite).alias("_mean"), F.stddev_pop(finite).alias("_sd"))
    known = lines.join(F.broadcast(stats.where("_sd > 0")), RUN)
    return known.where(F.abs((x - F.col("_mean")) / F.col("_sd")) <= threshold).drop("_mean", "_sd")


def catch_up(raw: DataFrame, arrivals: DataFrame, root: str, threshold: float = 3.0) -> DataFrame:
    """Make up for every monthly run that is not in the ledger yet, and return the ledger.

    Each run judges outliers by its own lines. Its cleaned lines go to ``purchases``
    and its rejected ones, with their reason, to ``rejected`` under ``root``, both
    partitioned by run. The ``ledger`` is written last: a run that failed on the way is
    made again and replaces what it had left.
    """
    spark = raw.sparkSession
    per_file = raw.groupBy(DROP_FILE).agg(F.count("*").alias("_lines")).join(run_dates(arrivals), DROP_FILE)
    done = read_or_none(spark, f"{root}/ledger")
    if done is not None:
        per_file = per_file.join(F.broadcast(done.select(RUN)), RUN, "left_anti")
    per_file = materialize(per_file, "files-of-runs")
    files = per_file.groupBy(RUN).agg(F.count("*").alias("files"), F.sum("_lines").alias("landed_lines"))
    missed = [r[0] for r in files.select(RUN).orderBy(RUN).collect()]
    if missed:
        taken = attach_per_key(validation.classify_lines(raw), per_file, DROP_FILE, "_lines", raw.count())
        lines = materialize(taken, "lines-of-runs")
        rejected = lines.where("reason IS NOT NULL").select(DROP_FILE, LINE_NO, "reason", "raw_line", RUN)
        priced = within(lines.where("reason IS NULL").select(*PURCHASE_COLUMNS, RUN), PRICE, threshold)
        cleaned = sales.with_total_amount(within(priced, QUANTITY, threshold)).select(*STORED_COLUMNS, RUN)
        cleaned = replace_partitions(cleaned, f"{root}/purchases", RUN, missed)
        rejected = replace_partitions(rejected, f"{root}/rejected", RUN, missed)
        appended = cleaned.groupBy(RUN).agg(F.count("*").alias("appended_lines"), F.sum(AMOUNT).alias(AMOUNT))
        refused = rejected.groupBy(RUN).agg(F.count("*").alias("rejected_lines"))
        entries = files.join(refused, RUN, "left").join(appended, RUN, "left").na.fill(0)
        outliers = F.col("landed_lines") - F.col("rejected_lines") - F.col("appended_lines")
        entries.select(
            RUN, "files", "landed_lines", "rejected_lines", outliers.alias("outlier_lines"), "appended_lines", AMOUNT
        ).coalesce(1).write.mode("append").parquet(f"{root}/ledger")
    return _ledger(spark, root)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    found = read_or_none(spark, f"{root}/ledger")
    schema = (
        f"{RUN} date, files bigint, landed_lines bigint, rejected_lines bigint, outlier_lines bigint, "
        f"appended_lines bigint, {AMOUNT} double"
    )
    return spark.createDataFrame([], schema) if found is None else found


def sales_as_known(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each month's sales as the monthly runs came to know them.

    One row per ``sales_month`` and ``run_date`` that brought valid lines of that month,
    with the new lines and sales and those known by then. Lines are added up per file
    before they meet the arrivals, and the running totals go over one row a run.
    """
    amount: Column = F.col(PRICE) * F.col(QUANTITY)
    per_file = validation.valid_lines(raw).groupBy(DROP_FILE, F.trunc(F.to_date(TS), "month").alias("sales_month")).agg(
        F.count("*").alias("lines"), F.sum(amount).alias("sales"))
    new = per_file.join(run_dates(arrivals), DROP_FILE).groupBy("sales_month", RUN).agg(
        F.sum("lines").alias("new_lines"), F.sum("sales").alias("new_sales"))
    so_far = Window.partitionBy("sales_month").orderBy(RUN)
    return new.select("*", F.sum("new_lines").over(so_far).alias("lines_to_date"), F.sum("new_sales").over(so_far).alias("sales_to_date"))
