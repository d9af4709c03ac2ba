"""The report set of one run and writing it as result tables.

From one DataFrame of cleaned, enriched lines the run produces five reports:
spend per buyer, sales per day, the top three categories, spend segments and
monthly cohort retention. Each is written as its own table, replacing the
previous run's, and a manifest lists what was written.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cohorts, sales, segments
from basketry.sources.store import TableTarget, overwrite_table, read_table

REPORT_NAMES = ("spend_per_user", "sales_per_day", "top_categories", "user_segments", "retention_monthly")


def build_reports(enriched: DataFrame, top_n: int = 3) -> dict[str, DataFrame]:
    """The five reports over ``enriched`` (cleaned lines with ``total_amount``)."""
    segs, _ = segments.segment_users(enriched)
    return {
        "spend_per_user": sales.user_spend(enriched),
        "sales_per_day": sales.daily_sales(enriched),
        "top_categories": sales.best_categories(enriched, top_n),
        "user_segments": segs.select("user_id", "total_amount", "segment"),
        "retention_monthly": cohorts.retention(enriched, "M"),
    }


def report_target(root: str, name: str) -> TableTarget:
    return TableTarget(path=os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}")


def write_reports(reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Overwrite one table per report under ``root``; return the manifest
    ``(report, row_count)`` counted from the written tables."""
    spark = next(iter(reports.values())).sparkSession
    counts = []
    for name, df in reports.items():
        target = report_target(root, name)
        overwrite_table(df, target)
        counts.append((name, read_table(spark, target).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


#: Columns of :func:`one_table`; each report fills those it has.
REPORT_COLUMNS = {
    "user_id": "bigint", "transaction_date": "date", "item_category": "string", "segment": "string", "cohort": "date", "period": "bigint",
    "retained_users": "bigint", "cohort_size": "bigint", "amount": "double", "retention_rate": "double",
}
AMOUNT_NAMES = {"spend_per_user": "total_spent", "sales_per_day": "total_sales"}


def one_table(spark: SparkSession, root: str) -> DataFrame:
    """All written reports under ``root`` as one table, with the report's name in each row."""
    parts = []
    for name in REPORT_NAMES:
        rows = read_table(spark, report_target(root, name)).withColumnRenamed(AMOUNT_NAMES.get(name, "total_amount"), "amount")
        own = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()]
        parts.append(rows.select(F.lit(name).alias("report"), *own))
    return reduce(DataFrame.unionByName, parts)
