"""The monthly job over CSV files as partner shops export them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.cleaning import filter_zscore
from basketry.operators.sales import with_total_amount
from basketry.plans.reports import build_reports, write_reports
from basketry.schema import PRICE, QUANTITY
from basketry.session import materialize, scratch_path
from basketry.sources import shop_files
from basketry.sources.store import TableTarget, append_table, read_table
from basketry.sources.tables import read_table as read_input


def check_export_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files can be loaded, and which columns they lack or add."""
    return shop_files.check_headers(read_input(spark, data_dir, "shop_exports"))


def extract_shop_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the accepted files with typed values."""
    return shop_files.read_records(read_input(spark, data_dir, "shop_exports")).drop("header")


def load_exports(files: DataFrame, root: str) -> DataFrame:
    """Clean the files' records and append them, extra columns included, to the table ``purchases``.

    Under ``root`` the run also writes ``refused_files`` with their missing columns,
    ``incomplete_records``, and the five reports. Outliers are judged over all files together.
    """
    spark = files.sparkSession
    shop_files.check_headers(files).where("not accepted").write.mode("overwrite").parquet(f"{root}/refused_files")
    records = materialize(shop_files.read_records(files), "shop-records")
    records.where(~shop_files.is_complete()).write.mode("overwrite").parquet(f"{root}/incomplete_records")
    priced = filter_zscore(records.where(shop_files.is_complete()).drop("header"), PRICE)
    lines = materialize(with_total_amount(filter_zscore(priced, QUANTITY)), "shop-lines")
    write_reports(build_reports(lines), f"{root}/reports")
    stored = TableTarget(path=f"{root}/purchases")
    append_table(lines, stored)
    return read_table(spark, stored)


def shop_export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table after all partner files were loaded into it."""
    return load_exports(read_input(spark, data_dir, "shop_exports"), scratch_path(spark, "shop-exports"))
