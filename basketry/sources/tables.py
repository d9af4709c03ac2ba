"""Reading named Parquet tables from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed purchase lines as the shop delivers them (dirty)."""
    return read_table(spark, root, "purchase_lines")


def purchase_drops(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed lines: one row per CSV data line, every field still text."""
    return read_table(spark, root, "purchase_drops")


def loaded_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The stored purchases table as earlier runs left it."""
    return read_table(spark, root, "loaded_purchases")
