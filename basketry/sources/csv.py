"""Plain CSV purchase files: reading one with the declared schema, and
exporting cleaned lines as a CSV folder that reads back into the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.validation import type_lines
from basketry.schema import PURCHASE_COLUMNS, STORED_SCHEMA
from basketry.sources.landing import read_landed_lines

#: Stands for a null field in exported files, so that null and any text stay
#: apart: U+FFFF is no character and does not occur in text.
EXPORT_NULL = "\uffff"

#: Rows per exported file. A file may hold line breaks inside fields, so it is
#: read back by one task.
EXPORT_FILE_ROWS = 1_000_000


def read_transactions(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Typed purchase lines of the CSV files under ``root`` matching ``pattern``.

    Columns are matched to each file's header by name; missing-value tokens and
    unparseable text become null (see :mod:`basketry.operators.validation`).
    """
    return type_lines(read_landed_lines(spark, root, pattern)).select(*PURCHASE_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier content.

    Fields with commas, quotes or surrounding white space are quoted with
    doubled inner quotes, nothing is trimmed, and timestamps are written as
    ``YYYY-MM-DD HH:MM:SS``, with a fraction where they have one.
    """
    times = {f.name: F.col(f.name).cast("string") for f in df.schema.fields if f.dataType == T.TimestampNTZType()}
    (
        df.withColumns(times)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", EXPORT_FILE_ROWS)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", EXPORT_NULL)
        .csv(path)
    )


def read_exported_csv(spark: SparkSession, path: str, schema=STORED_SCHEMA) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the declared types."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .option("nullValue", EXPORT_NULL)
        .option("mode", "FAILFAST")
        .csv(path)
        .select(*[F.col(f.name) for f in schema.fields])
    )
