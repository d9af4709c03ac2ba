"""The monthly batch job: landed drop files in, stored table and reports out.

Steps, each a Spark job over the whole input:

1. read every landed CSV file by header name, keeping every field as text;
2. type and validate each line once, and write the result as an intermediate
   table (parsing whole files is the costly part, and several steps read it);
3. write rejected lines with their reason to the quarantine table;
4. clean the valid lines (price outliers, then quantity outliers) and add
   ``total_amount``; write them as an intermediate table;
5. build the five reports from those rows and overwrite the report tables;
6. append the cleaned lines to the stored purchases table.

Intermediate tables live in a run folder under the session's checkpoint
folder and are removed when the run ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import cleaning, loading, sales, validation
from basketry.plans.reports import build_reports, write_reports
from basketry.schema import DROP_FILE, LINE_NO, PURCHASE_COLUMNS, STORED_COLUMNS, STORED_SCHEMA
from basketry.session import materialize, run_folder
from basketry.sources.landing import DEFAULT_PATTERN, read_landed_lines
from basketry.sources.store import TableTarget, append_table, as_target, overwrite_table, read_table


@dataclass
class RunSummary:
    """What one run did."""

    lines: int
    quarantined: int
    cleaned: int
    appended: int
    manifest: DataFrame


def cleaned_batch(valid: DataFrame, threshold: float = 3.0, dedupe: bool = False) -> DataFrame:
    """Cleaned, enriched lines of typed valid lines."""
    return sales.with_total_amount(cleaning.cleanse(valid.select(*PURCHASE_COLUMNS), threshold, dedupe=dedupe))


def stored_rows(spark: SparkSession, stored: TableTarget | str) -> DataFrame:
    """The stored table, or no rows when no run has written it yet."""
    try:
        return read_table(spark, stored)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED_SCHEMA)


def run_monthly_job(
    spark: SparkSession,
    landing_root: str,
    stored: TableTarget | str,
    reports_root: str,
    quarantine: TableTarget | str,
    pattern: str = DEFAULT_PATTERN,
    threshold: float = 3.0,
    replay_safe: bool = False,
    keep_intermediate: bool = False,
) -> RunSummary:
    """Run the whole monthly job; see the module description.

    Intermediate tables go to a run folder under the checkpoint root that is
    removed when the run ends, unless ``keep_intermediate``.
    """
    with run_folder(spark, "monthly-run", keep=keep_intermediate):
        raw = read_landed_lines(spark, landing_root, pattern)
        classified = materialize(validation.classify_lines(raw), "classified-lines")
        rejected = classified.where(F.col("reason").isNotNull()).select(DROP_FILE, LINE_NO, "reason", "raw_line")
        overwrite_table(rejected, as_target(quarantine))
        valid = classified.where(F.col("reason").isNull()).select(*PURCHASE_COLUMNS)
        cleaned = materialize(cleaned_batch(valid, threshold), "cleaned-lines")
        manifest = write_reports(build_reports(cleaned), reports_root)
        to_append = cleaned.select(*STORED_COLUMNS)
        if replay_safe:
            to_append = materialize(loading.new_rows(to_append, stored_rows(spark, stored)), "new-rows")
        append_table(to_append, stored)
        summary = RunSummary(
            lines=classified.count(),
            quarantined=read_table(spark, quarantine).count(),
            cleaned=cleaned.count(),
            appended=to_append.count(),
            manifest=spark.createDataFrame(manifest.collect(), manifest.schema),
        )
    return summary
