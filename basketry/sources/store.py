"""The stored purchases table and report tables: file tables or JDBC tables.

A :class:`TableTarget` names where a table lives: a folder of Parquet files,
or a table reached over JDBC (for example in a PostgreSQL database). Appends never swallow a write error.

JDBC notes: Spark commits a JDBC write per partition, so an append is not
atomic across the whole batch; after a partial failure rerun the load with
:func:`basketry.operators.loading.new_rows`, which appends only what is not yet
stored. Timestamps are read back zone-less (``preferTimestampNTZ``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import materialize


@dataclass(frozen=True)
class TableTarget:
    """A table location: ``path`` (Parquet folder) or ``jdbc_url`` + ``table``.

    ``properties`` go to Spark's JDBC source. A large table is read by one task
    unless they hold ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``.
    """

    path: str | None = None
    jdbc_url: str | None = None
    table: str | None = None
    properties: dict = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.jdbc_url is not None

    def __post_init__(self):
        if (self.path is None) == (self.jdbc_url is None):
            raise ValueError("give either a path or a jdbc_url")
        if self.jdbc_url is not None and not self.table:
            raise ValueError("a JDBC target needs a table name")


def as_target(target: TableTarget | str) -> TableTarget:
    return target if isinstance(target, TableTarget) else TableTarget(path=target)


def read_table(spark: SparkSession, target: TableTarget | str) -> DataFrame:
    """Read a stored table in full."""
    t = as_target(target)
    if t.is_jdbc:
        props = {"preferTimestampNTZ": "true", **t.properties}
        return spark.read.jdbc(t.jdbc_url, t.table, properties=props)
    return spark.read.parquet(t.path)


def append_table(df: DataFrame, target: TableTarget | str) -> None:
    """Append rows; the table is created with ``df``'s columns if absent."""
    t = as_target(target)
    if t.is_jdbc:
        df.write.jdbc(t.jdbc_url, t.table, mode="append", properties=t.properties)
    else:
        df.write.mode("append").parquet(t.path)


def overwrite_table(df: DataFrame, target: TableTarget | str) -> None:
    """Replace a table's content (report tables: reruns leave the same table)."""
    t = as_target(target)
    if t.is_jdbc:
        df.write.jdbc(t.jdbc_url, t.table, mode="overwrite", properties={"truncate": "true", **t.properties})
    else:
        df.write.mode("overwrite").parquet(t.path)


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A file table, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def in_partitions(column: str, dates: list) -> Column:
    """Whether a date column holds one of ``dates``, of which one may be None."""
    found = F.col(column).isin([d for d in dates if d is not None])
    return found | F.col(column).isNull() if None in dates else F.coalesce(found, F.lit(False))


def replace_partitions(rows: DataFrame, path: str, column: str, dates: list) -> DataFrame:
    """Replace what the file table at ``path`` holds for the given ``dates`` of its
    partition ``column`` by ``rows``, and return these. Files of other dates are not touched.

    ``rows`` may come from the table itself: they are written elsewhere first. A date
    without rows ends up empty. Running it again leaves the same rows.
    """
    rows = materialize(rows.where(in_partitions(column, dates)), "new-partitions")
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if filled:
        writer.partitionBy(column).parquet(path)
    for date in set(dates) - filled:
        folder = "__HIVE_DEFAULT_PARTITION__" if date is None else str(date)
        rows.drop(column).limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={folder}")
    return rows
