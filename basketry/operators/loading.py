"""Which batch rows a load appends to the stored table.

Plain appends add every row again. The replay-safe forms make a rerun after a
failure add nothing twice:

* :func:`new_rows` - multiset difference over all columns: a distinct row with
  ``a`` copies in the batch and ``b`` in the stored table is added
  ``max(0, a - b)`` times, so repeat purchases inside a batch survive and each
  row ends with ``max(a, b)`` copies;
* :func:`new_rows_by_key` - every batch row whose key is not stored yet
  (null-safe key comparison), all copies included.

The stored side is first cut to the batch's purchase-date range, a filter the
Parquet scan applies. Both count rows per distinct value with partial
aggregation instead of
numbering copies in a window, so a row repeated across a third of the table is
one row per partition before the shuffle. Copies are re-created by
:func:`replicate_rows` in bounded chunks spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.schema import TS
from basketry.session import shuffle_partitions
from basketry.sources.store import replace_partitions

#: Largest number of copies one generator call emits.
CHUNK = 10_000


def replicate_rows(df: DataFrame, count_column: str, chunk: int = CHUNK) -> DataFrame:
    """Emit each row ``count_column`` times (rows with a count of 0 or less
    vanish). Rows with more than ``chunk`` copies are first cut into chunks of
    at most ``chunk`` copies that are spread over all partitions, so no task
    expands a huge count alone; other rows expand where they are.
    """
    cols = [c for c in df.columns if c != count_column]
    n = F.col(count_column)
    ones = F.lit(1).cast("bigint")
    small = df.where((n > 0) & (n <= chunk)).select(*cols, F.explode(F.sequence(ones, n.cast("bigint"))).alias("_i"))
    chunks = df.where(n > chunk).select(
        *cols,
        n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))).alias("_chunk"),
    )
    sized = chunks.select(
        *cols, F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_chunk") * F.lit(chunk)).alias("_k")
    )
    spread = sized.repartition(shuffle_partitions(df.sparkSession))
    large = spread.select(*cols, F.explode(F.sequence(ones, F.col("_k"))).alias("_i"))
    return small.unionByName(large).drop("_i")


def _null_safe_on(left: DataFrame, right: DataFrame, columns) -> object:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def prune_to_batch(batch: DataFrame, stored: DataFrame, column: str | None) -> DataFrame:
    """Stored rows that can equal a batch row on ``column``: those inside the
    batch's value range (plus null rows when the batch has nulls).

    One small aggregate over the batch gives the range; the filter on the
    stored table is pushed to its scan, so on a table appended in arrival order
    most row groups of older months are skipped instead of read.
    """
    if not column or column not in batch.columns or column not in stored.columns:
        return stored
    dtype = batch.schema[column].dataType
    # Bounds travel as text and are cast back to the column's type: exact, and
    # free of time-zone conversion for zone-less timestamps.
    row = batch.agg(
        F.min(column).cast("string").alias("lo"),
        F.max(column).cast("string").alias("hi"),
        F.count_if(F.col(column).isNull()).alias("nulls"),
    ).first()
    c = F.col(column)
    keep = F.lit(False)
    if row["lo"] is not None:
        keep = keep | c.between(F.lit(row["lo"]).cast(dtype), F.lit(row["hi"]).cast(dtype))
    if row["nulls"]:
        keep = keep | c.isNull()
    return stored.where(keep)


def new_rows(batch: DataFrame, stored: DataFrame, prune_column: str | None = TS) -> DataFrame:
    """Batch rows not yet stored, as a multiset difference over all columns."""
    cols = batch.columns
    stored = prune_to_batch(batch, stored.select(*cols), prune_column)
    a = batch.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    b = stored.groupBy(*cols).agg(F.count(F.lit(1)).alias("_b"))
    joined = a.join(b, _null_safe_on(a, b, cols), "left").select(
        *[a[c] for c in cols], (a["_a"] - F.coalesce(b["_b"], F.lit(0))).alias("_add")
    )
    return replicate_rows(joined, "_add")


def new_rows_by_key(batch: DataFrame, stored: DataFrame, keys, prune_column: str | None = TS) -> DataFrame:
    """Batch rows whose key (compared null-safely) is not in the stored table."""
    keys = list(keys)
    cols = batch.columns
    counted = batch.groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    pruned = prune_to_batch(batch, stored, prune_column if prune_column in keys else None)
    stored_keys = pruned.select(*keys).distinct()
    fresh = counted.join(stored_keys, _null_safe_on(counted, stored_keys, keys), "left_anti")
    return replicate_rows(fresh, "_a")


def month_of(ts: str = TS) -> Column:
    """First day of the month of a time; the partition of a stored table laid out by month."""
    return F.trunc(F.to_date(ts), "month")


def restate_months(path: str, batch: DataFrame, months: Sequence[date], ts: str = TS) -> None:
    """Replace the rows of ``months`` (first days) in a stored table by those of ``batch``.

    The table is partitioned by ``month``. Only the files of the given months are
    written; a month for which the batch has no lines ends up empty.
    """
    replace_partitions(batch.withColumn("month", month_of(ts)), path, "month", list(months))


def reconcile(batch: DataFrame, stored: DataFrame, ts: str = TS) -> DataFrame:
    """Per month of ``ts``: lines of the batch, rows of the stored table, and how many
    of them match, were never stored, or are surplus.

    Of a distinct row held ``a`` times by the batch and ``b`` times by the table,
    ``min(a, b)`` copies match. Rows are equal when all columns are, nulls and NaN
    included. Both sides go through one aggregation, which counts copies before
    the shuffle, instead of a join.
    """
    cols = batch.columns
    sides = batch.withColumn("_side", F.lit(1)).unionByName(stored.select(*cols).withColumn("_side", F.lit(2)))
    copies = sides.groupBy(*cols).agg(F.count_if(F.col("_side") == 1).alias("a"), F.count_if(F.col("_side") == 2).alias("b"))
    return copies.groupBy(F.trunc(F.to_date(ts), "month").alias("month")).agg(
        F.sum("a").alias("batch_lines"), F.sum("b").alias("stored_rows"), F.sum(F.least("a", "b")).alias("matched_rows"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("unstored_lines"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("surplus_rows"),
    )
