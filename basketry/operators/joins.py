"""Attaching per-key values to line-level rows without a skewed join task.

A per-key table (one row per buyer, say) is joined back to the lines on the
key. A plain shuffle join sends every line of a hot buyer - possibly a third
of all lines - to one task. Here keys whose line count exceeds the average
partition size are split off: their per-key rows (at most ``2 * partitions``
of them, a proven bound) are broadcast and joined without moving the lines;
the other keys take the shuffle join, where no key holds more than about half
a partition's worth of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import shuffle_partitions


def attach_per_key(
    lines: DataFrame,
    per_key: DataFrame,
    key: str,
    count_column: str,
    total_rows: int,
    partitions: int | None = None,
) -> DataFrame:
    """Inner-join ``per_key`` (holding ``count_column``, the key's line count in
    ``lines``) to ``lines`` on ``key``, splitting hot keys to a broadcast join.

    ``total_rows`` is the number of lines; ``partitions`` defaults to the
    session's shuffle partition count.
    """
    spark = lines.sparkSession
    parts = partitions or shuffle_partitions(spark)
    threshold = max(1, total_rows // (2 * parts))
    values = per_key.drop(count_column)
    hot = per_key.where(F.col(count_column) > threshold).drop(count_column)
    cold = per_key.where(F.col(count_column) <= threshold).drop(count_column)
    hot_part = lines.join(F.broadcast(hot), key, "inner")
    # Drop hot lines map-side (broadcast anti join) before the shuffle join.
    cold_lines = lines.join(F.broadcast(hot.select(key)), key, "left_anti")
    cold_part = cold_lines.join(cold, key, "inner")
    out_cols = lines.columns + [c for c in values.columns if c != key]
    return hot_part.select(*out_cols).unionByName(cold_part.select(*out_cols))
