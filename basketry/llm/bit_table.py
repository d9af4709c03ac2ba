"""Tables of bits that tell tasks which keys may matter, at one size for any corpus.

A key whose bit is not set is certainly none of those put in. One whose bit is set may
be there by chance, so what passes is always looked at exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a table (8 MB).
BITS = 1 << 26
#: Bits in one value of Spark's bitmap functions.
BITMAP = 8 * 4096


def is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit that stands for each hash is set."""
    place = hashes & (BITS - 1)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def bit_table(rows: DataFrame, hashes: Column) -> Broadcast:
    """A table of ``BITS`` bits with those of the ``hashes`` of all ``rows`` set, for the tasks."""
    bit = hashes.bitwiseAND(F.lit(BITS - 1)) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros((BITS // BITMAP, BITMAP // 8), dtype=np.uint8)
    for row in parts.toLocalIterator():
        table[row.part - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return rows.sparkSession.sparkContext.broadcast(table.ravel())
