"""Labelled training texts and held-out rows, shared by the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never used for fitting; null ids are in no part."""
    part = F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))
    return F.coalesce(part == 0, F.lit(False))


def fit_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: dict[int, int]) -> DataFrame:
    """``text`` and ``label`` of up to ``rows[label]`` documents per label, none of them held out.

    Documents are taken in the order of a hash of their id. Rows with a null id,
    text or label are left out.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    marks = marks.select("doc_id", F.col(label_col).cast("int").alias("label")).distinct()
    chosen = [marks.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for label, n in rows.items()]
    every = chosen[0]
    for more in chosen[1:]:
        every = every.unionByName(more)
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(every), "doc_id").select("text", "label")
