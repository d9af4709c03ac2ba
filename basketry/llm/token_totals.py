"""Token totals per source, language and tokenizer version, kept up by signed changes.

A new document adds its count, a deleted one takes its count away, and a revised
one does both. Each batch of changes is summed first and stored as one row per
group, so totals are the sum of all batches and no document is counted again.
Batches are stored under their own id: one that runs again after a failure
replaces what it wrote before and changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.token_ids import sliced, word_encoder

GROUP = ["source", "lang", "tokenizer_version"]


def document_counts(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``n_tokens`` of every
    whole text. Null texts count as empty; null ids, sources and languages stay null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in (part for whole in batches for part in sliced(whole)):
            sizes = np.diff(encoder.encode(batch["text"])[1])
            yield pa.record_batch([batch["doc_id"], batch["source"], batch["lang"], pa.array(sizes)], names=["doc_id", "source", "lang", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
    counted = texts.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer_version"), "n_tokens")


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """What turns the counts ``before`` into the counts ``after``, as rows with a ``sign``.

    Give only ``after`` for inserts, only ``before`` for deletes, and both for
    revised counts.
    """
    parts = [counts.select(*GROUP, "n_tokens", F.lit(sign).alias("sign")) for counts, sign in ((before, -1), (after, 1)) if counts is not None]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def commit(changes: DataFrame, path: str, batch: int) -> None:
    """Add a batch of signed changes to the totals at ``path``; the same batch id replaces itself."""
    sums = changes.groupBy(*GROUP).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).cast("long").alias("tokens")
    )
    sums.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Current ``documents`` and ``tokens`` per group; groups whose documents are all gone are left out."""
    schema = "source string, lang string, tokenizer_version string, documents long, tokens long, batch long"
    sums = spark.read.schema(schema).parquet(path).groupBy(*GROUP)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 or tokens <> 0")
