"""Exact de-duplication as a keyed stream whose state never expires.

For every distinct text the stream's state keeps a SHA-256 digest, the largest
document id seen, where that document's content lies (file and row), and how
many rows have carried the text. State lives in RocksDB on the executors' disks
and in the stream's checkpoint, so memory does not grow with the corpus and a
lost executor's keys are restored. Arrivals reduce to one row per digest and
task before they reach the state, so a text that fills a third of the corpus
costs no more there than any other.

Digests only propose equality. For digests with more than one row the full
normalised bytes are compared; should a digest ever hold different texts, they
are grouped by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.llm.bit_table import bit_table, is_set
from basketry.llm.locators import LOCATOR, free_name, with_locator
from basketry.session import materialize, scratch_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Keyed state on disk; without pre-allocated logs, as each partition has a small store of its own.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def normalised(text: Column) -> Column:
    """Text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.coalesce(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def remember_digests(arrivals: DataFrame, state: str, checkpoint: str) -> StreamingQuery:
    """Feed a stream of ``(digest, doc_id, locator)`` rows to the keyed state.

    Each micro-batch writes the digests it changed to ``state/batch=N``, and a
    batch that is run again after a failure replaces its own folder.
    """
    seen = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("n")
    )

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state}/batch={batch}")

    return (
        seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).foreachBatch(write).start()
    )


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """Latest row per digest: ``digest``, ``keep`` (id and locator), ``n``."""
    schema = f"digest string, keep struct<doc_id:bigint,locator:{LOCATOR}>, n bigint, batch bigint"
    rows = spark.read.schema(schema).parquet(state)
    return rows.groupBy("digest").agg(F.max(F.struct("n", "keep")).alias("last")).select("digest", "last.keep", "last.n")


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``locator``, ``digest``, ``keep_id``,
    ``group_size`` and ``kept``.

    Texts are equal when they are identical after lower-casing A-Z. Of equal
    texts the row with the largest id stays; null ids rank lowest, and of rows
    that also share the id the last one by file and position stays. ``locator``
    is the row's place in the files behind ``docs``.
    """
    spark = docs.sparkSession
    _, located = with_locator(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    texts = located.select("doc_id", "locator", normalised(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    arrivals = materialize(texts.select("digest", "doc_id", "locator"), "digests")
    state = scratch_path(spark, "digest-state")
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        stream = spark.readStream.schema(arrivals.schema).parquet(_folder(arrivals))
        remember_digests(stream, state, scratch_path(spark, "digest-checkpoint")).awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    groups = materialize(read_state(spark, state), "digest-groups") if arrivals.head(1) else arrivals.select(
        "digest", F.struct("doc_id", "locator").alias("keep"), F.lit(1).cast("bigint").alias("n"))

    mixed = materialize(_mixed_digests(texts, groups), "mixed-digests")
    marked = arrivals.join(groups, "digest")
    if mixed.head(1):
        own = texts.join(mixed, "digest", "left_semi")
        by_text = own.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("n"))
        split = own.join(by_text, ["digest", "text"]).select("digest", "doc_id", "locator", "keep", "n")
        marked = marked.join(mixed, "digest", "left_anti").unionByName(split)
    return marked.select(
        "doc_id", "locator", "digest", F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("locator") == F.col("keep.locator")).alias("kept"),
    )


def _folder(table: DataFrame) -> str:
    """The folder of a table that this run wrote as one folder of files."""
    return table.inputFiles()[0].rpartition("/")[0]


def _mixed_digests(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests held by more than one row whose full texts differ.

    Only texts whose digest has a hit are moved, but for a few that the table of bits
    lets through by chance. The smallest and largest text per digest are equal exactly
    when all are; both reduce within each task first, so copies are not moved one by one.
    """
    hits = groups.where("n > 1").select("digest")
    bits = bit_table(hits, F.xxhash64("digest"))

    @F.pandas_udf("boolean")
    def may_repeat(hashes: pd.Series) -> pd.Series:
        return pd.Series(is_set(bits.value, hashes.to_numpy()))

    repeated = texts.select("digest", "text").where(may_repeat(F.xxhash64("digest")))
    extremes = repeated.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    return extremes.where("low <> high").select("digest").join(hits, "digest", "left_semi")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`find_copies` does not keep, columns unchanged."""
    place = free_name(docs, "_row_place")
    docs, located = with_locator(docs, place)
    dropped = find_copies(docs, id_col, text_col).where("not kept").select(F.col("locator").alias(place))
    return located.join(dropped, place, "left_anti").drop(place)
