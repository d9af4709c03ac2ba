"""Token files: range-coded ids of a corpus in document order.

A token file is a folder of Parquet files. Each row holds a run of whole
documents: their ids and token counts, the token ids that occur in the run with
their frequencies, and the tokens, as places in that list, in range-coded blocks,
each with its length and a CRC-32 of its ids. Runs are numbered by ``shard``
and ``run``; documents ascend by id over all runs. A reader needs only the rows
of the documents it wants, and a damaged block is noticed when it is read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.range_coder import LANES, MAX_BLOCK, decode_blocks, encode_blocks, frequencies
from basketry.llm.token_ids import sliced, word_encoder

BLOCK = pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())])
FORMAT = (
    "shard int, run int, vocabulary map<int,int>, doc_ids array<long>, sizes array<long>, steps int, "
    "blocks array<struct<n:int,crc32:long,data:binary>>"
)
MIN_BLOCK = 1024
#: Ids in runs that are too short to gain from the frequencies of their ids.
SHORT_RUN = 1 << 14


def pack_run(ids: np.ndarray) -> tuple[np.ndarray, int, list[dict]]:
    """A run's vocabulary (ids and their frequencies, 0 in short runs), its block length, and
    its coded blocks (the last one is padded)."""
    counts = np.bincount(ids)
    known, place = np.flatnonzero(counts), np.cumsum(counts > 0) - 1
    frequency = frequencies(counts[known]) if len(ids) > SHORT_RUN else None
    steps = int(np.clip(-(-len(ids) // LANES), MIN_BLOCK, MAX_BLOCK))
    rows = np.zeros((-(-len(ids) // steps), steps), dtype="<u4")
    rows.reshape(-1)[: len(ids)] = place[ids]
    blocks = []
    for at in range(0, len(rows), LANES):
        for row, data in enumerate(encode_blocks(rows[at : at + LANES], len(known), frequency), at):
            own = ids[row * steps : (row + 1) * steps]
            blocks.append({"n": len(own), "crc32": zlib.crc32(own), "data": data})
    return np.column_stack([known, np.zeros_like(known) if frequency is None else frequency]), steps, blocks


def unpack_run(vocabulary: list[tuple[int, int]], steps: int, blocks: list[dict]) -> np.ndarray:
    """The ids of a run; raises ``ValueError`` when a block's checksum differs."""
    known, frequency = np.array(vocabulary, dtype="<u4").reshape(-1, 2).T.copy()
    shared, out = frequency if frequency.any() else None, [np.zeros(0, dtype="<u4")]
    for at in range(0, len(blocks), LANES):
        part = blocks[at : at + LANES]
        for row, block in zip(decode_blocks([b["data"] for b in part], steps, len(known), shared), part, strict=True):
            ids = known[np.minimum(row[: block["n"]], len(known) - 1)]
            if zlib.crc32(ids) != block["crc32"]:
                raise ValueError("a token block does not match its checksum")
            out.append(ids)
    return np.concatenate(out)


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize every row's whole text, add ``end_id`` and write the token file.

    Null and empty texts hold the end id alone. Null ids come first; rows that
    share an id lie side by side.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        runs = (part for batch in batches for part in sliced(batch))
        for run, batch in enumerate(runs):
            ids, offsets = encoder.encode(batch["text"], end_id)
            vocabulary, steps, blocks = pack_run(ids)
            row = [
                pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([run], pa.int32()),
                pa.array([list(map(tuple, vocabulary.tolist()))], pa.map_(pa.int32(), pa.int32())),
                pa.array([batch["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(offsets)], pa.list_(pa.int64())), pa.array([steps], pa.int32()), pa.array([blocks], pa.list_(BLOCK)),
            ]
            yield pa.record_batch(row, names=["shard", "run", "vocabulary", "doc_ids", "sizes", "steps", "blocks"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, FORMAT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` as little-endian 32-bit integers."""
    runs = spark.read.schema(FORMAT).parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = runs.select("shard", "run", size.alias("size"))
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    before = shards.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("shard").orderBy("run")) - F.col("size")
    starts = sizes.withColumn("within", within).join(before, "shard").select(
        "shard", "run", (F.col("before") + F.col("within")).alias("first")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {name: batch[name][at].as_py() for name in batch.schema.names}
                ids = unpack_run(row["vocabulary"], row["steps"], row["blocks"])
                ends = np.cumsum([0, *row["sizes"]])
                own = [ids[a:b].tobytes() for a, b in zip(ends, ends[1:], strict=False)]
                count = len(own)
                yield pa.record_batch(
                    [
                        pa.array([row["shard"]] * count, pa.int32()), pa.array([row["run"]] * count, pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1]), pa.array(row["sizes"], pa.int64()),
                        pa.array(own, pa.binary()),
                    ],
                    names=["shard", "run", "doc_id", "within", "n_tokens", "ids"],
                )

    decoded = runs.mapInArrow(decode, "shard int, run int, doc_id long, within long, n_tokens long, ids binary")
    return decoded.join(F.broadcast(starts) if runs.count() < 1_000_000 else starts, ["shard", "run"]).select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids"
    )
