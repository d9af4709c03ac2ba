"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set, so similar texts get fingerprints that differ in few bits.
Two documents are linked when at most ``max_bits`` of the 64 bits differ, and
linked documents form groups.

Close fingerprints are found by the pigeonhole principle. The 64 bits are cut
into ``max_bits + 2`` blocks; at most ``max_bits`` of them can hold a
difference, so a close pair agrees on at least two whole blocks. Fingerprints
are joined on every choice of two blocks and then compared in full. Only
distinct fingerprints take part: copies cost one row however many there are.

A block value shared by very many fingerprints is cut into tiles. Each pair of
tiles is compared in a task of its own and returns at most one link per
fingerprint, enough to connect what belongs together, instead of all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.locators import free_name, with_locator
from basketry.session import materialize

#: Fingerprints that share a block value are joined directly up to this many,
#: and compared tile by tile beyond it.
TILE = 2048
SEED = 42
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Shingles hashed at a time, which bounds memory for very long texts.
CHUNK = 100_000


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; zero when it has no words.

    A-Z is lower-cased, words are runs of anything but ASCII white space, and
    repeated shingles count each time. A text with fewer words than a shingle
    has one shingle of all its words.
    """
    words = [m.lower() for m in WORD.findall((text or "").encode("utf-8", "surrogatepass"))]
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, dtype=np.int64)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False))
    for _ in range(0, total, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, CHUNK)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash(t, words_per_shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return prints(text)


def block_keys(value: Column, max_bits: int) -> Column:
    """Array of ``(choice, bits)``: the fingerprint's bits in every choice of two blocks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(1 << bit for bit in range(low, high)) for low, high in zip(edges, edges[1:], strict=False)]
    pairs = [a | b for a, b in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    return F.array(*(F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))


def close_pairs(prints: DataFrame, max_bits: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints in ``fp``.
    """
    keyed = prints.select("fp", F.explode(block_keys(F.col("fp"), max_bits)).alias("key"))
    crowded = materialize(keyed.groupBy("key").count().where(F.col("count") > tile), "crowded-blocks")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    few = keyed.join(crowded, "key", "left_anti")
    pairs = (
        few.select("key", F.col("fp").alias("a")).join(few.select("key", F.col("fp").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")
    )
    if not crowded.head(1):
        return pairs.distinct()
    tiles = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("fp"), tiles).cast("int")
    dealt = (
        keyed.join(crowded, "key").withColumn("tiles", tiles).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("key", "fp", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_links(group["fp"].to_numpy(), max_bits), columns=["a", "b"], dtype=np.int64)

    return pairs.unionByName(dealt.groupBy("key", "low", "high").applyInPandas(link, "a long, b long")).distinct()


def _links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of one tile pair: a spanning forest,
    grown by comparing one group member at a time with those not yet reached."""
    left = np.unique(values)
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            here = waiting.pop()
            near = np.bitwise_count((left ^ here).view(np.uint64)) <= max_bits
            reached, left = left[near], left[~near]
            yield from ((int(here), int(value)) for value in reached)
            waiting.extend(reached)


def near_duplicates(
    docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id that can be reached over links), ``locator``
    (the row's place in the files behind ``docs``) and ``kept``, true for one row
    per group: the one with the smallest id.

    Null and empty texts have no words and share the fingerprint zero, which is
    linked like any other. Null ids stay null and rank last, so they name a
    component only when all its ids are null. Repeated rows stay repeated; the
    first of them by file and position is the one that can be kept.
    """
    _, located = with_locator(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    prints = materialize(
        located.select("doc_id", "locator", fingerprint(F.col("text"), words_per_shingle).alias("fp")), "fingerprints"
    )
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "locator")
    distinct = prints.groupBy("fp").agg(F.min(place).alias("least"))
    groups = connected_components(close_pairs(distinct.select("fp"), max_bits))
    named = materialize(
        distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp")),
        "fingerprint-groups",
    )
    least = named.groupBy("component").agg(F.min("least").alias("keep"))
    classes = named.join(least, "component").select("fp", "keep")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("keep.doc_id").alias("component_id"),
        "locator", (F.col("locator") == F.col("keep.locator")).alias("kept"),
    )


def drop_near_copies(
    docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, columns unchanged."""
    place = free_name(docs, "_row_place")
    docs, located = with_locator(docs, place)
    dropped = near_duplicates(docs, words_per_shingle, max_bits, id_col, text_col).where("not kept")
    return located.join(dropped.select(F.col("locator").alias(place)), place, "left_anti").drop(place)
