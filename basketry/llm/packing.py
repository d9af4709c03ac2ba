"""Pack tokenized documents into fixed-length training sequences.

Documents are cut into full sequences and one remainder each. The remainders
are packed by the classic cutting-stock method: sequences are the stock, the
histogram of remainder lengths is the demand, and a linear program over
patterns (how many pieces of which length share a sequence) minimises the
number of sequences. Patterns are generated as needed: a knapsack dynamic
program finds the most valuable one at the program's current prices, until none
pays. The program sees only the histogram, whose size is fixed by the sequence
length, so it takes the same time for any corpus.

The rounded patterns are then dealt to the documents, which are ranked within
their length class, by arithmetic on the ranks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.token_ids import sliced, word_encoder
from basketry.session import materialize

#: Lengths are grouped into classes of at most this many tokens.
CLASS_WIDTH = 8
#: Where that costs more than this share of all tokens, lengths up to ``SHORT`` stay exact.
ROUNDING, SHORT = 0.01, 64
#: Patterns are added until the program is within this share of its lower bound.
GAP = 0.002
#: Pieces ranked within one task.
RANKED_ROWS = 500_000

#: Text bytes encoded at a time. A worker needs about 50 times as much for them, besides the words it remembers.
TEXT_BYTES = 5_000_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document with its end token:
    ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in (part for whole in batches for part in sliced(whole, most=TEXT_BYTES)):
            ids, offsets = encoder.encode(batch["text"], end_id)
            sizes = np.diff(offsets)
            counts = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), counts)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            begin = offsets[owner] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(sizes[owner])],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.mapInArrow(cut, PIECES)


def length_classes(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """The length as which each length is packed, never a smaller one.

    Few classes keep the program small, and rounding up costs long pieces little.
    Where many pieces are short, classes are single lengths at first and widen
    with the length.
    """
    classes = np.minimum(-(-lengths // CLASS_WIDTH) * CLASS_WIDTH, capacity)
    if ((classes - lengths) * demand).sum() <= ROUNDING * (lengths * demand).sum():
        return classes
    width = np.select([lengths <= SHORT, lengths <= 2 * SHORT, lengths <= 4 * SHORT], [1, 2, 4], CLASS_WIDTH)
    return np.minimum(-(-lengths // width) * width, capacity)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits: its value and its counts."""
    unit = int(np.gcd.reduce(sizes, initial=capacity))
    sizes, capacity = sizes // unit, capacity // unit
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    # A size worth no more than a smaller one is never needed.
    worth = np.flatnonzero(prices > np.maximum.accumulate(np.append(0, prices[:-1])))
    half = np.searchsorted(sizes[worth], capacity // 2, side="right")
    for i in worth[:half]:
        # Rooms that differ by multiples of the size form a column; going down it adds one piece a row.
        rows = capacity // sizes[i] + 1
        table = np.full(rows * sizes[i], -np.inf)
        table[: capacity + 1] = best
        gain = prices[i] * np.arange(rows)[:, None]
        table = np.maximum.accumulate(table.reshape(rows, -1) - gain, axis=0) + gain
        table = table.reshape(-1)[: capacity + 1]
        better = table > best + 1e-12
        choice[better], best[better] = i, table[better]
    counts, room, value = np.zeros(len(sizes)), capacity, best[capacity]
    # Of the sizes above half the capacity, one piece at most fits.
    large = worth[half:]
    if len(large):
        values = prices[large] + best[capacity - sizes[large]]
        top = int(values.argmax())
        if values[top] > value:
            value, room = values[top], capacity - sizes[large[top]]
            counts[large[top]] = 1
    while choice[room] >= 0:
        counts[choice[room]] += 1
        room -= sizes[choice[room]]
    return value, counts


def first_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """One pattern per size, and the inverse of their matrix: each size above half
    a sequence takes the largest partner of which enough is left, every other
    size is repeated by itself."""
    each = capacity // sizes
    basis, inverse, left = np.diag(each).astype(float), np.diag(1 / each), demand.astype(float)
    for i in np.flatnonzero(each == 1)[::-1]:
        partners = np.flatnonzero((sizes <= capacity - sizes[i]) & (left >= demand[i]))
        if len(partners):
            j = partners[-1]
            basis[j, i], inverse[j, i] = 1, -1 / each[j]
            left[j] -= demand[i]
    return basis, inverse


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often each is used, fractionally.

    A revised simplex method: the basis exchanges a column whenever the knapsack
    finds one worth more than a sequence. It stops when the knapsack's value
    proves that no other patterns need noticeably fewer sequences.
    """
    basis, inverse = first_patterns(sizes, demand, capacity)
    # Tiny, unequal extra demand keeps the method from circling between equal bases.
    demand = demand * (1 + 1e-6 * np.sqrt(np.arange(2, len(sizes) + 2)))
    used = np.maximum((inverse * demand).sum(axis=1), 0)
    bound = (sizes * demand).sum() / capacity
    while used.sum() > bound * (1 + GAP):
        value, column = best_pattern(np.maximum(inverse.sum(axis=0), 0), sizes, capacity)
        bound = max(bound, used.sum() / max(value, 1))
        if value <= 1 + 1e-9:
            break
        inside = column > 0
        direction = (inverse[:, inside] * column[inside]).sum(axis=1)
        limits = np.divide(used, direction, out=np.full(len(used), np.inf), where=direction > 1e-9)
        leaving = int(limits.argmin())
        step = limits[leaving]
        used = np.maximum(used - step * direction, 0)
        used[leaving] = step
        basis[:, leaving] = column
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row
    return basis, used


def whole_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """``(pieces by size, repeats)`` that use up ``demand`` exactly.

    The program's patterns are taken as often as they fit whole; the few pieces
    left over are placed largest first, each sequence filled by a knapsack.
    """
    if not len(sizes):
        return []
    plan, left = [], demand.astype(np.int64)
    basis, used = solve_patterns(sizes, demand.astype(float), capacity)
    for column, times in zip(basis.T.astype(np.int64), used, strict=True):
        inside = column > 0
        repeats = min(int(times + 1e-6), int((left[inside] // column[inside]).min()))
        if repeats:
            left -= repeats * column
            plan.append((dict(zip(sizes[inside].tolist(), column[inside].tolist(), strict=True)), repeats))
    while left.any():
        room, column = capacity, np.zeros_like(left)
        for i in range(len(sizes) - 1, -1, -1):
            column[i] = min(left[i], room // sizes[i])
            room -= column[i] * sizes[i]
        inside = column > 0
        repeats = int((left[inside] // column[inside]).min())
        left -= repeats * column
        plan.append((dict(zip(sizes[inside].tolist(), column[inside].tolist(), strict=True)), repeats))
    return plan


def _slots(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of a class each pattern takes: ``(class, first rank, end rank,
    first sequence, pieces per sequence)``."""
    rows, taken, sequence = [], Counter(), 0
    for pattern, repeats in plan:
        for size, each in pattern.items():
            rows.append((size, taken[size], taken[size] + each * repeats, sequence, each))
            taken[size] += each * repeats
        sequence += repeats
    return rows


def rank_in_class(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``, counting from 0 within ``class``; a class is ranked in many
    parts, each with the number of pieces in the parts before it."""
    parts = 1 + pieces.count() // RANKED_ROWS
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    before = dealt.groupBy("class", "part").count().select(
        "class", "part", (F.sum("count").over(Window.partitionBy("class").orderBy("part")) - F.col("count")).alias("before")
    )
    within = F.row_number().over(Window.partitionBy("class", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens"))
    return dealt.withColumn("within", within - 1).join(F.broadcast(before) if parts < 1000 else before, ["class", "part"]).select(
        *pieces.columns, (F.col("before") + F.col("within")).alias("rank")
    )


def pack(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where every piece of every document lies: ``doc_id``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    Each document ends with ``end_id``, so null and empty texts give one token.
    Pieces of a sequence follow one another from offset 0. Repeated rows are
    packed as often as they occur; null ids are kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = materialize(cut_documents(texts, tokenizer_file, end_id, capacity), "pieces")
    histogram = sorted((r["length"], r["count"]) for r in pieces.groupBy("length").count().collect())
    lengths, demand = np.array(histogram, dtype=np.int64).reshape(-1, 2).T
    classes = length_classes(lengths, demand, capacity)
    sizes, owner = np.unique(classes, return_inverse=True)
    plan = whole_patterns(sizes, np.bincount(owner, weights=demand, minlength=len(sizes)), capacity)
    spark = docs.sparkSession
    named = spark.createDataFrame(list(zip(lengths.tolist(), classes.tolist(), strict=True)), "length long, class long")
    pieces = pieces.join(F.broadcast(named), "length")
    slots = spark.createDataFrame(_slots(plan), "class long, first long, last long, sequence long, each long")
    placed = rank_in_class(pieces).join(
        F.broadcast(slots.withColumnRenamed("class", "slot_class")),
        (F.col("class") == F.col("slot_class")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")),
    )
    place = F.col("rank") - F.col("first")
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.floor(place / F.col("each")))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("class"), "rank")
    offset = F.sum("length").over(order) - F.col("length")
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", offset.alias("offset"))
