"""Phrases whose words occur together more often than chance, per language.

Phrases are counted in three readings of the corpus: words, pairs of frequent
words, and longer runs in which every pair is frequent. A phrase cannot be more
frequent than its parts, so nothing that counts is passed over. What is frequent
travels to the tasks as a bit table of fixed size; a bit set by chance costs a
useless count and changes no result.

The counts then form streams that lie in order, as in the external estimation of
language models. Sorted by how phrases start, the stream of cut phrases meets the
stream of counts in one lockstep merge, which gives the counts of first parts;
sorted by how they end, a second merge gives those of the rest. A third one finds
each phrase's most frequent extension by one word. No table of counts is ever held
in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.bit_table import bit_table, is_set
from basketry.llm.token_ids import sliced
from basketry.operators.joins import attach_per_key
from basketry.session import materialize

#: Words of the longest phrases.
LONGEST = 5
COUNTS = "lang string, phrase string, words int, f long"

#: Per byte: its lower-case form (A-Z only), and 0 inside words, 1 for blanks, 2 between pieces.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
KIND = np.zeros(256, dtype=np.uint8)
KIND[[9, 32]] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the index of each word in its place, and
    the number of the piece that it stands in."""
    texts = texts.cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[edges[0] : edges[-1]]
    kind = KIND[raw]
    inside = kind == 0
    begins = np.zeros(len(raw) + 1, dtype=bool)
    begins[edges - edges[0]] = True
    begins = begins[:-1]
    first = inside.copy()
    first[1:] &= ~inside[:-1] | begins[1:]
    places = np.flatnonzero(first)
    pieces = np.cumsum((kind == 2) | begins, dtype=np.int32)[places]
    offsets = np.append((np.cumsum(inside, dtype=np.int32) - 1)[places], inside.sum()).astype(np.int32)
    letters = LOWER[raw[inside]]
    words = pa.StringArray.from_buffers(len(places), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), pieces


def word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    """What Spark's ``xxhash64(lang, word)`` returns for each word."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.array([xxhash.xxh64_intdigest(word, seed) for word in words.cast(pa.binary()).to_pylist()], dtype=np.uint64).view(np.int64)


def count_phrases(lang: str, texts: pa.Array, shortest: int, longest: int, word_bits: np.ndarray | None, pair_bits: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of ``shortest`` to ``longest`` words in texts of one
    language, of those whose words and pairs the bit tables let through."""
    words, index, pieces = split_words(texts)

    def counted(phrases: pa.Array, size: int, found: np.ndarray) -> pa.RecordBatch:
        rows = len(found)
        return pa.record_batch([pa.array([lang] * rows, pa.string()), phrases, pa.array(np.full(rows, size, np.int32)), pa.array(found.astype(np.int64))], names=["lang", "phrase", "words", "f"])

    if longest == 1:
        yield counted(words, 1, np.bincount(index, minlength=len(words)))
        yield counted(pa.array([None], pa.string()), 0, np.array([len(index)]))
        return
    hashes = word_hashes(lang, words)
    frequent = is_set(word_bits, hashes)[index]
    paired = frequent[:-1] & frequent[1:] & (pieces[:-1] == pieces[1:])
    if pair_bits is not None:
        places = np.flatnonzero(paired)
        paired[places] = is_set(pair_bits, (hashes[index[places]] << 1) ^ hashes[index[places + 1]])
    starts, code = np.arange(len(index)), index.astype(np.int64)
    phrases = words
    for size in range(2, longest + 1):
        # Runs that go on: those whose last word forms a pair with the next one.
        last = starts + size - 2
        on = last < len(paired)
        on[on] = paired[last[on]]
        starts, last = starts[on], last[on]
        if not len(starts):
            return
        runs, code, found = np.unique(code[on] * len(words) + index[last + 1], return_inverse=True, return_counts=True)
        before, after = np.divmod(runs, len(words))
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(before)), words.take(pa.array(after)), " ")
        if size >= shortest:
            yield counted(phrases, size, found)


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and count ``f``, for all phrases that
    occur ``least`` times. The phrase null, of no words, has the count of all words."""

    def counts(shortest: int, longest: int, name: str, word_bits: Broadcast | None = None, pair_bits: Broadcast | None = None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = [bits and bits.value for bits in (word_bits, pair_bits)]
            for batch in (part for whole in batches for part in sliced(whole)):
                for lang in pc.unique(batch["lang"]).to_pylist():
                    texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                    yield from count_phrases(lang, texts, shortest, longest, *tables)

        found = docs.mapInArrow(count, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
        return materialize(found.where(F.col("f") >= least), name)

    words = counts(1, 1, "frequent-words")
    word_bits = bit_table(words.where("words = 1"), F.xxhash64("lang", "phrase"))
    pairs = counts(2, 2, "frequent-pairs", word_bits)
    first, second = (F.xxhash64("lang", F.substring_index("phrase", " ", side)) for side in (1, -1))
    pair_bits = bit_table(pairs, F.shiftleft(first, 1).bitwiseXOR(second))
    longer = counts(3, LONGEST, "frequent-runs", word_bits, pair_bits)
    return words.unionByName(pairs).unionByName(longer)


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``best`` phrases of 2 to 5 words per language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are lower-cased (A-Z only) and split into pieces at ``.,;:!?`` and line
    ends; words lie between spaces and tabs. A phrase with ``a >= least`` occurrences
    is cut where ``1000 * a * n / (l * r)``, rounded down, is least; ``l`` and ``r``
    count its two parts and ``n`` all words of the language. Phrases that only occur
    inside a longer one are left out. Null texts are empty, null languages ``und``;
    repeated rows count each time, and other columns are not read.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = materialize(frequent_phrases(texts, least), "phrase-counts")
    totals = counts.groupBy("lang").agg(F.max(F.when(F.col("words") == 0, F.col("f"))).alias("n"), F.count("*").alias("rows"))
    phrases = attach_per_key(counts.where("words > 1").withColumnRenamed("f", "a"), totals, "lang", "rows", counts.count())
    places = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = places.withColumns({"start": _side(F.col("k")), "rest": _side(F.col("k") - F.col("words"))})
    starts = counts.select("lang", F.col("phrase").alias("start"), F.col("f").alias("l")).hint("merge")
    rests = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")).hint("merge")

    # Decimals of 38 digits hold the products exactly.
    a, l, r, n = (F.col(c).cast("decimal(20,0)") for c in "alrn")
    score = F.call_function("div", a * n * 1000, l * r)
    scored = cuts.join(starts, ["lang", "start"]).join(rests, ["lang", "rest"])
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    shorter = F.explode(F.array(_side(F.col("words") - 1), _side(1 - F.col("words"))))
    longer = phrases.where("words > 2").select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = weakest.join(longer.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(F.col("longer"), F.lit(0)) < F.col("a"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = own.withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _side(words: Column) -> Column:
    """The first so many words of ``phrase``, or the last ones where ``words`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)
