"""Token ids of whole texts, with every distinct word encoded once per worker.

Byte-level and word-level BPE never merge across a space that stands before a
word, so a text's ids are the ids of its words in order. Encoding distinct words
and looking the rest up gives the library's own ids for a fraction of the work.
Texts in which a space lies inside or at the end of longer white space are
encoded whole, as there the tokenizer may treat white space as one unit.

Tokenizers of the library also part letters from a sentence's marks and line end
after them. Distinct words are cut there once more, as ``end,``, ``end.`` and
``end.\\nNext`` are many words of few parts. Tokenizers that ignore case get ASCII
words in lower case.
"""

from __future__ import annotations

import functools
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from string import ascii_letters, ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words a worker remembers; once full, new words are encoded when they occur.
REMEMBERED_WORDS = 500_000
#: Text bytes handled at a time.
SLICE_BYTES = 10_000_000
#: Marks where words start while a text is cut; texts that contain it are encoded whole.
CUT = "\ue000"
WHITE = r"[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]"
UNSURE = f"{WHITE} (?:{WHITE}|$)|{CUT}"
#: Places after Latin letters where tokenizers cut: around marks with one line end, and before marks.
LETTER = "([A-Za-zÀ-ÖØ-öø-ɏ])"
LINE_END, MARK = rf"{LETTER}([.,;:!?]*\n){LETTER}", rf"{LETTER}([.,;:!?])"


@functools.cache
def word_encoder(tokenizer_file: str) -> LibraryEncoder:
    """The worker's encoder for a ``tokenizers`` file, with the words it has seen."""
    return LibraryEncoder(tokenizer_file)


class WordEncoder(ABC):
    """Encodes arrays of texts and remembers the words it has encoded."""

    most_words = REMEMBERED_WORDS

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    @abstractmethod
    def encode_new(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""

    def _words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found, strict=True) if ids is None]
        if not new:
            return found
        fresh = dict(zip(new, self.encode_new(new), strict=True))
        self.remember(new, fresh)
        return [fresh[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]

    def distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words in a row, and how many each has."""
        ids = self._words(words.to_pylist())
        return np.frombuffer(b"".join(ids), dtype="<u4"), np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4

    def remember(self, words: list[str], ids: dict[str, bytes]) -> None:
        """Keep the ids of new words while there is room."""
        room = max(self.most_words - len(self.known), 0)
        self.known.update((w, ids[w]) for w in words[:room] if len(w) <= 64)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, each text followed by ``end_id`` if given,
        and the texts' offsets in them. Null texts count as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, UNSURE)
        marked = pc.if_else(whole, texts, pc.replace_substring(texts, " ", f"{CUT} "))
        marked = pc.if_else(whole, "", marked)
        flat, cuts = joined(marked, self.distinct)

        lengths = np.diff(cuts)
        if end_id is None and not pc.any(whole).as_py():
            return flat, cuts
        places = np.flatnonzero(whole)
        own = self.encode_new(texts.take(pa.array(places)).to_pylist()) if len(places) else []
        rest = {i: np.frombuffer(found, dtype="<u4") for i, found in zip(places, own, strict=True)}
        for i, own in rest.items():
            lengths[i] = len(own)
        ends = 0 if end_id is None else 1
        offsets = np.concatenate([[0], np.cumsum(lengths + ends)])
        out = np.full(offsets[-1], end_id or 0, dtype="<u4")
        inside = np.ones(len(out), dtype=bool)
        if ends:
            inside[offsets[1:] - 1] = False
        for i, own in rest.items():
            out[offsets[i] : offsets[i] + len(own)] = own
            inside[offsets[i] : offsets[i] + len(own)] = False
        out[inside] = flat
        return out, offsets


def joined(marked: pa.Array, distinct: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts marked with :data:`CUT`, put together from those of their ``distinct``
    parts, and the texts' offsets in them."""
    parts = pc.split_pattern(marked, CUT)
    words = pc.dictionary_encode(parts.flatten())
    table, sizes = distinct(words.dictionary)
    starts, index = np.cumsum(sizes) - sizes, words.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes[index])])
    flat = table[np.repeat(starts[index] - ends[:-1], sizes[index]) + np.arange(ends[-1])]
    return flat, ends[parts.offsets.to_numpy() - parts.offsets[0].as_py()]


class LibraryEncoder(WordEncoder):
    """Ids of the ``tokenizers`` library; strings of special tokens are plain text."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        normalizer, added = self.tokenizer.normalizer, self.tokenizer.get_added_tokens_decoder().values()
        self.caseless = (
            normalizer is not None and normalizer.normalize_str(ascii_letters) == ascii_lowercase * 2 and all(t.special for t in added)
        )

    def encode_new(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [e.ids for e in found]
        ends = np.cumsum([0, *map(len, ids)]) * 4
        flat = np.fromiter(chain.from_iterable(ids), dtype="<u4", count=ends[-1] // 4).tobytes()
        return [flat[a:b] for a, b in pairwise(ends.tolist())]

    def distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, each put together from parts that the tokenizer keeps apart."""
        marked = pc.replace_substring_regex(words, LINE_END, rf"\1{CUT}\2{CUT}\3")
        marked = pc.replace_substring_regex(marked, MARK, rf"\1{CUT}\2")
        flat, cuts = joined(marked, self._any_case if self.caseless else super().distinct)
        return flat, np.diff(cuts)

    def _any_case(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct parts, looked up in lower case where they are ASCII."""
        lower = pc.if_else(pc.string_is_ascii(parts), pc.ascii_lower(parts), parts)
        flat, cuts = joined(lower, super().distinct)
        return flat, np.diff(cuts)


def sliced(batch: pa.RecordBatch, text_col: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows of about ``most`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
    parts = (np.cumsum(sizes) - sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(sizes)]
    yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False) if b > a)
