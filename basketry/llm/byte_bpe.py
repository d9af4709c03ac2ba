"""Byte-level BPE encoding and decoding with recursive queries in DuckDB.

Spark deals the texts out; inside each partition DuckDB does the merging. A
text is cut into pieces by the tokenizer's split pattern. Every distinct piece
starts as one token per byte. In each step of the recursion all neighbouring
tokens join the table of possible merges, and each piece contracts its leftmost
pair of the lowest rank; pieces without such a pair are finished. Long pieces
contract every place of that pair at once, where no merge of the new token could
come first. Decoding joins the ids with the vocabulary and puts the bytes together
in order.
"""

from __future__ import annotations

import base64
import functools
from collections import ChainMap
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.token_ids import WordEncoder, sliced

#: Cuts text into the pieces that merges never cross.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Pieces merged, and ids decoded, by one query; this bounds DuckDB's memory.
PIECES_PER_QUERY = 20_000
IDS_PER_QUERY = 500_000
#: Bytes from which a piece counts as long.
LONG_PIECE = 256
#: Words and pieces a worker remembers, at about 250 bytes each.
REMEMBERED_PIECES = 250_000

MERGE = """
WITH RECURSIVE step(piece, ids) USING KEY (piece) AS (
    SELECT piece, ids FROM bytes
    UNION ALL (
        WITH neighbours AS (
            SELECT piece, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, generate_subscripts(ids[2:], 1) AS position
            FROM step
        ), lowest AS (
            SELECT piece, min({'id': id, 'position': position}) AS pair
            FROM neighbours JOIN merges USING (a, b) GROUP BY piece
        )
        SELECT piece, ids[:pair.position - 1] || [pair.id] || ids[pair.position + 2:]
        FROM step JOIN lowest USING (piece)
    )
)
SELECT ids FROM step ORDER BY piece
"""

#: Tokens whose own merges all have higher ranks.
FINAL = """
CREATE TABLE final AS SELECT id FROM merges EXCEPT
SELECT part FROM (SELECT a AS part, id FROM merges UNION ALL SELECT b, id FROM merges) WHERE id < part
"""

MERGE_LONG = """
WITH RECURSIVE step(piece, ids) USING KEY (piece) AS (
    SELECT piece, ids FROM bytes
    UNION ALL (
        WITH neighbours AS (
            SELECT piece, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, generate_subscripts(ids[2:], 1) AS position
            FROM step
        ), possible AS (
            SELECT piece, id, position FROM neighbours JOIN merges USING (a, b)
        ), lowest AS (
            SELECT piece, min(id) AS id, min({'id': id, 'position': position}).position AS leftmost
            FROM possible GROUP BY piece
        ), places AS (
            SELECT piece, id, position, position - row_number() OVER (PARTITION BY piece ORDER BY position) AS run
            FROM possible JOIN lowest USING (piece, id) WHERE position = leftmost OR id IN (FROM final)
        ), pairs AS (  -- of places that overlap in a run, every second one is free
            SELECT piece, id, position FROM places
            QUALIFY row_number() OVER (PARTITION BY piece, run ORDER BY position) % 2 = 1
        ), tokens AS (
            SELECT piece, unnest(ids) AS token, generate_subscripts(ids, 1) AS position FROM step
        )
        SELECT piece, list(coalesce(pairs.id, token) ORDER BY position)
        FROM tokens LEFT JOIN pairs USING (piece, position)
        LEFT JOIN (SELECT piece, position + 1 AS position, true AS taken FROM pairs) USING (piece, position)
        WHERE taken IS NULL GROUP BY piece HAVING count(pairs.id) > 0
    )
)
SELECT ids FROM step ORDER BY piece
"""

DECODE = """
SELECT string_agg(latin, '' ORDER BY position) AS latin
FROM tokens JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


@functools.cache
def bpe(ranks_file: str) -> ByteBpe:
    """The worker's encoder and decoder for a file of token ranks."""
    return ByteBpe(ranks_file)


class ByteBpe(WordEncoder):
    """Encodes and decodes with the tokens and ranks of a ``.tiktoken`` file."""

    most_words = REMEMBERED_PIECES

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        merges = np.array(
            [
                (ranks[token[:i]], ranks[token[i:]], rank)
                for token, rank in ranks.items()
                for i in range(1, len(token))
                if token[:i] in ranks and token[i:] in ranks
            ],
            dtype=np.int32,
        ).reshape(-1, 3)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.duck = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        latin = [token.decode("latin-1") for token in ranks]
        self.duck.register("merges", pa.table({"a": merges[:, 0], "b": merges[:, 1], "id": merges[:, 2]}))
        self.duck.execute(FINAL)
        self.duck.register("vocabulary", pa.table({"id": pa.array(ranks.values(), pa.int32()), "latin": latin}))

    def merge(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of each piece as little-endian 32-bit integers."""
        raw_pieces = [piece.encode() for piece in pieces]
        at = 0
        while at < len(raw_pieces):
            # A long piece is merged alone, and ends a run of short ones.
            end = next((i for i in range(at, min(at + PIECES_PER_QUERY, len(pieces))) if len(raw_pieces[i]) >= LONG_PIECE), at + PIECES_PER_QUERY)
            query = MERGE_LONG if end == at else MERGE
            raw = raw_pieces[at : max(end, at + 1)]
            at += len(raw)
            ends = np.cumsum([0, *map(len, raw)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]))
            self.duck.register("bytes", pa.table({"piece": np.arange(len(raw), dtype=np.int32), "ids": ids}))
            for batch in self.duck.sql(query).to_arrow_reader():
                merged, cuts = batch["ids"].flatten().to_numpy().astype("<u4"), batch["ids"].offsets.to_numpy()
                yield from (merged[a:b].tobytes() for a, b in zip(cuts - cuts[0], cuts[1:] - cuts[0], strict=False))

    def encode_new(self, texts: list[str]) -> list[bytes]:
        # A run of letters with at most one space before it is a single piece.
        cut = [[text] if text.removeprefix(" ").isalpha() else SPLIT.findall(text) for text in texts]
        # A piece has the same ids as the word that consists of it, so one memory holds both.
        new = list({piece for pieces in cut for piece in pieces if piece not in self.known})
        ids = dict(zip(new, self.merge(new), strict=True))
        self.remember(new, ids)
        own = ChainMap(ids, self.known)
        return [own[pieces[0]] if len(pieces) == 1 else b"".join([own[piece] for piece in pieces]) for pieces in cut]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """The bytes of each run of ids between two offsets."""
        at = 0
        while at < len(offsets) - 1:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + IDS_PER_QUERY, side="right")) - 1)
            own = ids[offsets[at] : offsets[end]]
            text = np.repeat(np.arange(end - at, dtype=np.int32), np.diff(offsets[at : end + 1]))
            self.duck.register("tokens", pa.table({"text": text, "position": np.arange(len(own), dtype=np.int32), "id": own.astype(np.int32)}))
            found = iter(self.duck.execute(DECODE).fetchall())
            for size in np.diff(offsets[at : end + 1]):
                yield next(found)[0].encode("latin-1") if size else b""
            at = end


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the token ``ids`` of every row's whole text.

    Null and empty texts have no ids. Repeated rows stay repeated and null ids
    stay null; other columns are not read.
    """

    return _encode(docs, ranks_file, id_col, text_col, decoded=False)


def encode_and_decode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`encode_texts` with the ``bytes`` that the ids decode to, by one worker per task."""
    return _encode(docs, ranks_file, id_col, text_col, decoded=True)


def _encode(docs: DataFrame, ranks_file: str, id_col: str, text_col: str, decoded: bool) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in sliced(whole)):
            ids, offsets = bpe(ranks_file).encode(batch["text"])
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            found = pa.record_batch([batch["doc_id"], lists], names=["doc_id", "ids"])
            yield found.append_column("bytes", pa.array(bpe(ranks_file).decode(ids, offsets), pa.binary())) if decoded else found

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, ids array<int>" + ", bytes binary" * decoded)


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``bytes`` that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            offsets = lists.offsets.to_numpy().astype(np.int64)
            found = bpe(ranks_file).decode(lists.flatten().to_numpy(), offsets - offsets[0])
            yield pa.record_batch([batch["doc_id"], lists, pa.array(found, pa.binary())], names=["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, bytes binary")
