"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from basketry.llm import byte_bpe, exact_dedup, hnsw, packing, simhash, token_file, token_totals, url_filter
from basketry.llm.locators import with_locator
from basketry.llm.range_coder import decode_blocks, encode_blocks, frequencies
from basketry.llm.token_ids import LibraryEncoder
from basketry.session import scratch_path

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, lang string, source string, locator string, score double"


def texts() -> list[tuple]:
    """Made-up documents with nulls, repeats, odd white space and one long text."""
    rng = random.Random(5)
    parts = ["the", " ", "  ", "\n", "Été", "'s", "42", "中文", "!?", " ", "\x1c", "<|endoftext|>", "aaaa", "", "😀"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 30)))) for i in range(150)]
    rows += [(200, None), (201, ""), (None, "alone"), (None, None), (202, "Same Text"), (203, "same text"), (203, "same text")]
    rows += [(204, "word " * 30_000), (205, "x" * 300)]
    return [(i, t, "en", None if i == 3 else "web", "clash", 0.5) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_url_rules_by_trie_and_by_join_match_a_plain_scan(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("a.org", "block"), ("a.org/x/yes", "allow")]
    hosts = ["example.com", "WWW.Example.com", "notexample.com", "b.a.org", "x.net", "com", "", "example.com:80"]
    paths = ["", "/", "/en", "/en/", "/en/1?q=://", "/es/#a", "/x/yesterday", "/x/no"]
    urls = [f"https://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "https://example.com/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    table = spark.createDataFrame([*rules, (None, "block")], "rule string, action string")

    def expected(url):
        rest = (url or "").partition("://")[2]
        host = min((rest.partition(c)[0] for c in "/?#"), key=len)
        path = min((rest[len(host):].partition(c)[0] for c in "?#"), key=len)
        host = host.lower()
        fits = []
        for rule, action in rules:
            own, slash, start = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(slash + start):
                fits.append((len(own), len(rule), rule, action))
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    for limit in (url_filter.MAX_TRIE_CHARS, 0):
        found = url_filter.judge_urls(pages, table, max_trie_chars=limit).collect()
        assert {r.page_id: tuple(r)[1:] for r in found} == {i: expected(u) for i, u in enumerate(urls)}
        assert len(found) == len(urls)


def test_exact_copies_even_when_digests_collide(docs, none):
    groups: dict[str, list] = {}
    for row in texts():
        groups.setdefault("".join(c.lower() if c.isascii() else c for c in row[1] or ""), []).append(row[0])
    for digest in (exact_dedup.sha256, lambda text: F.substring(exact_dedup.sha256(text), 1, 1)):
        found = exact_dedup.find_copies(docs, digest=digest).collect()
        assert len(found) == len(texts())
        assert sum(r.kept for r in found) == len(groups)
        sizes = {r.doc_id: (r.keep_id, r.group_size) for r in found if r.doc_id is not None}
        for ids in groups.values():
            named = [i for i in ids if i is not None]
            assert all(sizes[i] == (max(named), len(ids)) for i in named)
    assert exact_dedup.find_copies(none).count() == 0
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_fingerprint_follows_its_definition():
    text = "A b\tc d  A b c"
    words = text.lower().replace("\t", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) == want
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("One two") == xxhash.xxh64_intdigest(b"one two", 42)


@pytest.mark.parametrize("tile", [2048, 5])
def test_close_fingerprints_connect_like_brute_force(spark, tile):
    rng = random.Random(2)
    values = {0}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.choice([1, 2, 3, 4])):
                value ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), 3, tile)
    found = {r.node: r.component for r in simhash.connected_components(pairs).collect()}
    root = {v: v for v in signed}
    for _ in signed:
        for a in signed:
            for b in signed:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[v]] == root[v] for v in signed):
            break
    assert {v: found.get(v, v) for v in signed} == root


def test_a_second_arrival_meets_the_same_state(spark, workdir):
    arrivals = f"digest string, doc_id long, locator {exact_dedup.LOCATOR}"
    for rows in ([("a", 1), ("b", 2), ("a", 3)], [("a", 2), ("c", 4), ("b", 9)]):
        spark.createDataFrame([(d, i, ("f", i)) for d, i in rows], arrivals).write.mode("append").parquet(f"{workdir}/in")
        stream = spark.readStream.schema(arrivals).parquet(f"{workdir}/in")
        exact_dedup.remember_digests(stream, f"{workdir}/state", f"{workdir}/checkpoint").awaitTermination()
    found = exact_dedup.read_state(spark, f"{workdir}/state").collect()
    assert sorted((r.digest, r.keep.doc_id, r.n) for r in found) == [("a", 3, 3), ("b", 9, 2), ("c", 4, 1)]


def test_near_copies_keep_one_row_per_group(docs, none):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts())
    assert {r.component_id for r in found if r.doc_id in (202, 203)} == {202}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.kept for r in found)
    assert simhash.near_duplicates(none).count() == 0


def test_passages_of_one_document_are_told_apart(spark, workdir):
    whole = [(1, "same|only one"), (2, "same|only two"), (3, "twice|twice")]
    spark.createDataFrame(whole, "doc_id long, text string").coalesce(1).write.parquet(f"{workdir}/whole")
    stored = spark.read.parquet(f"{workdir}/whole")
    passages = stored.select("doc_id", F.explode(F.split("text", "[|]")).alias("text"))
    for drop in (exact_dedup.drop_copies, simhash.drop_near_copies):
        assert sorted(r.text for r in drop(passages).collect()) == ["only one", "only two", "same", "twice"]


def test_only_plain_file_rows_are_located_in_place(spark, workdir):
    spark.range(20).write.parquet(f"{workdir}/ids")
    stored = spark.read.parquet(f"{workdir}/ids")
    for plain in (stored, stored.where("id > 3").select((F.col("id") + 1).alias("next"))):
        assert with_locator(plain)[0] is plain
    for other in (stored.crossJoin(spark.range(2).toDF("n")), stored.where(F.rand() < 0.5), stored.limit(5)):
        written, located = with_locator(other)
        assert written is not other
        assert located.select("locator").distinct().count() == written.count()


def test_range_coder_round_trip():
    rng = np.random.default_rng(1)
    for ids in (np.zeros((2, 50)), np.tile([5, 6, 7], (3, 900)), rng.integers(0, 3000, (4, 2500)), np.minimum(rng.geometric(0.1, (3, 5000)), 99)):
        ids = ids.astype(np.uint32)
        size = int(ids.max()) + 1
        blocks = encode_blocks(ids, size)
        assert (decode_blocks(blocks, ids.shape[1], size) == ids).all()
        assert (decode_blocks(blocks[1:], ids.shape[1], size) == ids[1:]).all()


def test_range_coder_adapts_to_new_ids_within_a_block():
    rng = np.random.default_rng(7)
    ids = np.concatenate([rng.integers(0, 16, (4, 2048)), rng.integers(1000, 1016, (4, 4096))], axis=1)
    first, second, third = (sum(map(len, encode_blocks(ids[:, :steps], 1016))) for steps in (2048, 4096, 6144))
    assert third - second < 0.7 * (second - first)


def test_short_blocks_gain_from_shared_frequencies():
    ids = np.minimum(np.random.default_rng(3).geometric(0.01, (6, 1500)), 2000) - 1
    shared = frequencies(np.bincount(ids.ravel(), minlength=2000))
    blocks = encode_blocks(ids, 2000, shared)
    assert (decode_blocks(blocks[2:], 1500, 2000, shared) == ids[2:]).all()
    assert sum(map(len, blocks)) < 0.95 * sum(map(len, encode_blocks(ids, 2000)))


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_share_the_ids_of_their_parts(name):
    encoder = LibraryEncoder(os.path.join(TOKENIZERS, name))
    marked = [word + mark for word in ("end", "next", "last", "first", "one") for mark in ("", ",", ".", "!", ".\nend", ";\nnext")]
    encoder.encode(pa.array(marked))
    assert len(encoder.known) == 10
    # Texts made up for places where a cut or a change of case could matter.
    odd = ["J\u030c. A\u030a,b", "a.\n\nB it's IT'S. e\u0301.x", "a\nb\nC\n.d", "x.=\u0338 \u0130I. \u03a3\u03a3, 1.5,A", "<|ENDOFTEXT|>.a <|endoftext|>", "a\r\nb?!\n c"]
    ids, offsets = encoder.encode(pa.array(marked + odd))
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in marked + odd]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == want


def test_damaged_block_is_noticed():
    vocabulary, steps, blocks = token_file.pack_run(np.arange(3000, dtype="<u4"))
    blocks[0]["data"] = b"\x00" * len(blocks[0]["data"])
    with pytest.raises(ValueError, match="checksum"):
        token_file.unpack_run(vocabulary, steps, blocks)


def library_ids(name: str) -> dict:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, name))
    tokenizer.encode_special_tokens = True
    return [(row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids) for row in texts()]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4"))


@needs_tokenizers
def test_token_file_returns_the_library_ids_in_order(spark, docs, none):
    path = scratch_path(spark, "tokens")
    token_file.write_tokens(docs, path, os.path.join(TOKENIZERS, "word_bpe_49k.json"), end_id=2)
    found = sorted(token_file.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    want = [(i, zlib.crc32(np.array([*own, 2], dtype="<u4"))) for i, own in library_ids("word_bpe_49k.json")]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, zlib.crc32(r.ids))) for r in found)
    empty = scratch_path(spark, "no-tokens")
    token_file.write_tokens(none, empty, os.path.join(TOKENIZERS, "word_bpe_49k.json"), end_id=2)
    assert token_file.read_tokens(spark, empty).count() == 0


@needs_tokenizers
def test_packing_places_every_id_once(docs, none):
    tokenizer = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    found = packing.pack(docs, tokenizer, end_id=1, capacity=256).collect()
    sequences: dict[int, list] = {}
    for piece in found:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist()
        assert sum(p[1] for p in pieces) <= 256
    want = sorted((str(i), at, crc([*ids, 1][at : at + 256])) for i, ids in library_ids("byte_bpe_50k.json") for at in range(0, len(ids) + 1, 256))
    assert want == sorted((str(p.doc_id), p.start, p.ids_crc32) for p in found)
    assert packing.pack(none, tokenizer, end_id=1).count() == 0


@needs_tokenizers
def test_short_texts_fill_their_sequences(spark):
    short = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("one two three four five six seven eight").alias("text"))
    found = packing.pack(short, os.path.join(TOKENIZERS, "byte_bpe_50k.json"), end_id=1).collect()
    assert {p.length for p in found} == {9}
    assert len({p.sequence_id for p in found}) == -(-3000 // (2048 // 9))


def test_best_pattern_matches_a_plain_search():
    rng = np.random.default_rng(6)
    for _ in range(100):
        capacity = int(rng.integers(4, 90))
        sizes = np.sort(rng.choice(np.arange(1, capacity + 1), int(rng.integers(1, 5)), replace=False))
        prices = rng.random(len(sizes)) * sizes
        best = [0.0]
        for room in range(1, capacity + 1):
            best.append(max([best[-1], *(p + best[room - s] for p, s in zip(prices, sizes, strict=True) if s <= room)]))
        value, counts = packing.best_pattern(prices, sizes, capacity)
        assert abs(value - best[-1]) < 1e-9 and abs(counts @ prices - value) < 1e-9
        assert counts @ sizes <= capacity


def test_packing_program_wastes_little():
    rng = np.random.default_rng(3)
    demand = np.bincount(np.minimum(rng.exponential(60, 20_000).astype(int) + 1, 256), minlength=257)
    sizes = np.flatnonzero(demand)
    plan = packing.whole_patterns(sizes, demand[sizes], 256)
    packed = np.zeros(257, dtype=int)
    for pattern, repeats in plan:
        assert sum(size * n for size, n in pattern.items()) <= 256
        for size, n in pattern.items():
            packed[size] += n * repeats
    assert (packed == demand).all()
    assert sum(repeats for _, repeats in plan) < 1.01 * (sizes * demand[sizes]).sum() / 256 + 2


@needs_tokenizers
def test_byte_bpe_equals_tiktoken_and_decodes_back(docs, none):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    want = [(row[0], plain.encode_ordinary(row[1] or ""), hashlib.md5((row[1] or "").encode()).hexdigest()) for row in texts()]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.ids, hashlib.md5(r.bytes).hexdigest())) for r in found)
    both = byte_bpe.encode_and_decode(docs, path).collect()
    assert sorted(map(str, both)) == sorted(map(str, found))
    assert byte_bpe.encode_texts(none, path).count() == 0

    rng = random.Random(8)
    long = ["".join(rng.choices("abcdethi", k=k)) for k in (255, 256, 257, 700)] + ["x" * 100_000, "aab" * 99, "a"]
    ids = [np.frombuffer(found, dtype="<u4").tolist() for found in byte_bpe.bpe(path).merge(long)]
    assert ids == [plain.encode_ordinary(word) for word in long]


def test_token_totals_follow_inserts_deletes_revisions_and_replays(spark):
    columns = "doc_id long, source string, lang string, tokenizer_version string, n_tokens long"
    first = spark.createDataFrame([(1, "a", "en", "v1", 5), (2, "a", "en", "v1", 7), (3, None, "de", "v1", 2)], columns)
    revised = spark.createDataFrame([(2, "a", "en", "v2", 9)], columns)
    path = scratch_path(spark, "totals")
    token_totals.commit(token_totals.signed_changes(None, first), path, 1)
    for _ in range(2):
        token_totals.commit(token_totals.signed_changes(first.where("doc_id = 2"), revised), path, 2)
    token_totals.commit(token_totals.signed_changes(first.where("doc_id = 3"), None), path, 3)
    assert {tuple(r) for r in token_totals.totals(spark, path).collect()} == {("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 9)}


def test_totals_of_many_sources_are_summed_in_many_tasks(spark):
    counts = spark.range(500).selectExpr("id doc_id", "concat('site', id) source", "'en' lang", "'v1' tokenizer_version", "id n_tokens")
    path, setting = scratch_path(spark, "totals"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        token_totals.commit(token_totals.signed_changes(None, counts), path, 1)
    finally:
        spark.conf.unset(setting)
    assert len(spark.read.parquet(path).inputFiles()) > 1
    assert token_totals.totals(spark, path).count() == 500


def test_nearest_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:600] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (None, [1.0] * 16), (0, rows[0][1]), (2200, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = hnsw.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5, shard_rows=600).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        score = unit @ unit[query]
        score[query] = -2
        assert all(abs(score[r.vec_id] - r.score) < 1e-9 for r in own)
        best = sorted(range(1500), key=lambda i: (-round(score[i], 12), i))[:5]
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * 30
    assert len(found) == 150
    assert hnsw.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_columns_named_like_the_operators_own_stay(spark, workdir):
    rows = [(1, "a b c d", "x", 7, "y"), (2, "A b c d", "x", 8, "y"), (3, "e f g h", None, None, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, _metadata string, _ROW_place long, keep string")
    made.write.parquet(f"{workdir}/docs")
    for docs in (made, spark.read.parquet(f"{workdir}/docs")):
        for drop, kept in ((exact_dedup.drop_copies, 2), (simhash.drop_near_copies, 1)):
            found = drop(docs)
            assert found.columns == docs.columns
            assert {tuple(r) for r in found.collect()} == {rows[kept - 1], rows[2]}


@pytest.mark.parametrize("limit", [url_filter.MAX_TRIE_CHARS, 0])
def test_a_url_rule_with_both_actions_blocks_in_any_case_and_order(spark, limit):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://a.com/X")], "page_id long, url string")
    rules = [("A.com/x", "allow"), ("a.com/x", "block"), ("a.com/X", "allow")]
    for order in (rules, rules[::-1]):
        found = url_filter.judge_urls(pages, spark.createDataFrame(order, "rule string, action string"), max_trie_chars=limit)
        assert sorted((r.page_id, r.rule, r.verdict) for r in found.collect()) == [(1, "a.com/x", "block"), (2, "a.com/X", "allow")]
