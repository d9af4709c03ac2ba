"""Corpus queries over a folder of Parquet tables.

Each function takes ``(spark, data_dir)``, applies one operator to its whole
table with the parameters a production run would use, and returns one row per
document, page, query or piece. Tokenizer files are read from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import byte_bpe, collocations, exact_dedup, hnsw, packing, quality, quality_rules, simhash, token_totals, toxicity, url_filter, vector_codes
from basketry.llm import token_file as token_files
from basketry.llm.labelled import held_out
from basketry.session import materialize, scratch_path
from basketry.sources.tables import read_table

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
#: Scores from which a document counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
#: Batches in which documents reach the token totals.
ARRIVALS = 4

#: Too short to judge, or repeating itself: documents that no further rule needs to see.
BASE_RULE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

TOKENIZER_DIR = "TOKENIZER_DIR"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the session's tokenizer folder."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and whether the URL rules let it in."""
    rules = spark.createDataFrame(URL_RULES, "rule string, action string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), rules)


def corpus_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version.

    The totals are kept up as for a growing corpus. Documents arrive in batches,
    those of the first as drafts with half their text. A last batch revises the
    drafts to whole texts, and is committed twice, as after a failure.
    """
    docs = read_table(spark, data_dir, "documents")
    arrival = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(ARRIVALS))

    def counts(texts: DataFrame, name: str) -> DataFrame:
        return materialize(token_totals.document_counts(texts, tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k"), name)

    whole = counts(docs, "token-counts")
    half = F.left(F.col("text"), (F.length("text") / 2).cast("int"))
    drafts = counts(docs.where(arrival == 0).withColumn("text", half), "draft-counts")
    path = scratch_path(spark, "token-totals")
    token_totals.commit(token_totals.signed_changes(None, drafts), path, batch=0)
    for batch in range(1, ARRIVALS):
        token_totals.commit(token_totals.signed_changes(None, whole.where(arrival == batch)), path, batch)
    for _ in range(2):
        token_totals.commit(token_totals.signed_changes(drafts, whole.where(arrival == 0)), path, batch=ARRIVALS)
    return token_totals.totals(spark, path)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return hnsw.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, from a classifier that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), words_per_shingle=3, max_bits=3).drop("locator")


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as a token file and describe what is read back, document by document."""
    path = scratch_path(spark, "token-file")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, from a classifier that has not seen the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    found = exact_dedup.find_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=2048)


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), least=100, best=2000)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    docs = quality_rules.text_measures(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    docs = docs.withColumn("base_failed", F.expr(BASE_RULE))
    found = quality_rules.estimate(docs.where("NOT base_failed"), quality_rules.TEXT_RULES)
    rules = [quality_rules.Rule("base", "base_failed"), *(e.rule for e in found)]
    return docs.withColumn("kept", quality_rules.passes(rules)).drop("text")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four codebook indices, with its error and that of its label."""
    coded, books = vector_codes.compress(read_table(spark, data_dir, "embeddings"), keep=("label",))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    listed = ",".join(map(str, books.ravel().tolist()))
    return vector_codes.with_group_error(coded, "label", "label_error").select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"),
    )
