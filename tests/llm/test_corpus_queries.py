"""Corpus queries over whole tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketry.llm import queries, token_totals
from basketry.sources.tables import read_table


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_token_totals_after_revised_and_repeated_batches_equal_a_plain_sum(spark, small_dir, monkeypatch):
    batches, removed, commit = [], [], token_totals.commit

    def watched(changes, path, batch):
        batches.append(batch)
        removed.append(changes.where("sign < 0").count())
        commit(changes, path, batch)

    monkeypatch.setattr(token_totals, "commit", watched)
    found = {tuple(r) for r in queries.corpus_token_totals(spark, small_dir).collect()}
    counts = token_totals.document_counts(read_table(spark, small_dir, "documents"), queries.tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k")
    plain = counts.groupBy(*token_totals.GROUP).agg(F.count("*"), F.sum("n_tokens"))
    assert found == {tuple(r) for r in plain.collect()}
    assert len(set(batches)) > 2 and len(batches) > len(set(batches))
    assert max(removed) > 0
