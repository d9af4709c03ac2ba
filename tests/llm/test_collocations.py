"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from basketry.llm.collocations import collocations

PIECE, WORD = re.compile(r"[.,;:!?\n-\r]"), re.compile(r"[^ \t]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, lang string, phrase string, n long"


def plain(rows, least, best):
    """Every phrase counted, cut and compared with all longer ones."""
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in PIECE.split((text or "").translate(LOWER)):
            found = WORD.findall(piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for i in range(len(found)) for k in range(1, 6) if i + k <= len(found))
    out = []
    for lang, f in counts.items():
        frequent = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and a >= f[p[i:j]]}
        ranked = []
        for phrase in frequent.keys() - inside:
            a, n = f[phrase], words[lang]
            score, k = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]], n))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right, n) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


def made_up_rows():
    """Made-up texts of few words, with all kinds of white space and punctuation."""
    rng = random.Random(3)
    parts = ["New", "york", "CITY", "the", "ÉTÉ", "été", "of", "a\x00b", "中文", "|", "x" * 70, " ", ""]
    ends = [" "] * 12 + ["  ", "\t", "\n", "\r\n", ". ", ",", " \x0b", "! "]
    rows = [(i, "".join(rng.choice(parts[: 4 + i % 10]) + rng.choice(ends) for _ in range(rng.randint(0, 80))), rng.choice(["en", "fr", None, "", "und"])) for i in range(300)]
    rows += [(300, None, "en"), (None, "", None), (301, "new york " * 40_000, "en"), (302, "only here", "xx"), *[(303, "same old story", "en")] * 30]
    return [(*row, "clash", 7) for row in rows]


@pytest.mark.parametrize("best", [5, 2000])
def test_equal_to_a_plain_count(spark, best):
    rows = made_up_rows()
    found = collocations(spark.createDataFrame(rows, DOCS).repartition(3), least=12, best=best).collect()
    assert len(found) > 15
    assert sorted(map(tuple, found)) == plain(rows, 12, best)


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    from basketry.llm import collocations as module

    big = 3 * 10**12
    counts = [("en", None, 0, 7 * big), ("en", "a", 1, 2 * big), ("en", "b", 1, big), ("en", "a b", 2, big - 1)]
    monkeypatch.setattr(module, "frequent_phrases", lambda docs, least: spark.createDataFrame(counts, module.COUNTS))
    row = collocations(spark.createDataFrame([], DOCS)).first()
    assert row.score == 1000 * (big - 1) * 7 * big // (2 * big * big)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
