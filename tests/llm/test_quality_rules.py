"""The quality rules against plain Python, in any order."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.llm.quality_rules import TEXT_RULES, Rule, apply_rules, estimate, passes, text_measures

DOCS = "doc_id long, text string, words string, kept string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def made_up_rows():
    """Made-up texts with repeated lines and passages, all kinds of white space, and odd rows."""
    rng = random.Random(11)
    parts = ["the", "same", "words", "Été", "#tag", "<b>", "100%", "😀", "\xa0", "\x85", "", "x|y"]
    ends = [" "] * 8 + ["\n", "\n\n", "\t", "\r\n", "\x0b", "\x1f"]
    texts = ["".join(rng.choice(parts[: rng.randint(1, 12)]) + rng.choice(ends) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n ", "one two three four", "a b c d e a b c d e", "a a a a a a", "word " * 50_000, "lorem ipsum " * 3]
    return [(i, text, "clash", "clash", "clash") for i, text in enumerate(texts)] + [(None, "a b", None, None, None)] * 2


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(3)


def test_measures_equal_plain_python(docs):
    found = text_measures(docs).select("text", *MEASURES, "words").collect()
    assert len(found) == len(made_up_rows())
    assert all(tuple(r)[1:6] == plain(r.text) for r in found)
    assert {r.words for r in found} == {"clash", None}


def test_filters_on_measures_leave_long_texts_quick(spark):
    docs = text_measures(spark.createDataFrame([(1, "a b c d e f " * 20_000)], "doc_id long, text string"))
    assert docs.where("n_repeat_words > 10 AND n_dup_lines = 0").count() == 1


def test_the_order_of_rules_changes_no_verdict(docs):
    measured = text_measures(docs)
    one_by_one = [~F.coalesce(F.expr(rule.rejects), F.lit(False)) for rule in TEXT_RULES]
    both = measured.select(passes(TEXT_RULES).alias("a"), passes(TEXT_RULES[::-1]).alias("b"), *one_by_one).collect()
    assert all(row[0] == row[1] == all(row[2:]) for row in both)
    assert {row[0] for row in both} == {True, False}
    kept = apply_rules(measured, TEXT_RULES).groupBy("kept").count().collect()
    assert {r.kept: r["count"] for r in kept} == Counter(row[0] for row in both)


def test_later_rules_only_run_for_documents_that_earlier_ones_let_through(docs):
    fails = Rule("fails", "raise_error('not reached') IS NULL")
    assert docs.select(passes([Rule("all", "true"), fails]).alias("kept")).where("kept").count() == 0


def test_rules_that_reject_more_for_less_come_first(docs):
    slow = "size(filter(sequence(1, 3000), x -> x % 7 = length(text))) > 0"
    found = estimate(docs, [Rule("never", "false"), Rule("slow", slow), Rule("quick", "length(text) < 7")])
    assert [e.rule.name for e in found] == ["quick", "slow", "never"]
    assert found[1].seconds > found[0].seconds and found[2].rejected == 0


def test_no_rows_and_no_rules(spark, docs):
    none = spark.createDataFrame([], DOCS)
    assert apply_rules(text_measures(none), TEXT_RULES).collect() == []
    assert apply_rules(docs, []).where("kept").count() == docs.count()
