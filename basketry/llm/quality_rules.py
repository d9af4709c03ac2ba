"""Quality rules as a short-circuit cascade in Spark SQL expressions.

A document goes as soon as one rule rejects it, so the order of the rules decides
what the cascade costs and changes nothing about who stays. On a sample each rule
is timed and its rejections are counted; rules that reject most per second come
first, as one ``CASE`` expression whose later branches run only for documents that
every earlier rule has let through.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize

#: Documents on which rules are timed, and the length that they may have; both bound what
#: the driver holds. Only the order of the rules depends on these documents.
SAMPLE_ROWS, SAMPLE_CHARS = 500, 50_000
#: Words of the windows whose repetition counts.
WINDOW = 5

WHITE, FILLED = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A rule's name and the SQL condition on which it rejects a document; null rejects nothing."""

    name: str
    rejects: str


@dataclass(frozen=True)
class Estimate:
    """Seconds a rule took on the sample, and the share of it that the rule rejected."""

    rule: Rule
    seconds: float
    rejected: float

    @property
    def worth(self) -> float:
        """Rejection per cost."""
        return self.rejected / max(self.seconds, 1e-6)


#: Limits for running text in any language, on the columns of :func:`text_measures`.
TEXT_RULES = [
    Rule("word length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated lines", "10 * n_dup_lines > 3 * size(split(text, '\n'))"),
    Rule("letters", r"10 * regexp_count(text, '\\p{L}') < 7 * word_chars"),
    Rule("capitals", r"10 * regexp_count(text, '\\p{Lu}') > 3 * word_chars"),
    Rule("placeholder", "lower(text) LIKE '%lorem ipsum%'"),
]


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of its words and of what speaks against running text.

    ``n_words`` and ``word_chars``: words and the characters in them. ``n_symbols``:
    characters of ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier
    line. ``n_repeat_words``: words inside a run of five words that the text holds more
    than once, told apart by 64-bit hashes. Null texts have no words. Other columns
    stay, but for those with one of these names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Each step is a column of its own, as later ones refer to it for every element.
    steps = [
        {"words": F.array_remove(F.split(text, WHITE), ""), "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(FILLED))},
        {"hashes": F.transform("words", lambda word: F.xxhash64(word))},
        {"windows": F.when(F.size("hashes") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("hashes") - WINDOW), lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))))},
        # Sorting is left to texts that repeat a window at all.
        {"sorted": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
            F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))))},
        {"repeats": F.sort_array(F.transform(F.filter("sorted", _has_equal_neighbour), lambda x: x["at"]))},
    ]
    found = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    for step in steps:
        found = found.withColumns(step)
    reach = F.transform("repeats", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeats", i + 1) - at, F.lit(WINDOW))))
    measures = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(reach, F.lit(0), lambda total, words: total + words), F.lit(0)),
    }
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in measures]
    # A filter on a generated row stays above it; moved below, it would repeat each step for every element.
    row = F.struct(*(measure.cast("long").alias(name) for name, measure in measures.items()))
    return found.select(*others, F.inline(F.array(row)))


def _has_equal_neighbour(x: Column, i: Column) -> Column:
    before, after = (F.get("sorted", i + step)["window"] for step in (-1, 1))
    return F.coalesce(x["window"] == before, F.lit(False)) | F.coalesce(x["window"] == after, F.lit(False))


def estimate(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Estimate]:
    """Each rule's cost and selectivity on ``sample_rows`` documents, best rejection per cost first."""
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= SAMPLE_CHARS)
    # Collected rows come from as few partitions as hold them; a written limit would read all.
    sample = materialize(docs.sparkSession.createDataFrame(short.limit(sample_rows).collect(), docs.schema), "rule-sample")

    def run(found: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rows = sample.agg(found).first()[0]
        return time.perf_counter() - start, rows

    rows = max(run(F.count("*"))[1], 1)
    found = []
    for rule in rules:
        # The first run of an expression includes compiling it.
        (_, rejected), (seconds, _) = run(F.count_if(F.expr(rule.rejects))), run(F.count_if(F.expr(rule.rejects)))
        found.append(Estimate(rule, seconds, rejected / rows))
    return sorted(found, key=lambda e: -e.worth)


def passes(rules: list[Rule]) -> Column:
    """Whether no rule rejects a document, tried in the order given."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(F.expr(rule.rejects), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def apply_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``kept``: whether it passes all ``rules``, tried in the order that
    rejects most per cost. An earlier column ``kept`` is replaced."""
    return docs.withColumn("kept", passes([e.rule for e in estimate(docs, rules, sample_rows)]))
