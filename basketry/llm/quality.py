"""Quality scores learned from trusted positives and unlabelled web text.

Good text can be collected with confidence; a fair sample of bad text cannot.
The classifier therefore sees texts known to be good and unlabelled texts that
mix both kinds. It minimises the non-negative unbiased risk of positive-unlabelled
learning, in which the unlabelled texts, less the good share among them, stand
for the bad ones. That share, the class prior, is estimated from the scores
themselves.

Texts are described by measures of form: character classes, repeated words and
passages, line and word lengths. Each measure is cut into ranges with a weight
of their own, so that both extremes of a measure can count against a text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.labelled import fit_sample, held_out

#: Trusted good texts and unlabelled texts used for fitting, whatever the corpus size.
FIT_POSITIVE, FIT_UNLABELLED = 6000, 8000
RANGES = 12
#: Rounds and step size of the final fit, which runs until it settles, and of the fits that
#: only estimate the class prior: stopped early, these tell unseen texts apart more evenly.
SETTLED, EARLY = (1000, 0.2), (400, 0.05)
#: Pull of the weights to zero, divided by the number of unlabelled texts: it counts less the more there are.
PENALTY = 0.8
#: Characters whose classes are counted at a time.
CHUNK = 1_000_000

SYMBOLS = np.zeros(256, dtype=np.int64)
for group, characters in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!?", "*#%&$@^~_=+<>\\", "|", ".,;:", "\n", "{}[]()/\"'`-"), 1):
    SYMBOLS[list(characters.encode())] = group
ODD_WORD = re.compile(r"[^\w\s.,;:'\"!?()-]|[!?]{2}")
MEASURES = 20


def measures(text: str | None) -> np.ndarray:
    """The measures of form of one text; all zero when it has no words."""
    text = text or ""
    counts, length = np.zeros(9), 0
    words = repeats = capitals = odd = letters = 0
    seen, triples, previous, before = Counter(), set(), "", ""
    for start in range(0, len(text), CHUNK):
        raw = np.frombuffer(text[start : start + CHUNK].encode("utf-8", "replace"), dtype=np.uint8)
        counts += np.bincount(SYMBOLS[raw], minlength=9)
        length += len(raw)
    split = text.split()
    if not split:
        return np.zeros(MEASURES)
    words = len(split)
    seen.update(split)
    triples = set(zip(split, split[1:], split[2:], strict=False))
    repeats = sum(map(str.__eq__, split, split[1:]))
    capitals = sum(n for word, n in seen.items() if len(word) > 1 and word.isupper())
    odd = sum(n for word, n in seen.items() if ODD_WORD.search(word))
    letters = sum(n * len(word) for word, n in seen.items())
    long = sum(n for word, n in seen.items() if len(word) > 15)
    lines = [line for line in text.split("\n") if line.strip()]
    most = max(seen.values())
    return np.array([
        *(counts[1:] / length), np.log(words), letters / words, len(seen) / words**0.9, len(triples) / max(words - 2, 1),
        repeats / words, capitals / words, odd / words, long / words, most / words,
        len(set(lines)) / len(lines), np.log(words / len(lines)), sum(map(str.islower, text[:1])),
    ])


@dataclass
class QualityModel:
    """Range edges per measure, a weight per range, the intercept and the class prior."""

    edges: np.ndarray
    weights: np.ndarray
    intercept: float
    prior: float

    def margin(self, features: np.ndarray) -> np.ndarray:
        return self.weights[_ranges(features, self.edges)].sum(axis=1) + self.intercept

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(features), -500, 500)))


def _ranges(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each measure's range, numbered over all measures."""
    width = edges.shape[1] + 1
    found = [np.searchsorted(edge, column, side="left") + i * width for i, (edge, column) in enumerate(zip(edges, features.T, strict=True))]
    return np.stack(found, axis=1)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The largest share of good texts that the unlabelled scores allow.

    Above any score, the unlabelled texts must hold at least the good share's part of
    what the positives hold there. The tightest such bound is the share. Both sides are
    samples, so each bound is taken a standard error lower: a share set too high would
    hide bad texts.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    p = np.array([(positive >= cut).mean() for cut in cuts])
    u = np.array([(unlabelled >= cut).mean() for cut in cuts])
    low, high = u - np.sqrt(u * (1 - u) / len(unlabelled)), p + np.sqrt(p * (1 - p) / len(positive))
    return float(np.clip((low / high).min(), 0.05, 0.98))


def cross_fitted_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """:func:`estimate_prior` from scores of texts that their model has not seen, as a
    model scores its own positives too high."""
    halves = [(positive[i::2], unlabelled[i::2]) for i in range(2)]
    found = []
    for seen, (good, mixed) in zip(halves, halves[::-1], strict=True):
        if all(map(len, (*seen, good, mixed))):
            model = fit(*seen, 0.5, EARLY)
            found.append(estimate_prior(model.margin(good), model.margin(mixed)))
    return float(np.mean(found)) if found else 0.5


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, pace: tuple[int, float] = SETTLED) -> QualityModel:
    """Fit on the measures of trusted and of unlabelled texts.

    Without a given ``prior``, fits on either half supply scores to estimate it from.
    ``pace`` is the number of rounds and their step size.
    """
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros((MEASURES, 1)), np.zeros(2 * MEASURES), 0.0, 0.5)
    if prior is None:
        prior = cross_fitted_prior(positive, unlabelled)
    edges = np.quantile(np.concatenate([positive, unlabelled]), np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T
    tails = np.quantile(positive, [0.002, 0.01, 0.99, 0.998], axis=0).T
    edges = np.sort(np.concatenate([edges, tails], axis=1), axis=1)
    good, mixed = _ranges(positive, edges), _ranges(unlabelled, edges)
    size = edges.shape[0] * (edges.shape[1] + 1)
    weights, intercept = np.zeros(size), 0.0
    mean, square = np.zeros(size + 1), np.zeros(size + 1)

    def slope(ranges: np.ndarray, error: np.ndarray) -> np.ndarray:
        spread = np.bincount(ranges.ravel(), weights=np.repeat(error, ranges.shape[1]), minlength=size)
        return np.append(spread, error.sum()) / len(error)

    rounds, rate = pace
    for step in range(1, rounds + 1):
        a, b = weights[good].sum(axis=1) + intercept, weights[mixed].sum(axis=1) + intercept
        p, u = 1 / (1 + np.exp(-a)), 1 / (1 + np.exp(-b))
        negative = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        as_bad = slope(mixed, u) - prior * slope(good, p)
        # A negative risk of the bad class means overfitting: step back from it.
        change = prior * slope(good, p - 1) + as_bad if negative >= 0 else -as_bad
        change[:-1] += PENALTY / len(unlabelled) * weights
        mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return QualityModel(edges, weights, float(intercept), prior)


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", positive: int = FIT_POSITIVE, unlabelled: int = FIT_UNLABELLED
) -> QualityModel:
    """Fit on up to ``positive`` texts labelled 1 and ``unlabelled`` texts of the corpus, none held out."""
    trusted = fit_sample(docs, labels, label_col, {1: positive})
    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = ids.distinct().orderBy(F.xxhash64(F.lit("unlabelled"), "doc_id"), "doc_id").limit(unlabelled)
    web = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text")

    @F.pandas_udf("array<double>")
    def text_measures(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(text) for text in texts])

    def collect(texts: DataFrame) -> np.ndarray:
        found = texts.select(text_measures("text").alias("m")).toPandas()["m"].tolist()
        return np.array(found, dtype=float).reshape(-1, MEASURES)

    return fit(collect(trusted), collect(web))


def quality(text: Column, model: QualityModel, spark) -> Column:
    """Each text's quality from 0 to 1; null counts as empty. The model's size is fixed."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        features = np.array([measures(text) for text in texts], dtype=float).reshape(-1, MEASURES)
        return pd.Series(shared.value.score(features))

    return score(text)
