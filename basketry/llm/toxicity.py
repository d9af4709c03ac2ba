"""Toxicity scores from character n-grams.

A text's features are the character n-grams it contains, hashed into a fixed
number of buckets. Each feature is scaled by its naive Bayes log-count ratio, how
much more often toxic training texts contain it than others, and a logistic
regression is fitted on the scaled features. N-grams see word stems and spelling
variants that a word list misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.labelled import fit_sample

LENGTHS = (4, 5)
BUCKETS = 1 << 20
#: Training texts per label; the fit takes this many rows whatever the corpus size.
FIT_ROWS = {0: 3000, 1: 1500}
#: A feature needs this many training texts and this much evidence (log ratio times root of its texts).
MIN_TEXTS, MIN_EVIDENCE = 3, 5.0
ROUNDS, RATE, PENALTY = 40, 0.05, 3e-2
#: Characters handled at a time, which bounds memory for very long texts.
CHUNK = 1_000_000
MIX, NONE = np.uint64(0x9E3779B97F4A7C15), np.zeros(0, dtype=np.int64)


def hashed(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of a lower-cased text, whose words are joined by single spaces."""
    text = f" {' '.join((text or '').lower().split())} "
    for at in range(0, len(text), CHUNK):
        part = text[at : at + CHUNK + max(LENGTHS) - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, dtype="<u4").astype(np.uint64)
        mixed = np.zeros(len(codes), dtype=np.uint64)
        for length in range(1, min(max(LENGTHS), len(codes)) + 1):
            mixed = (mixed[: len(codes) - length + 1] ^ codes[length - 1 :]) * MIX
            if length in LENGTHS:
                yield (mixed >> np.uint64(44)).astype(np.int64)


def ngrams(text: str) -> np.ndarray:
    """The distinct hashed n-grams of a text."""
    return np.unique(np.concatenate([*hashed(text), NONE]))


@dataclass
class ToxicityModel:
    """A weight per n-gram bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        telling = [found[self.weights[found] != 0] for found in hashed(text)]
        margin = self.intercept + float(self.weights[np.unique(np.concatenate([*telling, NONE]))].sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Fit on texts and their 0/1 labels.

    Without both labels nothing tells toxic texts from others, so none is known to
    be toxic and every text gets the same score close to 0.
    """
    labels = np.asarray(labels, dtype=float)
    toxic = labels.sum()
    if toxic in (0, len(labels)):
        return ToxicityModel(np.zeros(BUCKETS, dtype=np.float32), -10.0)
    grams = [ngrams(text).astype(np.int32) for text in texts]
    total, inside = np.zeros(BUCKETS, dtype=np.int64), np.zeros(BUCKETS, dtype=np.int64)
    for found, label in zip(grams, labels, strict=True):
        total[found] += 1
        inside[found] += label > 0
    ratio = np.log((inside + 0.5) / (toxic + 1)) - np.log((total - inside + 0.5) / (len(labels) - toxic + 1))
    ratio[(total < MIN_TEXTS) | (np.abs(ratio) * np.sqrt(total) < MIN_EVIDENCE)] = 0
    # Few n-grams tell the labels apart; only those are held side by side.
    grams = [found[ratio[found] != 0] for found in grams]
    rows, columns = np.repeat(np.arange(len(grams)), [len(g) for g in grams]), np.concatenate(grams)
    values = ratio[columns]
    # Adam steps on the mean logistic loss; both labels count the same in total.
    share = np.where(labels > 0, 0.5 / toxic, 0.5 / (len(labels) - toxic))
    weights, intercept = np.zeros(BUCKETS), 0.0
    mean, square = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, ROUNDS + 1):
        margin = np.bincount(rows, weights=weights[columns] * values, minlength=len(labels)) + intercept
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - labels) * share
        slope = np.append(np.bincount(columns, weights=error[rows] * values, minlength=BUCKETS) + PENALTY * weights, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        weights, intercept = weights - move[:-1], intercept - move[-1]
    return ToxicityModel((weights * ratio).astype(np.float32), float(intercept))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: dict[int, int] | None = None) -> ToxicityModel:
    """Fit on the labelled documents that are not held out, at most ``rows`` per label."""
    sample = fit_sample(docs, labels, label_col, rows or FIT_ROWS).toPandas()
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def toxicity(text: Column, model: ToxicityModel, spark) -> Column:
    """Each text's toxicity from 0 to 1; null counts as empty.

    The broadcast model has a fixed size of four bytes per bucket.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return score(text)
