"""Document quality by positive-unlabelled learning.

Good documents are labelled; the rest of the web text is a mixture of good and bad ones that nobody
has sorted.  The classifier minimises the non-negative unbiased risk of that setting: the loss of
calling the unlabelled text bad, less the part that its share of good documents (the class prior)
explains, never below zero.  The prior is estimated from the data.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.corpus import draw, learnable_labels

SAMPLE = 12_000      # documents drawn at most as trusted positives, and as many as unlabelled text
STEPS, RATE, DECAY = 1500, 0.05, 1e-4

PUNCTUATION = b".,;:'\"()-"
FEATURES = 14


def features(text: str) -> np.ndarray:
    """What a text's surface shows: repetition, shouting, symbols, tables and word lengths."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = text.split()
    n, chars = len(words), len(raw)
    if not n:
        return np.zeros(FEATURES, np.float32)
    count = np.bincount(raw, minlength=256)
    lower, upper = count[97:123].sum(), count[65:91].sum()
    digits, spaces = count[48:58].sum(), count[9:14].sum() + count[32]
    usual = count[list(PUNCTUATION)].sum()
    control = count[:9].sum() + count[14:32].sum() + count[127]
    symbols = max(0, count[33:127].sum() - lower - upper - digits - usual)
    same = sum(map(str.__eq__, words, words[1:]))
    distinct = len(set(words))
    lines = text.split("\n")
    return np.array([
        1.0,
        upper / (upper + lower + 1), digits / chars, symbols / n, usual / n, control / n,
        count[33] / n, count[124] / n,
        same / n,
        1 - distinct / n if n < 50 else 1 - np.log(distinct) / np.log(n),
        min(chars / n, 40) / 10, spaces / chars,
        1 - len(set(lines)) / len(lines),
        np.exp(-n / 10),
    ], np.float32)


def expand(x: np.ndarray) -> np.ndarray:
    """Square roots beside the shares themselves, so that small shares count."""
    return np.hstack([x, np.sqrt(np.maximum(x[:, 1:], 0))])


@dataclass(frozen=True)
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        z = (expand(x) - self.mean) / self.scale
        z[:, 0] = 1
        return 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))


def _descend(gradient, size: int) -> np.ndarray:
    """Adam, full batch."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, STEPS + 1):
        g = gradient(w) + DECAY * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - RATE * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in the unlabelled rows.

    Any region holds at least ``prior`` times the positives' share of it, and a region without
    negatives exactly that much: the smallest ratio over the regions above a score bounds the prior.
    Regions with under half of the positives are too noisy to count.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.5, 26))
    ratio = [(unlabelled >= c).mean() / (positive >= c).mean() for c in cuts]
    return float(np.clip(min(ratio), 0.05, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> Model | None:
    """Fit on feature rows of trusted positives and of unlabelled text; None if either has no row."""
    if not len(positive) or not len(unlabelled):
        return None
    both = expand(np.vstack([positive, unlabelled]).astype(float))
    mean, scale = both.mean(0), both.std(0) + 1e-6
    both = (both - mean) / scale
    both[:, 0] = 1
    p, u = both[:len(positive)], both[len(positive):]

    learn_p, learn_u = p[::2], u[::2]
    w = _descend(lambda w: (-(learn_p.T @ _sigmoid(-(learn_p @ w))) / len(learn_p)
                            + learn_u.T @ _sigmoid(learn_u @ w) / len(learn_u)) / 2, both.shape[1])
    prior = estimate_prior((p[1::2] if len(p) > 1 else p) @ w, (u[1::2] if len(u) > 1 else u) @ w)

    def gradient(w: np.ndarray) -> np.ndarray:
        at_p, at_u = p @ w, u @ w
        negative_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        as_negative = u.T @ _sigmoid(at_u) / len(u) - prior * (p.T @ _sigmoid(at_p)) / len(p)
        as_positive = -prior * (p.T @ _sigmoid(-at_p)) / len(p)
        return as_positive + as_negative if negative_risk >= 0 else -as_negative

    return Model(mean, scale, _descend(gradient, both.shape[1]), prior)


def _feature_column(text: Column) -> Column:
    @F.pandas_udf("array<float>")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t or "") for t in texts])
    return column(text)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from at most ``sample`` documents labelled good and ``sample`` unlabelled ones.

    Labels of the held-out quarter are never read, and no label of a bad document is used at all.
    """
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    good = draw(learnable_labels(labels, "quality").where("label = 1"), sample).select("doc_id", F.lit(True).alias("good"))
    other = draw(texts.select("doc_id"), sample).select("doc_id", F.lit(False).alias("good"))
    chosen = F.broadcast(good.unionAll(other))  # at most 2 * sample ids
    rows = texts.join(chosen, "doc_id").select("good", _feature_column(F.col("text")).alias("x")).toPandas()
    x = np.array(rows.x.tolist(), float).reshape(-1, FEATURES)
    is_good = rows.good.to_numpy(bool)
    return fit(x[is_good], x[~is_good])


def score(text: Column, model: Model | None) -> Column:
    """Probability that a whole text is good; NULL and blank texts score as documents without words.

    Without a model, as when no document is labelled good, every text scores 1, so none is rejected.
    """
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(model.score(np.array([features(t or "") for t in texts], float)))
    return scores(text)
