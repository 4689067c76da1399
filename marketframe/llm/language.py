"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

The regression is trained with follow-the-regularised-leader steps, whose elastic-net penalty leaves
most weights at zero.  A temperature, fitted on rows that the regression didn't see, makes its
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 16   # n-grams of one to three characters are hashed into these
SLICE = 1 << 18     # characters counted at once
SAMPLE = 800        # labelled rows per language that the regression is fitted on, at most
CALIBRATION = 4     # of these, one in so many only sets the temperature
EPOCHS = 4
RATE, SMOOTH, L1, L2 = 0.5, 1.0, 0.02, 0.01

U = np.uint32


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # one row per bucket and a last one for the bias, one column per language
    temperature: float = 1.0


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each bucket's n-grams occur in the whole lower-cased text; None if it has no letter.

    Whatever isn't a letter only marks where words end.
    """
    text = f" {(text or '').lower()}  "
    total, seen = np.zeros(BUCKETS), False
    for start in range(0, len(text) - 2, SLICE):
        part = np.frombuffer(text[start:start + SLICE + 2].encode("utf-32-le", "surrogatepass"), U)
        part = np.where(_letters()[part], part, U(0))
        seen = seen or part.any()
        two = part[:-1] * U(0x01000193) + part[1:]
        three = two[:-1] * U(0x01000193) + part[2:]
        for grams in (part[:-2], two[:-1], three):
            total += np.bincount(grams * U(0x9E3779B1) >> U(16), minlength=BUCKETS)
    total[0] = 0  # n-grams without a letter
    return total if seen else None


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts with letters, and how many of them hold each bucket."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for counts in map(gram_counts, batch.text):
                if counts is not None:
                    held[:-1] += counts > 0
                    held[-1] += 1
        at = held.nonzero()[0]
        yield pd.DataFrame({"bucket": at, "n": held[at]})

    held = np.zeros(BUCKETS + 1, np.int64)
    found = texts.select("text").mapInPandas(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    held[found.bucket] = found.n
    return int(held[-1]), held[:-1]


def _sparse_counts(text: Column) -> Column:
    @F.pandas_udf("bucket array<int>, n array<int>")
    def column(texts: pd.Series) -> pd.DataFrame:
        found = [gram_counts(t) for t in texts]
        at = [np.empty(0, np.int64) if f is None else f.nonzero()[0] for f in found]
        return pd.DataFrame({"bucket": at, "n": [a if f is None else f[a] for f, a in zip(found, at)]})
    return column(text)


def _features(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF of the buckets that a text holds, of length 1."""
    values = (1 + np.log(counts)) * idf
    return values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], n_languages: int) -> np.ndarray:
    """Weights after ``EPOCHS`` passes of one step per row (buckets, values, language)."""
    z, n = np.zeros((2, BUCKETS + 1, n_languages))

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0) / ((SMOOTH + np.sqrt(n[at])) / RATE + L2)

    order = np.random.default_rng(7)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, values, language = rows[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[language] -= 1
            step = values[:, None] * error
            squares = n[at] + step**2
            z[at] += step - (np.sqrt(squares) - np.sqrt(n[at])) / RATE * w
            n[at] = squares
    return weights(slice(None))


def _temperature(logits: np.ndarray, language: np.ndarray) -> float:
    """The temperature under which the labelled languages are likeliest, from 1/20 to 20.

    Each row counts as its language with the certainty that this many rows can give, so rows that are
    all predicted right don't make every later prediction certain.
    """
    rows, languages = logits.shape
    wanted = np.full(logits.shape, 1 / (rows + languages))
    wanted[np.arange(rows), language] += rows / (rows + languages)

    def loss(log_t: float) -> float:
        return -(wanted * np.log(np.maximum(_softmax(logits / np.exp(log_t)), 1e-300))).sum()

    low, high = -3.0, 3.0
    for _ in range(40):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def train(labelled: DataFrame) -> Model | None:
    """Learn from rows (doc_id, text, lang); None if no row has both a letter and a language.

    Document frequencies cover all rows.  The weights come from at most ``SAMPLE`` rows of each
    language, chosen by the hash of their doc_id.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= SAMPLE)
    sample = (labelled.join(F.broadcast(chosen.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
              .select("doc_id", "lang", _sparse_counts(F.col("text")).alias("c")).select("doc_id", "lang", "c.*").toPandas())
    sample = sample[sample.bucket.map(len) > 0].sort_values(["lang", "doc_id"], ignore_index=True)
    if sample.empty:
        return None
    n_texts, held = _document_frequencies(labelled)
    idf = np.log((1 + n_texts) / (1 + held)) + 1
    languages = sorted(sample.lang.unique())
    rows = [(np.append(at, BUCKETS), np.append(_features(n, idf[at]), 1.0), languages.index(lang))
            for at, n, lang in zip(sample.bucket, sample.n, sample.lang)]
    unseen = rows[::CALIBRATION] if len(rows) >= 10 * CALIBRATION else []
    weights = _follow_the_leader([r for i, r in enumerate(rows) if not unseen or i % CALIBRATION], len(languages))
    model = Model(languages, idf, weights.astype(np.float32))
    if unseen:
        model.temperature = _temperature(np.array([v @ weights[at] for at, v, _ in unseen]), np.array([r[2] for r in unseen]))
    return model


def predict(text: Column, model: Model | None) -> Column:
    """(lang_pred, score) of a text: its likeliest language and that language's probability.

    A text without letters, NULL included, is ``und`` with score 0, and so is every text without a model.
    """
    @F.pandas_udf("lang_pred string, score double")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                counts = gram_counts(text) if model else None
                if counts is None:
                    out.append((UNKNOWN, 0.0))
                    continue
                at = counts.nonzero()[0]
                logits = _features(counts[at], model.idf[at]) @ model.weights[at] + model.weights[-1]
                p = _softmax(logits / model.temperature)
                out.append((model.languages[p.argmax()], float(p.max())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])
    return column(text)
