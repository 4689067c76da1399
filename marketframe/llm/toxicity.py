"""Toxicity by a subsequence string kernel over words.

Two words are alike when they share subsequences of three letters; a subsequence spread over ``s``
letters weighs ``GAP ** s``, so an insult with letters inserted or left out stays close to itself.
The kernel is approximated through landmark words (Nyström), and a linear support vector machine is
trained on the landmark features.  Because its decision is one weighted sum of landmark kernels, it
folds exactly into one weight per letter triple, with which any word is scored by table lookups.

Labels are given for documents, insults are single words: training picks each toxic document's most
telling word, learns from it, and picks again.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.corpus import draw, learnable_labels

SAMPLE = 1_500           # labelled documents drawn at most of each class
SAMPLE_CHARS = 20_000    # longer texts are scored, but not learned from
LANDMARKS = 400
ROUNDS = 3
GAP = 0.7
SPAN = 7                 # letters that a subsequence may spread over
LETTERS = 32
REMEMBERED = 400_000     # word scores that a worker keeps

TRIPLES = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
# Separators and letters have no character in common, so a long line of one kind is read once.
SPELLED = re.compile(r"(?<!\S)(?:[^\W_][\s.*_-]+){3,}[^\W_](?!\S)")
MAYBE_SPELLED = re.compile(r"(?<!\S)[^\W_][\s.*_-]+[^\W_][\s.*_-]")


def letters(words: list[str]) -> np.ndarray:
    """One row of letter codes per word, padded with 0 on the right; other characters share codes."""
    longest = max(map(len, words), default=0)
    code = np.array(words, dtype=f"<U{max(1, longest)}").view("<u4").reshape(len(words), -1).astype(np.int64)
    plain = (code >= 97) & (code <= 122)
    return np.where(plain, code - 96, np.where(code == 0, 0, 27 + code % (LETTERS - 27)))


def occurrences(code: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """Triple ids by start position (0 where the word has ended) and their weight."""
    width = code.shape[1]
    for j, k in TRIPLES:
        if width > k:
            a, b, c = code[:, :width - k], code[:, j:width - k + j], code[:, k:]
            yield np.where(c > 0, (a * LETTERS + b) * LETTERS + c, 0), GAP ** (k + 1)


def norms(code: np.ndarray) -> np.ndarray:
    """Root of the summed squared weights of each word's subsequences, at most those of ten letters:
    a long word is not less toxic for what surrounds an insult."""
    length = np.minimum((code > 0).sum(1), 10)
    squares = [sum(max(0, n - k) * GAP ** (2 * k + 2) for _, k in TRIPLES) for n in range(11)]
    return np.sqrt(np.maximum(squares, GAP ** 6))[length]


def weigh(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each word's subsequences, over the word's norm.

    ``weights`` has one entry, or one row of entries, per letter triple.
    """
    out = np.zeros((len(words), *weights.shape[1:]), np.float32)
    by_length = np.argsort([len(w) for w in words], kind="stable")
    for start in range(0, len(words), 4096):
        rows = by_length[start:start + 4096]
        code = letters([words[i] for i in rows])
        total = np.zeros((*weights.shape[1:], len(rows)), np.float32).T
        for ids, weight in occurrences(code):
            for column in ids.T if weights.ndim > 1 else ():
                total += weight * weights[column]
            if weights.ndim == 1:
                total += weight * weights[ids].sum(1)
        out[rows] = (total.T / norms(code)).T
    return out


def profile(word: str) -> np.ndarray:
    """A word's normalised subsequence weights, one entry per triple."""
    code, out = letters([word]), np.zeros(LETTERS ** 3, np.float32)
    for ids, weight in occurrences(code):
        np.add.at(out, ids[0], weight)
    out[0] = 0
    return out / norms(code)[0]


def tokens(text: str) -> list[str]:
    """Lower-case words without outer punctuation.

    A word with other characters inside is also read without them, and so is one spelled out with
    spaces between its letters.
    """
    text = text.lower()
    words = [w.strip(".,;:!?\"'()[]") for w in text.split()]
    words += [re.sub(r"[\W\d_]+", "", w) for w in words if not w.isalpha()]
    spelled = [re.sub(r"[\s.*_-]+", "", m[0]) for m in SPELLED.finditer(text)] if MAYBE_SPELLED.search(text) else []
    return words + spelled


def disguised(words: list[str], random: np.random.Generator) -> list[str]:
    """Each word with one letter inserted at a random inner place."""
    return [w[:at] + chr(97 + random.integers(26)) + w[at:]
            for w in words if len(w) > 3 for at in [int(random.integers(1, len(w)))]]


def pieces(words: list[str]) -> list[str]:
    """Very long words are cut into overlapping pieces, so that no row of codes is padded to them."""
    return [w[i:i + 64] for w in words for i in range(0, max(1, len(w) - SPAN), 56)]


def distinct_documents(docs: list[list[str]], sketch: int = 8) -> list[int]:
    """Indices of documents that are not near copies of an earlier one.

    A copied document would make all its words look bound to its label.  Copies agree on most of
    ``sketch`` smallest word hashes, each taken over its own class of words.
    """
    seen, kept = Counter(), []
    for i, words in enumerate(docs):
        least = {}
        for h in map(zlib.crc32, (w.encode("utf-8", "replace") for w in words if len(w) > 7 or len(words) < 20)):
            least[h % sketch] = min(h, least.get(h % sketch, h))
        marks = [(c, h) for c, h in least.items()]
        if words and sum(seen[m] > 0 for m in marks) < max(1, len(marks) // 2):
            kept.append(i)
        seen.update(marks)
    return kept


@dataclass(frozen=True)
class Model:
    weights: np.ndarray   # one per letter triple
    bias: float
    slope: float          # calibration of a document's highest word score
    offset: float

    def words(self, words: list[str]) -> np.ndarray:
        return weigh(words, self.weights) + self.bias

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * highest + self.offset, -30, 30)))


def _svm(x: np.ndarray, y: np.ndarray, steps: int = 600) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss and balanced classes, by accelerated gradient descent."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    x1 = np.hstack([x, np.ones((len(x), 1))])
    rate = 1 / (2 * np.linalg.norm(x1 * np.sqrt(weight)[:, None], 2) ** 2 + 1e-4)
    w = v = np.zeros(x1.shape[1])
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x1 @ v))
        new = v - rate * (-2 * x1.T @ (weight * y * slack) + 1e-4 * v)
        w, v = new, new + t / (t + 3) * (new - w)
    return w[:-1], w[-1]


def fit(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Model | None:
    """Learn word weights and the calibration from labelled documents; None unless both classes have some."""
    random = np.random.default_rng(seed)
    docs = [sorted({p for p in pieces(tokens(t)) if len(p) > 2}) for t in texts]
    rows = distinct_documents(docs)
    if not (toxic[rows].any() and (~toxic[rows]).any()):
        return None
    # First guess: the word holding the five letters (or the whole short word) most bound to toxic documents.
    grams = {w: {w, *(w[i:i + 5] for i in range(len(w) - 4))} for i in rows for w in docs[i]}
    seen = {True: Counter(), False: Counter()}
    for i in rows:
        seen[bool(toxic[i])].update({g for w in docs[i] for g in grams[w]})
    n_toxic, n_clean = toxic[rows].sum(), (~toxic[rows]).sum()

    def lift(gram: str) -> float:
        a, b = seen[True][gram], seen[False][gram]
        return (a / n_toxic - b / n_clean) / np.sqrt((a + b + 1) / len(rows))

    usual = max((n for g, n in seen[True].items() if n * n_clean > 15 * seen[False][g] * n_toxic), default=0)

    def bound(gram: str) -> bool:
        """Nearly as frequent as the most frequent insult; a document may hold several of them."""
        a, b = seen[True][gram], seen[False][gram]
        return a >= max(5, 0.4 * usual) and a * n_clean > 15 * b * n_toxic

    best = {w: max(map(lift, gs)) for w, gs in grams.items()}
    telling = {w for w in grams if bound(w)}
    explained = {g for w in telling for g in grams[w]}  # letters of a whole insult say nothing of other words
    telling |= {w for w, gs in grams.items() if any(bound(g) for g in gs - explained)}
    known = [w for i in rows if toxic[i] for w in docs[i] if w in telling]
    witness = known + [max(docs[i], key=best.__getitem__) for i in rows if toxic[i]]
    clean = sorted({w for i in rows if not toxic[i] for w in docs[i]})
    negative = [clean[i] for i in random.permutation(len(clean))[:6 * SAMPLE]]
    test = [rows[i] for i in random.permutation(len(rows))]
    for _ in range(ROUNDS):
        positive = sorted(set(witness))
        positive += disguised(positive + 5 * [w for w, n in Counter(witness).items() if n > 4], random)
        half = LANDMARKS // 2
        common = [w for w, _ in Counter(witness).most_common(half)]
        marks = common + [negative[i] for i in range(min(half, len(negative)))]
        basis = np.stack([profile(w) for w in marks])
        values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
        kept = values > 1e-4 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        words = positive + negative
        kernel = weigh(words, np.ascontiguousarray(basis.T))
        y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
        w, bias = _svm(kernel @ root, y)
        weights = ((root @ w) @ basis).astype(np.float32)
        weights[0] = 0
        # Look again: each toxic document's highest word, and the clean documents' highest words as hard negatives.
        every = sorted({x for i in rows for x in docs[i]})
        score = dict(zip(every, weigh(every, weights) + bias))
        witness = known + [max(docs[i], key=score.__getitem__) for i in rows if toxic[i]]
        hard = sorted(clean, key=score.__getitem__)[-2 * SAMPLE:]
        negative = sorted(set(negative[:4 * SAMPLE]) | set(hard))
        negative = [negative[i] for i in random.permutation(len(negative))]
    highest = np.array([max(map(score.__getitem__, docs[i])) for i in test])
    slope, offset = _calibrate(highest, toxic[test].astype(float))
    return Model(weights, float(bias), slope, offset)


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic curve through the highest word scores, by Newton's method with a little damping."""
    a = np.stack([x, np.ones(len(x))], 1)
    w = np.zeros(2)
    target = np.where(y > 0, 1 - 1 / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), a.T @ (p - target) + 1e-2 * w)
    return float(max(w[0], 1e-3)), float(w[1])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from at most ``sample`` labelled documents of each class, none of the held-out quarter."""
    known = learnable_labels(labels, "toxic")
    short = docs.select("doc_id").where(F.length("text") <= SAMPLE_CHARS)
    known = known.join(short, "doc_id", "left_semi")
    chosen = draw(known.where("label = 1"), sample).unionAll(draw(known.where("label = 0"), sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    return fit(rows.text.tolist(), rows.label.to_numpy() == 1)


_scores: tuple[bytes, dict[str, float]] = (b"", {})


def highest_scores(texts: list[str], model: Model) -> np.ndarray:
    """Each text's highest word score; every distinct word is scored once while it is remembered."""
    global _scores
    key = model.weights[:5000].tobytes() + np.float64(model.bias).tobytes()
    if _scores[0] != key:
        _scores = (key, {})
    known, out, start = _scores[1], [], 0
    while start < len(texts):
        split, chars = [], 0
        while start < len(texts) and chars < 2_000_000:
            split.append(set(pieces(tokens(texts[start]))))
            chars += len(texts[start])
            start += 1
        words = set().union(*split)
        if len(known) + len(words) > REMEMBERED:
            known.clear()
        new = [w for w in words if w not in known]
        known.update(zip(new, model.words(new).tolist()))
        out += [max(map(known.__getitem__, words), default=model.bias) for words in split]
    return np.array(out)


def score(text: Column, model: Model | None) -> Column:
    """Probability that a whole text is toxic; NULL and empty texts score as a text without insults.

    Without a model, as when there are no labelled documents, every text scores 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(highest_scores(texts.fillna("").tolist(), model)), dtype=float)
    return scores(text)
