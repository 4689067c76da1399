"""Word passages that an earlier document already has: found by anchors, confirmed by their whole windows.

Two documents that share a window share the window's anchor, a shorter stretch chosen by content
alone.  A first exchange tells every document which of its anchors occur elsewhere, a second one
which of the windows at those anchors occur in a document with a smaller id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.exchange import occurring_elsewhere, parts_for, with_answers
from marketframe.llm.hashing import U, combine, mix, word_hashes


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def covered(hits: np.ndarray, width: int, size: int) -> np.ndarray:
    """Places that lie in a window starting at a hit."""
    change = np.zeros(size + 1, np.int64)
    at = np.flatnonzero(hits)
    change[at] += 1
    change[at + width] -= 1  # starts are distinct
    return np.cumsum(change[:-1]) > 0


class WordWindows:
    """Windows of words, anchored by recompression.

    Each round splits all symbols in left and right ones by their hash and replaces every left symbol
    followed by a right one by a name for the pair.  Runs of one symbol stay as they are: their
    windows are all equal anyway.  Names are hashes, so all tasks give a pair the same name.  After
    two rounds a symbol spans at most four words and depends on three more at either end, so every
    window of 13 words holds a symbol that is the same wherever the window stands.
    """

    width, reach = 13, 3

    def symbols(self, texts: list[str]) -> Iterator[np.ndarray]:
        return word_hashes(texts)

    def names(self, symbols: np.ndarray) -> np.ndarray:
        return combine(symbols, self.width)

    def anchors(self, symbols: np.ndarray) -> np.ndarray:
        n = len(symbols)
        if n < self.width:
            return np.empty(0, np.uint64)
        name, start = symbols, np.arange(n)
        for turn in (1, 2):
            left = mix(name + U(turn)) >> U(63) == 0
            pair = np.flatnonzero(left[:-1] & ~left[1:])
            name = name.copy()
            name[pair] = mix(name[pair] * U(0x9E3779B97F4A7C15) + name[pair + 1] + U(turn))
            keep = np.ones(len(name), bool)
            keep[pair + 1] = False
            name, start = name[keep], start[keep]
        length = np.diff(start, append=n)
        # A symbol counts with the words that shaped it; its value is also its rank among the others.
        value = np.full(n, 2**64 - 1, np.uint64)
        span = np.full(n, n)
        for size in range(1, 5):
            around = combine(symbols, size + 2 * self.reach)
            at = start[(length == size) & (start >= self.reach)]
            at = at[at - self.reach < len(around)]
            value[at], span[at] = around[at - self.reach], size
        chosen = np.full(n - self.width + 1, 2**64 - 1, np.uint64)
        for offset in range(self.reach, self.width - self.reach):
            here = slice(offset, offset + len(chosen))
            fits = span[here] <= self.width - self.reach - offset
            np.minimum(chosen, np.where(fits, value[here], U(2**64 - 1)), out=chosen)
        return chosen

    def answer(self, text: str, symbols: np.ndarray, repeated: np.ndarray) -> tuple:
        words = WORD.findall(text)
        return len(words), int(repeated.sum()), " ".join(w for w, gone in zip(words, repeated) if not gone)


def _marks(windows: WordWindows) -> Column:
    @F.pandas_udf("binary")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(windows.anchors(s)).tobytes() for s in windows.symbols(texts.fillna("").tolist())], dtype=object)
    return column("text")


def _windows_at(windows: WordWindows, text: str, anchors: np.ndarray) -> tuple[bytes]:
    if not len(anchors):
        return (b"",)
    symbols = next(windows.symbols([text]))
    return (np.unique(windows.names(symbols)[contains(anchors, windows.anchors(symbols))]).tobytes(),)


def _without(windows: WordWindows, text: str, known: np.ndarray) -> tuple:
    symbols = next(windows.symbols([text]))
    if len(known) and len(symbols) >= windows.width:
        repeated = covered(contains(known, windows.names(symbols)), windows.width, len(symbols))
    else:
        repeated = np.zeros(len(symbols), bool)
    return windows.answer(text, symbols, repeated)


def remove_repeated_words(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words joined by spaces, one row per document.

    A word goes if a window that covers it also starts in a document with a smaller doc_id; windows
    are judged on the texts as they came.  Rows that repeat an id take nothing from each other.  NULL
    texts are empty.  Rows without an id are left out.
    """
    windows = WordWindows()
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    parts = parts_for(docs)
    shared = occurring_elsewhere(docs.select("doc_id", _marks(windows).alias("marks")), parts, earlier=False)
    candidates = with_answers(docs, shared, parts, partial(_windows_at, windows), "doc_id long, marks binary")
    known = occurring_elsewhere(candidates, parts, earlier=True)
    return with_answers(docs, known, parts, partial(_without, windows),
                        "doc_id long, n_words long, n_removed long, kept string")
