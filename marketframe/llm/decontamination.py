"""Benchmark items that stand in documents, exactly or with a few edits.

A copy of an item with at most ``k`` edits keeps at least ``m + 1 - q - k * q`` of its q-grams, all
of them near one diagonal (document position less item position).  So shared q-grams are counted in
overlapping bands of diagonals, bands below that bound are dropped, and the regions that remain are
aligned within a band of ``k`` to count their edits.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.hashing import IS_SPACE, LOWER
from marketframe.session import stored

Q = 12
SHORT_Q = 8               # for items so short that an edit could touch all their longer q-grams
EDITS = 0.05              # edits allowed per character of an item
BLOCK_BYTES = 16 << 20    # benchmark text that one pass over the documents looks for
LEAKS = "array<struct<item_id:long,start:int,end:int,edits:int>>"
TABLE_BITS = 22


def plain(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points with A to Z folded and white space runs as one space, and where each one was."""
    data = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.minimum(data, 255).astype(np.uint8)
    space = IS_SPACE[low]
    keep = ~space
    keep[1:] |= ~space[:-1]
    at = np.flatnonzero(keep)
    return np.where(space, np.uint32(32), np.where(data < 255, LOWER[low], data))[at], at


def grams(data: np.ndarray, q: int = Q) -> np.ndarray:
    """32-bit hash of the ``q`` characters (8 or 12) from each position, doubling the width step by step."""
    two = data[:-1] * np.uint32(0x01000193) + data[1:]
    four = two[:-2] * np.uint32(0x9E3779B1) + two[2:]
    eight = four[:-4] * np.uint32(0x85EBCA77) + four[4:]
    out = eight[:-4] * np.uint32(0xC2B2AE3D) + four[8:] if q == Q else eight
    return (out ^ (out >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def edits_within(item: np.ndarray, region: np.ndarray, most: int) -> tuple[int, int] | None:
    """Fewest edits that turn the item into a stretch of the region, and that stretch's end.

    The stretch may start at any of the first ``3 * most + 1`` places; None beyond ``most`` edits.
    """
    width = 4 * most + 1
    padded = np.concatenate([region, np.zeros(width + len(item), np.uint32)])
    valid = len(region)
    step = np.arange(width)
    cost = np.maximum(0, step - 3 * most)
    for i, letter in enumerate(item):
        change = cost + (padded[i:i + width] != letter)
        drop = np.append(cost[1:], most + 1) + 1
        best = np.minimum(change, drop)
        cost = np.minimum.accumulate(best - step) + step
        if cost.min() > most:
            return None
    cost = np.where(len(item) + step <= valid, cost, most + 1)
    end = int(cost.argmin())
    return (int(cost[end]), len(item) + end) if cost[end] <= most else None


class Items:
    """The q-grams of a block of benchmark items."""

    def __init__(self, rows: list[tuple[int, str]], q: int = Q):
        texts, short = {}, []
        for item_id, text in rows:
            data = plain((text or "").strip())[0]
            if q == Q and 1 / EDITS <= len(data) < 2 * Q:
                short.append((item_id, text))
            elif len(data) >= Q:
                texts.setdefault(data.tobytes(), item_id)
        self.q = q
        self.short = Items(short, SHORT_Q) if short else None
        self.ids = list(texts.values())
        self.texts = [np.frombuffer(t, np.uint32) for t in texts]
        self.edits = np.array([min(int(EDITS * len(t)), (len(t) - q) // q) for t in self.texts], int)
        self.bound = np.array([len(t) + 1 - q - k * q for t, k in zip(self.texts, self.edits)], int)
        found = [grams(t, q) for t in self.texts]
        self.gram = np.concatenate(found) if found else np.empty(0, np.uint32)
        self.item = np.repeat(np.arange(len(found)), list(map(len, found)))
        self.place = np.concatenate([np.arange(len(g)) for g in found]) if found else np.empty(0, int)
        order = np.argsort(self.gram, kind="stable")
        self.gram, self.item, self.place = self.gram[order], self.item[order], self.place[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.gram >> np.uint32(32 - TABLE_BITS)] = True

    def find(self, text: str) -> list[dict[str, int]]:
        found = self._find(text)
        return sorted(found + self.short.find(text), key=lambda f: (f["end"], f["item_id"])) if self.short else found

    def _find(self, text: str) -> list[dict[str, int]]:
        if len(text) < Q or not self.ids:
            return []
        data, at = plain(text)
        if len(data) < Q:
            return []
        hashes = grams(data, self.q)
        hit = np.flatnonzero(self.known[hashes >> np.uint32(32 - TABLE_BITS)])
        first = np.searchsorted(self.gram, hashes[hit], "left")
        count = np.searchsorted(self.gram, hashes[hit], "right") - first
        if count.sum() < self.bound.min():
            return []
        each = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        item, diagonal = self.item[each], np.repeat(hit, count) - self.place[each]
        out = []
        width = 2 * (self.edits[item] + 1)
        regions = set()
        for half in (0, 1):  # bands overlap by half: any ``edits + 1`` diagonals lie whole in one
            band = (diagonal + half * width // 2) // width
            key, where, n = np.unique(np.stack([item, band], 1), axis=0, return_inverse=True, return_counts=True)
            for i in np.flatnonzero(n >= self.bound[key[:, 0]]):
                regions.add((int(key[i, 0]), int(key[i, 1] * width[where.ravel() == i][0] - half * width[where.ravel() == i][0] // 2)))
        for which, low in sorted(regions):
            k, wanted = int(self.edits[which]), self.texts[which]
            for begin in sorted({max(-k, b) for b in range(low - 2 * k, low + 2 * k + 3, 2 * k + 1)}):
                before = np.zeros(max(0, -begin), np.uint32)  # room for letters missing from a copy at the very start
                region = np.concatenate([before, data[max(0, begin):begin + len(wanted) + 4 * k + 1]])
                found = edits_within(wanted, region, k)
                if found:
                    out.append((self.ids[which], begin, begin + found[1], found[0]))
        return self._placed(at, out)

    def _placed(self, at: np.ndarray, found: list[tuple[int, int, int, int]]) -> list[dict[str, int]]:
        """One finding per item and place, in code points of the text as it was."""
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for f in found:
            key = (f[0], f[2] // 8)
            near = [k for k in (key, (key[0], key[1] - 1), (key[0], key[1] + 1)) if k in best]
            if not near:
                best[key] = f
            elif f[3] < best[near[0]][3]:
                best[near[0]] = f
        length = {i: len(t) for i, t in zip(self.ids, self.texts)}
        return [{"item_id": i, "start": int(at[max(0, end - length[i])]), "end": int(at[end - 1] + 1), "edits": e}
                for i, _, end, e in sorted(best.values(), key=lambda f: (f[2], f[0]))]


def _leaks(text: Column, items: Items) -> Column:
    @F.pandas_udf(LEAKS)
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([items.find(t or "") for t in texts], dtype=object)
    return column(text)


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in blocks of bounded size, equal texts together; a usual benchmark is a single block."""
    rows = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    letters = F.translate(F.regexp_replace("text", r"(?U)[\s\x1c-\x1f]+", ""), ascii_uppercase, ascii_lowercase)
    return [rows.where(F.pmod(F.xxhash64(letters), F.lit(count)) == i) for i in range(count)]


def _items(block: DataFrame) -> Items:
    return Items([tuple(r) for r in block.orderBy("item_id").collect()])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark item found in a document: doc_id, item_id, start, end (code points) and edits.

    Case and white space don't count.  Items of fewer than ``Q`` characters are too short to tell and
    are not looked for; of items with equal texts the first id is reported.  NULL texts hold none.
    Every block of the benchmark takes a pass of its own, so no worker holds more than one.
    """
    def found(block: DataFrame) -> DataFrame:
        return docs.select("doc_id", F.explode(_leaks(F.col("text"), _items(block))).alias("leak")).select("doc_id", "leak.*")

    blocks = _blocks(benchmark)
    if len(blocks) == 1:
        return found(blocks[0])
    return reduce(DataFrame.unionAll, [stored(found(block), "benchmark_leaks") for block in blocks])


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which ``leaks`` finds nothing; each pass reads what the one before it kept."""
    *others, last = _blocks(benchmark)
    for block in others:
        docs = stored(docs.where(F.size(_leaks(F.col("text"), _items(block))) == 0), "without_leaks")
    return docs.where(F.size(_leaks(F.col("text"), _items(last))) == 0)
