"""Which items share the most users: counted in blocks of items, without a row for every pair.

A user with many items has a pair for any two of them, so the pairs grow far faster than the table.
Here the items are dealt into blocks, and one task counts all pairs between two blocks in memory.
Every (user, item) row travels once per block, however many items its user has.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED_ROWS = 1_000_000
COUNTED_AT_ONCE = 4_000_000


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each block as two compressed columns, at most about ``PACKED_ROWS`` at a time."""
    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(block, zlib.compress(np.diff(some["user"].to_numpy(), prepend=0).tobytes(), 1),
                              zlib.compress(some["item"].to_numpy().tobytes(), 1))
                             for block, some in rows.sort_values(["user", "item"]).groupby("block")], columns=["block", "users", "items"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= PACKED_ROWS:
            yield packed(pd.concat(held))
            held, size = [], 0
    if size:
        yield packed(pd.concat(held))


def _unpack(packs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Users and items of one block, in order of users."""
    users = np.concatenate([np.cumsum(np.frombuffer(zlib.decompress(x), np.int64)) for x in packs["users"]])
    items = np.concatenate([np.frombuffer(zlib.decompress(x), np.int64) for x in packs["items"]])
    order = np.argsort(users, kind="stable")
    return users[order], items[order]


def _closest(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], k: int, least: int, chunk: int) -> Iterator[pd.DataFrame]:
    """For each item of ``a`` the ``k`` other items of ``b`` that share the most users, ``chunk`` items at a time."""
    names, item = np.unique(a[1], return_inverse=True)
    others, other = np.unique(b[1], return_inverse=True)
    start = np.searchsorted(b[0], a[0], "left")
    length = np.searchsorted(b[0], a[0], "right") - start
    order = np.argsort(item, kind="stable")
    item, start, length = item[order], start[order], length[order]
    before = np.concatenate([[0], np.cumsum(length)])
    popular = np.argsort(-np.bincount(other), kind="stable")[:64 * k]
    for first in range(0, len(names), chunk):
        some = names[first:first + chunk]
        counts, cells = None, len(some) * len(others)
        row, end = np.searchsorted(item, [first, first + len(some)])
        while row < end:  # a part of the rows at a time, so that memory doesn't follow the number of pairs
            to = min(end, max(row + 1, np.searchsorted(before, before[row] + COUNTED_AT_ONCE, "right") - 1))
            n = length[row:to]
            at = np.arange(before[to] - before[row]) + np.repeat(start[row:to] - before[row:to] + before[row], n)
            more = np.bincount(np.repeat((item[row:to] - first) * len(others), n) + other[at], minlength=cells)
            counts, row = more if counts is None else counts + more, to
        counts = counts.reshape(len(some), len(others))
        if a is b:  # no item is its own neighbour
            counts[np.arange(len(some)), np.arange(first, first + len(some))] = 0
        # The k-th best of the popular items is a lower bound for the k-th best of all.
        bound = np.partition(counts[:, popular], -k, axis=1)[:, -k] if len(popular) >= k else np.zeros(len(some), np.int64)
        x, y = np.nonzero(counts >= np.maximum(bound, least)[:, None])
        found = pd.DataFrame({"item": some[x], "other": others[y], "common": counts[x, y]})
        yield found.sort_values(["item", "common", "other"], ascending=[True, False, True]).groupby("item").head(k)


def _between(k: int, least: int, chunk: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def closest(key: tuple, packs: pd.DataFrame) -> pd.DataFrame:
        sides = [packs[packs.block == block] for block in dict.fromkeys(key)]
        if not all(map(len, sides)):
            return pd.DataFrame({"item": [], "other": [], "common": []}, dtype="int64")
        first, *second = map(_unpack, sides)
        ways = [(first, second[0]), (second[0], first)] if second else [(first, first)]
        return pd.concat(found for a, b in ways for found in _closest(a, b, k, least, chunk))
    return closest


def most_shared(pairs: DataFrame, user: str, item: str, k: int, least: int = 1, blocks: int = 16, chunk: int = 256) -> DataFrame:
    """Per item, candidates for the ``k`` other items with the most common users: item, other, common.

    ``pairs`` holds each (user, item) once, both as long and never NULL.  Every item has up to ``k``
    candidates from each of the ``blocks``, and the best ``k`` of all are among them, ties going to
    the lower item.  Pairs with fewer than ``least`` common users are left out.
    """
    packs = (pairs.select(F.col(user).alias("user"), F.col(item).alias("item"), F.pmod(F.xxhash64(item), F.lit(blocks)).alias("block"))
             .mapInPandas(_pack, "block long, users binary, items binary"))
    partners = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("partner")
    return (packs.select("*", partners).select(F.least("block", "partner").alias("a"), F.greatest("block", "partner").alias("b"),
                                               "block", "users", "items")
            .repartition(blocks * (blocks + 1) // 2, "a", "b").groupBy("a", "b")
            .applyInPandas(_between(k, least, chunk), "item long, other long, common long"))
