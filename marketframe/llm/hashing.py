"""Word hashes of many texts at once.

Every task computes the same 64-bit hash for the same word, so tasks agree on words, and on whatever
is built from them, without exchanging anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U = np.uint64
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.default_rng(20240229)
_LETTER = _random.integers(0, 2**64, 256, np.uint64)
_PLACE = _random.integers(0, 2**64, 1 << 16, np.uint64) | U(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive entries; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * _PLACE[i]
    return mix(total)


def _hash_slice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = ~IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    factor = _PLACE[place & 0xFFFF]
    if lengths.max() > 0xFFFF:
        factor = mix(factor + (place >> 16).astype(np.uint64)) | U(1)
    return mix(np.add.reduceat(_LETTER[data[inside]] * factor, first) + lengths.astype(np.uint64)), starts, ends


def word_hashes(texts: list[str | None], lower: bool = False) -> Iterator[np.ndarray]:
    """For each text the hashes of its words, which white space (U+0020, U+0009 to U+000D) separates.

    ``lower`` folds the letters A to Z.  NULL has no words.
    """
    at = 0
    while at < len(texts):
        part, size = [], 0
        while at < len(texts) and size < SLICE_BYTES:
            part.append((texts[at] or "").encode("utf-8", "surrogatepass"))
            size += len(part[-1]) + 1
            at += 1
        data = np.frombuffer(b" ".join(part), np.uint8)
        hashes, starts, _ = _hash_slice(LOWER[data] if lower else data)
        ends = np.cumsum([len(p) + 1 for p in part])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))
