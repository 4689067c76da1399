"""Passages of 50 bytes that an earlier document already has.

The anchor of a window of 50 bytes is the 24-byte stretch in it with the smallest hash, so equal
windows have equal anchors wherever they stand.  Consecutive windows with one anchor form a stretch.
A first exchange tells every document which of its anchors occur elsewhere.  Only the stretches there
travel on, with their bytes: a stretch that an earlier document has in full is settled by one
comparison, and the windows of the others are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.exchange import (
    PACKED, answer_rows, by_part, occurring_elsewhere, pack, packed_frame, parts_for, unpack, with_answers,
)
from marketframe.llm.hashing import U, mix
from marketframe.llm.repeats import contains, covered

WIDTH, CORE = 50, 24
MOST = 32                 # windows in one stretch; longer runs of one anchor are cut
SPARE_BITS = 10           # a document's anchor meets another one by chance once in 2**SPARE_BITS times
HELD_BYTES = 24 << 20     # bytes of stretches compared before they leave a task
SLICE_BYTES = 1 << 20     # bytes hashed at a time

STRETCH = np.dtype([("name", "u8"), ("last", "u8"), ("part", "u4"), ("windows", "u4")])


def hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive bytes, put together from hashes of doubling width."""
    n = len(data) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, size, total, done = mix(data.astype(np.uint64) + U(1)), 1, np.zeros(n, np.uint64), 0
    while size <= width:
        if width & size:
            total = (total + power[done:done + n]) * U(0xD6E8FEB86659FD93)
            total ^= total >> U(32)
            done += size
        if 2 * size <= width:
            power = power[:-size] * U(0x9E3779B97F4A7C15) + power[size:]
            power ^= power >> U(29)
        size *= 2
    return mix(total)


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of every stretch of a text."""
    n = len(data) - WIDTH + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    least, size, wanted = hashes(data, CORE), 1, WIDTH - CORE + 1
    while 2 * size <= wanted:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:n], least[wanted - size:])
    start = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    count = np.diff(start, append=n)
    if count.max() > MOST:
        start = np.flatnonzero((np.arange(n) - np.repeat(start, count)) % MOST == 0)
        count = np.diff(start, append=n)
    return start, count, mix(least[start])  # least hashes crowd near 0, mixed ones spread


def stretch_names(first: np.ndarray, last: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hash of stretches from the hashes of their first and last windows."""
    return mix(first * U(0x9E3779B97F4A7C15) + last + count.astype(np.uint64))


def bytes_of(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8"), np.uint8)


def _cut(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The pieces of ``data`` with these starts and sizes, one after the other."""
    return data[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]


def _coarse(anchors: np.ndarray, parts: int) -> np.ndarray:
    """Anchors with as many bits as keep chance meetings rare: few bits travel packed."""
    anchors_in_all = 20 + parts.bit_length()  # as a power of two: a part has less than 2**20
    drop = U(max(0, 64 - anchors_in_all - SPARE_BITS))
    return anchors >> drop << drop


def _anchors(parts: int) -> Column:
    @F.pandas_udf("binary")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_coarse(stretches(bytes_of(t))[2], parts)).tobytes() for t in texts], dtype=object)
    return column(F.coalesce("text", F.lit("")))


def _shared_stretches(parts: int, text: str, shared: np.ndarray) -> tuple[bytes, bytes]:
    """Each distinct stretch of a text at an anchor in ``shared``, and their bytes."""
    if not len(shared):
        return b"", b""
    data = bytes_of(text)
    start, count, anchor = stretches(data)
    keep = contains(shared, _coarse(anchor, parts))
    start, count, anchor = start[keep], count[keep], anchor[keep]
    window = hashes(data, WIDTH)
    found = np.empty(len(start), STRETCH)
    found["last"] = window[start + count - 1]
    found["name"] = stretch_names(window[start], found["last"], count)
    found["part"] = anchor >> U(65 - parts.bit_length())
    found["windows"] = count
    _, once = np.unique(found["name"], return_index=True)
    return found[once].tobytes(), _cut(data, start[once], count[once] + WIDTH - 1).tobytes()


def _send(parts: int) -> Callable:
    def flush(heads: list[np.ndarray], docs: list[np.ndarray], texts: list[bytes]) -> pd.DataFrame:
        head, doc, data = np.concatenate(heads), np.concatenate(docs), np.frombuffer(b"".join(texts), np.uint8)
        size = head["windows"].astype(np.int64) + WIDTH - 1
        start = np.cumsum(size) - size
        order = np.lexsort((doc, head["last"], head["name"]))
        name, last = head["name"][order], head["last"][order]
        first = np.concatenate(([True], (name[1:] != name[:-1]) | (last[1:] != last[:-1])))
        at = np.flatnonzero(first)
        later = doc[order] > np.repeat(doc[order][at], np.diff(at, append=len(order)))
        rows = answer_rows(name[later], doc[order][later], parts) if later.any() else []
        sent = order[first]
        sent = sent[np.argsort(head["part"][sent], kind="stable")]
        for piece in np.split(sent, np.flatnonzero(np.diff(head["part"][sent])) + 1):
            content = np.concatenate((head["windows"][piece].astype(np.uint8), _cut(data, start[piece], size[piece])))
            rows.append((int(head["part"][piece[0]]), len(piece), len(content).to_bytes(8, "little")
                         + pa.compress(content.tobytes(), codec="zstd", asbytes=True), pack(doc[piece])))
        return packed_frame(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heads, docs, texts, held = [], [], [], 0
        for batch in batches:
            for doc_id, head, text in zip(batch.doc_id, batch.stretches, batch.content):
                if not text:
                    continue
                heads.append(np.frombuffer(head, STRETCH))
                docs.append(np.full(len(heads[-1]), doc_id, np.int64))
                texts.append(text)
                held += len(text)
                if held >= HELD_BYTES:
                    yield flush(heads, docs, texts)
                    heads, docs, texts, held = [], [], [], 0
        if held:
            yield flush(heads, docs, texts)

    return run


def _opened(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, numbers of windows and bytes of the stretches in packed rows."""
    counts, texts = [], []
    for n, content in zip(rows.n, rows.marks):
        opened = pa.decompress(content[8:], int.from_bytes(content[:8], "little"), codec="zstd", asbytes=True)
        counts.append(np.frombuffer(opened, np.uint8, n))
        texts.append(np.frombuffer(opened, np.uint8, offset=n))
    docs = [unpack(d, n, np.int64) for d, n in zip(rows.docs, rows.n)]
    return np.concatenate(docs), np.concatenate(counts).astype(np.int64), np.concatenate(texts)


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """``hashes(data, WIDTH)`` with little memory for steps in between."""
    return np.concatenate([hashes(data[a:a + SLICE_BYTES + WIDTH - 1], WIDTH)
                           for a in range(0, len(data) - WIDTH + 1, SLICE_BYTES)])


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the windows starting at ``a`` equal those at ``b``."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    same = np.ones(len(a), bool)
    for offset in (*range(0, WIDTH - 8, 8), WIDTH - 8):
        same &= words[a + offset] == words[b + offset]
    return same


def known_windows(docs: np.ndarray, counts: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What smaller documents among these have: names of whole stretches, else of single windows."""
    size = counts + WIDTH - 1
    start = np.cumsum(size) - size
    place = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    row = np.repeat(np.arange(len(counts)), counts)
    name = _window_hashes(data)[place]
    order = np.lexsort((docs[row], name))
    at = np.flatnonzero(np.concatenate(([True], name[order][1:] != name[order][:-1])))
    earliest = np.empty(len(order), np.int64)
    earliest[order] = np.repeat(order[at], np.diff(at, append=len(order)))
    known = docs[row[earliest]] < docs[row]
    known[known] = _same_bytes(data, place[known], place[earliest[known]])
    whole = np.bincount(row[known], minlength=len(counts)) == counts
    first = np.cumsum(counts) - counts
    names = stretch_names(name[first], name[first + counts - 1], counts)
    single = known & ~whole[row]
    return np.concatenate((names[whole], name[single])), np.concatenate((docs[whole], docs[row[single]]))


def _judge(parts: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows in by_part(batches):
            if part < 0:
                yield rows
                continue
            marks, docs = known_windows(*_opened(rows))
            if len(marks):
                order = np.argsort(marks)
                yield packed_frame(answer_rows(marks[order], docs[order], parts))
    return run


def _without(text: str, known: np.ndarray) -> tuple[int, int, int, bytes]:
    data = bytes_of(text)
    if not len(known):
        return len(data), 0, 0, data.tobytes()
    start, count, _ = stretches(data)
    window = hashes(data, WIDTH)
    whole = contains(known, stretch_names(window[start], window[start + count - 1], count))
    gone = covered(np.repeat(whole, count) | contains(known, window), WIDTH, len(data))
    spans = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
    return len(data), int(gone.sum()), spans, data[~gone].tobytes()


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept UTF-8 bytes, one row per document.

    A byte goes if a window that covers it also starts in a document with a smaller doc_id; windows
    are judged on the texts as they came.  Rows that repeat an id take nothing from each other.  NULL
    texts are empty.  Rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    parts = parts_for(docs)
    shared = occurring_elsewhere(docs.select("doc_id", _anchors(parts).alias("marks")), parts, earlier=False)
    found = with_answers(docs, shared, parts, partial(_shared_stretches, parts),
                         "doc_id long, stretches binary, content binary")
    known = (found.mapInPandas(_send(parts), PACKED)
             .repartition("part").sortWithinPartitions("part")
             .mapInPandas(_judge(parts), PACKED))
    return with_answers(docs, known, parts, _without,
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
