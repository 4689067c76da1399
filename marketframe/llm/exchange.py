"""Which marks of a document also occur in other documents.

A mark is a 64-bit hash of some stretch of a document.  Corpora have billions of them, so they travel
packed: sorted, as differences, byte plane by byte plane.  Every task first settles what it can see
alone; of a mark in several of its documents only the smallest document's copy travels on.  A mark
that a third of all documents share is thus sent once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

FLUSH = 1_500_000             # marks sorted at a time
PART_BYTES = 8 << 20          # text whose marks meet in one part, and text that is answered together
PACKED = "part long, n int, marks binary, docs binary"


def pack(values: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int, kind: type = np.uint64) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).reshape(-1).view(kind)


def _row(part: int, marks: np.ndarray, docs: np.ndarray) -> tuple[int, int, bytes, bytes]:
    return part, len(marks), pack(np.diff(marks, prepend=np.uint64(0))), pack(docs)


def packed_frame(rows: list[tuple[int, int, bytes, bytes]]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["part", "n", "marks", "docs"])


def group_of(doc_id: np.ndarray, parts: int) -> np.ndarray:
    """The group a document is answered in.  ``parts`` is even, so ids in even steps spread over all groups."""
    return doc_id.astype(np.int64) % (parts + 1)


@F.pandas_udf(BinaryType())
def _zipped(texts: pd.Series) -> pd.Series:
    return pd.Series([pa.compress(t.encode("utf-8"), codec="zstd", asbytes=True) for t in texts], dtype=object)


def answer_rows(marks: np.ndarray, docs: np.ndarray, groups: int) -> list[tuple[int, int, bytes, bytes]]:
    """Answer rows, one for each group of documents; their part is negative."""
    group = group_of(docs, groups)
    order = np.argsort(group, kind="stable")
    cut = np.flatnonzero(np.diff(group[order])) + 1
    return [_row(-1 - int(group[i[0]]), marks[i], docs[i]) for i in np.split(order, cut) if len(i)]


def _settle(marks: np.ndarray, docs: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """For marks sorted with their documents: the first row of each mark, and the rows to report.

    Rows that repeat a document's id are one document.
    """
    first = np.concatenate(([True], marks[1:] != marks[:-1]))
    start = np.flatnonzero(first)
    size = np.diff(start, append=len(marks))
    if earlier:
        return first, docs > np.repeat(docs[start], size)
    return first, np.repeat(docs[start + size - 1] > docs[start], size)


def _ask(parts: int, groups: int, earlier: bool) -> Callable:
    shift = np.uint64(64 - parts.bit_length() + 1)

    def flush(marks: list[np.ndarray], docs: list[np.ndarray]) -> pd.DataFrame:
        m, d = np.concatenate(marks), np.concatenate(docs)
        order = np.lexsort((d, m))
        m, d = m[order], d[order]
        first, known = _settle(m, d, earlier)
        rows = answer_rows(m[known], d[known], groups) if known.any() else []
        m, d = m[first], d[first]
        part = (m >> shift).astype(np.int64)
        at = np.flatnonzero(np.diff(part)) + 1
        rows += [_row(int(part[a]), m[a:b], d[a:b]) for a, b in zip([0, *at], [*at, len(m)])]
        return packed_frame(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks, docs, held = [], [], 0
        for batch in batches:
            for doc_id, packed in zip(batch.doc_id, batch.marks):
                found = np.frombuffer(packed, np.uint64)
                if len(found):
                    marks.append(found)
                    docs.append(np.full(len(found), doc_id, np.int64))
                    held += len(found)
                if held >= FLUSH:
                    yield flush(marks, docs)
                    marks, docs, held = [], [], 0
        if held:
            yield flush(marks, docs)

    return run


def by_part(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Consecutive rows of one part together."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        cut = [0, *(np.flatnonzero(np.diff(rows.part.to_numpy())) + 1)]
        for a, b in zip(cut, cut[1:]):
            yield int(rows.part.iat[a]), rows.iloc[a:b]
        held = rows.iloc[cut[-1]:].reset_index(drop=True)
    if held is not None and len(held):
        yield int(held.part.iat[0]), held


def _opened(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    marks = [np.cumsum(unpack(m, n), dtype=np.uint64) for m, n in zip(rows.marks, rows.n)]
    return np.concatenate(marks), np.concatenate([unpack(d, n, np.int64) for d, n in zip(rows.docs, rows.n)])


def _judge(groups: int, earlier: bool) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows in by_part(batches):
            if part < 0:
                yield rows
                continue
            m, d = _opened(rows)
            order = np.lexsort((d, m))
            m, d = m[order], d[order]
            _, known = _settle(m, d, earlier)
            if known.any():
                yield packed_frame(answer_rows(m[known], d[known], groups))
    return run


def parts_for(docs: DataFrame) -> int:
    """Parts, a power of two, that keep the marks of about ``PART_BYTES`` of text together."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << max(6, (size // PART_BYTES).bit_length())


def occurring_elsewhere(marked: DataFrame, parts: int, earlier: bool) -> DataFrame:
    """Packed answers for rows (doc_id, marks), where marks holds distinct 64-bit values.

    With ``earlier`` a mark is reported for every document but the smallest that has it, else for
    all documents if there are at least two.  A pair may be reported twice.
    """
    return (marked.mapInPandas(_ask(parts, parts, earlier), PACKED)
            .repartition("part").sortWithinPartitions("part")
            .mapInPandas(_judge(parts, earlier), PACKED))


def with_answers(docs: DataFrame, answers: DataFrame, parts: int, use: Callable, schema: str) -> DataFrame:
    """``use(text, marks)`` for every document, with its reported marks, sorted and distinct.

    ``use`` returns the values that follow doc_id in ``schema``.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select((-1 - F.pmod("doc_id", F.lit(parts + 1))).alias("part"), F.lit(1).alias("kind"), "doc_id",
                        _zipped(text).alias("text"), F.octet_length(text).alias("n"),
                        F.lit(None).cast("binary").alias("marks"), F.lit(None).cast("binary").alias("docs"))
    told = answers.select("part", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("doc_id"),
                          F.lit(None).cast("binary").alias("text"), "n", "marks", "docs")
    names = [c.split()[0] for c in schema.split(",")]
    none = np.empty(0, np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, marks, docs = None, [], none, np.empty(0, np.int64)
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.part != part:
                    part, held, marks, docs = row.part, [], none, np.empty(0, np.int64)
                if row.kind == 0:
                    held.append(row)
                    continue
                if held:
                    marks, docs = _opened(pd.DataFrame(held))
                    order = np.lexsort((marks, docs))
                    marks, docs, held = marks[order], docs[order], []
                doc_id = int(row.doc_id)
                a, b = np.searchsorted(docs, [doc_id, doc_id + 1])
                text = pa.decompress(row.text, row.n, codec="zstd", asbytes=True).decode("utf-8")
                out.append((doc_id, *use(text, np.unique(marks[a:b]))))
            if out:
                yield pd.DataFrame(out, columns=names)

    return texts.unionByName(told).repartition("part").sortWithinPartitions("part", "kind").mapInPandas(run, schema)
