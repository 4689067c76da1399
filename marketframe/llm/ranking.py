"""Ranked lexical search: the best documents for each of a set of short items.

Only terms that some item holds can score, so every document is reduced to the counts of these terms.
Documents with equal counts and equal length class form one class that is scored once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import stored

TOP = 50
BLOCK_BYTES = 16 << 20  # item text whose terms a task holds at once; more items take further passes
CELLS = 1 << 22         # term matches that are scored at once

# Terms are runs of ASCII letters, digits and everything beyond ASCII, so all their UTF-8 bytes are kept.
_FOLD = bytes((c | 0x20 if 65 <= c <= 90 else c) if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, with A to Z in lower case; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _counted(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """Number of terms, and the vocabulary's terms among them: their sorted numbers, then their counts."""
    @F.pandas_udf("n long, vector binary")
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                found = terms(text)
                held = sorted(Counter(map(vocabulary.get, found)).items(), key=lambda kv: -1 if kv[0] is None else kv[0])
                held = held[1:] if held and held[0][0] is None else held
                rows.append((len(found), np.array(held, np.int32).reshape(-1, 2).T.tobytes()))
            yield pd.DataFrame(rows, columns=["n", "vector"])
    return column(text)


def _unpacked(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term numbers and counts of all vectors, end to end, and the size of each vector."""
    pairs = [np.frombuffer(v, np.int32).reshape(2, -1) for v in vectors]
    term, count = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), np.int32)
    return term, count.astype(np.int64), np.array([p.shape[1] for p in pairs], np.int64)


def _holders(vectors: DataFrame, size: int) -> np.ndarray:
    """The number of documents that hold each vocabulary term."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.vector)[0], minlength=size)
        held = total.nonzero()[0]
        yield pd.DataFrame({"term": held, "df": total[held]})

    out = np.zeros(size, np.int64)
    found = vectors.select("vector").mapInPandas(run, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).toPandas()
    out[found.term] = found.df
    return out


def _best(classes: DataFrame, item_ids: list, held: list[list[int]], weights: np.ndarray, top: int) -> DataFrame:
    """Per task, the ``top`` best classes of every item: item_id, score, members."""
    items = np.repeat(np.arange(len(held)), [len(h) for h in held])
    by_term = np.argsort(np.concatenate(held), kind="stable")
    posting, n_postings = items[by_term], np.bincount(np.concatenate(held), minlength=len(weights))
    start = np.cumsum(n_postings) - n_postings
    step = max(1, CELLS // max(len(posting), len(held)))

    def scores(rows: pd.DataFrame) -> np.ndarray:
        term, tf, sizes = _unpacked(rows.vector)
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(rows.m.to_numpy(), sizes)))
        times = n_postings[term]
        at = np.repeat(start[term] - np.cumsum(times) + times, times) + np.arange(times.sum())
        out = np.zeros(len(rows) * len(held), np.int64)
        np.add.at(out, np.repeat(np.repeat(np.arange(len(rows)), sizes), times) * len(held) + posting[at], np.repeat(value, times))
        return out.reshape(len(rows), -1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least = np.ones(len(held), np.int64)
        best = pd.DataFrame({"item": [], "score": [], "first": [], "members": []}).astype({"item": int, "score": int, "first": int})
        for batch in batches:
            for a in range(0, len(batch), step):
                rows = batch.iloc[a:a + step]
                found = scores(rows)
                row, item = (found >= least).nonzero()
                if len(row):
                    members = rows.members.to_numpy()[row]
                    new = pd.DataFrame({"item": item, "score": found[row, item], "first": [m[0] for m in members], "members": members})
                    best = pd.concat([best, new]).sort_values(["item", "score", "first"], ascending=[True, False, True])
                    place = best.groupby("item").cumcount()
                    best, last = best[place < top], best[place == top - 1]
                    least[last["item"]] = last["score"]
        yield pd.DataFrame({"item_id": [item_ids[i] for i in best["item"]], "score": best["score"], "members": best["members"]})

    kind = "long" if all(isinstance(i, (int, np.integer)) for i in item_ids) else "string"
    return classes.mapInPandas(run, f"item_id {kind}, score long, members array<long>")


def _ranked(items: pd.DataFrame, docs: DataFrame, top: int) -> DataFrame | None:
    held: dict = {}
    for item, text in zip(items.item_id, items.text):
        held.setdefault(item, set()).update(terms(text))
    held = {item: found for item, found in held.items() if found}
    if not held:
        return None
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*held.values())))}

    vectors = stored(docs.select("doc_id", _counted(F.col("text"), vocabulary).alias("c")).select("doc_id", "c.*"), "ranking")
    n_docs, length = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs:
        return None
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in _holders(vectors, len(vocabulary)).tolist()], np.int64)

    alike = ["hash", "m", "vector"]  # the hash spreads and sorts, the vector itself confirms
    members = (vectors.where(F.octet_length("vector") > 0)
               .select("doc_id", "vector", F.xxhash64("vector").alias("hash"),
                       F.expr(f"50 + (50 * n * {n_docs}) div {length}").alias("m"))
               .withColumn("place", F.row_number().over(Window.partitionBy(*alike).orderBy("doc_id"))).where(F.col("place") <= top))
    classes = members.groupBy(*alike).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
    terms_of = [[vocabulary[t] for t in found] for found in held.values()]
    best = _best(classes.select("m", "vector", "members"), list(held), terms_of, weights, top)

    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("members")[0]))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (best.withColumn("place", place).where(F.col("place") <= top)
            .select("item_id", "score", F.explode("members").alias("doc_id"))
            .withColumn("rank", rank).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(items: DataFrame, docs: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    Documents with equal scores are ranked by ascending doc_id; a score of 0 is no match.  Each row of
    ``docs`` is a document, also where rows repeat.  Rows of ``items`` that repeat an item_id make one
    item with the terms of all of them.  Rows without an id are left out.  Items or documents without
    terms match nothing, so an empty table gives an empty result.

    Items are the query set: they are held in blocks of bounded size, and each block reads all documents.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = (_ranked(items.where(block == i).toPandas(), docs, top) for i in range(blocks))
    empty = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, (f for f in found if f is not None), empty)
