"""Near-duplicate documents by MinHash.

A document's word shingles are reduced to the minima of many universal hash functions.  Documents
that agree on a whole band of minima are candidates; their signatures, then their full shingle sets,
decide.  Documents with equal word sequences are one text from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from marketframe.functions.components import connected_components
from marketframe.llm.cells import compare, deal
from marketframe.llm.hashing import U, combine, mix, word_hashes
from marketframe.session import stored

WORDS = 5                # words in a shingle
SIMILAR = (75, 100)      # linked when intersection / union is at least this
BANDS, ROWS = 36, 5      # a pair at the threshold shares no band once in 17,000 times
FIRST_BANDS = 6          # bands that the first comparisons use; most copies meet in one of them
CELL = 1024              # texts of one bucket that one group holds at most, on average
CELL_SHINGLES = 1 << 20  # shingles that these texts have together at most, on average
FILTER_BITS = 1 << 25    # of the table that keeps texts nobody asks for out of a shuffle
PLAUSIBLE = 0.6          # signature agreement that a pair at the threshold misses twice in 10^6 times

_random = np.random.default_rng(5)
_FACTOR = _random.integers(0, 2**64, BANDS * ROWS, np.uint64) | U(1)
_SHIFT = _random.integers(0, 2**64, BANDS * ROWS, np.uint64)

SIGNATURE = "n_shingles long, sequence binary, minima binary, bands array<long>"


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter sequence is one shingle as a whole."""
    return np.unique(combine(words, min(WORDS, len(words)))) if len(words) else np.empty(0, np.uint64)


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum of each universal hash function over the shingles."""
    least = np.full(BANDS * ROWS, 2**64 - 1, np.uint64)
    for start in range(0, len(found), 512):
        np.minimum(least, (found[start:start + 512, None] * _FACTOR + _SHIFT).min(0), out=least)
    return least


def signatures(text: Column) -> Column:
    """Shingle count, word-sequence digest, one byte per minimum, and a key per band."""
    @F.pandas_udf(SIGNATURE)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        order = np.arange(BANDS, dtype=np.uint64)
        for texts in batches:
            rows = []
            for words in word_hashes(texts.tolist(), lower=True):
                found = shingles(words)
                least = signature(found)
                keys = mix((mix(least).reshape(BANDS, ROWS) * _FACTOR[:ROWS]).sum(1, dtype=np.uint64) + order)
                rows.append((len(found), hashlib.blake2b(words.tobytes(), digest_size=16).digest(),
                             (least >> U(40)).astype(np.uint8).tobytes(), keys.view(np.int64) if len(found) else []))
            yield pd.DataFrame(rows, columns=["n_shingles", "sequence", "minima", "bands"])
    return column(text)


@F.pandas_udf(BooleanType())
def _plausible(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([np.mean(np.frombuffer(x, np.uint8) == np.frombuffer(y, np.uint8)) >= PLAUSIBLE
                      for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(BooleanType())
def _similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    last, kept = None, None
    for a, b in batches:
        out = []
        for x, y in zip(a, b):
            if x is not last and x != last:  # pairs arrive grouped by their first text
                last, kept = x, shingles(next(word_hashes([x], lower=True)))
            other = shingles(next(word_hashes([y], lower=True)))
            both = len(np.intersect1d(kept, other, assume_unique=True))
            out.append(SIMILAR[1] * both >= SIMILAR[0] * (len(kept) + len(other) - both))
        yield pd.Series(out, dtype=bool)


def _wanted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among the distinct ``ids``.

    Only few texts are wanted, yet a join would shuffle all of them once the ids are too many to
    broadcast.  So a bit table of fixed size, at most ``FILTER_BITS`` / 64 rows, sorts out nearly all
    others first; the join then decides.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    table = (ids.select(word.alias("word"), bit.alias("bit")).groupBy("word")
             .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    likely = docs.join(F.broadcast(table), (word == F.col("word")) & (F.getbit("bits", bit) == 1), "left_semi")
    return likely.join(ids, "doc_id")


def _confirmed(pairs: DataFrame, docs: DataFrame, job: str) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = stored(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct(), job)
    texts = stored(_wanted(docs, ids), job).select("doc_id", "text")
    return stored(pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
                  .where(_similar("text_a", "text_b")).select("a", "b"), job)


def _to_smallest(texts: DataFrame) -> DataFrame:
    """Plausible pairs (a, b) of a text and the smallest one in a bucket of the first bands."""
    places = texts.select(F.col("doc_id").alias("b"), F.explode(F.slice("bands", 1, FIRST_BANDS)).alias("key"))
    least = places.groupBy("key").agg(F.min("b").alias("a"), F.count("*").alias("n")).where("n > 1")
    minima = texts.select(F.col("doc_id").alias("a"), F.col("minima").alias("minima_a"))
    return (places.join(least, "key").where("a < b").select("a", "b").distinct()
            .join(minima, "a").join(minima.toDF("b", "minima_b"), "b")
            .where(_plausible("minima_a", "minima_b")).select("a", "b"))


@F.pandas_udf(BinaryType())
def _packed_shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([shingles(words).tobytes() for words in word_hashes(texts.tolist(), lower=True)], dtype=object)


def _overlaps(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of a sorted set with each of the others; none may be empty."""
    flat, sizes = np.concatenate(others), np.array([len(o) for o in others])
    hit = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
    return np.add.reduceat(hit.astype(np.int64), np.cumsum(sizes) - sizes)


def _plausible_in_group(group: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of one group of a bucket, the texts of other components whose signatures are close.

    A pair that meets in several buckets counts in that of its first common band.
    """
    minima = np.frombuffer(b"".join(group.minima), np.uint8).reshape(len(group), -1)
    bands, key = np.stack(group.bands.to_numpy()), group.key.iat[0]
    component, part = group.component.to_numpy(), group.part.to_numpy()
    low, high = group.low.iat[0], group.high.iat[0]
    right = np.flatnonzero(part == high)
    for i in np.flatnonzero(part == low):
        j = right[component[right] != component[i]]
        if low == high:
            j = j[j > i]
        j = j[(minima[j] == minima[i]).mean(1) >= PLAUSIBLE]
        j = j[bands[i][(bands[j] == bands[i]).argmax(1)] == key]
        if len(j):
            yield i, j


def _with_partner(group: pd.DataFrame) -> pd.DataFrame:
    """The rows of a group whose full sets are worth comparing there."""
    found = [np.append(j, i) for i, j in _plausible_in_group(group)]
    return group.iloc[np.unique(np.concatenate(found))] if found else group.iloc[:0]


def _linked_in_group(group: pd.DataFrame) -> pd.DataFrame:
    """Similar pairs (a, b) across components in one group of a bucket's texts."""
    sets = [np.frombuffer(s, np.uint64) for s in group.shingles]
    sizes, ids = np.array([len(s) for s in sets]), group.doc_id.to_numpy()
    found = [np.empty((0, 2), np.int64)]
    for i, j in _plausible_in_group(group):
        both = _overlaps(sets[i], [sets[k] for k in j])
        j = j[SIMILAR[1] * both >= SIMILAR[0] * (sizes[i] + sizes[j] - both)]
        found.append(np.sort(np.stack([np.full(len(j), ids[i]), ids[j]], 1), 1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _across(texts: DataFrame, components: DataFrame, docs: DataFrame, job: str) -> DataFrame:
    """All similar pairs (a, b) that share a bucket but no component."""
    places = (texts.select("doc_id", "n_shingles", "bands").join(components.toDF("doc_id", "component"), "doc_id", "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), F.explode("bands").alias("key")))
    split = (places.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                       F.greatest(F.count("*") / CELL, F.sum("n_shingles") / CELL_SHINGLES).alias("n"))
             .where("lo < hi"))
    cells = stored(deal(places.drop("n_shingles"), split, "doc_id", 1), job)
    signed = cells.join(texts.select("doc_id", "minima", "bands"), "doc_id")
    near = stored(compare(signed, _with_partner, signed.schema), job)
    ids = stored(near.select("doc_id").distinct(), job)
    sets = _wanted(docs, ids).select("doc_id", _packed_shingles("text").alias("shingles"))
    return stored(compare(near.join(stored(sets, job), "doc_id"), _linked_in_group, "a long, b long"), job)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links; ``kept`` marks the document that
    bears it.  Documents without words have no shingles and no links.  Rows without an id are left
    out; rows that repeat an id are answered each.

    Texts are first compared to the smallest one in each of a few buckets.  Then all pairs that share
    a bucket and are not yet in one component have their signatures compared, so a group of copies costs
    about one full comparison each.  Only texts with a plausible partner send their full sets there.
    """
    job = "near_duplicates"
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    signed = stored(docs.select("doc_id", signatures(F.col("text")).alias("s")).select("doc_id", "s.*"), job)
    first = stored(signed.where("n_shingles > 0").groupBy("sequence").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), job)
    named = stored(signed.select("doc_id", "n_shingles", "sequence").join(first, "sequence", "left")
                   .select("doc_id", "n_shingles", F.coalesce("text_id", "doc_id").alias("text_id")), job)
    texts = stored(signed.join(named.where("doc_id = text_id and n_shingles > 0").select("doc_id").distinct(), "doc_id", "left_semi")
                   .select("doc_id", "n_shingles", "minima", "bands"), job)

    parts = connected_components(_confirmed(stored(_to_smallest(texts), job), docs, job), job)
    parts = connected_components(parts.toDF("a", "b").unionAll(_across(texts, parts, docs, job)), job)

    return (named.join(parts.withColumnRenamed("id", "text_id"), "text_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "text_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
