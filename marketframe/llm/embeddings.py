"""Near-duplicate embeddings through randomly rotated binary codes.

A vector's code is the signs of its coordinates after a random rotation.  With the stored inner
product of vector and code as a correction, the code gives an unbiased estimate of any other
vector's cosine and a bound on its error.  Only pairs whose bound reaches the threshold are computed
exactly.  Pairs to estimate come from buckets: vectors that agree on a run of signs under one of
several further rotations.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.components import connected_components
from marketframe.llm.cells import compare, deal
from marketframe.llm.hashing import U, mix
from marketframe.session import stored

MISSED = 1e-6        # chance that a pair at the threshold shares no bucket
SURE = 5.0           # width of the error bound in standard deviations
CELL = 2048          # vectors of one bucket that one group holds at most, on average


@lru_cache(maxsize=8)
def rotations(dim: int, count: int, seed: int = 7) -> np.ndarray:
    """``count`` random orthogonal matrices."""
    random = np.random.default_rng(seed)
    return np.stack([np.linalg.qr(random.standard_normal((dim, dim)))[0] for _ in range(count)])


def tables_for(rows: int, threshold: float) -> tuple[int, int]:
    """Signs per bucket key, growing with the rows so that buckets stay small, and tables needed."""
    bits = max(8, min(48, math.ceil(math.log2(max(rows, 1)))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-agree))


def bucket_keys(x: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key per vector and table from the signs under random rotations."""
    dim = x.shape[1]
    turned = np.einsum("nd,kde->nke", x, rotations(dim, math.ceil(bits * tables / dim), 11)).reshape(len(x), -1)
    signs = (turned[:, :bits * tables] > 0).reshape(len(x), tables, bits).astype(np.uint64)
    return mix((signs << np.arange(bits, dtype=np.uint64)).sum(2, dtype=np.uint64) + (np.arange(tables, dtype=np.uint64) << U(50)))


def linked_pairs(x: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (one from ``left``, one from ``right``) whose cosine reaches the threshold."""
    dim = x.shape[1]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    turned = unit @ rotations(dim, 1)[0]
    code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dim)
    correction = (code * turned).sum(1)
    error = SURE * np.sqrt(np.maximum(0, 1 - correction**2)) / correction / math.sqrt(max(1, dim - 1))
    found = []
    for start in range(0, len(left), 512):
        rows = left[start:start + 512]
        estimate = (code[rows] @ turned[right].T) / correction[rows, None]
        i, j = np.nonzero(estimate + error[rows, None] >= threshold)
        i, j = rows[i], right[j]
        exact = np.einsum("nd,nd->n", x[i], x[j]) / np.sqrt(np.einsum("nd,nd->n", x[i], x[i]) * np.einsum("nd,nd->n", x[j], x[j]))
        found.append((i[exact >= threshold], j[exact >= threshold]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _link_cells(threshold: float):
    """Count the links inside one group of rows with equal (key, low, high)."""
    def links(cell: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(cell.vector.to_numpy()).astype(float)
        low, high, table = cell.low.iat[0], cell.high.iat[0], cell.table.iat[0]
        part = cell.part.to_numpy()
        i, j = linked_pairs(x, np.flatnonzero(part == low), np.flatnonzero(part == high), threshold)
        if low == high:
            i, j = i[i < j], j[i < j]
        if table and len(i):  # a pair counts in the first table that brings it together
            keys = np.stack(cell["keys"].to_numpy())
            new = ~np.concatenate([(keys[i[s:s + 65536], :table] == keys[j[s:s + 65536], :table]).any(1)
                                   for s in range(0, len(i), 65536)])
            i, j = i[new], j[new]
        ids, copies = cell.id.to_numpy(), cell.copies.to_numpy()
        count = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, i, np.minimum(ids[i], ids[j]))
        np.minimum.at(least, j, np.minimum(ids[i], ids[j]))
        # Linked vectors without a common smallest neighbour stay joined through their own links.
        some = count > 0
        own = pd.DataFrame({"id": ids[some], "links": count[some].astype(np.int64), "near": least[some]})
        apart = least[i] != least[j]
        pairs = pd.DataFrame({"id": np.maximum(ids[i], ids[j])[apart], "links": 0, "near": np.minimum(ids[i], ids[j])[apart]})
        return pd.concat([own, pairs.drop_duplicates()])

    return links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors are compared when their labels are equal and not NULL.  NULL and zero vectors, and those
    with NULL or non-finite components, link with nothing; so do vectors of different lengths.
    Equal vectors are compared as one and counted each.  A bucket of any size is dealt out in cells
    of about ``CELL`` vectors, each pair of cells in its own group.
    """
    job = "near_duplicate_vectors"
    rows = vectors.select(F.col("vec_id").alias("id"), "label", F.col("embedding").cast("array<double>").alias("vector")) \
        .where("id is not null")
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("vector") > 0, F.lit(False))
              & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
              & F.exists("vector", lambda v: v != 0))
    good = rows.where(usable)
    same = good.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(same, job)
    size = distinct.count()
    dims = [r[0] for r in distinct.select(F.size("vector")).distinct().collect()]
    bits, tables = tables_for(size, threshold)

    @F.pandas_udf("array<long>")
    def keys(batch: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(batch), dtype=object)
        for dim in dims:
            at = [i for i, v in enumerate(batch) if len(v) == dim]
            for start in range(0, len(at), 1024):
                part = at[start:start + 1024]
                found = bucket_keys(np.stack([batch.iat[i] for i in part]), bits, tables).view(np.int64)
                for i, k in zip(part, found):
                    out.iat[i] = k
        return out

    keyed = stored(distinct.withColumn("keys", keys("vector")), job)
    places = keyed.select("first", "label", F.size("vector").alias("dim"), F.posexplode("keys").alias("table", "bucket")) \
        .select("first", "table", F.xxhash64("label", "dim", "table", "bucket").alias("key"))
    full = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    cells = deal(places, full, "first", CELL).join(keyed, "first")
    found = stored(compare(cells.select("key", "low", "high", F.col("first").alias("id"), "copies", "part", "table", "keys", "vector"),
                           _link_cells(threshold), "id long, links long, near long"), job)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")), job)
    answered = (distinct.join(links.withColumnRenamed("id", "first"), "first", "left")
                .join(groups.withColumnRenamed("id", "first"), "first", "left")
                .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component_id", "first").alias("component_id")))
    return (good.join(answered, ["label", "vector"]).select("id", "n_links", "component_id")
            .unionAll(rows.where(~usable | usable.isNull()).select("id", F.lit(0).cast("long"), "id"))
            .select(F.col("id").alias("vec_id"), F.col("n_links").cast("long").alias("n_links"), "component_id",
                    (F.col("id") == F.col("component_id")).alias("kept")))
