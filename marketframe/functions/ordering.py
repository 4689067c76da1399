"""Ordering helpers: NULL-aware sort keys, pages, top-k per key, first row per key.

Orders always end in a unique tie-break so results are repeatable.  Top-k per
key is written as ``row_number() <= k`` so Spark plans a partial
``WindowGroupLimit`` before the shuffle: a key holding a third of all rows
sends at most ``k`` rows per input partition to its final task.  "First row
per key" is a ``min`` over a struct whose leading fields are the sort key,
which aggregates map-side and never gathers a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import stored

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numbered(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column],
             name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each key in ``order``."""
    w = Window.partitionBy(*[_col(k) for k in keys]).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str,
                  counted: Column | None = None) -> DataFrame:
    """Add ``name``: how many rows of the key, up to this one in ``order``, are ``counted`` (default all).

    For keys that may hold any share of the rows.  Rows are dealt out in ranges of (key, order), each
    range counts its own rows, and the totals of a key's earlier ranges are added.  No task holds
    more than one range.  ``keys`` must not be NULL, and ``order`` must tell a key's rows apart.
    The ranges are stored once, since Spark draws their borders from a sample.
    """
    ranged = stored(df.withColumn("_counted", F.lit(1) if counted is None else counted.cast("int"))
                    .repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(*keys, "_range").agg(F.sum("_counted").alias("_total"))
              .select(*keys, "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(*keys, "_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.withColumn(name, F.sum("_counted").over(within)).join(before, [*keys, "_range"])
            .withColumn(name, F.col(name) + F.col("_before")).select(*df.columns, name))


def top_per_key(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column], k: int,
                name: str = "position", offset: int = 0) -> DataFrame:
    """Rows ranked ``offset+1 .. offset+k`` within each key, numbered from ``offset+1``."""
    if k < 0 or offset < 0:
        raise ValueError("k and offset must not be negative")
    ranked = numbered(df, keys, order, name)
    return ranked.filter((F.col(name) > offset) & (F.col(name) <= offset + k))


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int = 0,
         name: str = "position") -> DataFrame:
    """One global page: rows ``offset+1 .. offset+limit`` in ``order`` with their position.

    ``orderBy().offset().limit()`` plans a ``TakeOrderedAndProject``: every
    partition keeps its own top ``offset+limit`` rows and only those meet in one
    task.  The position is then numbered over that bounded page.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    top = df.orderBy(*order).offset(offset).limit(limit) if offset else df.orderBy(*order).limit(limit)
    w = Window.partitionBy(F.lit(0)).orderBy(*order)
    return top.withColumn(name, F.row_number().over(w) + F.lit(offset))


def sort_key(c: ColumnLike, descending: bool = False, nulls_first: bool | None = None) -> list[Column]:
    """Two null-free struct fields that order ``c`` ascending-min-first.

    ``nulls_first`` defaults to PostgreSQL's rule: NULL first when descending,
    last when ascending.  Descending negates, so it applies to numbers; order
    booleans with :func:`bool_first`.
    """
    col = _col(c)
    if nulls_first is None:
        nulls_first = descending
    flag = col.isNotNull() if nulls_first else col.isNull()
    return [flag.cast("int"), -col if descending else col]


def bool_first(c: ColumnLike) -> Column:
    """Sort value putting true before false (NULL handled by :func:`sort_key`)."""
    col = _col(c)
    return F.when(col, F.lit(0)).when(~col, F.lit(1))


def first_per_key(df: DataFrame, keys: Sequence[str], key_fields: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``key_fields`` tuple.

    ``key_fields`` must be null-free (build them with :func:`sort_key`) and end in
    a unique tie-break.  Implemented as ``min(struct(key..., row))``, a hash
    aggregate with partial aggregation, so a hot key is combined map-side.
    """
    payload = [c for c in df.columns]
    packed = F.struct(*[f.alias(f"k{i}") for i, f in enumerate(key_fields)],
                      F.struct(*[F.col(c) for c in payload]).alias("row"))
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(f"_best.row.{c}").alias(c) for c in payload])


def request_order() -> list[Column]:
    """The order requests apply in: event time, then request id."""
    return [F.col("ts").asc(), F.col("request_id").asc()]
