"""Ordered per-key state machines over sorted partitions.

Some request rules depend on the outcome of every earlier request of the same
key (a list name freed by a rename, an item quota filled by accepted adds).
Such a rule is a fold: rows are hash-partitioned by key, sorted by key and
time inside each partition, and streamed through ``mapInPandas`` in Arrow
batches.  Only the current key's state is held, never a whole group, so a
key with a third of all rows needs no more memory than a small one; it does
run in one task, as an order-dependent rule must.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class KeyState(Protocol):
    def step(self, row: Any) -> list[tuple]:
        """Rows emitted for one input row."""

    def finish(self) -> list[tuple]:
        """Rows emitted after the key's last input row."""


def ordered_fold(df: DataFrame, key: str, order: Sequence[str],
                 new_state: Callable[[Any], KeyState], schema: T.StructType,
                 partitions: int | None = None) -> DataFrame:
    """Run ``new_state(key)`` over each key's rows in ``order``; return the emitted rows.

    ``key`` must not be NULL.  ``partitions`` defaults to the session's shuffle
    partition count.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = schema.names
    long_out = {f.name for f in schema.fields if isinstance(f.dataType, T.LongType)}
    longs = [f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType)]
    long_lists = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.LongType)]

    # pandas turns a bigint column with NULLs into floats, which round ids above 2^53.  So ids
    # cross as text, and are Python integers on either side.
    def integers(batch: pd.DataFrame) -> pd.DataFrame:
        exact = {c: pd.Series([None if v is None else int(v) for v in batch[c]], dtype=object) for c in longs}
        exact |= {c: pd.Series([None if v is None else [None if x is None else int(x) for x in v]
                                for v in batch[c]], dtype=object) for c in long_lists}
        return batch.assign(**exact)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        columns = {n: list(values) for n, values in zip(names, zip(*rows))}
        return pd.DataFrame({n: pd.Series([None if is_missing(x) else int(x) for x in v], dtype=object)
                             if n in long_out else v for n, v in columns.items()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state = None
        for batch in batches:
            out: list[tuple] = []
            for row in integers(batch).itertuples(index=False):
                k = getattr(row, key)
                if state is None or k != current:
                    if state is not None:
                        out.extend(state.finish())
                    current, state = k, new_state(k)
                out.extend(state.step(row))
            if out:
                yield frame(out)
        if state is not None:
            tail = state.finish()
            if tail:
                yield frame(tail)

    ordered = df.repartition(n, key).sortWithinPartitions(key, *order)
    as_text = ({c: F.col(c).cast("string") for c in longs}
               | {c: F.col(c).cast("array<string>") for c in long_lists})
    return ordered.withColumns(as_text).mapInPandas(run, schema)


def is_missing(value: Any) -> bool:
    return value is None or (isinstance(value, float) and value != value)
