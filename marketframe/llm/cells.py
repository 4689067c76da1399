"""Comparing all members of a bucket with each other, in groups of bounded size.

A bucket is dealt out in cells, and each pair of cells meets in a group of its own.  A bucket that
holds a third of all rows is thus spread over many tasks, and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GROUP = ["key", "low", "high"]


def deal(places: DataFrame, sizes: DataFrame, member: str, size: int) -> DataFrame:
    """Add ``part``, a member's cell, and the groups (key, low, high) where that cell meets others.

    ``sizes`` has (key, n) for the buckets to compare; a cell holds about ``size`` members.
    """
    return (places.join(sizes.select("key", F.ceil(F.col("n") / size).cast("int").alias("parts")), "key")
            .withColumn("part", F.pmod(F.xxhash64(member), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))


def compare(rows: DataFrame, function: Callable[[pd.DataFrame], pd.DataFrame], schema: str | StructType) -> DataFrame:
    """Apply ``function`` to every group of two rows or more, streaming over sorted partitions."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut = (rows[GROUP] != rows[GROUP].shift()).any(axis=1).to_numpy().nonzero()[0]
            rest = rows.iloc[cut[-1]:] if len(cut) else rows
            out = [function(rows.iloc[a:b]) for a, b in zip(cut, cut[1:]) if b - a > 1]
            if out:
                yield pd.concat(out)
        if rest is not None and len(rest) > 1:
            yield function(rest)

    return rows.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(run, schema)
