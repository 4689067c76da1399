"""Counting through keys of any size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketframe.functions.ordering import running_count


@pytest.fixture
def many_ranges(spark):
    """Keep every range apart; Spark would join such small ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("descending", [False, True])
def test_running_count_across_ranges(spark, many_ranges, descending):
    rng = random.Random(5)
    rows = [("hot" if i % 3 else f"k{i % 7}", rng.choice([None, *range(40)]), i, i % 2 == 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id long, wanted boolean")
    first = F.col("v").desc_nulls_first() if descending else F.col("v").asc_nulls_last()
    got = running_count(df, ["k"], [first, F.col("id").asc()], "n", F.col("wanted"))
    assert got.columns == ["k", "v", "id", "wanted", "n"]
    have = {r["id"]: r["n"] for r in got.collect()}

    def place(r):
        v = 99 if r[1] is None else r[1]
        return r[0], -v if descending else v, r[2]

    want, key, n = {}, None, 0
    for r in sorted(rows, key=place):
        n = (0 if r[0] != key else n) + r[3]
        key, want[r[2]] = r[0], n
    assert have == want


def test_running_count_of_nothing(spark):
    assert running_count(spark.createDataFrame([], "k string, v int"), ["k"], [F.col("v").asc()], "n").collect() == []
