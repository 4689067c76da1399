"""Values at the edges of their types: ids beyond 2^53, very long version parts, JSON with leftovers."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.fold import ordered_fold
from marketframe.functions.text import strict_json, version_literal, version_parts
from marketframe.operators import companies
from marketframe.plans import activity, market
from tests.conftest import assert_same_rows


def test_fold_keeps_large_ids_beside_nulls(spark):
    class Echo:
        def __init__(self, key):
            self.key = key

        def step(self, row):
            return [(row.user, row.item, sum(x or 0 for x in row.items_ or []))]

        def finish(self):
            return []

    big = 2 ** 60 + 1
    rows = [(1, big, [big, None]), (1, None, None), (2, 5, [7])]
    df = spark.createDataFrame(rows, "user long, item long, items_ array<long>")
    out = T.StructType([T.StructField(n, T.LongType()) for n in ("user", "item", "total")])
    got = {(r.user, r.item, r.total) for r in ordered_fold(df, "user", ["item"], Echo, out).collect()}
    assert got == {(1, big, big), (1, None, 0), (2, 5, 7)}


def test_versions_of_any_length_compare(spark):
    texts = ["9" * 39, "0010", "4.1", "4.1.0", "3.x", "", "3.9"]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(
        "v", (version_parts(F.col("v")) > version_literal("3.10")).alias("newer")).collect()
    assert {r.v: r.newer for r in rows} == {
        "9" * 39: True, "0010": True, "4.1": True, "4.1.0": True, "3.x": None, "": None, "3.9": False}


def test_json_with_anything_after_the_value_is_refused(spark):
    good = ['{"a":1}', ' [1, 2] ', '"x"', "3"]
    bad = ['{"a":1} xyz', '{"a":1} {"b":2}', "1, 2", "1], [2", '1, "v":2', "", "{"]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t for r in df.where(strict_json(F.col("t")).isNotNull()).collect()}
    assert got == set(good)


def test_endpoint_filter_reaches_the_scan(spark, small_dir):
    plan = activity.add_bookmarks(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert any("endpoint" in line for line in plan.splitlines() if "PushedFilters" in line)


def test_sector_valuation_matches_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(market.sector_valuation(spark, folder), companies.SECTOR_VALUATION_SQL, folder)
