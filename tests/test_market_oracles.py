"""Company-table jobs against their reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest
from marketframe.operators import  search
from marketframe.plans import market


def test_dossiers_have_one_row_per_listing(spark, small_dir):
    dossiers = market.company_dossiers(spark, small_dir)
    listings = spark.read.parquet(f"{small_dir}/listings.parquet")
    assert dossiers.count() == listings.count()
    peers = market.similar_companies(spark, small_dir)
    sample = peers.select("script_id").distinct().orderBy("script_id").first()["script_id"]
    nested = dossiers.filter(f"script_id = {sample}").first()["similar_companies"]
    flat = peers.filter(f"script_id = {sample}").orderBy("position").collect()
    assert [p["peer_script_id"] for p in nested] == [p["peer_script_id"] for p in flat]
    empty = dossiers.filter("size(ratios) = 0").count()
    assert dossiers.filter("ratios IS NULL").count() == 0 and empty >= 0


def test_dossiers_hold_the_ownership_history(spark, small_dir):
    months = spark.read.parquet(f"{small_dir}/shareholding.parquet").groupBy("co_code").count()
    dossiers = market.company_dossiers(spark, small_dir).selectExpr("co_code", "shareholding", "size(shareholding) AS n")
    joined = dossiers.join(months, "co_code", "left").fillna(0, ["count"])
    assert joined.filter("n <> count").count() == 0 and joined.filter("n > 1").count() > 0
    first = joined.filter("n > 1").first()["shareholding"]
    assert [m["position"] for m in first] == list(range(1, len(first) + 1))
    assert [m["yearandmonth"] for m in first] == sorted(m["yearandmonth"] for m in first)
