"""Physical plans: no cartesian products or row-at-a-time Python, filters reach the scan."""

from __future__ import annotations

import pytest

from marketframe.plans import activity, market


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                              "formatted")


def test_screen_pushes_filters_and_prunes_columns(spark, small_dir):
    plan = _plan(market.screen_gainers(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "IsNotNull(latest_price)" in pushed and "GreaterThan(changed_percentage" in pushed
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "market_cap" not in schema and "sectorname" not in schema


def test_top_k_per_key_is_cut_before_the_shuffle(spark, small_dir):
    plan = _plan(market.top_shareholders(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_small_groups_get_small_sketches(spark, small_dir):
    for job in (activity.approx_distinct_viewers, market.approx_investor_reach):
        plan = _plan(job(spark, small_dir))
        assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_sessions_are_put_together_without_joining_the_views(spark, small_dir):
    assert "Join" not in _plan(activity.view_sessions(spark, small_dir))
