"""Approximate counts stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from conftest import duck
from marketframe.plans import activity, market


def _within(est: int, exact: int, rel: float, small: int, small_abs: int) -> bool:
    if exact < small:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_active_users(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    got = {r["event_date"]: (r["events"], r["users"])
           for r in activity.approx_daily_active_users(spark, tables).collect()}
    want = duck(tables).execute("""
        WITH e AS (SELECT request_id, ts, user_id FROM view_events WHERE user_id IS NOT NULL
                   UNION ALL SELECT request_id, ts, user_id FROM api_requests WHERE user_id IS NOT NULL)
        SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE), COUNT(DISTINCT request_id), COUNT(DISTINCT user_id)
        FROM e GROUP BY 1""").fetchall()
    assert len(got) == len(want)
    for day, events, users in want:
        assert got[day][0] == events
        assert _within(got[day][1], users, 0.02, 100, 2), (day, got[day], users)


def test_distinct_viewers_and_investor_reach(spark, small_dir):
    con = duck(small_dir)
    views = {r["script_id"]: (r["views"], r["viewers"])
             for r in activity.approx_distinct_viewers(spark, small_dir).collect()}
    for sid, n, users in con.execute("""
            SELECT script_id, COUNT(DISTINCT request_id), COUNT(DISTINCT user_id) FROM view_events
            WHERE user_id IS NOT NULL GROUP BY 1""").fetchall():
        assert views[sid][0] == n and _within(views[sid][1], users, 0.05, 40, 2)
    reach = {r["co_code"]: (r["holding_rows"], r["investors"])
             for r in market.approx_investor_reach(spark, small_dir).collect()}
    for co, rows, investors in con.execute("""
            SELECT co_code, COUNT(*), COUNT(DISTINCT lower(trim(Investor))) FROM holdings
            GROUP BY 1""").fetchall():
        assert reach[co][0] == rows and _within(reach[co][1], investors, 0.05, 40, 2)


def test_holding_quantiles_rank_error(spark, small_dir):
    import math
    con = duck(small_dir)
    got = {r["investor_type"]: r for r in market.approx_holding_quantiles(spark, small_dir).collect()}
    groups = con.execute("""
        SELECT upper(trim(InvestorType)), list(CAST(PortfolioValueInCr AS DOUBLE) ORDER BY PortfolioValueInCr)
        FROM holdings WHERE InvestorType IS NOT NULL AND PortfolioValueInCr IS NOT NULL GROUP BY 1""").fetchall()
    for kind, values in groups:
        n = len(values)
        assert got[kind]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[kind][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
