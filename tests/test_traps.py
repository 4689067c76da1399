"""Hand-computed cases for the rules most easily misread.

All rows here are made up for the test; columns not named are NULL.
"""

from __future__ import annotations

import hashlib
import hmac
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from marketframe.functions.text import hmac_sha256_hex
from marketframe.operators import (
    accounts, billing, bookmarks, companies, engagement, investors, screens, search,
    watchlists,
)
from marketframe.sources.tables import TABLE_SCHEMAS

UTC = timezone.utc
T0 = datetime(2025, 3, 1, 12, 0, tzinfo=UTC)


def table(spark, name, rows):
    """A table with the declared schema; each row is a dict of the columns it sets."""
    schema = TABLE_SCHEMAS[name]
    data = []
    for row in rows:
        values = []
        for field in schema.fields:
            v = row.get(field.name)
            if isinstance(v, (int, float)) and field.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def requests(spark, rows):
    return table(spark, "api_requests", rows)


def test_unusual_volume_orders_null_ratio_first(spark):
    rows = [dict(script_id=i + 1, latest_price=10, volume=v, volume_moving_average=a)
            for i, (v, a) in enumerate([(200, 100), (500, 0), (199, 100), (900, None)])]
    got = screens.screen_unusual_volume(table(spark, "listings", rows), min_volume=100)
    assert [(r["volume"], r["ratio"]) for r in got.orderBy("position").collect()] == [
        (500, None), (200, 2.0)]


def test_52_week_high_includes_exactly_one_year(spark):
    as_of = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [dict(script_id=1, companyname="A", latest_price=10, alltime_high=10,
                 alltime_high_date=datetime(2025, 1, 1, tzinfo=UTC)),
            dict(script_id=2, companyname="B", latest_price=10, alltime_high=10,
                 alltime_high_date=datetime(2024, 12, 31, 23, 59, 59, tzinfo=UTC))]
    got = screens.screen_high_52(table(spark, "listings", rows), as_of)
    assert [r["script_id"] for r in got.collect()] == [1]


def test_underscore_in_a_term_is_a_wildcard(spark):
    rows = [dict(script_id=1, companyname="ABC", exchange="NSE", latest_price=1, market_cap=5,
                 company_size="Small Cap")]
    got = search.search_listings(table(spark, "listings", rows), search.search_terms(spark, ["a_c"]))
    assert [r["script_id"] for r in got.collect()] == [1]


def test_analysis_decoding(spark):
    rows = [(1, '{"a":1}'), (2, '"{\\"a\\":1}"'), (3, '"hi"'), (4, "{x"), (5, None), (6, "null"),
            (7, "  [1, 2] ")]
    df = spark.createDataFrame(rows, "co_code long, analysis_json string")
    got = {r["co_code"]: r["analysis"] for r in companies.decode_analysis(df).collect()}
    assert got == {1: '{"a":1}', 2: '{"a":1}', 3: None, 4: None, 5: None, 6: None, 7: "[1, 2]"}


def test_holder_order_puts_unknown_last_or_first(spark):
    rows = [dict(co_code=1, Investor=n, PortfolioValueInCr=v)
            for n, v in [("a", 5), ("b", None), ("c", 9)]]
    holdings = table(spark, "holdings", rows)
    top = companies.top_shareholders(holdings).orderBy("position").collect()
    assert [r["PortfolioValueInCr"] for r in top] == [9.0, 5.0, None]
    listings = table(spark, "listings", [dict(script_id=7, co_code=1)])
    inv = investors.company_investors(listings, holdings).orderBy("position").collect()
    assert [r["PortfolioValueInCr"] for r in inv] == [None, 9.0, 5.0]
    assert inv[0]["total_holdings"] == 3


def test_nearest_peers_break_ties_by_company(spark):
    rows = [dict(script_id=100, co_code=100, sector="S", market_cap=100, exchange="NSE")]
    rows += [dict(script_id=i, co_code=i, sector="S", market_cap=90, exchange="NSE")
             for i in (17, 3, 11, 5, 29, 2, 23, 13)]
    got = companies.similar_companies(table(spark, "listings", rows)).filter("script_id = 100")
    assert [r["peer_co_code"] for r in got.orderBy("position").collect()] == [2, 3, 5, 11, 13]


def test_leaderboard_keeps_unrounded_sums_above_one(spark):
    rows = [dict(co_code=1, Investor=n, InvestorType="FII", PortfolioValueInCr=v)
            for n, v in [("x", 1.000), ("y", 1.004), ("z", 1.005)]]
    got = investors.investor_leaderboard_with_totals(table(spark, "holdings", rows), ["FII"])
    assert [(r["Investor"], str(r["total_value"])) for r in got.orderBy("position").collect()] == [
        ("z", "1.01"), ("y", "1.00")]


def test_portfolio_total_counts_unlisted_companies(spark):
    holdings = table(spark, "holdings", [dict(co_code=1, Investor="Q", PortfolioValueInCr=3),
                                         dict(co_code=2, Investor="q", PortfolioValueInCr=4)])
    listings = table(spark, "listings", [dict(script_id=10, co_code=1)])
    got = investors.investor_portfolios(holdings, listings).collect()
    assert [(r["co_code"], r["total_holdings"]) for r in got] == [(1, 2)]


def test_investor_search_rounds_half_even_and_cuts_at_the_fetch(spark):
    rows = [dict(co_code=1, Investor="Alpha Fund", PortfolioValueInCr=2.5),
            dict(co_code=2, Investor="Beta Fund", PortfolioValueInCr=3.5)]
    got = investors.search_investors(table(spark, "holdings", rows),
                                     search.search_terms(spark, ["fund"]))
    assert sorted(r["rounded_value"] for r in got.collect()) == [2, 4]
    crowd = [dict(co_code=i, Investor="Big Fund", PortfolioValueInCr=1000 + i) for i in range(100)]
    crowd.append(dict(co_code=999, Investor="Small Fund", PortfolioValueInCr=5))
    got = investors.search_investors(table(spark, "holdings", crowd),
                                     search.search_terms(spark, ["fund"])).collect()
    assert [r["Investor"] for r in got] == ["Big Fund"]


def _replay(spark, rows, free_users=(), max_items=20):
    free = spark.createDataFrame([(u,) for u in free_users], "user_id long")
    listings = table(spark, "listings", [dict(script_id=s, co_code=s, latest_price=s)
                                         for s in (1, 2, 3)])
    return watchlists.replay(requests(spark, rows), listings, free, max_items=max_items)


def test_rename_to_other_case_clashes_and_quota_counts_items(spark):
    rows = [dict(request_id=10, ts=T0, user_id=1, endpoint="create_watchlist",
                 watchlist_name=" Tech "),
            dict(request_id=11, ts=T0 + timedelta(seconds=1), user_id=1,
                 endpoint="rename_watchlist", watchlist_id=10, new_name="TECH"),
            dict(request_id=12, ts=T0 + timedelta(seconds=2), user_id=1,
                 endpoint="add_stock_to_watchlist", watchlist_id=10, script_id=1)]
    for i, sid in enumerate([1, 2, 2, 3]):
        rows.append(dict(request_id=20 + i, ts=T0 + timedelta(minutes=1 + i), user_id=1,
                         endpoint="add_stock_to_watchlist", watchlist_id=10, script_id=sid))
    out = _replay(spark, rows, free_users=[1], max_items=2)
    got = {r["request_id"]: r["outcome"] for r in out["item_outcomes"].collect()}
    got.update({r["request_id"]: r["outcome"] for r in out["list_outcomes"].collect()})
    assert got[11] == "duplicate_name"
    assert [got[20 + i] for i in range(4)] == ["duplicate", "added", "over_quota", "over_quota"]


def test_holding_days_round_down(spark):
    added = datetime(2025, 5, 1, 23, 0, tzinfo=UTC)
    rows = [dict(request_id=1, ts=added - timedelta(hours=1), user_id=4,
                 endpoint="create_watchlist", watchlist_name="L"),
            dict(request_id=2, ts=added, user_id=4, endpoint="add_stock_to_watchlist",
                 watchlist_id=1, script_id=2),
            dict(request_id=3, ts=added + timedelta(hours=2), user_id=4,
                 endpoint="delete_stocks_from_watchlist", watchlist_id=1, body_user_id=4,
                 script_ids=[2, 2, 3])]
    out = _replay(spark, rows)
    removed = out["history"].filter("action = 'removed'").collect()
    assert [(r["script_id"], r["holding_duration_days"]) for r in removed] == [(2, 0)]
    bulk = out["item_outcomes"].filter("request_id = 3").first()
    assert (bulk["outcome"], bulk["removed_count"]) == ("removed", 1)


def test_top_scanners_page_before_catalog_join(spark):
    pairs = spark.createDataFrame([(u, s, T0) for u, s in [(1, 7), (2, 7), (3, 7), (1, 8), (2, 8),
                                                           (1, 9)]],
                                  "user_id long, scanner_id long, created_at timestamp")
    catalog = spark.createDataFrame([(8, "Breakouts"), (9, "Gaps")], "scanner_id long, name string")
    got = bookmarks.top_scanner_rows(pairs, catalog, limit=2).collect()
    assert [r["scanner_id"] for r in got] == [8]


def test_recent_views_keep_latest_per_listing(spark):
    views = table(spark, "view_events", [
        dict(request_id=i + 1, ts=T0 + timedelta(minutes=i), user_id=1, script_id=s)
        for i, s in enumerate([1, 2, 1, 3])])
    listings = table(spark, "listings", [dict(script_id=s, co_code=s) for s in (1, 2, 3)])
    got = engagement.record_views(views, listings, n=2).orderBy("position").collect()
    assert [r["script_id"] for r in got] == [3, 1]


def _plans_and_promos(spark):
    plans = table(spark, "plans", [dict(id=1, plan_name="ANNUAL", price_before_tax=999,
                                        duration_days=365, device_type="Others", is_active=True)])
    window = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 12, 31, tzinfo=UTC))
    promos = table(spark, "promo_codes", [
        dict(promocode=c, status="active", promocode_type=t, promocode_value=v,
             valid_from=window[0], valid_to=window[1])
        for c, t, v in [("F100", "flat_discount", 100), ("P15", "percent_discount", 15),
                        ("F2000", "flat_discount", 2000)]])
    return plans, promos


def test_price_quotes_follow_binary_floats(spark):
    plans, promos = _plans_and_promos(spark)
    reqs = requests(spark, [dict(request_id=i + 1, ts=T0, endpoint="apply_promocode", plan_id=1,
                                 promocode=c, plan_type="ANNUAL")
                            for i, c in enumerate([None, "F100", "P15", "F2000"])])
    got = {r["request_id"]: (r["discount_amount"], r["gst"], r["final_price"])
           for r in billing.price_quotes(reqs, plans, promos).collect()}
    assert got == {1: (0, 179, 1178), 2: (100, 161, 1060), 3: (149, 152, 1001), 4: (2000, 0, 0)}


def test_signature_matches_python_hmac(spark):
    df = spark.createDataFrame([("order_1", "pay_1")], "o string, p string")
    got = df.select(hmac_sha256_hex("fixture-key",
                                    F.concat("o", F.lit("|"), "p"))).first()[0]
    assert got == hmac.new(b"fixture-key", b"order_1|pay_1", hashlib.sha256).hexdigest()
    assert got.startswith("016092a0")


def test_two_payments_leave_only_the_later_active(spark):
    plans, _ = _plans_and_promos(spark)
    subs = table(spark, "subscriptions", [dict(user_id=5, plan_type="FREE", start_date=T0.date(),
                                               created_at=T0, is_active=None)])
    posted = spark.createDataFrame(
        [("p1", 5, 1, T0 + timedelta(days=1)), ("p2", 5, 1, T0 + timedelta(days=2))],
        "payment_id string, user_id long, plan_id long, ts timestamp")
    rows = billing.roll_subscriptions(subs, posted, plans).collect()
    assert sorted((r["payment_id"] or "", r["is_active"]) for r in rows) == [
        ("", False), ("p1", False), ("p2", True)]


def test_passcode_attempts(spark):
    reqs = requests(spark, [
        dict(request_id=1, ts=T0, endpoint="generate_otp", email="a@x.io", otp="123456"),
        dict(request_id=2, ts=T0 + timedelta(seconds=10), endpoint="verify_otp", email="A@x.io",
             otp=" 123456 "),
        dict(request_id=3, ts=T0 + timedelta(seconds=20), endpoint="verify_otp", email="a@x.io",
             otp="123456"),
        dict(request_id=4, ts=T0 + timedelta(seconds=300), endpoint="verify_otp", email="b@x.io",
             otp="123456")])
    users = table(spark, "app_users", [])
    sends = accounts.throttle_passcode_requests(reqs, users)
    got = {r["request_id"]: r["outcome"]
           for r in accounts.audit_passcode_attempts(reqs, sends).collect()}
    assert got == {2: "pass", 3: "fail", 4: "fail"}


def test_app_versions_compare_as_integer_tuples(spark):
    bounds = {"android": ("1.2.0", "1.10.0"), "ios": ("1.2.0", "1.10.0")}
    reqs = requests(spark, [dict(request_id=i + 1, ts=T0, endpoint="social_login",
                                 platform="Google", appversion=v)
                            for i, v in enumerate(["1.2", "1.9.0", "1.10.0", "1.x"])])
    got = [r["update_type"] for r in
           accounts.classify_app_versions(reqs, bounds).orderBy("request_id").collect()]
    assert got == ["ForceUpdate", "NormalUpdate", "None", "invalid"]


def test_watchlist_contents_sort_and_pages(spark):
    listings = table(spark, "listings", [
        dict(script_id=1, co_code=1, companyname="B", sectorname="IT", latest_price=5),
        dict(script_id=2, co_code=2, companyname=None, sectorname="it", latest_price=None),
        dict(script_id=3, co_code=3, companyname="A", sectorname="Banks", latest_price=7)])
    items = spark.createDataFrame(
        [(1, 1, 10.0, T0), (1, 2, None, T0 + timedelta(days=1)), (1, 3, 30.0, T0),
         (2, 9, 1.0, T0)],
        "watchlist_id long, script_id long, added_price double, added_date timestamp")
    by_price = watchlists.watchlist_contents(items, listings, sort_by="latest_price",
                                             order="desc").orderBy("position").collect()
    assert [r["script_id"] for r in by_price] == [2, 3, 1]
    assert by_price[0]["companyname"] == "" and by_price[0]["latest_price"] == 0.0
    it_only = watchlists.watchlist_contents(items, listings, sector="IT").collect()
    assert sorted(r["script_id"] for r in it_only) == [1, 2]
    page2 = watchlists.watchlist_contents(items, listings, page=2, limit=2)
    assert [(r["position"], r["total_count"]) for r in page2.collect()] == [(3, 3)]
    lists = spark.createDataFrame([(1,), (2,)], "watchlist_id long")
    pages = {r["watchlist_id"]: (r["total_pages"], r["has_next_page"], r["has_prev_page"])
             for r in watchlists.watchlist_pages(lists, page2, 2, 2).collect()}
    assert pages == {1: (2, False, True), 2: (1, False, True)}
