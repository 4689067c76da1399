"""Watchlist replay against a one-request-at-a-time Python model of the rules."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from marketframe.operators import accounts, watchlists
from marketframe.plans import watchlists as jobs
from marketframe.sources.tables import distinct_requests, read_table


def _load(tables: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{tables}/{name}.parquet").to_pandas()


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v))


def _free_users(tables: str) -> set:
    subs = _load(tables, "subscriptions")
    subs = subs[subs["is_active"].isna() | subs["is_active"].eq(True)]
    free = set()
    for uid, g in subs.groupby("user_id"):
        g = g.sort_values(["start_date", "created_at", "plan_id"], ascending=False,
                          na_position="last")
        if str(g.iloc[0]["plan_type"]).strip().upper() == "FREE":
            free.add(uid)
    return free


def model(tables: str):
    free = _free_users(tables)
    listings = _load(tables, "listings")
    known = set(listings["script_id"])
    reqs = _load(tables, "api_requests").drop_duplicates("request_id")
    reqs = reqs[reqs["endpoint"].isin(watchlists.LIST_ENDPOINTS + watchlists.ITEM_ENDPOINTS)]
    reqs = reqs.sort_values(["ts", "request_id"])
    lists: dict[int, dict] = {}
    items: dict[int, dict] = {}
    out: dict[int, tuple] = {}
    for r in reqs.itertuples(index=False):
        uid = None if _missing(r.user_id) else int(r.user_id)
        wid = None if _missing(r.watchlist_id) else int(r.watchlist_id)
        mine = {k: v for k, v in lists.items() if v["owner"] == uid}
        if r.endpoint == "create_watchlist":
            name = None if r.watchlist_name is None else r.watchlist_name.strip()
            if uid is None:
                out[r.request_id] = ("invalid", 0)
            elif name is None or not 1 <= len(name) <= 255:
                out[r.request_id] = ("invalid_name", 0)
            elif uid in free and len(mine) >= 10:
                out[r.request_id] = ("over_quota", 0)
            elif name.lower() in {v["name"].lower() for v in mine.values()}:
                out[r.request_id] = ("duplicate_name", 0)
            else:
                lists[r.request_id] = {"owner": uid, "name": name}
                items[r.request_id] = {}
                out[r.request_id] = ("created", 0)
        elif r.endpoint == "rename_watchlist":
            name = None if r.new_name is None else r.new_name.strip()
            if name is None or not 1 <= len(name) <= 255:
                out[r.request_id] = ("invalid_name", 0)
            elif name.lower() in {v["name"].lower() for v in mine.values()}:
                out[r.request_id] = ("duplicate_name", 0)
            elif wid not in mine:
                out[r.request_id] = ("not_found", 0)
            else:
                lists[wid]["name"] = name
                out[r.request_id] = ("renamed", 0)
        elif r.endpoint == "delete_watchlist":
            if wid in mine:
                del lists[wid]
                out[r.request_id] = ("deleted", 0)
            else:
                out[r.request_id] = ("not_found", 0)
        elif r.endpoint == "add_stock_to_watchlist":
            sid = None if _missing(r.script_id) else int(r.script_id)
            if not wid or not sid:
                out[r.request_id] = ("invalid_id", 0)
            elif wid not in mine:
                out[r.request_id] = ("not_found", 0)
            elif uid in free and len(items[wid]) >= 20:
                out[r.request_id] = ("over_quota", 0)
            elif sid not in known:
                out[r.request_id] = ("unknown_listing", 0)
            elif sid in items[wid]:
                out[r.request_id] = ("duplicate", 0)
            else:
                items[wid][sid] = r.ts
                out[r.request_id] = ("added", 0)
        elif r.endpoint == "delete_stock_from_watchlist":
            sid = None if _missing(r.script_id) else int(r.script_id)
            if wid not in mine:
                out[r.request_id] = ("not_found", 0)
            elif sid not in items[wid]:
                out[r.request_id] = ("not_in_list", 0)
            else:
                del items[wid][sid]
                out[r.request_id] = ("removed", 0)
        else:
            body = None if _missing(r.body_user_id) else int(r.body_user_id)
            ids = r.script_ids
            if body is None or body != uid:
                out[r.request_id] = ("forbidden", 0)
            elif ids is None or len(ids) == 0:
                out[r.request_id] = ("invalid", 0)
            elif wid not in mine:
                out[r.request_id] = ("not_found", 0)
            else:
                logged = {int(s) for s in ids if not _missing(s) and int(s) in items[wid]}
                for s in logged:
                    del items[wid][s]
                out[r.request_id] = ("removed" if logged else "not_in_list", len(logged))
    final = {(w, s, lists[w]["owner"], lists[w]["name"], pd.Timestamp(t).to_pydatetime())
             for w in lists for s, t in items[w].items()}
    return out, final, lists


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_model(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    want_out, want_items, want_lists = model(tables)
    requests = distinct_requests(read_table(spark, tables, "api_requests"))
    result = watchlists.replay(requests, read_table(spark, tables, "listings"),
                               accounts.free_users(read_table(spark, tables, "subscriptions")))
    got_out = {r["request_id"]: (r["outcome"], 0) for r in result["list_outcomes"].collect()}
    got_out.update({r["request_id"]: (r["outcome"], r["removed_count"])
                    for r in result["item_outcomes"].collect()})
    diff = {k: (got_out.get(k), v) for k, v in want_out.items() if got_out.get(k) != v}
    assert not diff, list(diff.items())[:10]
    assert len(got_out) == len(want_out)
    got_items = {(r["watchlist_id"], r["script_id"], r["user_id"], r["watchlist_name"],
                  r["added_date"].replace(tzinfo=None)) for r in result["items"].collect()}
    want_items = {(w, s, u, n, t.replace(tzinfo=None)) for w, s, u, n, t in want_items}
    assert got_items == want_items
    assert {r["watchlist_id"] for r in result["lists"].collect()} == set(want_lists)


def test_job_writes_and_returns_items(spark, small_dir, scratch):
    out = f"{scratch}/watchlists-job"
    items = jobs.watchlist_replay(spark, small_dir, out)
    assert items.count() > 0
    history = spark.read.parquet(f"{out}/history")
    assert set(r["action"] for r in history.select("action").distinct().collect()) <= {
        "added", "removed"}


def test_views_over_the_final_state(spark, small_dir):
    _, want_items, want_lists = model(small_dir)
    requests = distinct_requests(read_table(spark, small_dir, "api_requests"))
    listings = read_table(spark, small_dir, "listings")
    result = watchlists.replay(requests, listings,
                               accounts.free_users(read_table(spark, small_dir, "subscriptions")))
    lists = watchlists.user_watchlists(result["lists"]).collect()
    assert {r["watchlist_id"] for r in lists} == set(want_lists)
    for r in lists:
        assert r["watchlist_name"] == want_lists[r["watchlist_id"]]["name"]
    per_user: dict = {}
    for r in lists:
        per_user.setdefault(r["user_id"], []).append((r["position"], r["created_at"],
                                                      r["watchlist_id"]))
    for rows in per_user.values():
        rows.sort()
        assert [p for p, _, _ in rows] == list(range(1, len(rows) + 1))
        assert all((a[1], -a[2]) >= (b[1], -b[2]) for a, b in zip(rows, rows[1:]))
    popularity = {r["script_id"]: (r["lists"], r["users"])
                  for r in watchlists.watchlist_popularity(result["items"]).collect()}
    expect: dict = {}
    for w, s, u, _, _ in want_items:
        expect.setdefault(s, (set(), set()))
        expect[s][0].add(w)
        expect[s][1].add(u)
    assert popularity == {s: (len(ws), len(us)) for s, (ws, us) in expect.items()}
    flags = jobs.flag_watchlisted(spark, small_dir)
    held = {(w, s) for w, s, _, _, _ in want_items}
    rows = flags.collect()
    assert len(rows) == 20 * len(want_lists)
    assert all(r["watchlist_status"] == ((r["watchlist_id"], r["script_id"]) in held) for r in rows)


def test_contents_match_model_items(spark, small_dir):
    _, want_items, _ = model(small_dir)
    listings = _load(small_dir, "listings").set_index("script_id")
    got = jobs.watchlist_contents(spark, small_dir).collect()
    kept = [(w, s, t) for w, s, _, _, t in want_items if s in listings.index]
    assert len(got) == len(kept)
    by_list: dict = {}
    for w, s, t in kept:
        by_list.setdefault(w, []).append((-pd.Timestamp(t).value, s))
    for r in got:
        order = sorted(by_list[r["watchlist_id"]])
        assert r["total_count"] == len(order)
        assert order[r["position"] - 1][1] == r["script_id"]
        name = listings.loc[r["script_id"], "companyname"]
        assert r["companyname"] == ("" if name is None else name)


SQL_CASES = {
    "watchlist_replay": (jobs.watchlist_replay, watchlists.WATCHLIST_REPLAY_SQL),
    "create_watchlists": (jobs.create_watchlists, watchlists.CREATE_WATCHLISTS_SQL),
    "rename_watchlists": (jobs.rename_watchlists, watchlists.RENAME_WATCHLISTS_SQL),
    "delete_watchlists": (jobs.delete_watchlists, watchlists.DELETE_WATCHLISTS_SQL),
    "add_watchlist_items": (jobs.add_watchlist_items, watchlists.ADD_WATCHLIST_ITEMS_SQL),
    "remove_watchlist_item": (jobs.remove_watchlist_item, watchlists.REMOVE_WATCHLIST_ITEM_SQL),
    "remove_watchlist_items_audited": (jobs.remove_watchlist_items_audited,
                                       watchlists.REMOVE_WATCHLIST_ITEMS_AUDITED_SQL),
    "user_watchlists": (jobs.user_watchlists, watchlists.USER_WATCHLISTS_SQL),
    "watchlist_contents": (jobs.watchlist_contents, watchlists.WATCHLIST_CONTENTS_SQL),
    "watchlist_pages": (jobs.watchlist_pages, watchlists.WATCHLIST_PAGES_SQL),
    "watchlist_popularity": (jobs.watchlist_popularity, watchlists.WATCHLIST_POPULARITY_SQL),
    "flag_watchlisted": (jobs.flag_watchlisted, watchlists.FLAG_WATCHLISTED_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    from conftest import assert_same_rows
    job, sql = SQL_CASES[name]
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables), sql, tables)
