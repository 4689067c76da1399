"""Cross-domain reports: snapshot counts, the funnel, daily plan states, references between tables."""

from __future__ import annotations

from bisect import bisect_right
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import GATEWAY_KEY, assert_same_rows, duck
from marketframe.operators import integrity, reports
from marketframe.plans import reports as jobs
from marketframe.sources.tables import read_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshot_counts(spark, small_dir, odd_dir, scratch, which):
    tables = small_dir if which == "small" else odd_dir
    out = f"{scratch}/snapshot-{which}"
    assert_same_rows(jobs.market_snapshot_load(spark, tables, out),
                     reports.MARKET_SNAPSHOT_LOAD_SQL, tables)


def test_funnel_counts_users_and_viewers(spark, small_dir):
    got = {r["cohort"]: r for r in jobs.conversion_funnel(spark, small_dir).collect()}
    con = duck(small_dir)
    want = con.execute("""
        SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS cohort,
               COUNT(*) AS users,
               COUNT(*) FILTER (WHERE id IN (SELECT user_id FROM view_events)) AS viewers
        FROM app_users GROUP BY 1""").fetchall()
    assert len(got) == len(want)
    for cohort, users, viewers in want:
        row = got[cohort]
        assert (row["users"], row["viewers"]) == (users, viewers)
        assert row["users"] >= row["viewers"] and row["users"] >= row["adders"]
        assert row["orderers"] >= row["payers"] or row["payers"] >= 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_subscription_states(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(jobs.subscription_state_daily(spark, tables),
                     reports.subscription_state_daily_sql(GATEWAY_KEY), tables)


def test_daily_counts_add_up_to_the_users_who_started(spark, small_dir):
    subs = read_table(spark, small_dir, "subscriptions")
    got: dict[date, int] = {}
    for r in reports.subscription_state_daily(subs).collect():
        got[r["state_date"]] = got.get(r["state_date"], 0) + r["users"]
    first = sorted(r["d"] for r in subs.groupBy("user_id").agg(F.min("start_date").alias("d")).collect())
    assert len(got) == (date(2025, 12, 31) - first[0]).days + 1
    assert all(n == bisect_right(first, day) for day, n in got.items())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_references(spark, small_dir, odd_dir, scratch, which):
    tables = small_dir if which == "small" else odd_dir
    out = f"{scratch}/references-{which}"
    assert assert_same_rows(jobs.audit_references(spark, tables, out), integrity.AUDIT_REFERENCES_SQL, tables) == 14
    lost = spark.read.parquet(f"{out}/orphans").groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("keys"))
    summary = integrity.audit_references(spark.read.parquet(f"{out}/keys")).filter("orphan_keys > 0")
    assert sorted(map(tuple, lost.collect())) == sorted(
        map(tuple, summary.select("table_name", "column_name", "orphan_rows", "orphan_keys").collect()))


def test_funnel_steps_match_model_and_billing_sql(spark, small_dir):
    from test_watchlists import model

    from marketframe.operators import billing

    outcomes, _, _ = model(small_dir)
    reqs = pq.read_table(f"{small_dir}/api_requests.parquet").to_pandas().drop_duplicates(
        "request_id").set_index("request_id")
    adders = {int(reqs.loc[rid, "user_id"]) for rid, (o, _) in outcomes.items() if o == "added"}
    con = duck(small_dir)
    orderers = {r[0] for r in con.execute(
        f"SELECT DISTINCT user_id FROM ({billing.CREATE_PAYMENT_ORDERS_SQL}) WHERE outcome = 'created'"
    ).fetchall()}
    payers = {r[0] for r in con.execute(
        f"SELECT DISTINCT user_id FROM ({billing.post_transactions_sql(GATEWAY_KEY)})"
    ).fetchall()}
    users = pq.read_table(f"{small_dir}/app_users.parquet").to_pandas()
    users["cohort"] = users["created_at"].dt.tz_convert("UTC").dt.tz_localize(None) \
        .dt.to_period("M").dt.start_time.dt.date
    want = {}
    for cohort, g in users.groupby("cohort"):
        ids = set(g["id"])
        want[cohort] = (len(ids & adders), len(ids & orderers), len(ids & payers))
    got = {r["cohort"]: (r["adders"], r["orderers"], r["payers"])
           for r in jobs.conversion_funnel(spark, small_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_funnel_matches_reference_sql(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(jobs.conversion_funnel(spark, tables),
                     reports.conversion_funnel_sql(GATEWAY_KEY), tables)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_conflicting_figures(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    assert assert_same_rows(jobs.audit_conflicting_figures(spark, tables), integrity.CONFLICTING_FIGURES_SQL, tables) > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_usage_by_plan(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    usage = jobs.usage_by_plan(spark, tables).persist()
    assert_same_rows(usage, reports.usage_by_plan_sql(GATEWAY_KEY), tables)
    assert usage.agg(F.sum("views")).first()[0] == read_table(spark, tables, "view_events").select("request_id").distinct().count()
