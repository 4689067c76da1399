"""Stated laws: loading in slices equals loading whole; reruns write nothing twice."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from marketframe.operators import engagement
from marketframe.plans import billing
from marketframe.sources import logs
from marketframe.sources.tables import read_table

CUT = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _rows(df) -> list:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_view_log_loads_the_same_in_slices(spark, small_dir, scratch):
    views = read_table(spark, small_dir, "view_events")
    whole = f"{scratch}/views-whole"
    sliced = f"{scratch}/views-sliced"
    logs.append_view_events(spark, views, f"{whole}/clean", f"{whole}/bad")
    logs.append_view_events(spark, views.filter(F.col("received_at") < CUT),
                            f"{sliced}/clean", f"{sliced}/bad")
    logs.append_view_events(spark, views.filter(F.col("received_at") >= CUT),
                            f"{sliced}/clean", f"{sliced}/bad")
    logs.append_view_events(spark, views.filter(F.col("received_at") >= CUT),
                            f"{sliced}/clean", f"{sliced}/bad")
    cols = logs.VIEW_COLUMNS + ["event_date"]
    a = spark.read.parquet(f"{whole}/clean").select(*cols)
    b = spark.read.parquet(f"{sliced}/clean").select(*cols)
    assert b.count() == b.select("request_id").distinct().count()
    assert _rows(a) == _rows(b)


def test_recent_views_merge_in_time_slices(spark, small_dir):
    views = read_table(spark, small_dir, "view_events")
    listings = read_table(spark, small_dir, "listings")
    whole = engagement.record_views(views, listings)
    first = engagement.record_views(views.filter(F.col("ts") < CUT), listings)
    merged = engagement.record_views(views.filter(F.col("ts") >= CUT), listings, previous=first)
    assert _rows(whole) == _rows(merged)


def test_billing_rerun_posts_nothing_twice(spark, small_dir, scratch):
    first = billing.billing_run(spark, small_dir, f"{scratch}/billing-1")
    assert first.count() == first.select("payment_id").distinct().count() > 0
    again = billing.billing_run(spark, small_dir, f"{scratch}/billing-2",
                                previous=f"{scratch}/billing-1")
    assert again.count() == 0
    for name in ("orders", "transactions", "subscriptions", "outcomes"):
        one, two = (spark.read.parquet(f"{scratch}/billing-{i}/{name}") for i in (1, 2))
        assert one.count() > 0 and _rows(one) == _rows(two), name
    asked = read_table(spark, small_dir, "api_requests").filter(F.col("endpoint").isin(
        "razorpay_create_order", "razorpay_verify_payment", "verify_apple_payment"))
    outcomes = spark.read.parquet(f"{scratch}/billing-1/outcomes")
    assert sorted(r.request_id for r in outcomes.collect()) == sorted(
        r.request_id for r in asked.select("request_id").distinct().collect())
    orders = spark.read.parquet(f"{scratch}/billing-1/orders")
    paid = orders.filter(F.col("status") == "paid").select("order_id").distinct().count()
    gateway = first.filter(F.col("payment_type") == "Razorpay").select("order_id").distinct()
    assert paid == gateway.count()


def test_sessions_do_not_depend_on_bucket_width(spark, small_dir):
    from conftest import assert_same_rows
    views = read_table(spark, small_dir, "view_events")
    for minutes in (7, 45):
        assert_same_rows(engagement.view_sessions(views, bucket_minutes=minutes),
                         engagement.VIEW_SESSIONS_SQL, small_dir)


def test_co_views_do_not_depend_on_chunk_size(spark, small_dir):
    from conftest import assert_same_rows
    views = read_table(spark, small_dir, "view_events")
    listings = read_table(spark, small_dir, "listings")
    assert_same_rows(engagement.co_viewed_listings(views, listings, chunk=3),
                     engagement.CO_VIEWED_LISTINGS_SQL, small_dir)


def test_loading_views_again_adds_nothing(spark, odd_dir, scratch):
    views, out = read_table(spark, odd_dir, "view_events"), f"{scratch}/views-again"
    sizes = []
    for _ in range(2):
        logs.append_view_events(spark, views, f"{out}/clean", f"{out}/quarantine")
        sizes.append([spark.read.parquet(f"{out}/{name}").count() for name in ("clean", "quarantine")])
    assert sizes[0] == sizes[1] and min(sizes[0]) > 0
