"""Streams equal their batch rule over several files, across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from marketframe.operators import accounts, engagement
from marketframe.sources.tables import distinct_requests, read_table, table_path
from marketframe.streaming import requests as request_streams
from marketframe.streaming import views as view_streams

def _split(tables: str, name: str, folder: str, parts: int = 4) -> list[str]:
    """Write the table's rows in arrival order as ``parts`` files; return their paths."""
    table = pq.read_table(table_path(tables, name))
    table = table.take(pc.sort_indices(table, [("received_at", "ascending")]))
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df) -> list:
    return sorted(tuple(r) for r in df.collect())


def _feed(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.replace(p, os.path.join(folder, os.path.basename(p)))


@pytest.fixture(scope="module")
def view_parts(small_dir, scratch):
    return _split(small_dir, "view_events", f"{scratch}/view-parts")


@pytest.fixture(scope="module")
def request_parts(small_dir, scratch):
    return _split(small_dir, "api_requests", f"{scratch}/request-parts")


def _run_twice(start, paths, source):
    """Stream the first half of the files, stop, add the rest, restart from the checkpoint."""
    for part in (paths[:2], paths[2:]):
        _feed(part, source)
        queries = start()
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()


def test_recent_views_stream_equals_batch(spark, small_dir, scratch, view_parts):
    base = f"{scratch}/recent-stream"
    listings = read_table(spark, small_dir, "listings")

    def start():
        views = view_streams.read_stream_folder(spark, f"{base}/source", "view_events")
        return view_streams.record_views_stream(spark, views, listings, f"{base}/ckpt",
                                                f"{base}/out")

    _run_twice(start, list(view_parts), f"{base}/source")
    got = view_streams.current_recent_views(spark, f"{base}/out")
    want = engagement.record_views(read_table(spark, small_dir, "view_events"), listings)
    assert _rows(got) == _rows(want.select(*got.columns))
    assert got.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 20
    assert not os.path.exists(f"{base}/ckpt/state")  # the table itself is the state: no second copy, no step per user


def test_recent_views_table_follows_users_not_history(spark, small_dir, scratch):
    base = f"{scratch}/recent-many"
    listings = read_table(spark, small_dir, "listings")
    parts = _split(small_dir, "view_events", f"{base}/parts", 8)
    schema = read_table(spark, small_dir, "view_events").schema

    def start():
        views = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/source")
        return view_streams.record_views_stream(spark, views, listings, f"{base}/ckpt", f"{base}/out")

    _run_twice(start, parts, f"{base}/source")
    got = view_streams.current_recent_views(spark, f"{base}/out")
    want = engagement.record_views(read_table(spark, small_dir, "view_events"), listings)
    assert _rows(got) == _rows(want.select(*got.columns))
    upto = view_streams.newest_table(spark, f"{base}/out")
    assert upto > 0
    read = spark.read.parquet(*{os.path.dirname(f) for f in got.inputFiles()}).count()
    assert read <= 2 * got.count() and read < sum(
        spark.read.parquet(os.path.join(base, "out", g, "changes")).count() for g in os.listdir(f"{base}/out")
        if os.path.isdir(os.path.join(base, "out", g, "changes")))


def test_hourly_view_counts_stream(spark, small_dir, scratch, view_parts):
    base = f"{scratch}/hourly-stream"
    copies = _split(small_dir, "view_events", f"{base}/parts")

    def start():
        views = view_streams.read_stream_folder(spark, f"{base}/source", "view_events")
        return view_streams.view_counts_windowed(views, f"{base}/ckpt", f"{base}/out")

    _run_twice(start, copies, f"{base}/source")
    closed = view_streams.closed_windows(spark, f"{base}/out")
    views = read_table(spark, small_dir, "view_events")
    hours = views.select(F.date_trunc("hour", "ts")).distinct().count()
    assert closed.select("window_start").distinct().count() > 0.9 * hours  # the stream itself closes nearly all
    got = closed.unionByName(view_streams.open_windows(views, closed))
    late = distinct_requests(spark.read.parquet(f"{base}/out/late"))
    assert late.count() == distinct_requests(views.filter(view_streams.is_late(60))).count() > 0
    assert got.groupBy("script_id", "window_start").count().filter("count > 1").count() == 0
    assert_same_rows(got, view_streams.VIEW_COUNTS_WINDOWED_SQL, small_dir)


def test_view_counts_when_only_late_rows_come_first(spark, scratch):
    base = f"{scratch}/late-first"
    rows = [[(1, "2025-03-01 10:00:00", "2025-03-01 13:00:00")],
            [(2, "2025-03-01 13:10:00", "2025-03-01 13:10:05"), (3, "2025-03-01 18:00:00", "2025-03-01 18:00:01")]]
    for part in rows:
        df = spark.createDataFrame(part, "request_id long, ts string, received_at string").selectExpr(
            "request_id", "cast(ts as timestamp) ts", "cast(received_at as timestamp) received_at", "7L user_id", "8L script_id",
            "'web' platform", "'1' appversion")
        df.coalesce(1).write.mode("append").parquet(f"{base}/source")
        views = view_streams.read_stream_folder(spark, f"{base}/source", "view_events")
        for query in view_streams.view_counts_windowed(views, f"{base}/ckpt", f"{base}/out"):
            query.awaitTermination()
    closed = view_streams.closed_windows(spark, f"{base}/out")
    assert [(r.window_start.hour, r.views, r.viewers) for r in closed.collect()] == [(13, 1, 1)]
    rest = view_streams.open_windows(spark.read.parquet(f"{base}/source"), closed)
    assert [(r.window_start.hour, r.views) for r in rest.collect()] == [(18, 1)]


def test_blocked_filter_stream_equals_batch(spark, small_dir, scratch, request_parts):
    base = f"{scratch}/blocked-stream"
    users = table_path(small_dir, "app_users")

    def start():
        reqs = view_streams.read_stream_folder(spark, f"{base}/source", "api_requests")
        return request_streams.drop_blocked_requests_stream(spark, reqs, users, f"{base}/ckpt",
                                                            f"{base}/out")

    _run_twice(start, request_parts[::-1], f"{base}/source")  # the newest files first
    got = request_streams.passed_requests(spark, f"{base}/out")
    want = engagement.drop_blocked_users(read_table(spark, small_dir, "api_requests"),
                                         read_table(spark, small_dir, "app_users"),
                                         ("request_id", "ts", "user_id", "endpoint"))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_passcode_stream_equals_batch_on_timely_rows(spark, small_dir, scratch):
    base = f"{scratch}/passcode-stream"
    copies = _split(small_dir, "api_requests", f"{base}/parts")
    users = table_path(small_dir, "app_users")

    def start():
        reqs = view_streams.read_stream_folder(spark, f"{base}/source", "api_requests")
        return request_streams.throttle_passcode_stream(spark, reqs, users, f"{base}/ckpt",
                                                        f"{base}/out")

    _run_twice(start, copies, f"{base}/source")
    requests = distinct_requests(read_table(spark, small_dir, "api_requests"))
    assert spark.read.parquet(f"{base}/out/decided").count() > 0.9 * requests.filter(
        (F.col("endpoint") == accounts.PASSCODE_SEND) & ~view_streams.is_late(10)).count()
    got = {r["request_id"]: r["outcome"]
           for r in request_streams.passcode_outcomes(spark, f"{base}/out", requests, users).collect()}
    late = F.unix_micros("received_at") - F.unix_micros("ts") > 600_000_000
    timely = requests.filter(~late | (F.col("endpoint") != accounts.PASSCODE_SEND))
    want = {r["request_id"]: r["outcome"] for r in accounts.throttle_passcode_requests(
        timely, read_table(spark, small_dir, "app_users")).collect()}
    want.update({r["request_id"]: "late" for r in requests.filter(
        late & (F.col("endpoint") == accounts.PASSCODE_SEND)).collect()})
    assert got == want


def test_passcode_state_is_called_for_groups_of_emails(spark, small_dir, scratch):
    requests = view_streams.read_stream(spark, small_dir, "api_requests")
    queries = request_streams.throttle_passcode_stream(
        spark, requests, table_path(small_dir, "app_users"), f"{scratch}/grouped/ckpt", f"{scratch}/grouped/out", groups=5)
    for query in queries:
        query.awaitTermination()
    emails = spark.read.parquet(f"{scratch}/grouped/out/decided").select("email_key").distinct().count()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in queries[0].recentProgress) <= 5 < emails


def test_passcode_stream_job_matches_reference_sql(spark, small_dir):
    from marketframe.plans import streams
    assert_same_rows(streams.throttle_passcode_stream(spark, small_dir),
                     accounts.THROTTLE_PASSCODE_STREAM_SQL, small_dir)
