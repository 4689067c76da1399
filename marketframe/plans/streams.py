"""Streaming jobs run over a table folder: each runs its stream until the input is
consumed and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import run_location
from marketframe.sources.tables import read_table, table_path
from marketframe.streaming import requests as request_streams
from marketframe.streaming import views as view_streams


def record_views_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    out = out_dir or run_location(spark, "recent_views_stream")
    query = view_streams.record_views_stream(
        spark, view_streams.read_stream(spark, tables_dir, "view_events"),
        read_table(spark, tables_dir, "listings"), f"{out}/checkpoint", f"{out}/table")
    query.awaitTermination()
    return view_streams.current_recent_views(spark, f"{out}/table")


def view_counts_windowed(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    out = out_dir or run_location(spark, "view_counts_stream")
    for query in view_streams.view_counts_windowed(view_streams.read_stream(spark, tables_dir, "view_events"),
                                                   f"{out}/checkpoint", f"{out}/table"):
        query.awaitTermination()
    closed = view_streams.closed_windows(spark, f"{out}/table")
    return closed.unionByName(view_streams.open_windows(read_table(spark, tables_dir, "view_events"), closed))


def drop_blocked_requests_stream(spark: SparkSession, tables_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_location(spark, "request_filter_stream")
    query = request_streams.drop_blocked_requests_stream(
        spark, view_streams.read_stream(spark, tables_dir, "api_requests"),
        table_path(tables_dir, "app_users"), f"{out}/checkpoint", f"{out}/table")
    query.awaitTermination()
    return request_streams.passed_requests(spark, f"{out}/table")


def throttle_passcode_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                             ) -> DataFrame:
    out = out_dir or run_location(spark, "passcode_stream")
    users = table_path(tables_dir, "app_users")
    for query in request_streams.throttle_passcode_stream(
            spark, view_streams.read_stream(spark, tables_dir, "api_requests"), users, f"{out}/checkpoint", f"{out}/table"):
        query.awaitTermination()
    return request_streams.passcode_outcomes(spark, f"{out}/table", read_table(spark, tables_dir, "api_requests"), users)
