"""Jobs over the activity logs: log loading, view history, engagement and bookmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import bookmarks, engagement
from marketframe.session import run_location
from marketframe.sources import logs
from marketframe.sources.tables import distinct_requests, read_table, write_table


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "view_events")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_requests(read_table(spark, tables_dir, "api_requests"))


def load_view_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the view log's schema, quarantine invalid rows and write the clean table by date.

    Returns the clean table as written (read back from storage, which also
    cuts the lineage for later jobs).
    """
    out = out_dir or run_location(spark, "view_events")
    logs.append_view_events(spark, _views(spark, tables_dir), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean").select(*logs.VIEW_COLUMNS, "event_date")


def load_api_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every request, write valid ones split by endpoint and quarantine the rest."""
    out = out_dir or run_location(spark, "api_requests")
    checked = logs.load_api_requests(read_table(spark, tables_dir, "api_requests"))
    logs.write_api_requests(checked, f"{out}/valid", f"{out}/quarantine")
    return logs.request_outcomes(read_table(spark, tables_dir, "api_requests"))


def endpoint_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.endpoint_daily_outcomes(
        logs.request_outcomes(read_table(spark, tables_dir, "api_requests")))


def record_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 previous: str | None = None) -> DataFrame:
    """Build the recent-views table from the view log and write it as a new snapshot.

    With ``previous`` (the folder of an earlier snapshot) the log's views are
    merged into it, so a run over only the newest slice of the log gives the
    same table as a run over the whole log.
    """
    out = out_dir or run_location(spark, "recent_views")
    before = spark.read.parquet(previous) if previous else None
    recent = engagement.record_views(_views(spark, tables_dir),
                                     read_table(spark, tables_dir, "listings"), previous=before)
    write_table(recent, out)
    return spark.read.parquet(out)


def recently_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = read_table(spark, tables_dir, "listings")
    return engagement.recently_viewed(engagement.record_views(_views(spark, tables_dir), listings),
                                      listings)


def drop_blocked_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.drop_blocked_users(_views(spark, tables_dir),
                                         read_table(spark, tables_dir, "app_users"))


def late_view_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.late_view_audit(_views(spark, tables_dir))


def view_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.view_sessions(_views(spark, tables_dir))


def trending_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.trending_listings(_views(spark, tables_dir),
                                        read_table(spark, tables_dir, "listings"))


def co_viewed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.co_viewed_listings(_views(spark, tables_dir),
                                         read_table(spark, tables_dir, "listings"))


def recommended_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    views, listings = _views(spark, tables_dir), read_table(spark, tables_dir, "listings")
    return engagement.recommended_listings(views, engagement.record_views(views, listings),
                                           engagement.co_viewed_listings(views, listings))


def approx_distinct_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.approx_distinct_viewers(_views(spark, tables_dir))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.approx_daily_active_users(_views(spark, tables_dir),
                                                read_table(spark, tables_dir, "api_requests"))


def bookmark_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookmarks.bookmark_outcomes(_requests(spark, tables_dir))


def bookmark_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay all bookmark requests; write the bookmark table and one outcome per request."""
    out = out_dir or run_location(spark, "bookmarks")
    outcomes = bookmark_outcomes(spark, tables_dir)
    write_table(outcomes, f"{out}/outcomes")
    stored = spark.read.parquet(f"{out}/outcomes")
    write_table(bookmarks.final_bookmarks(stored), f"{out}/bookmarks")
    return spark.read.parquet(f"{out}/bookmarks")


def add_bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookmarks.add_bookmarks(bookmark_outcomes(spark, tables_dir))


def remove_bookmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookmarks.remove_bookmarks(bookmark_outcomes(spark, tables_dir))


def top_scanners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookmarks.top_scanners(bookmarks.final_bookmarks(bookmark_outcomes(spark, tables_dir)))


def scanner_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookmarks.scanner_catalog(read_table(spark, tables_dir, "scanners"))


def bookmarked_scanners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of every user's bookmarks; scanners missing from the catalog are left out."""
    final = bookmarks.final_bookmarks(bookmark_outcomes(spark, tables_dir))
    return bookmarks.bookmarked_scanners(final, read_table(spark, tables_dir, "scanners"))
