"""Watchlist jobs: replay the list and item requests and report on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import accounts, search, watchlists
from marketframe.session import run_location, stored
from marketframe.sources.tables import distinct_requests, read_table, write_table


def _replay(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The replayed tables; each fold over the requests is stored, so it runs once."""
    requests = distinct_requests(read_table(spark, tables_dir, "api_requests"))
    return watchlists.replay(requests, read_table(spark, tables_dir, "listings"),
                             accounts.free_users(read_table(spark, tables_dir, "subscriptions")),
                             materialize=lambda name, df: stored(df, f"watchlists/{name}"))


def watchlist_replay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay every watchlist request and write lists, items, history and outcomes.

    Each run writes a new folder; runs over the same log write the same tables.
    Returns the final items as stored.
    """
    out = out_dir or run_location(spark, "watchlists")

    def saved(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    requests = distinct_requests(read_table(spark, tables_dir, "api_requests"))
    result = watchlists.replay(requests, read_table(spark, tables_dir, "listings"),
                               accounts.free_users(read_table(spark, tables_dir, "subscriptions")),
                               materialize=saved)
    write_table(result["lists"], f"{out}/lists")
    write_table(result["items"], f"{out}/items")
    write_table(result["history"], f"{out}/history")
    return spark.read.parquet(f"{out}/items")


def create_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.create_watchlists(_replay(spark, tables_dir)["list_outcomes"])


def rename_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.rename_watchlists(_replay(spark, tables_dir)["list_outcomes"])


def delete_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.delete_watchlists(_replay(spark, tables_dir)["list_outcomes"])


def add_watchlist_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.add_watchlist_items(_replay(spark, tables_dir)["item_outcomes"],
                                          read_table(spark, tables_dir, "listings"))


def remove_watchlist_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.remove_watchlist_item(_replay(spark, tables_dir)["item_outcomes"])


def remove_watchlist_items_audited(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Decide every bulk removal and write one history row per removed listing."""
    result = _replay(spark, tables_dir)
    write_table(result["history"].filter("action = 'removed'"),
                out_dir or run_location(spark, "watchlist_removals"))
    return watchlists.remove_watchlist_items_audited(result["item_outcomes"])


def user_watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.user_watchlists(_replay(spark, tables_dir)["lists"])


def watchlist_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.watchlist_contents(_replay(spark, tables_dir)["items"],
                                         read_table(spark, tables_dir, "listings"))


def watchlist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = _replay(spark, tables_dir)
    contents = watchlists.watchlist_contents(result["items"], read_table(spark, tables_dir, "listings"))
    return watchlists.watchlist_page_table(result["lists"], contents)


def watchlist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.watchlist_popularity(_replay(spark, tables_dir)["items"])


def flag_watchlisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = _replay(spark, tables_dir)
    page = search.largest_listings(read_table(spark, tables_dir, "listings"))
    return search.flag_watchlisted(page, result["lists"], result["items"])
