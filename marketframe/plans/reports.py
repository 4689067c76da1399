"""Report jobs that span several domains, and the typed snapshot load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import accounts, billing, integrity, reports, watchlists
from marketframe.plans import billing as billing_jobs
from marketframe.session import run_location
from marketframe.sources.tables import distinct_requests, read_table, write_table

REFERENCE_TABLES = ("listings", "sector_averages", "company_analysis", "ratios", "statements",
                    "holdings")


def market_snapshot_load(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Load the company reference tables as typed snapshots and report counts per table.

    Each file's schema is checked and cast to the declared types; rows whose
    first column is NULL go to a quarantine folder; all other rows, repeats
    included, are written to a new snapshot folder per table.
    """
    out = out_dir or run_location(spark, "market_snapshot")
    counts = []
    for name in REFERENCE_TABLES:
        table = read_table(spark, tables_dir, name)
        key = table.columns[0]
        write_table(table.filter(F.col(key).isNotNull()), f"{out}/{name}")
        write_table(table.filter(F.col(key).isNull()), f"{out}/quarantine/{name}")
        counts.append(reports.snapshot_counts(name, table, spark.read.parquet(f"{out}/{name}")))
    return reduce(DataFrame.unionByName, counts)


def audit_references(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count the keys that lead nowhere, per reference, and write each of them with its rows."""
    out = out_dir or run_location(spark, "references")
    names = dict.fromkeys(n for table, _, owner, _ in integrity.REFERENCES for n in (table, owner))
    write_table(integrity.referring_keys({n: read_table(spark, tables_dir, n) for n in names}), f"{out}/keys")
    keys = spark.read.parquet(f"{out}/keys")
    write_table(integrity.orphans(keys), f"{out}/orphans")
    return integrity.audit_references(keys)


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = distinct_requests(read_table(spark, tables_dir, "api_requests"))
    listings = read_table(spark, tables_dir, "listings")
    free = accounts.free_users(read_table(spark, tables_dir, "subscriptions"))
    items = watchlists.replay(requests, listings, free)["item_outcomes"]
    orders = billing_jobs.order_outcomes(spark, tables_dir)
    # Redelivered views add no user, so the views need no deduplication.
    return reports.conversion_funnel(read_table(spark, tables_dir, "app_users"), read_table(spark, tables_dir, "view_events"),
                                     items, orders, billing_jobs.posted_transactions(spark, tables_dir, orders))


def audit_conflicting_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.conflicting_figures(*[read_table(spark, tables_dir, n) for n in ("statements", "ratios", "shareholding")])


def _rolled_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.roll_subscriptions(read_table(spark, tables_dir, "subscriptions"),
                                      billing_jobs.posted_transactions(spark, tables_dir),
                                      read_table(spark, tables_dir, "plans"))


def subscription_state_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per plan type on every day, over the subscriptions after billing."""
    return reports.subscription_state_daily(_rolled_subscriptions(spark, tables_dir))


def usage_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly views by the viewer's plan, over the subscriptions after billing."""
    return reports.usage_by_plan(distinct_requests(read_table(spark, tables_dir, "view_events")),
                                 _rolled_subscriptions(spark, tables_dir))
