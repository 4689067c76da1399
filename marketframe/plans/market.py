"""Jobs over the company reference tables: screens, search, sectors, dossiers, investors.

Each job takes a session and the folder holding the tables and returns the
result DataFrame; nothing is collected.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.text import strict_json
from marketframe.operators import companies, investors, screens, search, sectors, technicals
from marketframe.session import run_location
from marketframe.sources.tables import read_table, write_table

# Time of the company snapshot: the 52-week screens count a year back from it.
SNAPSHOT_AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)
# The app's setting for the most-active and unusual-volume screens.
UNUSUAL_VOLUME_THRESHOLD = 100000
# Default listing-search batch: short, mixed-case, wildcard and padded terms.
LISTING_SEARCH_TERMS = ["ka", "TECH", "a_c", "100%", "  vor  ", "ёn"]
# Default investor-search batch.
INVESTOR_SEARCH_TERMS = ["an", "FUND", "ra_", "Nirvel"]


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def screen_gainers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.screen_gainers(_listings(spark, tables_dir))


def screen_losers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.screen_losers(_listings(spark, tables_dir))


def screen_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.screen_active(_listings(spark, tables_dir), UNUSUAL_VOLUME_THRESHOLD)


def screen_unusual_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.screen_unusual_volume(_listings(spark, tables_dir), UNUSUAL_VOLUME_THRESHOLD)


def screen_high_52(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.screen_high_52(_listings(spark, tables_dir), SNAPSHOT_AS_OF)


def screen_low_52(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.screen_low_52(_listings(spark, tables_dir), SNAPSHOT_AS_OF)


def screen_all_time_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.screen_all_time_high(_listings(spark, tables_dir))


def screen_all_time_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screens.screen_all_time_low(_listings(spark, tables_dir))


def largest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.largest_listings(_listings(spark, tables_dir))


def listing_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.listing_directory(_listings(spark, tables_dir))


def search_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.search_listings(_listings(spark, tables_dir),
                                  search.search_terms(spark, LISTING_SEARCH_TERMS))


def sector_company_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sectors.sector_company_counts(_listings(spark, tables_dir))


def sector_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sectors.sector_trends(_listings(spark, tables_dir),
                                 read_table(spark, tables_dir, "sector_averages"))


def sector_constituents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sectors.sector_constituents(_listings(spark, tables_dir))


def listing_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.listing_profiles(_listings(spark, tables_dir),
                                      read_table(spark, tables_dir, "company_analysis"))


def decode_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.decode_analysis(read_table(spark, tables_dir, "company_analysis"))


def ratio_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.ratio_history(read_table(spark, tables_dir, "ratios"))


def top_shareholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.top_shareholders(read_table(spark, tables_dir, "holdings"))


def statement_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.statement_pivot(read_table(spark, tables_dir, "statements"))


def similar_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.similar_companies(_listings(spark, tables_dir))


def investor_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investors.investor_leaderboard_with_totals(read_table(spark, tables_dir, "holdings"))


def company_investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investors.company_investors(_listings(spark, tables_dir),
                                       read_table(spark, tables_dir, "holdings"))


def investor_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investors.investor_portfolios(read_table(spark, tables_dir, "holdings"),
                                         _listings(spark, tables_dir))


def search_investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investors.search_investors(read_table(spark, tables_dir, "holdings"),
                                      search.search_terms(spark, INVESTOR_SEARCH_TERMS))


def sector_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investors.sector_ownership(_listings(spark, tables_dir),
                                      read_table(spark, tables_dir, "holdings"))


def approx_holding_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investors.approx_holding_quantiles(read_table(spark, tables_dir, "holdings"))


def approx_investor_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return investors.approx_investor_reach(read_table(spark, tables_dir, "holdings"))


def company_dossiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.company_dossiers(
        _listings(spark, tables_dir), read_table(spark, tables_dir, "company_analysis"),
        read_table(spark, tables_dir, "ratios"), read_table(spark, tables_dir, "holdings"),
        read_table(spark, tables_dir, "statements"), read_table(spark, tables_dir, "shareholding"))


def shareholding_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return technicals.shareholding_history(read_table(spark, tables_dir, "shareholding"))


def technical_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return technicals.technical_snapshots(read_table(spark, tables_dir, "technicals"))


def indicator_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return technicals.indicator_catalog(read_table(spark, tables_dir, "indicators"))


def sector_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.sector_valuation(read_table(spark, tables_dir, "ratios"), read_table(spark, tables_dir, "listings"))


def statement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return companies.statement_growth(statement_pivot(spark, tables_dir))


def run_scanners(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stored scanner over the technical snapshots.

    Writes the listings found, the scanners that can't be run with the reason, and the snapshots
    whose JSON is malformed.
    """
    out = out_dir or run_location(spark, "scanner_run")
    conditions = technicals.scanner_conditions(read_table(spark, tables_dir, "scanners"))
    snapshots = read_table(spark, tables_dir, "technicals")
    write_table(conditions.filter("problem is not null"), f"{out}/not_run")
    malformed = strict_json(F.col("result_json")).isNull() & F.col("result_json").isNotNull()
    write_table(snapshots.filter(malformed), f"{out}/quarantine")
    write_table(technicals.run_scanners(conditions, snapshots), f"{out}/found")
    return spark.read.parquet(f"{out}/found")
