"""Listing search: default page, alphabetical directory, batched name search, watchlist flags.

A listing is searchable when it is on NSE, its price and market cap are
present and non-zero (negatives pass) and its trimmed size is not NULL, '',
'0' or '0.0'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.ordering import first_per_key, page, sort_key, top_per_key
from marketframe.functions.text import contains_pattern, strip_ws

RESULT_COLUMNS = ["script_id", "co_code", "companyname", "companyshortname", "latest_price",
                  "exchange", "sector", "company_size", "changed_percentage", "market_cap"]
_DOUBLES = ("latest_price", "changed_percentage", "market_cap")


def searchable(listings: DataFrame) -> DataFrame:
    size = F.trim(F.col("company_size"))
    return listings.filter(
        (F.col("exchange") == "NSE")
        & F.col("latest_price").isNotNull() & (F.col("latest_price") != 0)
        & F.col("market_cap").isNotNull() & (F.col("market_cap") != 0)
        & size.isNotNull() & ~size.isin("", "0", "0.0"))


def _result(df: DataFrame, lead: list[str], cols: Sequence[str] = RESULT_COLUMNS) -> DataFrame:
    return df.select(*lead, *[F.col(c).cast("double").alias(c) if c in _DOUBLES else F.col(c)
                              for c in cols])


def largest_listings(listings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest searchable listings by market cap (the page shown with no search term)."""
    top = page(searchable(listings), [F.col("market_cap").desc(), F.col("script_id").asc()], k)
    return _result(top, ["position"])


def listing_directory(listings: DataFrame, k: int = 20) -> DataFrame:
    """Largest searchable listing per exact company name, first ``k`` names alphabetically.

    The per-name choice is a map-side ``min`` aggregate, so a name shared by
    many listings never gathers in one task.
    """
    best = first_per_key(searchable(listings), ["companyname"],
                         [*sort_key("market_cap", descending=True), F.col("script_id")])
    top = page(best, [F.col("companyname").asc_nulls_last(), F.col("script_id").asc()], k)
    return _result(top, ["position"])


SEARCH_COLUMNS = ["script_id", "co_code", "companyname", "companyshortname", "latest_price",
                  "exchange", "market_cap"]


def search_terms(spark: SparkSession, terms: Sequence[str]) -> DataFrame:
    """The batch of search terms as a one-column table."""
    return spark.createDataFrame([(t,) for t in terms],
                                 T.StructType([T.StructField("term", T.StringType())]))


def search_listings(listings: DataFrame, terms: DataFrame, k: int = 20) -> DataFrame:
    """Searchable listings whose long or short name contains each term, ``k`` largest per term.

    Terms are stripped; matching is case-insensitive ``LIKE`` in which ``%``
    and ``_`` in a term stay wildcards.  ``terms`` is a batch of request terms,
    bounded by the caller, so it is broadcast and the match is a nested-loop
    filter beside each listing partition; the top ``k`` per term is cut
    partially before the shuffle.
    """
    stripped = terms.select(strip_ws(F.col("term")).alias("term")).distinct()
    pattern = F.lower(contains_pattern(F.col("term")))
    matched = searchable(listings).join(
        F.broadcast(stripped.withColumn("pattern", pattern)),
        F.like(F.lower(F.col("companyname")), F.col("pattern"))
        | F.like(F.lower(F.col("companyshortname")), F.col("pattern")))
    top = top_per_key(matched, ["term"], [F.col("market_cap").desc(), F.col("script_id").asc()], k)
    return _result(top, ["term", "position"], SEARCH_COLUMNS)


def flag_watchlisted(results: DataFrame, watchlists: DataFrame, items: DataFrame) -> DataFrame:
    """For every watchlist and every result listing, whether the list holds it.

    One row per (list, result); ownership is not checked.  The results are one
    bounded search page: they are packed into a single array row, broadcast,
    and each list expands it, so every list yields exactly ``k`` rows.
    """
    packed = (results.agg(F.array_sort(F.collect_set("script_id")).alias("result_ids"))
              .withColumn("_one", F.lit(1)))
    pairs = (watchlists.select("watchlist_id").distinct().withColumn("_one", F.lit(1))
             .join(F.broadcast(packed), "_one")
             .select("watchlist_id", F.explode("result_ids").alias("script_id")))
    held = items.select("watchlist_id", "script_id").distinct().withColumn("held", F.lit(True))
    return (pairs.join(held, ["watchlist_id", "script_id"], "left")
            .select("watchlist_id", "script_id",
                    F.coalesce(F.col("held"), F.lit(False)).alias("watchlist_status")))


_SEARCHABLE_SQL = """
    exchange = 'NSE' AND latest_price IS NOT NULL AND latest_price <> 0
    AND market_cap IS NOT NULL AND market_cap <> 0
    AND trim(company_size) IS NOT NULL AND trim(company_size) NOT IN ('', '0', '0.0')"""

_RESULT_SQL = """script_id, co_code, companyname, companyshortname,
       CAST(latest_price AS DOUBLE) AS latest_price, exchange, sector, company_size,
       CAST(changed_percentage AS DOUBLE) AS changed_percentage,
       CAST(market_cap AS DOUBLE) AS market_cap"""

# Reference SQL (DuckDB): the default page.
LARGEST_LISTINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY market_cap DESC, script_id) AS INTEGER) AS position,
       {_RESULT_SQL}
FROM listings WHERE {_SEARCHABLE_SQL}
ORDER BY position LIMIT 20
"""

# Reference SQL (DuckDB): largest listing per name, first twenty names.
LISTING_DIRECTORY_SQL = f"""
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY companyname ORDER BY market_cap DESC, script_id) AS rn
    FROM listings WHERE {_SEARCHABLE_SQL}) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY companyname ASC NULLS LAST, script_id) AS INTEGER) AS position,
       {_RESULT_SQL}
FROM best ORDER BY position LIMIT 20
"""

# Reference SQL (DuckDB): batched name search for the default terms.
SEARCH_LISTINGS_SQL = f"""
WITH terms(term) AS (VALUES ('ka'), ('TECH'), ('a_c'), ('100%'), ('vor'), ('ёn')),
m AS (
  SELECT t.term, l.*
  FROM listings l JOIN terms t
    ON lower(l.companyname) LIKE '%' || lower(t.term) || '%'
    OR lower(l.companyshortname) LIKE '%' || lower(t.term) || '%'
  WHERE {_SEARCHABLE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY market_cap DESC, script_id) AS rn FROM m)
SELECT term, CAST(rn AS INTEGER) AS position, script_id, co_code, companyname, companyshortname,
       CAST(latest_price AS DOUBLE) AS latest_price, exchange, CAST(market_cap AS DOUBLE) AS market_cap
FROM r WHERE rn <= 20
"""
