"""Investor rankings, company holders, portfolios, name search and ownership summaries.

"Value" is ``PortfolioValueInCr``, in crores of rupees.  Large investors hold
stakes everywhere, so every per-investor or per-company step is an aggregate
with map-side combining or a top-k cut partially before its shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.approx import approx_distinct
from marketframe.functions.ordering import first_per_key, top_per_key
from marketframe.functions.text import contains_pattern, strip_ws

INVESTOR_TYPES = ("FII", "DII", "SHARK")


def investor_type_of(types: Sequence[str]):
    """The requested type a holding belongs to: its lower-cased type equals the
    lower-cased request type exactly (``' FII'`` is no FII); SHARK also needs a
    category starting with 'resident', ignoring case."""
    expr = None
    for t in types:
        cond = F.lower(F.col("InvestorType")) == F.lit(t.strip().lower())
        if t.strip().upper() == "SHARK":
            cond = cond & F.col("InvestorCategory").ilike("resident%")
        expr = F.when(cond, F.lit(t.strip().upper())) if expr is None else expr.when(
            cond, F.lit(t.strip().upper()))
    return expr


def investor_leaderboard(holdings: DataFrame, types: Sequence[str] = INVESTOR_TYPES,
                         limit: int = 50, offset: int = 0) -> tuple[DataFrame, DataFrame]:
    """Investors of each type by total holding value, one page per type, and the totals.

    Per type and exact investor text (NULL is one group): ``stock_count`` counts
    rows, repeats included; the value sum ignores NULLs; groups whose unrounded
    sum exceeds 1 are kept and ranked on the sum rounded to 2 places (halves
    away from zero), then the name.  Returns ``(page, totals)``; ``totals`` has
    ``total_count`` kept groups and ``total_pages = ceil(count / limit)`` per type.
    """
    if not 1 <= limit <= 200:
        raise ValueError("limit must be between 1 and 200")
    typed = holdings.withColumn("investor_type", investor_type_of(types)).filter(
        F.col("investor_type").isNotNull())
    groups = (typed.groupBy("investor_type", "Investor")
              .agg(F.count(F.lit(1)).alias("stock_count"),
                   F.sum("PortfolioValueInCr").alias("raw_total"))
              .filter(F.col("raw_total") > 1)
              .withColumn("total_value", F.round("raw_total", 2).cast("decimal(20,2)")))
    totals = (groups.groupBy("investor_type").agg(F.count(F.lit(1)).alias("total_count"))
              .withColumn("total_pages", F.ceil(F.col("total_count") / F.lit(limit)).cast("long")))
    top = top_per_key(groups, ["investor_type"],
                      [F.col("total_value").desc(), F.col("Investor").asc_nulls_last()],
                      limit, offset=offset)
    page_rows = top.select("investor_type", "position", "Investor", "stock_count", "total_value")
    return page_rows, totals


def investor_leaderboard_with_totals(holdings: DataFrame, types: Sequence[str] = INVESTOR_TYPES,
                                     limit: int = 50, offset: int = 0) -> DataFrame:
    """Page rows of :func:`investor_leaderboard` with their type's totals attached."""
    rows, totals = investor_leaderboard(holdings, types, limit, offset)
    return rows.join(totals, "investor_type").select(
        "investor_type", "position", "Investor", "stock_count", "total_value", "total_count",
        "total_pages")


def company_investors(listings: DataFrame, holdings: DataFrame, k: int = 10) -> DataFrame:
    """For every listing, its company's ``k`` largest holdings (unknown values first).

    Ties go to the investor name (NULL last), then shares.  ``total_holdings``
    counts all of the company's rows.  The top-k and the count run on the
    company key before the join to listings, so a company's holdings are not
    copied per listing before the cut.
    """
    if not 1 <= k <= 500:
        raise ValueError("k must be between 1 and 500")
    order = [F.col("PortfolioValueInCr").desc_nulls_first(), F.col("Investor").asc_nulls_last(),
             F.col("Shares").asc_nulls_last(), F.col("InvestorType").asc_nulls_last(),
             F.col("InvestorCategory").asc_nulls_last()]
    top = top_per_key(holdings, ["co_code"], order, k)
    counts = holdings.groupBy("co_code").agg(F.count(F.lit(1)).alias("total_holdings"))
    per_company = top.join(counts, "co_code")
    return (listings.select("script_id", "co_code").join(per_company, "co_code")
            .select("script_id", "co_code", "position", "Investor", "InvestorType",
                    "InvestorCategory", "Shares",
                    F.col("PortfolioValueInCr").cast("double").alias("PortfolioValueInCr"),
                    "total_holdings"))


def preferred_listing_newest(listings: DataFrame) -> DataFrame:
    """One listing per company: NULL exchange, then NSE, then others; newest update; lowest id."""
    return first_per_key(
        listings, ["co_code"],
        [F.when(F.col("exchange").isNull(), 0).when(F.col("exchange") == "NSE", 1).otherwise(2),
         F.col("updated_at").isNull().cast("int"), -F.unix_micros(F.col("updated_at")),
         F.col("script_id")])


def investor_portfolios(holdings: DataFrame, listings: DataFrame, limit: int = 50,
                        offset: int = 0) -> DataFrame:
    """Each investor's holdings, matched by lower-cased name, with each company's preferred listing.

    ``total_holdings`` counts the investor's rows before companies without a
    listing are dropped.  Ranked by value (unknown first), then company, then
    shares; one page per investor.
    """
    named = holdings.filter(F.col("Investor").isNotNull()).withColumn(
        "investor_key", F.lower(F.col("Investor")))
    totals = named.groupBy("investor_key").agg(F.count(F.lit(1)).alias("total_holdings"))
    best = preferred_listing_newest(listings).select("co_code", "script_id", "companyname",
                                                      "exchange")
    joined = named.join(best, "co_code")
    top = top_per_key(joined, ["investor_key"],
                      [F.col("PortfolioValueInCr").desc_nulls_first(), F.col("co_code").asc(),
                       F.col("Shares").asc_nulls_last(), F.col("Investor").asc(),
                       F.col("InvestorType").asc_nulls_last(),
                       F.col("InvestorCategory").asc_nulls_last()], limit, offset=offset)
    return top.join(totals, "investor_key").select(
        "investor_key", "position", "co_code", "script_id", "companyname", "exchange", "Investor",
        "Shares", F.col("PortfolioValueInCr").cast("double").alias("PortfolioValueInCr"),
        "total_holdings")


def search_investors(holdings: DataFrame, terms: DataFrame, min_value: float = 1.0,
                     fetch: int = 100, keep: int = 20) -> DataFrame:
    """Distinct investors among the ``fetch`` largest holdings matching each term.

    A holding matches when its lower-cased name is ``LIKE '%term%'`` (``%`` and
    ``_`` stay wildcards) and its value is at least ``min_value``.  Per term the
    ``fetch`` largest matches (ties by name, then company) are walked in order,
    keeping the first row per stripped lower-case name, up to ``keep`` names.
    ``rounded_value`` rounds halves to even.  The fetch cut can hide investors,
    as the app's search does.
    """
    pattern = F.lower(contains_pattern(F.col("term")))
    matched = (holdings.filter(F.col("PortfolioValueInCr") >= F.lit(min_value))
               .join(F.broadcast(terms.select("term").distinct().withColumn("pattern", pattern)),
                     F.like(F.lower(F.col("Investor")), F.col("pattern"))))
    fetched = top_per_key(matched, ["term"],
                          [F.col("PortfolioValueInCr").desc(), F.col("Investor").asc(),
                           F.col("co_code").asc(), F.col("Shares").asc_nulls_last(),
                           F.col("InvestorType").asc_nulls_last(),
                           F.col("InvestorCategory").asc_nulls_last()], fetch, name="fetch_rank")
    named = fetched.withColumn("name_key", F.lower(strip_ws(F.col("Investor"))))
    firsts = top_per_key(named, ["term", "name_key"], [F.col("fetch_rank").asc()], 1, name="_n")
    kept = top_per_key(firsts, ["term"], [F.col("fetch_rank").asc()], keep)
    return kept.select("term", "position", "Investor", "InvestorType",
                       F.bround("PortfolioValueInCr", 0).cast("long").alias("rounded_value"))


def sector_of_company(listings: DataFrame) -> DataFrame:
    """Each company's sector: that of its lowest ``script_id`` listing with a sector."""
    return (first_per_key(listings.filter(F.col("sector").isNotNull()), ["co_code"],
                          [F.col("script_id")])
            .select("co_code", "sector"))


def sector_ownership(listings: DataFrame, holdings: DataFrame) -> DataFrame:
    """Holding rows, distinct investors and total value per sector and investor type."""
    typed = holdings.withColumn("investor_type", F.upper(F.trim(F.col("InvestorType"))))
    joined = typed.join(sector_of_company(listings), "co_code")
    return joined.groupBy("sector", "investor_type").agg(
        F.count(F.lit(1)).alias("holding_rows"),
        F.count_distinct("Investor").alias("investors"),
        F.sum("PortfolioValueInCr").cast("double").alias("total_value"))


def approx_holding_quantiles(holdings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of holding value per investor type.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them,
    so no group is sorted whole; rank error is at most ``1 / accuracy``.
    """
    typed = (holdings.withColumn("investor_type", F.upper(F.trim(F.col("InvestorType"))))
             .filter(F.col("investor_type").isNotNull() & F.col("PortfolioValueInCr").isNotNull())
             .withColumn("v", F.col("PortfolioValueInCr").cast("double")))
    return typed.groupBy("investor_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q")).select(
        "investor_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_investor_reach(holdings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Holding rows and an approximate count of distinct investors per company (HyperLogLog)."""
    return holdings.groupBy("co_code").agg(
        F.count(F.lit(1)).alias("holding_rows"),
        approx_distinct(F.lower(F.trim(F.col("Investor"))), rsd).alias("investors"))


# Reference SQL (DuckDB)
INVESTOR_LEADERBOARD_SQL = """
WITH t AS (
  SELECT *, CASE WHEN lower(InvestorType) = 'fii' THEN 'FII'
                 WHEN lower(InvestorType) = 'dii' THEN 'DII'
                 WHEN lower(InvestorType) = 'shark' AND InvestorCategory ILIKE 'resident%' THEN 'SHARK'
            END AS investor_type
  FROM holdings),
g AS (
  SELECT investor_type, Investor, COUNT(*) AS stock_count, SUM(PortfolioValueInCr) AS raw_total
  FROM t WHERE investor_type IS NOT NULL GROUP BY investor_type, Investor
  HAVING SUM(PortfolioValueInCr) > 1),
r AS (
  SELECT *, CAST(round(raw_total, 2) AS DECIMAL(20,2)) AS total_value,
         COUNT(*) OVER (PARTITION BY investor_type) AS total_count
  FROM g),
n AS (
  SELECT *, row_number() OVER (PARTITION BY investor_type
                               ORDER BY total_value DESC, Investor ASC NULLS LAST) AS rn FROM r)
SELECT investor_type, CAST(rn AS INTEGER) AS position, Investor, stock_count, total_value,
       total_count, CAST(ceil(total_count / 50.0) AS BIGINT) AS total_pages
FROM n WHERE rn <= 50
"""

COMPANY_INVESTORS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY co_code
              ORDER BY PortfolioValueInCr DESC NULLS FIRST, Investor ASC NULLS LAST, Shares ASC NULLS LAST,
                       InvestorType ASC NULLS LAST, InvestorCategory ASC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY co_code) AS total_holdings
  FROM holdings)
SELECT l.script_id, l.co_code, CAST(r.rn AS INTEGER) AS position, r.Investor, r.InvestorType,
       r.InvestorCategory, r.Shares, CAST(r.PortfolioValueInCr AS DOUBLE) AS PortfolioValueInCr,
       r.total_holdings
FROM listings l JOIN r ON r.co_code = l.co_code AND r.rn <= 10
"""

INVESTOR_PORTFOLIOS_SQL = """
WITH best AS (
  SELECT * FROM (
    SELECT co_code, script_id, companyname, exchange,
           row_number() OVER (PARTITION BY co_code
             ORDER BY CASE WHEN exchange IS NULL THEN 0 WHEN exchange = 'NSE' THEN 1 ELSE 2 END,
                      updated_at DESC NULLS LAST, script_id) AS rn
    FROM listings) WHERE rn = 1),
h AS (
  SELECT *, lower(Investor) AS investor_key,
         COUNT(*) OVER (PARTITION BY lower(Investor)) AS total_holdings
  FROM holdings WHERE Investor IS NOT NULL),
j AS (
  SELECT h.*, b.script_id, b.companyname, b.exchange,
         row_number() OVER (PARTITION BY h.investor_key
           ORDER BY h.PortfolioValueInCr DESC NULLS FIRST, h.co_code, h.Shares ASC NULLS LAST,
                    h.Investor, h.InvestorType ASC NULLS LAST, h.InvestorCategory ASC NULLS LAST) AS rn
  FROM h JOIN best b ON b.co_code = h.co_code)
SELECT investor_key, CAST(rn AS INTEGER) AS position, co_code, script_id, companyname, exchange,
       Investor, Shares, CAST(PortfolioValueInCr AS DOUBLE) AS PortfolioValueInCr, total_holdings
FROM j WHERE rn <= 50
"""

SEARCH_INVESTORS_SQL = r"""
WITH terms(term) AS (VALUES ('an'), ('FUND'), ('ra_'), ('Nirvel')),
m AS (
  SELECT t.term, h.*,
         row_number() OVER (PARTITION BY t.term
           ORDER BY h.PortfolioValueInCr DESC, h.Investor, h.co_code, h.Shares ASC NULLS LAST,
                    h.InvestorType ASC NULLS LAST, h.InvestorCategory ASC NULLS LAST) AS fetch_rank
  FROM holdings h JOIN terms t ON lower(h.Investor) LIKE '%' || lower(t.term) || '%'
  WHERE h.PortfolioValueInCr >= 1.0),
f AS (
  SELECT *, lower(regexp_replace(Investor, '^\s+|\s+$', '', 'g')) AS name_key
  FROM m WHERE fetch_rank <= 100),
d AS (
  SELECT *, row_number() OVER (PARTITION BY term, name_key ORDER BY fetch_rank) AS k FROM f),
o AS (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY fetch_rank) AS rn FROM d WHERE k = 1)
SELECT term, CAST(rn AS INTEGER) AS position, Investor, InvestorType,
       CAST(round_even(PortfolioValueInCr, 0) AS BIGINT) AS rounded_value
FROM o WHERE rn <= 20
"""

SECTOR_OWNERSHIP_SQL = """
WITH s AS (
  SELECT co_code, sector FROM (
    SELECT co_code, sector, row_number() OVER (PARTITION BY co_code ORDER BY script_id) AS rn
    FROM listings WHERE sector IS NOT NULL) WHERE rn = 1)
SELECT s.sector, upper(trim(h.InvestorType)) AS investor_type, COUNT(*) AS holding_rows,
       COUNT(DISTINCT h.Investor) AS investors, CAST(SUM(h.PortfolioValueInCr) AS DOUBLE) AS total_value
FROM holdings h JOIN s USING (co_code)
GROUP BY 1, 2
"""
