"""Company fundamentals: dossier header, analysis, ratios, holders, statements and peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.ordering import first_per_key, numbered, running_count, top_per_key
from marketframe.functions.text import strict_json
from marketframe.operators.technicals import SHAREHOLDING_COLUMNS, shareholding_history

RATIO_COLUMNS = ["pe", "pbv", "pricetosalesratio", "pegratio", "debt_equity", "interestcover",
                 "roe", "roce", "roa", "netprofitmargin_perc", "operatingmargin_perc"]


def listing_profiles(listings: DataFrame, company_analysis: DataFrame) -> DataFrame:
    """Listing header with the company's raw analysis text.

    NULL price, change, price difference and market cap show as 0.
    ``company_analysis`` holds at most one row per company, so the left join
    keeps one row per listing.
    """
    zero = ["latest_price", "changed_percentage", "price_difference", "market_cap"]
    joined = listings.join(company_analysis.select("co_code", "analysis_json"), "co_code", "left")
    return joined.select(
        "script_id", "co_code", "companyname", "companyshortname", "exchange", "sector",
        "company_size",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in zero],
        "analysis_json")


_JSON_WS = "^[ \\t\\n\\r]+|[ \\t\\n\\r]+$"


def decoded_analysis_text(text):
    """JSON text of a stored analysis, unwrapping text encoded twice.

    The text must be one JSON value with nothing after it; when it holds a JSON string,
    that string is parsed once more.  A failed parse, a NULL or empty text, a
    JSON null or a value still a string after unwrapping gives NULL.
    Otherwise the decoded JSON text is returned with its own key order.
    """
    first = strict_json(text)
    first_is_string = F.schema_of_variant(first) == F.lit("STRING")
    inner = F.variant_get(first, "$", "string")
    second = strict_json(inner)
    chosen_text = F.when(first_is_string, inner).otherwise(text)
    chosen = F.when(first_is_string, second).otherwise(first)
    usable = (chosen.isNotNull() & ~F.is_variant_null(chosen)
              & (F.schema_of_variant(chosen) != F.lit("STRING")))
    return F.when(usable, F.regexp_replace(chosen_text, _JSON_WS, ""))


def decode_analysis(company_analysis: DataFrame) -> DataFrame:
    """Decoded analysis per company row; anything undecodable is NULL."""
    return company_analysis.select("co_code",
                                   decoded_analysis_text(F.col("analysis_json")).alias("analysis"))


def ratio_history(ratios: DataFrame) -> DataFrame:
    """Each company's stored ratios by year end, oldest first, numbered from 1."""
    out = numbered(ratios, ["co_code"], [F.col("yearend").asc(),
                                         *[F.col(c).asc_nulls_last() for c in RATIO_COLUMNS]])
    return out.select("co_code", "yearend", "position",
                      *[F.col(c).cast("double").alias(c) for c in RATIO_COLUMNS])


def top_shareholders(holdings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest holdings per company, unknown values last.

    Ties go to the investor name, then shares.  Repeated identical rows stay
    separate holders.  Cut partially per input partition before the shuffle.
    """
    order = [F.col("PortfolioValueInCr").desc_nulls_last(), F.col("Investor").asc_nulls_last(),
             F.col("Shares").asc_nulls_last(), F.col("InvestorType").asc_nulls_last(),
             F.col("InvestorCategory").asc_nulls_last()]
    top = top_per_key(holdings, ["co_code"], order, k)
    return top.select("co_code", "position", "Investor", "InvestorType", "InvestorCategory",
                      F.col("PortfolioValueInCr").cast("double").alias("PortfolioValueInCr"))


REVENUE = "Total Revenue"
PROFIT = "Profit After Tax"


def statement_pivot(statements: DataFrame) -> DataFrame:
    """Revenue and profit after tax per company, basis and year, newest year first.

    Only sections spelled exactly as above count.  A duplicated cell takes its
    largest non-NULL value; ``has_*`` tells whether the section has any row.
    """
    cells = statements.filter(F.col("section").isin(REVENUE, PROFIT))
    is_rev = F.col("section") == REVENUE
    is_pat = F.col("section") == PROFIT
    pivot = cells.groupBy("co_code", "basis", "year").agg(
        F.max(F.when(is_rev, F.col("value"))).cast("double").alias("total_revenue"),
        F.max(F.when(is_pat, F.col("value"))).cast("double").alias("profit_after_tax"),
        F.max(is_rev).alias("has_revenue"),
        F.max(is_pat).alias("has_profit"))
    out = numbered(pivot, ["co_code", "basis"], [F.col("year").desc()])
    return out.select("co_code", "basis", "year", "position", "total_revenue", "profit_after_tax",
                      "has_revenue", "has_profit")


def statement_growth(pivot: DataFrame) -> DataFrame:
    """Growth of revenue and profit over one and three calendar years, and the margin, in percent.

    ``pivot`` is the result of :func:`statement_pivot`.  Growth over three years is the constant
    yearly rate between both values; the years between may be missing, but no other year stands in
    for the earlier one.  Growth is NULL from a missing, zero or negative value, and over three years
    also to a negative one.  A margin needs positive revenue.

    Earlier years are looked up in range frames over the company's own rows, so no join is needed.
    """
    def growth(value: str, years: int):
        back = Window.partitionBy("co_code", "basis").orderBy("year").rangeBetween(-years, -years)
        now, then = F.col(value), F.max(value).over(back)
        known = F.col("year").isNotNull() & (then > 0)
        if years == 1:
            return F.when(known, (now - then) / then * 100)
        return F.when(known & (now >= 0), (F.pow(now / then, F.lit(1 / years)) - 1) * 100)

    revenue, profit = "total_revenue", "profit_after_tax"
    return pivot.select(
        "co_code", "basis", "year", growth(revenue, 1).alias("revenue_growth"), growth(profit, 1).alias("profit_growth"),
        growth(revenue, 3).alias("revenue_growth_3y"), growth(profit, 3).alias("profit_growth_3y"),
        F.when(F.col(revenue) > 0, F.col(profit) / F.col(revenue) * 100).alias("margin"))


def statement_maps(statements: DataFrame) -> DataFrame:
    """Nested form of :func:`statement_pivot`: per company and basis, year -> section -> value.

    Years run newest first; a missing section has no key, a NULL value keeps
    its key.
    """
    cells = (statements.filter(F.col("section").isin(REVENUE, PROFIT))
             .groupBy("co_code", "basis", "year", "section")
             .agg(F.max("value").cast("double").alias("value")))
    per_year = cells.groupBy("co_code", "basis", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("section", "value"))).alias("sections"))
    newest_first = (lambda a, b: F.when(a["year"] > b["year"], -1)
                    .when(a["year"] < b["year"], 1).otherwise(0))
    return per_year.groupBy("co_code", "basis").agg(
        F.array_sort(F.collect_list(F.struct("year", "sections")), newest_first).alias("years"))


def similar_companies(listings: DataFrame, k: int = 5) -> DataFrame:
    """For every listing, the ``k`` other companies of its sector nearest in market cap.

    Candidates are companies with a listing of the same ``sector`` text and a
    positive cap, one listing each (NSE first, NULL ranking with BSE, then the
    lowest ``script_id``).  Peers rank by absolute cap difference, then
    ``co_code``; an anchor with a NULL cap ranks by ``co_code`` only.

    No pairwise join: anchors and candidates are counted through together by cap, once upwards and
    once downwards, which numbers the candidates and finds each anchor's place among them.  Only the
    next ``k+1`` candidates on each side (one may be the anchor's own company) are fetched, by an
    equi-join on (sector, number).
    """
    anchors = listings.filter(F.col("sector").isNotNull()).select(
        "script_id", "co_code", "sector", F.col("market_cap").alias("a_cap"))
    rows = listings.filter(F.col("sector").isNotNull() & (F.col("market_cap") > 0))
    one = first_per_key(rows, ["sector", "co_code"],
                        [F.when(F.col("exchange") == "NSE", 0).otherwise(1), F.col("script_id")])
    peer = F.struct(F.col("co_code").alias("peer_co_code"), F.col("script_id").alias("peer_script_id"),
                    F.col("companyname").alias("peer_companyname"), F.col("market_cap").alias("peer_cap"))
    marks = (one.select("sector", F.col("market_cap").alias("cap"), F.lit(None).cast("long").alias("script_id"),
                        F.lit(None).cast("long").alias("co_code"), peer.alias("peer"))
             .unionByName(anchors.filter(F.col("a_cap").isNotNull())
                          .select("sector", F.col("a_cap").alias("cap"), "script_id", "co_code"), True))
    is_peer = F.col("peer").isNotNull()
    tie = [F.col("peer.peer_co_code").asc(), F.col("script_id").asc(), F.col("co_code").asc()]
    # Upwards an anchor stands before the candidates of its own cap, downwards after them.
    upwards = running_count(marks, ["sector"], [F.col("cap").asc(), is_peer.asc(), *tie], "n", is_peer)
    downwards = running_count(marks, ["sector"], [F.col("cap").desc(), is_peer.desc(), *tie], "n", is_peer)

    def following(counted: DataFrame) -> DataFrame:
        nexts = F.explode(F.sequence(F.col("n") + 1, F.col("n") + k + 1)).alias("n")
        return (counted.filter(~is_peer).select("script_id", "co_code", "sector", F.col("cap").alias("a_cap"), nexts)
                .join(counted.filter(is_peer).select("sector", "n", "peer.*"), ["sector", "n"]))

    lowest_codes = top_per_key(one.select("sector", peer.alias("peer")), ["sector"], [F.col("peer.peer_co_code").asc()], k + 1)
    by_code = anchors.filter(F.col("a_cap").isNull()).join(lowest_codes.select("sector", "peer.*"), "sector")
    cols = ["script_id", "co_code", "a_cap", "peer_co_code", "peer_script_id", "peer_companyname",
            "peer_cap"]
    found = (following(upwards).select(*cols).unionByName(following(downwards).select(*cols))
             .unionByName(by_code.select(*cols))
             .filter(F.col("peer_co_code") != F.col("co_code")))
    dist = F.abs(F.col("peer_cap") - F.col("a_cap"))
    ranked = top_per_key(found, ["script_id"],
                         [dist.asc_nulls_first(), F.col("peer_co_code").asc()], k)
    return ranked.select("script_id", "position", "peer_script_id", "peer_co_code",
                         "peer_companyname", F.col("peer_cap").cast("double").alias("peer_market_cap"))


def _or_empty(df: DataFrame, name: str):
    """``name`` with NULL (no part for this key) replaced by an empty array of its type."""
    element = df.schema[name].dataType.elementType
    return F.coalesce(F.col(name), F.array_compact(F.array(F.lit(None).cast(element))))


def company_dossiers(listings: DataFrame, company_analysis: DataFrame, ratios: DataFrame,
                     holdings: DataFrame, statements: DataFrame, shareholding: DataFrame,
                     k_holders: int = 10, k_peers: int = 5) -> DataFrame:
    """One nested record per listing: header, decoded analysis, ratios, holders, ownership by month,
    statements and peers.

    Every part is aggregated to its own key first (company, or listing for
    peers) and only then joined, so no part is multiplied by another before
    it is collected.  A missing part is an empty array.
    """
    header = (listing_profiles(listings, company_analysis)
              .withColumn("analysis", decoded_analysis_text(F.col("analysis_json")))
              .drop("analysis_json"))
    ratio_rows = (ratio_history(ratios).groupBy("co_code")
                  .agg(F.sort_array(F.collect_list(F.struct("position", "yearend",
                                                            *RATIO_COLUMNS))).alias("ratios")))
    holders = (top_shareholders(holdings, k_holders).groupBy("co_code")
               .agg(F.sort_array(F.collect_list(F.struct(
                   "position", "Investor", "InvestorType", "InvestorCategory",
                   "PortfolioValueInCr"))).alias("top_shareholders")))
    owners = (shareholding_history(shareholding).groupBy("co_code")
              .agg(F.sort_array(F.collect_list(F.struct("position", "yearandmonth", *SHAREHOLDING_COLUMNS)))
                   .alias("shareholding")))
    maps = statement_maps(statements)
    financials = maps.groupBy("co_code").agg(
        F.first(F.when(F.col("basis") == "consolidated", F.col("years")), ignorenulls=True)
        .alias("consolidated"),
        F.first(F.when(F.col("basis") == "standalone", F.col("years")), ignorenulls=True)
        .alias("standalone"))
    peers = (similar_companies(listings, k_peers).groupBy("script_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "position", "peer_script_id", "peer_co_code", "peer_companyname",
                 "peer_market_cap"))).alias("similar_companies")))
    joined = (header.join(ratio_rows, "co_code", "left").join(holders, "co_code", "left")
              .join(owners, "co_code", "left").join(financials, "co_code", "left").join(peers, "script_id", "left"))
    arrays = ["ratios", "top_shareholders", "shareholding", "consolidated", "standalone", "similar_companies"]
    return joined.select(*[c for c in joined.columns if c not in arrays],
                         *[_or_empty(joined, c).alias(c) for c in arrays])


# Reference SQL (DuckDB)
LISTING_PROFILES_SQL = """
SELECT l.script_id, l.co_code, l.companyname, l.companyshortname, l.exchange, l.sector, l.company_size,
       COALESCE(CAST(l.latest_price AS DOUBLE), 0) AS latest_price,
       COALESCE(CAST(l.changed_percentage AS DOUBLE), 0) AS changed_percentage,
       COALESCE(CAST(l.price_difference AS DOUBLE), 0) AS price_difference,
       COALESCE(CAST(l.market_cap AS DOUBLE), 0) AS market_cap,
       a.analysis_json
FROM listings l LEFT JOIN company_analysis a USING (co_code)
"""

DECODE_ANALYSIS_SQL = r"""
WITH a AS (
  SELECT co_code, analysis_json AS t,
         CASE WHEN json_valid(analysis_json) THEN json_type(analysis_json::JSON) END AS t1
  FROM company_analysis),
b AS (
  SELECT co_code,
         CASE WHEN t1 = 'VARCHAR' THEN json_extract_string(t::JSON, '$') ELSE t END AS t2,
         t1
  FROM a),
c AS (
  SELECT co_code, t2,
         CASE WHEN t1 IS NULL THEN NULL
              WHEN t1 = 'VARCHAR' THEN (CASE WHEN json_valid(t2) THEN json_type(t2::JSON) END)
              ELSE t1 END AS kind
  FROM b)
SELECT co_code,
       CASE WHEN kind IS NULL OR kind IN ('NULL', 'VARCHAR') THEN NULL
            ELSE regexp_replace(t2, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') END AS analysis
FROM c
"""

RATIO_HISTORY_SQL = """
SELECT co_code, yearend,
       CAST(row_number() OVER (PARTITION BY co_code ORDER BY yearend, pe, pbv,
         pricetosalesratio, pegratio, debt_equity, interestcover, roe, roce, roa,
         netprofitmargin_perc, operatingmargin_perc) AS INTEGER) AS position,
       CAST(pe AS DOUBLE) AS pe, CAST(pbv AS DOUBLE) AS pbv,
       CAST(pricetosalesratio AS DOUBLE) AS pricetosalesratio, CAST(pegratio AS DOUBLE) AS pegratio,
       CAST(debt_equity AS DOUBLE) AS debt_equity, CAST(interestcover AS DOUBLE) AS interestcover,
       CAST(roe AS DOUBLE) AS roe, CAST(roce AS DOUBLE) AS roce, CAST(roa AS DOUBLE) AS roa,
       CAST(netprofitmargin_perc AS DOUBLE) AS netprofitmargin_perc,
       CAST(operatingmargin_perc AS DOUBLE) AS operatingmargin_perc
FROM ratios
"""

TOP_SHAREHOLDERS_SQL = """
SELECT co_code, CAST(rn AS INTEGER) AS position, Investor, InvestorType, InvestorCategory,
       CAST(PortfolioValueInCr AS DOUBLE) AS PortfolioValueInCr
FROM (SELECT *, row_number() OVER (PARTITION BY co_code
        ORDER BY PortfolioValueInCr DESC NULLS LAST, Investor ASC NULLS LAST, Shares ASC NULLS LAST,
                 InvestorType ASC NULLS LAST, InvestorCategory ASC NULLS LAST) AS rn
      FROM holdings)
WHERE rn <= 10
"""

STATEMENT_PIVOT_SQL = """
WITH p AS (
  SELECT co_code, basis, year,
         CAST(MAX(value) FILTER (WHERE section = 'Total Revenue') AS DOUBLE) AS total_revenue,
         CAST(MAX(value) FILTER (WHERE section = 'Profit After Tax') AS DOUBLE) AS profit_after_tax,
         BOOL_OR(section = 'Total Revenue') AS has_revenue,
         BOOL_OR(section = 'Profit After Tax') AS has_profit
  FROM statements WHERE section IN ('Total Revenue', 'Profit After Tax')
  GROUP BY co_code, basis, year)
SELECT co_code, basis, year,
       CAST(row_number() OVER (PARTITION BY co_code, basis ORDER BY year DESC) AS INTEGER) AS position,
       total_revenue, profit_after_tax, has_revenue, has_profit
FROM p
"""

STATEMENT_GROWTH_SQL = f"""
WITH p AS ({STATEMENT_PIVOT_SQL})
SELECT p.co_code, p.basis, p.year,
       CASE WHEN a.total_revenue > 0 THEN 100 * (p.total_revenue / a.total_revenue - 1) END AS revenue_growth,
       CASE WHEN a.profit_after_tax > 0 THEN 100 * (p.profit_after_tax / a.profit_after_tax - 1) END AS profit_growth,
       CASE WHEN b.total_revenue > 0 AND p.total_revenue >= 0
            THEN 100 * (pow(p.total_revenue / b.total_revenue, 1.0 / 3) - 1) END AS revenue_growth_3y,
       CASE WHEN b.profit_after_tax > 0 AND p.profit_after_tax >= 0
            THEN 100 * (pow(p.profit_after_tax / b.profit_after_tax, 1.0 / 3) - 1) END AS profit_growth_3y,
       CASE WHEN p.total_revenue > 0 THEN 100 * p.profit_after_tax / p.total_revenue END AS margin
FROM p
LEFT JOIN p a ON a.co_code IS NOT DISTINCT FROM p.co_code AND a.basis IS NOT DISTINCT FROM p.basis AND a.year = p.year - 1
LEFT JOIN p b ON b.co_code IS NOT DISTINCT FROM p.co_code AND b.basis IS NOT DISTINCT FROM p.basis AND b.year = p.year - 3
"""

SIMILAR_COMPANIES_SQL = """
WITH c AS (
  SELECT * FROM (
    SELECT sector, co_code, script_id, companyname, market_cap,
           row_number() OVER (PARTITION BY sector, co_code
                              ORDER BY CASE WHEN exchange = 'NSE' THEN 0 ELSE 1 END, script_id) AS rn
    FROM listings WHERE sector IS NOT NULL AND market_cap > 0) WHERE rn = 1),
pairs AS (
  SELECT a.script_id, c.script_id AS peer_script_id, c.co_code AS peer_co_code,
         c.companyname AS peer_companyname, CAST(c.market_cap AS DOUBLE) AS peer_market_cap,
         row_number() OVER (PARTITION BY a.script_id
                            ORDER BY abs(c.market_cap - a.market_cap) ASC NULLS FIRST, c.co_code) AS rn
  FROM listings a JOIN c ON c.sector = a.sector AND c.co_code <> a.co_code
  WHERE a.sector IS NOT NULL)
SELECT script_id, CAST(rn AS INTEGER) AS position, peer_script_id, peer_co_code, peer_companyname,
       peer_market_cap
FROM pairs WHERE rn <= 5
"""


VALUATION_RATIOS = ["pe", "pbv", "roe", "debt_equity"]


def sector_valuation(ratios: DataFrame, listings: DataFrame) -> DataFrame:
    """Each company's newest valuation ratios beside the exact median of its sector.

    A company belongs to the sector of its lowest-numbered listing that has one; companies without
    a sector are left out.  Of several rows for the newest year end, the largest known ratio counts.
    """
    sector = (listings.filter(F.col("sector").isNotNull() & F.col("co_code").isNotNull())
              .groupBy("co_code").agg(F.min(F.struct("script_id", "sector"))["sector"].alias("sector")))
    known = ratios.select("co_code", "yearend", *[F.col(c).cast("double").alias(c) for c in VALUATION_RATIOS])
    by_year = known.groupBy("co_code", "yearend").agg(*[F.max(c).alias(c) for c in VALUATION_RATIOS])
    newest = (by_year.groupBy("co_code").agg(F.max(F.struct("yearend", *VALUATION_RATIOS)).alias("r"))
              .select("co_code", "r.*").join(sector, "co_code"))
    medians = newest.groupBy("sector").agg(*[F.median(c).alias(f"sector_{c}") for c in VALUATION_RATIOS])
    pairs = [name for c in VALUATION_RATIOS for name in (c, f"sector_{c}")]
    return newest.join(medians, "sector").select("co_code", "sector", "yearend", *pairs)


SECTOR_VALUATION_SQL = """
WITH s AS (SELECT co_code, arg_min(sector, script_id) AS sector FROM listings
           WHERE sector IS NOT NULL AND co_code IS NOT NULL GROUP BY co_code),
y AS (SELECT co_code, max(yearend) AS yearend FROM ratios GROUP BY co_code),
n AS (SELECT r.co_code, s.sector, r.yearend, max(CAST(pe AS DOUBLE)) AS pe, max(CAST(pbv AS DOUBLE)) AS pbv,
             max(CAST(roe AS DOUBLE)) AS roe, max(CAST(debt_equity AS DOUBLE)) AS debt_equity
      FROM ratios r JOIN y USING (co_code, yearend) JOIN s USING (co_code) GROUP BY ALL)
SELECT co_code, sector, yearend, pe, median(pe) OVER w AS sector_pe, pbv, median(pbv) OVER w AS sector_pbv,
       roe, median(roe) OVER w AS sector_roe, debt_equity, median(debt_equity) OVER w AS sector_debt_equity
FROM n WINDOW w AS (PARTITION BY sector)
"""
