"""Market screens: one page of listings chosen by a price or volume rule.

Every screen needs a non-NULL price (zero passes), can be narrowed to one
exchange (upper-cased) and one company size (SMALL / MID / LARGE), orders by a
rule that ends in ``script_id`` and returns one page with its position.  A
company listed on two exchanges may appear twice.

Plan shape: a parquet scan with the comparisons pushed into the reader, then
``TakeOrderedAndProject``; no shuffle of the whole table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.ordering import page

SIZE_NAMES = {"SMALL": "Small Cap", "MID": "Mid Cap", "LARGE": "Large Cap"}
MAX_PAGE = 200

SCREEN_COLUMNS = ["position", "script_id", "co_code", "companyname", "companyshortname",
                  "latest_price", "changed_percentage", "volume", "exchange", "company_size"]


def _output(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) if c in ("latest_price", "changed_percentage")
            else F.col(c) for c in SCREEN_COLUMNS]
    return df.select(*cols, *(extra or []))


def _screen(listings: DataFrame, rule: Column, order: list[Column], exchange: str | None,
            size: str | None, limit: int, offset: int) -> DataFrame:
    if not 1 <= limit <= MAX_PAGE:
        raise ValueError(f"limit must be between 1 and {MAX_PAGE}")
    cond = F.col("latest_price").isNotNull() & rule
    if exchange:
        cond = cond & (F.col("exchange") == exchange.upper())
    if size:
        if size.upper() not in SIZE_NAMES:
            raise ValueError(f"size must be one of {sorted(SIZE_NAMES)}")
        cond = cond & (F.col("company_size") == SIZE_NAMES[size.upper()])
    return page(listings.filter(cond), order + [F.col("script_id").asc()], limit, offset)


def screen_gainers(listings: DataFrame, exchange: str | None = None, size: str | None = None,
                   limit: int = 50, offset: int = 0) -> DataFrame:
    """Listings with a positive daily change, largest first."""
    return _output(_screen(listings, F.col("changed_percentage") > 0,
                           [F.col("changed_percentage").desc()], exchange, size, limit, offset))


def screen_losers(listings: DataFrame, exchange: str | None = None, size: str | None = None,
                  limit: int = 50, offset: int = 0) -> DataFrame:
    """Listings with a negative daily change, most negative first."""
    return _output(_screen(listings, F.col("changed_percentage") < 0,
                           [F.col("changed_percentage").asc()], exchange, size, limit, offset))


def screen_active(listings: DataFrame, min_volume: int = 100000, exchange: str | None = None,
                  size: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """Listings traded at or above ``min_volume``, highest volume first."""
    return _output(_screen(listings, F.col("volume") >= F.lit(min_volume),
                           [F.col("volume").desc()], exchange, size, limit, offset))


def screen_unusual_volume(listings: DataFrame, min_volume: int = 100000,
                          exchange: str | None = None, size: str | None = None,
                          limit: int = 50, offset: int = 0) -> DataFrame:
    """Listings at or above ``min_volume`` and at least twice their moving-average volume.

    Ordered by the ratio of volume to its average; a zero average gives a NULL
    ratio, which sorts first.
    """
    ratio = F.try_divide(F.col("volume").cast("double"),
                         F.nullif(F.col("volume_moving_average"), F.lit(0)).cast("double"))
    rule = ((F.col("volume") >= F.lit(min_volume))
            & (F.col("volume") >= F.lit(2) * F.col("volume_moving_average")))
    with_ratio = listings.withColumn("ratio", ratio)
    return _output(_screen(with_ratio, rule, [F.col("ratio").desc_nulls_first()],
                           exchange, size, limit, offset), ["ratio"])


def _year_before(as_of: datetime) -> Column:
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return F.lit(as_of) - F.expr("INTERVAL 1 YEAR")


def _by_name() -> list[Column]:
    return [F.col("companyname").asc_nulls_last()]


def screen_high_52(listings: DataFrame, as_of: datetime, exchange: str | None = None,
                   size: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """Listings at or above their stored all-time high, set no earlier than a year before ``as_of``.

    The stored all-time columns are read, as the app does; by name.
    """
    rule = ((F.col("latest_price") >= F.col("alltime_high"))
            & (F.col("alltime_high_date") >= _year_before(as_of)))
    return _output(_screen(listings, rule, _by_name(), exchange, size, limit, offset))


def screen_low_52(listings: DataFrame, as_of: datetime, exchange: str | None = None,
                  size: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """Mirror of :func:`screen_high_52` on the stored all-time low."""
    rule = ((F.col("latest_price") <= F.col("alltime_low"))
            & (F.col("alltime_low_date") >= _year_before(as_of)))
    return _output(_screen(listings, rule, _by_name(), exchange, size, limit, offset))


def screen_all_time_high(listings: DataFrame, exchange: str | None = None,
                         size: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """Listings priced at or above their stored all-time high; by name."""
    return _output(_screen(listings, F.col("latest_price") >= F.col("alltime_high"), _by_name(),
                           exchange, size, limit, offset))


def screen_all_time_low(listings: DataFrame, exchange: str | None = None,
                        size: str | None = None, limit: int = 50, offset: int = 0) -> DataFrame:
    """Listings priced at or below their stored all-time low; by name."""
    return _output(_screen(listings, F.col("latest_price") <= F.col("alltime_low"), _by_name(),
                           exchange, size, limit, offset))


# Reference SQL (DuckDB) for the default page of each screen.
_SCREEN_SELECT = """
SELECT CAST(row_number() OVER (ORDER BY {order}, script_id) AS INTEGER) AS position,
       script_id, co_code, companyname, companyshortname,
       CAST(latest_price AS DOUBLE) AS latest_price,
       CAST(changed_percentage AS DOUBLE) AS changed_percentage,
       volume, exchange, company_size{extra}
FROM {source}
WHERE latest_price IS NOT NULL AND {rule}
ORDER BY position
LIMIT 50
"""

SCREEN_GAINERS_SQL = _SCREEN_SELECT.format(
    order="changed_percentage DESC", extra="", source="listings", rule="changed_percentage > 0")
SCREEN_LOSERS_SQL = _SCREEN_SELECT.format(
    order="changed_percentage ASC", extra="", source="listings", rule="changed_percentage < 0")
SCREEN_ACTIVE_SQL = _SCREEN_SELECT.format(
    order="volume DESC", extra="", source="listings", rule="volume >= 100000")
SCREEN_UNUSUAL_VOLUME_SQL = _SCREEN_SELECT.format(
    order="ratio DESC NULLS FIRST", extra=", ratio",
    source="(SELECT *, CAST(volume AS DOUBLE) / CAST(NULLIF(volume_moving_average, 0) AS DOUBLE)"
           " AS ratio FROM listings)",
    rule="volume >= 100000 AND volume >= 2 * volume_moving_average")
SCREEN_HIGH_52_SQL = _SCREEN_SELECT.format(
    order="companyname ASC NULLS LAST", extra="", source="listings",
    rule="latest_price >= alltime_high AND alltime_high_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00'")
SCREEN_LOW_52_SQL = _SCREEN_SELECT.format(
    order="companyname ASC NULLS LAST", extra="", source="listings",
    rule="latest_price <= alltime_low AND alltime_low_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00'")
SCREEN_ALL_TIME_HIGH_SQL = _SCREEN_SELECT.format(
    order="companyname ASC NULLS LAST", extra="", source="listings",
    rule="latest_price >= alltime_high")
SCREEN_ALL_TIME_LOW_SQL = _SCREEN_SELECT.format(
    order="companyname ASC NULLS LAST", extra="", source="listings",
    rule="latest_price <= alltime_low")
