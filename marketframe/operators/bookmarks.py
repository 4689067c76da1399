"""Scanner bookmarks: replaying bookmark and unbookmark requests, catalog views.

A (user, scanner) pair is present or absent, so each pair's requests form a
two-state machine: before a request the pair is present exactly when the
previous valid request on that pair was a bookmark.  That is a ``lag`` over
the pair's requests in time order; no request depends on another pair, so the
replay is a window per pair, not a sequential pass over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.ordering import page

ADD = "bookmark_scanner"
REMOVE = "remove_scanner_bookmark"


def bookmark_outcomes(requests: DataFrame) -> DataFrame:
    """Outcome of every bookmark and unbookmark request (distinct requests in).

    Invalid without a user or with a scanner id that is NULL or not positive;
    a bookmark gives ``added`` or ``exists``; an unbookmark ``removed`` or
    ``not_found``.  Scanner ids are not checked against a catalog.
    """
    reqs = requests.filter(F.col("endpoint").isin(ADD, REMOVE)).select(
        "request_id", "endpoint", "ts", "user_id", "scanner_id")
    invalid = (F.col("user_id").isNull() | F.col("scanner_id").isNull()
               | (F.col("scanner_id") <= 0))
    pair = Window.partitionBy("user_id", "scanner_id").orderBy("ts", "request_id")
    present = F.coalesce(F.lag("endpoint").over(pair) == F.lit(ADD), F.lit(False))
    valid = reqs.filter(~invalid).withColumn(
        "outcome",
        F.when(F.col("endpoint") == ADD, F.when(present, "exists").otherwise("added"))
        .otherwise(F.when(present, "removed").otherwise("not_found")))
    return valid.unionByName(reqs.filter(invalid).withColumn("outcome", F.lit("invalid")))


def final_bookmarks(outcomes: DataFrame) -> DataFrame:
    """Pairs present after all requests, with the time of the insert that made them."""
    valid = outcomes.filter(F.col("outcome") != "invalid")
    last = valid.groupBy("user_id", "scanner_id").agg(
        F.max_by("endpoint", F.struct("ts", "request_id")).alias("last_endpoint"),
        F.max(F.when(F.col("outcome") == "added", F.col("ts"))).alias("created_at"))
    return last.filter(F.col("last_endpoint") == ADD).select("user_id", "scanner_id", "created_at")


def add_bookmarks(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("endpoint") == ADD).select("request_id", "user_id", "scanner_id",
                                                            "outcome")


def remove_bookmarks(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("endpoint") == REMOVE).select("request_id", "user_id",
                                                               "scanner_id", "outcome")


def top_scanners(bookmarks: DataFrame, limit: int = 10, offset: int = 0) -> DataFrame:
    """Most bookmarked scanners, one page; counted and paged before any catalog join."""
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    counts = bookmarks.groupBy("scanner_id").agg(F.count(F.lit(1)).alias("bookmark_count"))
    top = page(counts, [F.col("bookmark_count").desc(), F.col("scanner_id").asc()], limit, offset)
    return top.select("position", "scanner_id", "bookmark_count")


def top_scanner_rows(bookmarks: DataFrame, scanners: DataFrame, limit: int = 10,
                     offset: int = 0) -> DataFrame:
    """The page of :func:`top_scanners` joined to catalog rows; an unknown id shortens the page."""
    top = top_scanners(bookmarks, limit, offset)
    return top.join(scanners, "scanner_id").orderBy("position")


def bookmarked_scanners(bookmarks: DataFrame, scanners: DataFrame) -> DataFrame:
    """Every catalog row each user has bookmarked, with all catalog columns.

    The catalog is the smaller side; Spark broadcasts it when its measured size
    is under the broadcast threshold and shuffles both sides otherwise.
    """
    return bookmarks.select("user_id", "scanner_id", F.col("created_at").alias("bookmarked_at")) \
        .join(scanners, "scanner_id")


def scanner_catalog(scanners: DataFrame) -> DataFrame:
    """Every saved scanner with all its stored columns."""
    return scanners


_BOOKMARK_EVENTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, endpoint, ts, user_id, scanner_id FROM api_requests
           WHERE endpoint IN ('bookmark_scanner', 'remove_scanner_bookmark')),
v AS (SELECT *, lag(endpoint) OVER (PARTITION BY user_id, scanner_id ORDER BY ts, request_id)
                 = 'bookmark_scanner' AS present
      FROM r WHERE user_id IS NOT NULL AND scanner_id > 0),
o AS (
  SELECT request_id, endpoint, ts, user_id, scanner_id,
         CASE WHEN endpoint = 'bookmark_scanner' THEN
                CASE WHEN present THEN 'exists' ELSE 'added' END
              ELSE CASE WHEN present THEN 'removed' ELSE 'not_found' END END AS outcome
  FROM v
  UNION ALL
  SELECT request_id, endpoint, ts, user_id, scanner_id, 'invalid'
  FROM r WHERE user_id IS NULL OR scanner_id IS NULL OR scanner_id <= 0)
"""

# Reference SQL (DuckDB)
BOOKMARK_REPLAY_SQL = _BOOKMARK_EVENTS_SQL + """
, f AS (
  SELECT user_id, scanner_id, arg_max(endpoint, (ts, request_id)) AS last_endpoint,
         MAX(ts) FILTER (WHERE outcome = 'added') AS created_at
  FROM o WHERE outcome <> 'invalid' GROUP BY 1, 2)
SELECT user_id, scanner_id, created_at FROM f WHERE last_endpoint = 'bookmark_scanner'
"""

ADD_BOOKMARKS_SQL = _BOOKMARK_EVENTS_SQL + """
SELECT request_id, user_id, scanner_id, outcome FROM o WHERE endpoint = 'bookmark_scanner'
"""

REMOVE_BOOKMARKS_SQL = _BOOKMARK_EVENTS_SQL + """
SELECT request_id, user_id, scanner_id, outcome FROM o WHERE endpoint = 'remove_scanner_bookmark'
"""

TOP_SCANNERS_SQL = _BOOKMARK_EVENTS_SQL + """
, f AS (
  SELECT user_id, scanner_id, arg_max(endpoint, (ts, request_id)) AS last_endpoint
  FROM o WHERE outcome <> 'invalid' GROUP BY 1, 2),
c AS (SELECT scanner_id, COUNT(*) AS bookmark_count FROM f
      WHERE last_endpoint = 'bookmark_scanner' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY bookmark_count DESC, scanner_id) AS INTEGER) AS position,
       scanner_id, bookmark_count
FROM c ORDER BY position LIMIT 10
"""
