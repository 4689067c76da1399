"""View history and engagement: recent views, sessions, trends, co-views, reach.

Inputs are the deduplicated view log (one row per ``request_id``).  One
listing draws about a tenth of all views and a few users view far more than
others, so every per-listing or per-user step aggregates map-side first and
top-k cuts are partial before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.approx import approx_distinct
from marketframe.functions.ordering import top_per_key
from marketframe.functions.overlap import most_shared
from marketframe.functions.time import MICROS_PER_SECOND, elapsed_micros, utc_date
from marketframe.sources.tables import distinct_requests

RECENT_VIEWS = 20


def recent_view_count(setting) -> int:
    """The recent-views setting; NULL or 0 means 20."""
    return int(setting) if setting else RECENT_VIEWS


def known_listing_views(view_events: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct views of a listing that exists (0 and unknown ids are skipped)."""
    return distinct_requests(view_events).join(listings.select("script_id").distinct(),
                                               "script_id", "left_semi")


def record_views(view_events: DataFrame, listings: DataFrame, n: int = RECENT_VIEWS,
                 previous: DataFrame | None = None) -> DataFrame:
    """Each user's recent-views list: latest view per listing, newest ``n`` listings.

    ``previous`` is an earlier result (``user_id, script_id, viewed_at``); new
    views merge into it, so applying the log in time slices gives the same
    table as applying it whole.  Only event time matters, not arrival order,
    and redelivered copies cannot change a maximum, so the log is reduced to
    one row per user and listing before anything else is shuffled.
    """
    pairs = (view_events.filter(F.col("user_id").isNotNull())
             .groupBy("user_id", "script_id").agg(F.max("ts").alias("viewed_at"))
             .join(listings.select("script_id").distinct(), "script_id", "left_semi"))
    if previous is not None:
        pairs = (pairs.unionByName(previous.select("user_id", "script_id", "viewed_at"))
                 .groupBy("user_id", "script_id").agg(F.max("viewed_at").alias("viewed_at")))
    top = top_per_key(pairs, ["user_id"], [F.col("viewed_at").desc(), F.col("script_id").asc()],
                      recent_view_count(n))
    return top.select("user_id", "script_id", "viewed_at", "position")


def recently_viewed(recent: DataFrame, listings: DataFrame) -> DataFrame:
    """Recent views joined to current quotes, newest first."""
    quotes = listings.select("script_id", "companyname", "exchange",
                             F.col("latest_price").cast("double").alias("latest_price"),
                             F.col("changed_percentage").cast("double").alias("changed_percentage"))
    return recent.join(quotes, "script_id").select(
        "user_id", "position", "script_id", "companyname", "exchange", "latest_price",
        "changed_percentage", "viewed_at")


def blocked_user_ids(app_users: DataFrame) -> DataFrame:
    """Ids of blocked users (``is_blocked`` true; NULL is not blocked)."""
    return app_users.filter(F.col("is_blocked") == F.lit(True)).select(
        F.col("id").alias("user_id")).distinct()


def drop_blocked_users(events: DataFrame, app_users: DataFrame,
                       columns: tuple[str, ...] = ("request_id", "ts", "user_id", "script_id"),
                       ) -> DataFrame:
    """Activity of users who are not blocked; users absent from the table pass."""
    return (distinct_requests(events)
            .join(blocked_user_ids(app_users), "user_id", "left_anti")
            .select(*columns))


def late_view_audit(view_events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of event time: rows, rows arriving over an hour late and the largest delay."""
    views = distinct_requests(view_events)
    delay = elapsed_micros(F.col("ts"), F.col("received_at"))
    return (views.withColumn("event_date", utc_date(F.col("ts"))).withColumn("delay", delay)
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("delay") > late_after_seconds * MICROS_PER_SECOND, 1))
                 .alias("late_rows"),
                 F.floor(F.max("delay") / F.lit(MICROS_PER_SECOND)).cast("long")
                 .alias("max_delay_seconds")))


def view_sessions(view_events: DataFrame, gap_minutes: int = 30,
                  bucket_minutes: int = 60) -> DataFrame:
    """Each user's views split into sessions by more than ``gap_minutes`` of inactivity.

    A gap of exactly ``gap_minutes`` continues the session.  A user's timeline
    is cut into ``bucket_minutes`` buckets so that even a user with a third of
    all views is sessionized by many tasks:

    1. within each (user, bucket), ``lag`` and a running sum number the local
       sessions;
    2. each local session becomes one row with its times, number of views and
       distinct listings;
    3. per user, over these rows only, a local session continues the one before
       when the gap between them is within ``gap_minutes``, and such rows are
       put together.
    """
    gap = gap_minutes * 60 * MICROS_PER_SECOND
    width = bucket_minutes * 60 * MICROS_PER_SECOND

    def starts(step: Column) -> Column:
        return F.when(step.isNull() | (step > gap), 1).otherwise(0)

    local = Window.partitionBy("user_id", "bucket").orderBy("t")
    by_user = Window.partitionBy("user_id").orderBy("first_t")
    views = (distinct_requests(view_events).filter(F.col("user_id").isNotNull())
             .select("user_id", "script_id", F.unix_micros("ts").alias("t"))
             .withColumn("bucket", F.floor(F.col("t") / F.lit(width)).cast("long"))
             .withColumn("starts", starts(F.col("t") - F.lag("t").over(local)))
             .withColumn("local_session", F.sum("starts").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    parts = (views.groupBy("user_id", "bucket", "local_session")
             .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), F.count(F.lit(1)).alias("views"),
                  F.collect_set("script_id").alias("listings"))
             .withColumn("starts", starts(F.col("first_t") - F.lag("last_t").over(by_user)))
             .withColumn("session", F.sum("starts").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return parts.groupBy("user_id", "session").agg(
        F.timestamp_micros(F.min("first_t")).alias("session_start"), F.timestamp_micros(F.max("last_t")).alias("session_end"),
        F.sum("views").alias("views"), F.size(F.array_distinct(F.flatten(F.collect_list("listings")))).cast("long").alias("listings"),
    ).select("user_id", "session_start", "session_end", "views", "listings")


def trending_listings(view_events: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed known listings per UTC day, with the company name."""
    views = known_listing_views(view_events, listings)
    counts = (views.withColumn("event_date", utc_date(F.col("ts")))
              .groupBy("event_date", "script_id").agg(F.count(F.lit(1)).alias("views")))
    top = top_per_key(counts, ["event_date"], [F.col("views").desc(), F.col("script_id").asc()], k)
    return top.join(listings.select("script_id", "companyname"), "script_id").select(
        "event_date", "position", "script_id", "companyname", "views")


def co_viewed_listings(view_events: DataFrame, listings: DataFrame, k: int = 10,
                       min_common: int = 2, chunk: int = 256) -> DataFrame:
    """For each listing, the ``k`` other listings sharing the most distinct viewers.

    The log is reduced to one row per viewer and listing (redelivered copies
    cannot add one).  Common viewers are then counted between blocks of
    listings, ``chunk`` listings at a time, so a user who viewed everything
    costs no row per pair of listings; only each block's best candidates are
    ranked.
    """
    seen = (view_events.filter(F.col("user_id").isNotNull()).select("user_id", "script_id").distinct()
            .join(listings.select("script_id").distinct(), "script_id", "left_semi"))
    pairs = most_shared(seen, "user_id", "script_id", k, min_common, chunk=chunk).select(
        F.col("item").alias("script_id"), F.col("other").alias("other_script_id"), F.col("common").alias("common_viewers"))
    top = top_per_key(pairs, ["script_id"],
                      [F.col("common_viewers").desc(), F.col("other_script_id").asc()], k)
    return top.select("script_id", "position", "other_script_id", "common_viewers")


def recommended_listings(view_events: DataFrame, recent: DataFrame, co_viewed: DataFrame,
                         k: int = 10) -> DataFrame:
    """For each user the ``k`` best listings they never opened.

    Candidates are the neighbours (``co_viewed``) of a user's recent listings
    (``recent``), scored by the sum of common viewers over the recent listings
    they neighbour.  Whatever the user opened at any time is left out.

    A recent listing brings its neighbours as one list, and a user's lists and
    opened listings meet in one exchange by user; only there the lists are
    unfolded.  An opened listing counts as a neighbour without common viewers.
    """
    neighbours = co_viewed.groupBy("script_id").agg(
        F.collect_list(F.struct(F.col("other_script_id").alias("script_id"), "common_viewers")).alias("found"))
    opened = view_events.filter(F.col("user_id").isNotNull()).select("user_id", "script_id").distinct().select(
        "user_id", F.array(F.struct("script_id", F.lit(None).cast("long").alias("common_viewers"))).alias("found"))
    scored = (recent.select("user_id", "script_id").join(neighbours, "script_id").select("user_id", "found")
              .unionByName(opened).repartition("user_id").select("user_id", F.inline("found"))
              .groupBy("user_id", "script_id")
              .agg(F.sum("common_viewers").alias("score"), F.bool_or(F.col("common_viewers").isNull()).alias("opened")))
    top = top_per_key(scored.filter(~F.col("opened")), ["user_id"], [F.col("score").desc(), F.col("script_id").asc()], k)
    return top.select("user_id", "position", "script_id", "score")


def approx_distinct_viewers(view_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact views and approximate distinct viewers per listing (HyperLogLog)."""
    views = distinct_requests(view_events).filter(F.col("user_id").isNotNull())
    return views.groupBy("script_id").agg(
        F.count(F.lit(1)).alias("views"),
        approx_distinct("user_id", rsd).alias("viewers"))


def approx_daily_active_users(view_events: DataFrame, api_requests: DataFrame,
                              rsd: float = 0.005) -> DataFrame:
    """Per UTC day: exact distinct request ids across both logs and approximate active users.

    The two counts are separate aggregations joined on the day.  Put in one
    aggregate, Spark's rewrite of the exact distinct count would give every
    (day, request) group its own HyperLogLog buffer; apart, the request count
    is a two-stage distinct count and the sketch is kept once per day and
    partition.
    """
    cols = ["request_id", "ts", "user_id"]
    events = (view_events.select(*cols).unionByName(api_requests.select(*cols))
              .filter(F.col("user_id").isNotNull())
              .withColumn("event_date", utc_date(F.col("ts"))))
    requests = (events.select("event_date", "request_id").distinct()
                .groupBy("event_date").agg(F.count(F.lit(1)).alias("events")))
    users = events.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"))
    return requests.join(users, "event_date").select("event_date", "events", "users")


# Reference SQL (DuckDB)
_VIEWS = "(SELECT DISTINCT request_id, ts, received_at, user_id, script_id FROM view_events)"

RECORD_VIEWS_SQL = f"""
WITH v AS (SELECT * FROM {_VIEWS} WHERE user_id IS NOT NULL
           AND script_id IN (SELECT script_id FROM listings)),
p AS (SELECT user_id, script_id, MAX(ts) AS viewed_at FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY viewed_at DESC, script_id) AS rn FROM p)
SELECT user_id, script_id, viewed_at, CAST(rn AS INTEGER) AS position FROM r WHERE rn <= 20
"""

RECENTLY_VIEWED_SQL = f"""
WITH v AS (SELECT * FROM {_VIEWS} WHERE user_id IS NOT NULL
           AND script_id IN (SELECT script_id FROM listings)),
p AS (SELECT user_id, script_id, MAX(ts) AS viewed_at FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY viewed_at DESC, script_id) AS rn FROM p)
SELECT r.user_id, CAST(r.rn AS INTEGER) AS position, r.script_id, l.companyname, l.exchange,
       CAST(l.latest_price AS DOUBLE) AS latest_price,
       CAST(l.changed_percentage AS DOUBLE) AS changed_percentage, r.viewed_at
FROM r JOIN listings l USING (script_id) WHERE r.rn <= 20
"""

DROP_BLOCKED_USERS_SQL = f"""
SELECT request_id, ts, user_id, script_id FROM {_VIEWS}
WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM app_users WHERE is_blocked)
"""

LATE_VIEW_AUDIT_SQL = f"""
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_rows,
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM {_VIEWS} GROUP BY 1
"""

VIEW_SESSIONS_SQL = f"""
WITH v AS (SELECT * FROM {_VIEWS} WHERE user_id IS NOT NULL),
g AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_id ORDER BY ts, request_id)) AS gap
      FROM v),
s AS (SELECT *, SUM(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY ts, request_id ROWS UNBOUNDED PRECEDING) AS session
      FROM g)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS views,
       COUNT(DISTINCT script_id) AS listings
FROM s GROUP BY user_id, session
"""

TRENDING_LISTINGS_SQL = f"""
WITH c AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, script_id, COUNT(*) AS views
  FROM {_VIEWS} WHERE script_id IN (SELECT script_id FROM listings) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY views DESC, script_id) AS rn FROM c)
SELECT r.event_date, CAST(r.rn AS INTEGER) AS position, r.script_id, l.companyname, r.views
FROM r JOIN listings l USING (script_id) WHERE r.rn <= 10
"""

CO_VIEWED_LISTINGS_SQL = f"""
WITH s AS (SELECT DISTINCT user_id, script_id FROM {_VIEWS}
           WHERE user_id IS NOT NULL AND script_id IN (SELECT script_id FROM listings)),
p AS (SELECT a.script_id, b.script_id AS other_script_id, COUNT(*) AS common_viewers
      FROM s a JOIN s b ON a.user_id = b.user_id AND a.script_id <> b.script_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY script_id ORDER BY common_viewers DESC, other_script_id) AS rn
      FROM p)
SELECT script_id, CAST(rn AS INTEGER) AS position, other_script_id, common_viewers FROM r WHERE rn <= 10
"""

RECOMMENDED_LISTINGS_SQL = f"""
WITH recent AS ({RECORD_VIEWS_SQL}), near AS ({CO_VIEWED_LISTINGS_SQL}),
c AS (SELECT r.user_id, n.other_script_id AS script_id, CAST(SUM(n.common_viewers) AS BIGINT) AS score
      FROM recent r JOIN near n USING (script_id) GROUP BY 1, 2),
o AS (SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, script_id) AS rn FROM c
      WHERE NOT EXISTS (SELECT 1 FROM view_events v WHERE v.user_id = c.user_id AND v.script_id = c.script_id))
SELECT user_id, CAST(rn AS INTEGER) AS position, script_id, score FROM o WHERE rn <= 10
"""
