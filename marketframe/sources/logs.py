"""Loading the app's event logs: listing views and API requests.

Both logs are delivered at least once: rows sharing a ``request_id`` are
identical copies and count once.  Invalid rows are not dropped silently; they
go to a quarantine with the reason.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.time import utc_date
from marketframe.sources.tables import distinct_requests, write_table

VIEW_COLUMNS = ["request_id", "ts", "received_at", "user_id", "script_id", "platform",
                "appversion"]


def load_view_events(view_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the view log into ``(clean, quarantine)``.

    A view is valid when ``user_id`` and ``script_id`` are positive.  Clean
    rows keep the seven log columns plus ``event_date``, the UTC date of
    ``ts``; late arrival changes nothing.  Quarantined rows carry a ``reason``.
    """
    rows = distinct_requests(view_events.select(*VIEW_COLUMNS))
    reason = (F.when(F.col("user_id").isNull() | (F.col("user_id") <= 0),
                     F.lit("user_id missing or not positive"))
              .when(F.col("script_id").isNull() | (F.col("script_id") <= 0),
                    F.lit("script_id missing or not positive")))
    marked = rows.withColumn("reason", reason).withColumn("event_date", utc_date(F.col("ts")))
    clean = marked.filter(F.col("reason").isNull()).select(*VIEW_COLUMNS, "event_date")
    quarantine = marked.filter(F.col("reason").isNotNull()).select(*VIEW_COLUMNS, "event_date",
                                                                   "reason")
    return clean, quarantine


def _not_stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows whose request is not in the table at ``path`` yet; a missing table holds none."""
    try:
        stored = rows.sparkSession.read.parquet(path).select(F.col("request_id").alias("_id"), F.col("event_date").alias("_date"))
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return rows
    same = F.col("request_id").eqNullSafe(F.col("_id")) & F.col("event_date").eqNullSafe(F.col("_date"))
    return rows.join(stored, same, "left_anti")


def append_view_events(spark: SparkSession, view_events: DataFrame, table: str,
                       quarantine: str) -> None:
    """Append a slice of the view log to the clean table partitioned by ``event_date``.

    Requests already stored are skipped (copies may straddle slices), so
    loading the log in slices gives the same table as loading it whole, and a
    rerun of the same slice writes nothing new.
    """
    clean, bad = load_view_events(view_events)
    clean, bad = _not_stored(clean, table), _not_stored(bad, quarantine)
    # Contiguous (date, request) ranges per task: each task writes a few date
    # folders instead of every task writing every date, and a large day still
    # spreads over several tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = clean.repartitionByRange(parts, "event_date", "request_id")
    write_table(clean, table, mode="append", partition_by=["event_date"])
    write_table(bad, quarantine, mode="append", partition_by=["event_date"])


# Endpoints of the app and the body fields each one cannot do without.
REQUIRED_FIELDS = {
    "create_watchlist": ["watchlist_name"],
    "rename_watchlist": ["watchlist_id", "new_name"],
    "delete_watchlist": ["watchlist_id"],
    "add_stock_to_watchlist": ["watchlist_id", "script_id"],
    "delete_stock_from_watchlist": ["watchlist_id", "script_id"],
    "delete_stocks_from_watchlist": ["watchlist_id", "body_user_id", "script_ids"],
    "bookmark_scanner": ["scanner_id"],
    "remove_scanner_bookmark": ["scanner_id"],
    "update_user_profile": [],
    "social_login": ["platform"],
    "generate_otp": ["email"],
    "verify_otp": ["email", "otp"],
    "logout": [],
    "apply_promocode": ["plan_id"],
    "razorpay_create_order": ["plan_id", "order_id"],
    "razorpay_verify_payment": ["order_id", "payment_id", "signature", "amount"],
    "verify_apple_payment": ["plan_id", "payment_id", "amount"],
}
# Sign-in endpoints, called before the app has a session user.
ANONYMOUS_ENDPOINTS = ("social_login", "generate_otp", "verify_otp")


def request_check() -> F.Column:
    """Reason a request is invalid, NULL when it is valid."""
    known = F.col("endpoint").isin(*REQUIRED_FIELDS)
    reason = F.when(~known | F.col("endpoint").isNull(), F.lit("unknown endpoint"))
    reason = reason.when(F.col("user_id").isNull() & ~F.col("endpoint").isin(*ANONYMOUS_ENDPOINTS),
                         F.lit("missing user_id"))
    for endpoint, fields in REQUIRED_FIELDS.items():
        for field in fields:
            reason = reason.when((F.col("endpoint") == endpoint) & F.col(field).isNull(),
                                 F.lit(f"missing {field}"))
    return reason


def load_api_requests(api_requests: DataFrame) -> DataFrame:
    """One row per distinct request with ``valid`` and the failed check as ``reason``."""
    rows = distinct_requests(api_requests)
    return rows.withColumn("reason", request_check()).withColumn(
        "valid", F.col("reason").isNull())


def request_outcomes(api_requests: DataFrame) -> DataFrame:
    """The checked request log reduced to its report columns."""
    return load_api_requests(api_requests).select("request_id", "endpoint", "ts", "user_id",
                                                  "valid", "reason")


def write_api_requests(checked: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid requests split by endpoint and quarantine the rest with their reason.

    Both folders must be new; a rerun over the same log into new folders
    writes the same output.
    """
    write_table(checked.filter("valid").drop("valid", "reason"), valid_path,
                partition_by=["endpoint"])
    write_table(checked.filter(~F.col("valid")), quarantine_path)


def endpoint_daily_outcomes(checked: DataFrame) -> DataFrame:
    """Requests, invalid requests and distinct users per UTC day and endpoint."""
    return (checked.withColumn("event_date", utc_date(F.col("ts")))
            .groupBy("event_date", "endpoint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
                 F.count_distinct("user_id").alias("users")))


_REQUIRED_SQL = " ".join(
    f"WHEN endpoint = '{e}' AND {f} IS NULL THEN 'missing {f}'"
    for e, fs in REQUIRED_FIELDS.items() for f in fs)
_KNOWN_SQL = ", ".join(f"'{e}'" for e in REQUIRED_FIELDS)
_ANON_SQL = ", ".join(f"'{e}'" for e in ANONYMOUS_ENDPOINTS)

# Reference SQL (DuckDB)
LOAD_VIEW_EVENTS_SQL = """
SELECT DISTINCT request_id, ts, received_at, user_id, script_id, platform, appversion,
       CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM view_events WHERE user_id > 0 AND script_id > 0
"""

LOAD_API_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, endpoint, ts, user_id, watchlist_id, watchlist_name, new_name,
                  script_id, script_ids, body_user_id, scanner_id, email, platform, otp, plan_id,
                  order_id, payment_id, signature, amount
           FROM api_requests),
c AS (
  SELECT *, CASE WHEN endpoint IS NULL OR endpoint NOT IN ({_KNOWN_SQL}) THEN 'unknown endpoint'
                 WHEN user_id IS NULL AND endpoint NOT IN ({_ANON_SQL}) THEN 'missing user_id'
                 {_REQUIRED_SQL} END AS reason
  FROM r)
SELECT request_id, endpoint, ts, user_id, reason IS NULL AS valid, reason FROM c
"""

ENDPOINT_DAILY_OUTCOMES_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, endpoint, ts, user_id, watchlist_id, watchlist_name, new_name,
                  script_id, script_ids, body_user_id, scanner_id, email, platform, otp, plan_id,
                  order_id, payment_id, signature, amount
           FROM api_requests),
c AS (
  SELECT *, CASE WHEN endpoint IS NULL OR endpoint NOT IN ({_KNOWN_SQL}) THEN 'unknown endpoint'
                 WHEN user_id IS NULL AND endpoint NOT IN ({_ANON_SQL}) THEN 'missing user_id'
                 {_REQUIRED_SQL} END AS reason
  FROM r)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, endpoint, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS invalid, COUNT(DISTINCT user_id) AS users
FROM c GROUP BY 1, 2
"""
