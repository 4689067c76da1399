"""Cross-domain reports: sign-up funnel, subscription states, snapshot loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.ordering import first_per_key, sort_key
from marketframe.functions.text import strip_ws
from marketframe.functions.time import utc_date, utc_month


def conversion_funnel(app_users: DataFrame, view_events: DataFrame, item_outcomes: DataFrame,
                      order_outcomes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per sign-up month: users, and how many viewed, added to a list, ordered and paid.

    Each step is a distinct set of user ids joined back to the users, so a
    user counts once per step whatever their activity volume.
    """
    def step(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id"))
                .distinct().withColumn(name, F.lit(1)))

    users = app_users.select("id", utc_month(F.col("created_at")).alias("cohort"))
    steps = [
        step(view_events, "viewed"),
        step(item_outcomes.filter(F.col("outcome") == "added"), "added"),
        step(order_outcomes.filter(F.col("outcome") == "created"), "ordered"),
        step(transactions, "paid"),
    ]
    for s in steps:
        users = users.join(s, "id", "left")
    return users.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("viewed").alias("viewers"), F.count("added").alias("adders"),
        F.count("ordered").alias("orderers"), F.count("paid").alias("payers"))


def plan_starts(subscriptions: DataFrame) -> DataFrame:
    """The plan type each user moves to on each of their start dates: user_id, start_date, plan_type.

    Of rows that start together the one created last, then with the highest plan id, then the first
    plan type counts.  Plan types are stripped and upper-cased.
    """
    rows = subscriptions.filter(F.col("start_date").isNotNull()).select(
        "user_id", "start_date", "created_at", "plan_id",
        F.upper(strip_ws(F.col("plan_type"))).alias("plan_type"))
    latest = first_per_key(rows, ["user_id", "start_date"], [
        *sort_key(F.unix_micros("created_at"), descending=True, nulls_first=False),
        *sort_key("plan_id", descending=True, nulls_first=False), *sort_key("plan_type")])
    return latest.select("user_id", "start_date", "plan_type")


def usage_by_plan(view_events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Views and distinct viewers per month and plan type that the viewer was on that day.

    A plan holds from its start date until the user's next one starts.  Views before a user's first
    plan, of users without one and of nobody count under a NULL plan type.

    Views are first counted per user and day, so a heavy user brings at most one row a day to the
    join with their few plans.
    """
    until = F.lead("start_date").over(Window.partitionBy("user_id").orderBy("start_date"))
    plans = plan_starts(subscriptions).withColumn("until", until).withColumnRenamed("user_id", "subscriber")
    days = view_events.groupBy("user_id", utc_date("ts").alias("day")).agg(F.count("*").alias("n"))
    on_plan = ((F.col("user_id") == F.col("subscriber")) & (F.col("day") >= F.col("start_date"))
               & (F.col("until").isNull() | (F.col("day") < F.col("until"))))
    return (days.join(plans, on_plan, "left")
            .groupBy(F.trunc("day", "month").alias("month"), "plan_type", "user_id").agg(F.sum("n").alias("n"))
            .groupBy("month", "plan_type").agg(F.sum("n").alias("views"), F.count("user_id").alias("viewers")))


def subscription_state_daily(subscriptions: DataFrame, through: date = date(2025, 12, 31)) -> DataFrame:
    """Users on each plan type on every day from the earliest start date to ``through``.

    On a day a user is on their row with the latest start date up to it; of rows
    that start together the one created last, then with the highest plan id, then
    the first plan type counts.  End dates and ``is_active`` don't matter, so a
    row holds until a later one starts.  Plan types are stripped and upper-cased.

    A day's counts are sums of the moves up to it: each start adds its user to
    one plan and takes them from the one before.  Only days with moves are
    computed, so the work grows with subscriptions, not with users times days.
    """
    starts = plan_starts(subscriptions)
    by_user = Window.partitionBy("user_id").orderBy("start_date")
    moves = starts.select("start_date", "plan_type", F.lag("plan_type").over(by_user).alias("left"),
                          F.lag(F.lit(-1), 1, 0).over(by_user).alias("leaves"))
    changes = (moves.select("start_date", F.inline(F.array(
        F.struct("plan_type", F.lit(1).alias("n")),
        F.struct(F.col("left").alias("plan_type"), F.col("leaves").alias("n")))))
        .filter(F.col("n") != 0).groupBy("plan_type", "start_date").agg(F.sum("n").alias("n")))
    by_plan = Window.partitionBy("plan_type").orderBy("start_date")
    until = F.least(F.coalesce(F.date_sub(F.lead("start_date").over(by_plan), 1), F.lit(through)),
                    F.lit(through))
    spans = changes.select("start_date", "plan_type", F.sum("n").over(by_plan).alias("users"),
                           until.alias("until"))
    return spans.filter((F.col("users") > 0) & (F.col("start_date") <= F.col("until"))).select(
        F.explode(F.sequence("start_date", "until")).alias("state_date"), "plan_type", "users")


def snapshot_counts(name: str, read: DataFrame, written: DataFrame) -> DataFrame:
    """One row: the table name, rows read and rows written."""
    r = read.agg(F.count(F.lit(1)).alias("rows_read"), F.lit(1).alias("_one"))
    w = written.agg(F.count(F.lit(1)).alias("rows_written"), F.lit(1).alias("_one"))
    return r.join(w, "_one").select(F.lit(name).alias("table_name"), "rows_read", "rows_written")


# Reference SQL (DuckDB): counts of the typed snapshot load.
MARKET_SNAPSHOT_LOAD_SQL = """
SELECT 'listings' AS table_name, COUNT(*) AS rows_read, COUNT(script_id) AS rows_written FROM listings
UNION ALL SELECT 'sector_averages', COUNT(*), COUNT(sectorcode) FROM sector_averages
UNION ALL SELECT 'company_analysis', COUNT(*), COUNT(co_code) FROM company_analysis
UNION ALL SELECT 'ratios', COUNT(*), COUNT(co_code) FROM ratios
UNION ALL SELECT 'statements', COUNT(*), COUNT(co_code) FROM statements
UNION ALL SELECT 'holdings', COUNT(*), COUNT(co_code) FROM holdings
"""


def conversion_funnel_sql(key: str) -> str:
    """Reference SQL (DuckDB) for the sign-up funnel, over the replayed watchlist adds and
    the priced orders and posted payments."""
    from marketframe.operators.billing import _payments_cte
    from marketframe.operators.watchlists import _REPLAY_CTES
    return f"""WITH {_REPLAY_CTES}, {_payments_cte(key)},
steps AS (
  SELECT u.id,
         CAST(date_trunc('month', u.created_at AT TIME ZONE 'UTC') AS DATE) AS cohort,
         u.id IN (SELECT user_id FROM view_events WHERE user_id IS NOT NULL) AS viewed,
         u.id IN (SELECT user_id FROM item_outcomes WHERE outcome = 'added') AS added,
         u.id IN (SELECT user_id FROM orders WHERE outcome = 'created') AS ordered,
         u.id IN (SELECT user_id FROM posted) AS paid
  FROM app_users u)
SELECT cohort, COUNT(*) AS users, COUNT(*) FILTER (WHERE viewed) AS viewers,
       COUNT(*) FILTER (WHERE added) AS adders, COUNT(*) FILTER (WHERE ordered) AS orderers,
       COUNT(*) FILTER (WHERE paid) AS payers
FROM steps GROUP BY 1"""


def subscription_state_daily_sql(key: str) -> str:
    """Reference SQL (DuckDB): looks every user up on every day."""
    from marketframe.operators.billing import roll_subscriptions_sql
    return f"""WITH s AS ({roll_subscriptions_sql(key)}),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(start_date) FROM s), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE)
           AS state_date),
r AS (SELECT d.state_date, s.user_id, upper(trim(s.plan_type)) AS plan_type,
             row_number() OVER (PARTITION BY d.state_date, s.user_id ORDER BY s.start_date DESC, s.created_at DESC NULLS LAST,
                                s.plan_id DESC NULLS LAST, upper(trim(s.plan_type))) AS rn
      FROM days d JOIN s ON s.start_date <= d.state_date)
SELECT state_date, plan_type, COUNT(*) AS users FROM r WHERE rn = 1 GROUP BY 1, 2"""


def usage_by_plan_sql(key: str) -> str:
    """Reference SQL (DuckDB): looks up the plan of every single view."""
    from marketframe.operators.billing import roll_subscriptions_sql
    return f"""WITH s AS ({roll_subscriptions_sql(key)}),
v AS (SELECT DISTINCT request_id, user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM view_events),
r AS (SELECT v.*, upper(trim(s.plan_type)) AS plan_type,
             row_number() OVER (PARTITION BY v.request_id ORDER BY s.start_date DESC NULLS LAST, s.created_at DESC NULLS LAST,
                                s.plan_id DESC NULLS LAST, upper(trim(s.plan_type))) AS rn
      FROM v LEFT JOIN s ON s.user_id = v.user_id AND s.start_date <= v.day)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, plan_type, COUNT(*) AS views, COUNT(DISTINCT user_id) AS viewers
FROM r WHERE rn = 1 GROUP BY 1, 2"""
