"""Pricing and billing: plans, promo checks, quotes, orders, payments, subscriptions.

Plans and promo codes are small catalogs; the request log is large.  Joins to
the catalogs are plain equi-joins that Spark turns into broadcast joins from
their measured size.  Every price is computed in binary doubles in the same
order as the app (``29%`` of 100 gives a discount of 28.999..., final 83).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.ordering import first_per_key, numbered
from marketframe.functions.text import hmac_sha256_hex
from marketframe.functions.time import utc_date, utc_midnight

GST_PERCENT = 18
DEVICE_TYPES = ("IOS", "Others")
QUOTE = "apply_promocode"
ORDER = "razorpay_create_order"
GATEWAY_PAYMENT = "razorpay_verify_payment"
STORE_PAYMENT = "verify_apple_payment"
PRICE_COLUMNS = ["original_price", "discount_percent", "price_before_tax", "gst_amount",
                 "final_price"]


def active_plans(plans: DataFrame, device_types: Sequence[str] = DEVICE_TYPES) -> DataFrame:
    """Active plans per exact device type, shortest first, with stored prices."""
    rows = plans.filter(F.col("is_active") & F.col("device_type").isin(*device_types))
    out = numbered(rows, ["device_type"], [F.col("duration_days").asc(), F.col("id").asc()])
    return out.select("device_type", "position", "id", "plan_name", "duration_days",
                      *[F.col(c).cast("double").alias(c) for c in PRICE_COLUMNS], "is_trial")


def _plan_fields(plans: DataFrame, prefix: str = "plan_") -> DataFrame:
    return plans.select(F.col("id").alias("plan_id"), F.col("plan_name").alias(f"{prefix}name"),
                        F.col("price_before_tax").alias(f"{prefix}price"),
                        F.col("duration_days").alias(f"{prefix}duration_days"))


def check_promos(requests: DataFrame, promos: DataFrame) -> DataFrame:
    """Add ``promo_outcome``, ``promocode_type`` and ``promocode_value`` to each request.

    ``requests`` carries ``request_id, ts, promocode, check_plan_type``.  A NULL
    or empty code is ``no_promo``.  A code matches catalog rows equal to it
    ignoring case (spaces kept) whose status is exactly ``active`` and whose
    inclusive validity range holds ``ts``; among several the latest
    ``valid_from``, then the code, wins.  No match is ``invalid``.  The
    upper-cased applicable plan (NULL or '' meaning ALL) must be ALL or the
    upper-cased plan type, else ``not_applicable``; otherwise ``valid``.
    """
    has_code = F.col("promocode").isNotNull() & (F.col("promocode") != "")
    window = F.struct((-F.unix_micros("valid_from")).alias("newest_first"), "promocode", "valid_from",
                      "valid_to", "applicable_plan", "promocode_type",
                      F.col("promocode_value").cast("double").alias("promocode_value"))
    catalog = (promos.filter(F.col("status") == "active").groupBy(F.lower("promocode").alias("_code"))
               .agg(F.sort_array(F.collect_list(window)).alias("_windows")))
    # One catalog row per code: a lookup adds no rows, so requests need no regrouping afterwards.
    match = F.get(F.filter("_windows", lambda w: (w["valid_from"] <= F.col("ts"))
                           & (F.col("ts") <= w["valid_to"])), F.lit(0))
    applicable = F.upper(F.col("applicable_plan"))
    applies = (applicable.isNull() | (applicable == "") | (applicable == "ALL")
               | (applicable == F.upper(F.col("check_plan_type"))))
    joined = (requests.join(catalog, F.lower("promocode") == F.col("_code"), "left")
              .withColumn("_match", match)
              .select(*requests.columns, *[F.col(f"_match.{c}").alias(c) for c in (
                  "applicable_plan", "promocode_type", "promocode_value")]))
    outcome = (F.when(~has_code | F.col("promocode").isNull(), F.lit("no_promo"))
               .when(F.col("promocode_type").isNull(), F.lit("invalid"))
               .when(~F.coalesce(applies, F.lit(False)), F.lit("not_applicable"))
               .otherwise(F.lit("valid")))
    return joined.withColumn("promo_outcome", outcome).drop("applicable_plan")


def priced(df: DataFrame, gst_percent: float = GST_PERCENT) -> DataFrame:
    """Add the app's price fields from ``plan_price`` and a checked promo.

    ``discount`` is the flat value, ``value / 100 * price`` for a percentage, 0
    otherwise; ``net = max(price - discount, 0)``; ``gst = floor(gst% * net)``;
    ``final = floor(net + gst)``.  Shown price and discount are floored.
    """
    price = F.col("plan_price").cast("double")
    value = F.col("promocode_value")
    valid = F.col("promo_outcome") == "valid"
    discount = (F.when(valid & (F.col("promocode_type") == "flat_discount"), value)
                .when(valid & (F.col("promocode_type") == "percent_discount"),
                      (value / F.lit(100.0)) * price)
                .otherwise(F.lit(0.0)))
    net = F.greatest(price - discount, F.lit(0.0))
    gst = F.floor(F.lit(gst_percent / 100.0) * net)
    return (df.withColumn("_discount", discount).withColumn("_net", net)
            .withColumn("gst", gst.cast("long"))
            .withColumn("final_price", F.floor(F.col("_net") + F.col("gst")).cast("long"))
            .withColumn("price", F.floor(price).cast("long"))
            .withColumn("discount_amount", F.floor("_discount").cast("long"))
            .drop("_discount", "_net"))


def _with_plan(requests: DataFrame, plans: DataFrame) -> DataFrame:
    return requests.join(_plan_fields(plans), "plan_id", "left")


def price_quotes(requests: DataFrame, plans: DataFrame, promos: DataFrame,
                 gst_percent: float = GST_PERCENT) -> DataFrame:
    """Price every quote request (plan type as sent by the caller).

    Outcomes: ``unknown_plan`` (inactive plans are priced), ``invalid`` or
    ``not_applicable`` from the promo check, ``free_days`` (days, no price) or
    ``quoted``.  Fields not produced are NULL.
    """
    quotes = (requests.filter(F.col("endpoint") == QUOTE)
              .select("request_id", "ts", "plan_id", "promocode",
                      F.col("plan_type").alias("check_plan_type")))
    checked = priced(check_promos(_with_plan(quotes, plans), promos), gst_percent)
    known = F.col("plan_name").isNotNull()
    is_free = F.col("promo_outcome").eqNullSafe("valid") & (F.col("promocode_type") == "free_days")
    outcome = (F.when(~known, F.lit("unknown_plan"))
               .when(F.col("promo_outcome").isin("invalid", "not_applicable"),
                     F.col("promo_outcome"))
               .when(is_free, F.lit("free_days"))
               .otherwise(F.lit("quoted")))
    quoted = outcome == "quoted"
    return checked.withColumn("outcome", outcome).select(
        "request_id", "plan_id", "outcome",
        *[F.when(quoted, F.col(c)).alias(c) for c in ("price", "discount_amount", "gst",
                                                       "final_price")],
        F.when(F.col("outcome") == "free_days", F.col("promocode_value").cast("int"))
        .alias("free_days"),
        F.when(F.col("outcome").isin("quoted", "free_days"), F.col("plan_duration_days"))
        .alias("duration_days"))


def create_payment_orders(requests: DataFrame, plans: DataFrame, promos: DataFrame,
                          gst_percent: float = GST_PERCENT) -> DataFrame:
    """Decide every order request; created orders carry the priced amount.

    The promo is checked against the plan's own name.  A free-days promo has no
    price, so no order is made (``no_price``).  ``amount_minor`` is the amount
    in paise.
    """
    orders = requests.filter(F.col("endpoint") == ORDER).select(
        "request_id", "ts", "user_id", "plan_id", "promocode", "order_id")
    with_plan = _with_plan(orders, plans).withColumn("check_plan_type", F.col("plan_name"))
    checked = priced(check_promos(with_plan, promos), gst_percent)
    is_free = F.col("promo_outcome").eqNullSafe("valid") & (F.col("promocode_type") == "free_days")
    outcome = (F.when(F.col("plan_name").isNull(), F.lit("unknown_plan"))
               .when(F.col("promo_outcome").isin("invalid", "not_applicable"),
                     F.col("promo_outcome"))
               .when(is_free, F.lit("no_price"))
               .otherwise(F.lit("created")))
    made = F.col("outcome") == "created"
    return checked.withColumn("outcome", outcome).select(
        "request_id", "outcome", "ts",
        F.when(made, F.col("order_id")).alias("order_id"),
        F.when(made, F.col("user_id")).alias("user_id"),
        F.when(made, F.col("plan_id")).alias("plan_id"),
        F.when(made, F.col("final_price")).alias("amount"),
        F.when(made, F.col("final_price") * 100).alias("amount_minor"),
        F.when(made, F.col("promocode")).alias("promocode"),
        F.when(made, F.lit("created")).alias("status"))


ORDER_COLUMNS = ["request_id", "outcome", "order_id", "user_id", "plan_id", "amount",
                 "amount_minor", "promocode", "status"]


def created_orders(order_outcomes: DataFrame) -> DataFrame:
    """The first created order per (order id, user) by time, as gateway payments see it."""
    made = order_outcomes.filter(F.col("outcome") == "created")
    return first_per_key(made, ["order_id", "user_id"],
                         [F.unix_micros("ts"), F.col("request_id")]).select(
        "order_id", "user_id", F.col("plan_id").alias("order_plan_id"),
        F.col("amount").alias("order_amount"), F.col("request_id").alias("order_request_id"))


def reconcile_payments(requests: DataFrame, order_outcomes: DataFrame, key: str) -> DataFrame:
    """Verify every gateway payment: its order and owner, the amount, the keyed signature."""
    pays = requests.filter(F.col("endpoint") == GATEWAY_PAYMENT).select(
        "request_id", "ts", "user_id", "order_id", "payment_id", "signature", "amount",
        "promocode")
    joined = pays.join(created_orders(order_outcomes), ["order_id", "user_id"], "left")
    expected = hmac_sha256_hex(key, F.concat(F.col("order_id"), F.lit("|"), F.col("payment_id")))
    outcome = (F.when(F.col("order_amount").isNull(), F.lit("order_not_found"))
               .when(~F.col("amount").eqNullSafe(F.col("order_amount").cast("double")),
                     F.lit("amount_mismatch"))
               .when(~F.coalesce(F.col("signature") == expected, F.lit(False)),
                     F.lit("bad_signature"))
               .otherwise(F.lit("verified")))
    return joined.withColumn("outcome", outcome)


def payment_candidates(requests: DataFrame, reconciled: DataFrame, plans: DataFrame,
                       promos: DataFrame, gst_percent: float = GST_PERCENT) -> DataFrame:
    """Verified gateway payments and all app-store payments, repriced with their own promo."""
    gateway = reconciled.filter(F.col("outcome") == "verified").select(
        "request_id", "ts", "user_id", "order_id", "payment_id", "amount", "promocode",
        F.col("order_plan_id").alias("plan_id"), F.lit("Razorpay").alias("payment_type"))
    store = requests.filter(F.col("endpoint") == STORE_PAYMENT).select(
        "request_id", "ts", "user_id", F.lit(None).cast("string").alias("order_id"),
        "payment_id", "amount", "promocode", "plan_id", F.lit("Apple").alias("payment_type"))
    cands = _with_plan(gateway.unionByName(store), plans).withColumn(
        "check_plan_type", F.col("plan_name"))
    checked = priced(check_promos(cands, promos), gst_percent)
    is_free = F.col("promo_outcome").eqNullSafe("valid") & (F.col("promocode_type") == "free_days")
    postable = (F.col("plan_name").isNotNull() & F.col("promo_outcome").isin("no_promo", "valid")
                & ~is_free)
    return checked.withColumn("postable", postable)


# A stored transaction also names the request that posted it.
TRANSACTION_COLUMNS = ["payment_id", "user_id", "order_id", "plan_id", "payment_type", "amount",
                       "claimed_amount", "currency", "payment_status", "ts"]


def post_transactions(candidates: DataFrame, posted_before: DataFrame | None = None) -> DataFrame:
    """Captured INR transactions at the recomputed price, each ``payment_id`` once.

    The first postable candidate of a payment id by (time, request) posts;
    ids in ``posted_before`` (an earlier transactions table) are skipped, so
    rerunning over the same log posts nothing twice.
    """
    ok = candidates.filter(F.col("postable") & F.col("payment_id").isNotNull())
    if posted_before is not None:
        ok = ok.join(posted_before.select("payment_id"), "payment_id", "left_anti")
    first = first_per_key(
        ok.select("payment_id", "user_id", "order_id", "plan_id", "payment_type", "final_price",
                  "amount", "ts", "request_id"),
        ["payment_id"], [F.unix_micros("ts"), F.col("request_id")])
    return first.select("payment_id", "user_id", "order_id", "plan_id", "payment_type",
                        F.col("final_price").alias("amount"),
                        F.col("amount").alias("claimed_amount"),
                        F.lit("INR").alias("currency"), F.lit("captured").alias("payment_status"),
                        "ts", "request_id")


def payment_outcomes(reconciled: DataFrame, candidates: DataFrame,
                     transactions: DataFrame) -> DataFrame:
    """One (request_id, outcome) per payment request of either channel.

    A gateway payment that fails its checks keeps that outcome.  Others are
    ``posted``, ``already_posted`` if another request posted the same payment,
    or say why they cannot be: ``no_payment_id``, ``unknown_plan``, the promo
    code's ``invalid`` or ``not_applicable``, or ``no_price`` for free days.
    """
    posted = transactions.select("payment_id", F.col("request_id").alias("posted_by"))
    decided = candidates.join(posted, "payment_id", "left")
    reason = (F.when(F.col("posted_by") == F.col("request_id"), F.lit("posted"))
              .when(F.col("payment_id").isNull(), F.lit("no_payment_id"))
              .when(F.col("plan_name").isNull(), F.lit("unknown_plan"))
              .when(F.col("promo_outcome").isin("invalid", "not_applicable"), F.col("promo_outcome"))
              .when(~F.col("postable"), F.lit("no_price"))
              .otherwise(F.lit("already_posted")))
    return (reconciled.filter(F.col("outcome") != "verified").select("request_id", "outcome")
            .unionByName(decided.select("request_id", reason.alias("outcome"))))


def mark_orders_paid(order_outcomes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Created orders with their status: ``paid`` once a gateway transaction names them."""
    paid = (transactions.filter(F.col("order_id").isNotNull())
            .select("order_id", "user_id").distinct().withColumn("paid", F.lit(True)))
    made = order_outcomes.filter(F.col("outcome") == "created")
    return (made.join(paid, ["order_id", "user_id"], "left")
            .withColumn("status", F.when(F.col("paid"), F.lit("paid")).otherwise(F.col("status")))
            .drop("paid", "outcome"))


def validate_promos(requests: DataFrame, order_outcomes: DataFrame, plans: DataFrame,
                    promos: DataFrame) -> DataFrame:
    """Promo check of every quote, order and payment request at its own time.

    The plan type is the caller's for quotes and the plan's name otherwise
    (for gateway payments, the plan of their order).  An unknown order or plan
    is ``unknown_plan`` whatever the code.
    """
    endpoints = (QUOTE, ORDER, GATEWAY_PAYMENT, STORE_PAYMENT)
    reqs = requests.filter(F.col("endpoint").isin(*endpoints)).select(
        "request_id", "endpoint", "ts", "user_id", "plan_id", "order_id", "promocode", "plan_type")
    orders = created_orders(order_outcomes).select("order_id", "user_id", "order_plan_id")
    reqs = (reqs.join(orders, ["order_id", "user_id"], "left")
            .withColumn("plan_id", F.when(F.col("endpoint") == GATEWAY_PAYMENT,
                                          F.col("order_plan_id")).otherwise(F.col("plan_id"))))
    with_plan = _with_plan(reqs, plans).withColumn(
        "check_plan_type",
        F.when(F.col("endpoint") == QUOTE, F.col("plan_type")).otherwise(F.col("plan_name")))
    checked = check_promos(with_plan, promos)
    outcome = F.when(F.col("plan_name").isNull(),
                     F.lit("unknown_plan")).otherwise(F.col("promo_outcome"))
    valid = F.col("outcome") == "valid"
    return checked.withColumn("outcome", outcome).select(
        "request_id", "endpoint", "promocode", "outcome",
        F.when(valid, F.col("promocode_type")).alias("promocode_type"),
        F.when(valid, F.col("promocode_value")).alias("promocode_value"))


def roll_subscriptions(subscriptions: DataFrame, transactions: DataFrame,
                       plans: DataFrame) -> DataFrame:
    """New subscriptions table after the posted payments.

    Per paying user, postings apply in (time, payment id) order: each closes
    every active row (``is_active`` true or NULL) and opens one from its UTC
    date for the plan's duration; so all earlier rows end inactive and only
    the last posting's row is active.  End dates are left as they are and
    unused days are not carried over.  Other users' rows are unchanged.
    """
    posts = transactions.join(_plan_fields(plans).select("plan_id", "plan_name",
                                                         "plan_duration_days"), "plan_id")
    last = posts.groupBy("user_id").agg(
        F.max(F.struct(F.unix_micros("ts").alias("t"), F.col("payment_id").alias("p")))
        .alias("last"))
    payers = last.select("user_id", F.lit(True).alias("paid"))
    start = utc_date(F.col("ts"))
    opened = (posts.join(last, "user_id")
              .select("user_id", "plan_id", F.col("plan_name").alias("plan_type"), "payment_id",
                      start.alias("start_date"),
                      F.date_add(start, F.col("plan_duration_days")).alias("end_date"),
                      utc_midnight(start).alias("created_at"),
                      ((F.unix_micros("ts") == F.col("last.t"))
                       & (F.col("payment_id") == F.col("last.p"))).alias("is_active")))
    old = (subscriptions.join(payers, "user_id", "left")
           .withColumn("is_active", F.when(F.col("paid"), F.lit(False))
                       .otherwise(F.col("is_active")))
           .select("user_id", "plan_id", "plan_type", "payment_id", "start_date", "end_date",
                   "created_at", "is_active"))
    return old.unionByName(opened)


def revenue_by_plan_month(transactions: DataFrame, plans: DataFrame) -> DataFrame:
    """Posted payments, revenue and claimed amounts per UTC month, plan and channel."""
    named = transactions.join(plans.select(F.col("id").alias("plan_id"), "plan_name"), "plan_id",
                              "left")
    return (named.withColumn("month", F.trunc(utc_date(F.col("ts")), "month"))
            .groupBy("month", "plan_name", "payment_type")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"),
                 F.sum("claimed_amount").alias("claimed"),
                 F.count(F.when(F.col("amount").cast("double") != F.col("claimed_amount"), 1))
                 .alias("mismatched")))


def promo_usage(promo_checks: DataFrame) -> DataFrame:
    """Requests per code as sent (lower-cased), endpoint and promo outcome."""
    coded = promo_checks.filter(F.col("promocode").isNotNull() & (F.col("promocode") != ""))
    return coded.groupBy(F.lower("promocode").alias("code_key"), "endpoint", "outcome").agg(
        F.count(F.lit(1)).alias("requests"))


# Reference SQL (DuckDB).  The templates below build one promo-checked,
# priced request set per endpoint family.
_REQUESTS_SQL = "(SELECT DISTINCT * FROM api_requests)"


def _promo_cte(source: str, name: str) -> str:
    """CTE ``name``: rows of ``source`` with promo_outcome, promocode_type, promocode_value."""
    return f"""
{name}_hits AS (
  SELECT q.request_id, p.applicable_plan, p.promocode_type,
         CAST(p.promocode_value AS DOUBLE) AS promocode_value,
         row_number() OVER (PARTITION BY q.request_id ORDER BY p.valid_from DESC, p.promocode) AS rn
  FROM {source} q JOIN promo_codes p
    ON lower(p.promocode) = lower(q.promocode) AND p.status = 'active'
   AND p.valid_from <= q.ts AND q.ts <= p.valid_to
  WHERE q.promocode IS NOT NULL AND q.promocode <> ''),
{name} AS (
  SELECT q.*, h.promocode_type, h.promocode_value,
         CASE WHEN q.promocode IS NULL OR q.promocode = '' THEN 'no_promo'
              WHEN h.request_id IS NULL THEN 'invalid'
              WHEN COALESCE(h.applicable_plan IS NULL OR upper(h.applicable_plan) IN ('', 'ALL')
                            OR upper(h.applicable_plan) = upper(q.check_plan_type), false)
                THEN 'valid'
              ELSE 'not_applicable' END AS promo_outcome
  FROM {source} q LEFT JOIN {name}_hits h ON h.request_id = q.request_id AND h.rn = 1)"""


def _priced_cte(source: str, name: str) -> str:
    return f"""
{name}_d AS (
  SELECT *, CAST(plan_price AS DOUBLE) AS dprice,
         CASE WHEN promo_outcome = 'valid' AND promocode_type = 'flat_discount' THEN promocode_value
              WHEN promo_outcome = 'valid' AND promocode_type = 'percent_discount'
                THEN (promocode_value / CAST(100 AS DOUBLE)) * CAST(plan_price AS DOUBLE)
              ELSE CAST(0 AS DOUBLE) END AS ddiscount
  FROM {source}),
{name} AS (
  SELECT *, CAST(floor(dprice) AS BIGINT) AS price, CAST(floor(ddiscount) AS BIGINT) AS discount_amount,
         CAST(floor(CAST(0.18 AS DOUBLE) * greatest(dprice - ddiscount, CAST(0 AS DOUBLE))) AS BIGINT) AS gst,
         CAST(floor(greatest(dprice - ddiscount, CAST(0 AS DOUBLE))
                    + floor(CAST(0.18 AS DOUBLE) * greatest(dprice - ddiscount, CAST(0 AS DOUBLE)))) AS BIGINT)
           AS final_price
  FROM {name}_d)"""


_ORDERS_CTE = f"""
oq AS (
  SELECT r.request_id, r.ts, r.user_id, r.plan_id, r.promocode, r.order_id,
         p.plan_name, p.price_before_tax AS plan_price, p.plan_name AS check_plan_type
  FROM {_REQUESTS_SQL} r LEFT JOIN plans p ON p.id = r.plan_id
  WHERE r.endpoint = 'razorpay_create_order'),
{_promo_cte("oq", "oc")},
{_priced_cte("oc", "op")},
orders AS (
  SELECT *, CASE WHEN plan_name IS NULL THEN 'unknown_plan'
                 WHEN promo_outcome IN ('invalid', 'not_applicable') THEN promo_outcome
                 WHEN promo_outcome = 'valid' AND promocode_type = 'free_days' THEN 'no_price'
                 ELSE 'created' END AS outcome
  FROM op),
made AS (
  SELECT * FROM (
    SELECT order_id, user_id, plan_id AS order_plan_id, final_price AS order_amount,
           row_number() OVER (PARTITION BY order_id, user_id ORDER BY ts, request_id) AS rn
    FROM orders WHERE outcome = 'created') WHERE rn = 1)"""

_HMAC_BLOCK = 64


def _hmac_sql(key: str, message: str) -> str:
    raw = key.encode("utf-8").ljust(_HMAC_BLOCK, b"\x00")
    ipad = bytes(b ^ 0x36 for b in raw).hex()
    opad = bytes(b ^ 0x5C for b in raw).hex()
    return (f"sha256(unhex('{opad}') || unhex(sha256(unhex('{ipad}') || encode({message}))))")


def _payments_cte(key: str) -> str:
    return f"""{_ORDERS_CTE},
pays AS (
  SELECT r.request_id, r.ts, r.user_id, r.order_id, r.payment_id, r.signature, r.amount, r.promocode,
         m.order_plan_id, m.order_amount,
         CASE WHEN m.order_amount IS NULL THEN 'order_not_found'
              WHEN r.amount IS NULL OR r.amount <> CAST(m.order_amount AS DOUBLE) THEN 'amount_mismatch'
              WHEN COALESCE(r.signature = {_hmac_sql(key, "r.order_id || '|' || r.payment_id")}, false)
                THEN 'verified'
              ELSE 'bad_signature' END AS outcome
  FROM {_REQUESTS_SQL} r LEFT JOIN made m ON m.order_id = r.order_id AND m.user_id = r.user_id
  WHERE r.endpoint = 'razorpay_verify_payment'),
cq AS (
  SELECT c.*, p.plan_name, p.price_before_tax AS plan_price, p.plan_name AS check_plan_type
  FROM (
    SELECT request_id, ts, user_id, order_id, payment_id, amount, promocode, order_plan_id AS plan_id,
           'Razorpay' AS payment_type
    FROM pays WHERE outcome = 'verified'
    UNION ALL
    SELECT request_id, ts, user_id, NULL, payment_id, amount, promocode, plan_id, 'Apple'
    FROM {_REQUESTS_SQL} WHERE endpoint = 'verify_apple_payment') c
  LEFT JOIN plans p ON p.id = c.plan_id),
{_promo_cte("cq", "cc")},
{_priced_cte("cc", "cp")},
posted AS (
  SELECT * FROM (
    SELECT payment_id, user_id, order_id, plan_id, payment_type, final_price AS amount,
           amount AS claimed_amount, 'INR' AS currency, 'captured' AS payment_status, ts,
           row_number() OVER (PARTITION BY payment_id ORDER BY ts, request_id) AS rn
    FROM cp
    WHERE plan_name IS NOT NULL AND payment_id IS NOT NULL
      AND (promo_outcome = 'no_promo' OR (promo_outcome = 'valid' AND promocode_type <> 'free_days')))
  WHERE rn = 1)"""


ACTIVE_PLANS_SQL = """
SELECT device_type,
       CAST(row_number() OVER (PARTITION BY device_type ORDER BY duration_days, id) AS INTEGER) AS position,
       id, plan_name, duration_days, CAST(original_price AS DOUBLE) AS original_price,
       CAST(discount_percent AS DOUBLE) AS discount_percent,
       CAST(price_before_tax AS DOUBLE) AS price_before_tax, CAST(gst_amount AS DOUBLE) AS gst_amount,
       CAST(final_price AS DOUBLE) AS final_price, is_trial
FROM plans WHERE is_active AND device_type IN ('IOS', 'Others')
"""

PRICE_QUOTES_SQL = f"""
WITH qq AS (
  SELECT r.request_id, r.ts, r.plan_id, r.promocode, r.plan_type AS check_plan_type,
         p.plan_name, p.price_before_tax AS plan_price, p.duration_days
  FROM {_REQUESTS_SQL} r LEFT JOIN plans p ON p.id = r.plan_id
  WHERE r.endpoint = 'apply_promocode'),
{_promo_cte("qq", "qc")},
{_priced_cte("qc", "qp")},
o AS (
  SELECT *, CASE WHEN plan_name IS NULL THEN 'unknown_plan'
                 WHEN promo_outcome IN ('invalid', 'not_applicable') THEN promo_outcome
                 WHEN promo_outcome = 'valid' AND promocode_type = 'free_days' THEN 'free_days'
                 ELSE 'quoted' END AS outcome
  FROM qp)
SELECT request_id, plan_id, outcome,
       CASE WHEN outcome = 'quoted' THEN price END AS price,
       CASE WHEN outcome = 'quoted' THEN discount_amount END AS discount_amount,
       CASE WHEN outcome = 'quoted' THEN gst END AS gst,
       CASE WHEN outcome = 'quoted' THEN final_price END AS final_price,
       CASE WHEN outcome = 'free_days' THEN CAST(promocode_value AS INTEGER) END AS free_days,
       CASE WHEN outcome IN ('quoted', 'free_days') THEN duration_days END AS duration_days
FROM o
"""

CREATE_PAYMENT_ORDERS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT request_id, outcome,
       CASE WHEN outcome = 'created' THEN order_id END AS order_id,
       CASE WHEN outcome = 'created' THEN user_id END AS user_id,
       CASE WHEN outcome = 'created' THEN plan_id END AS plan_id,
       CASE WHEN outcome = 'created' THEN final_price END AS amount,
       CASE WHEN outcome = 'created' THEN final_price * 100 END AS amount_minor,
       CASE WHEN outcome = 'created' THEN promocode END AS promocode,
       CASE WHEN outcome = 'created' THEN 'created' END AS status
FROM orders
"""


def reconcile_payments_sql(key: str) -> str:
    return f"WITH {_payments_cte(key)}\nSELECT request_id, payment_id, order_id, outcome FROM pays"


def post_transactions_sql(key: str) -> str:
    return (f"WITH {_payments_cte(key)}\nSELECT payment_id, user_id, order_id, plan_id, payment_type, "
            "amount, claimed_amount, currency, payment_status, ts FROM posted")


def revenue_by_plan_month_sql(key: str) -> str:
    return f"""WITH {_payments_cte(key)}
SELECT CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month, pl.plan_name, payment_type,
       COUNT(*) AS payments, CAST(SUM(amount) AS BIGINT) AS revenue, SUM(claimed_amount) AS claimed,
       COUNT(*) FILTER (WHERE CAST(amount AS DOUBLE) <> claimed_amount) AS mismatched
FROM posted LEFT JOIN plans pl ON pl.id = posted.plan_id
GROUP BY 1, 2, 3"""


VALIDATE_PROMOS_SQL = f"""
WITH {_ORDERS_CTE},
vq AS (
  SELECT r.request_id, r.endpoint, r.ts, r.promocode, p.plan_name,
         CASE WHEN r.endpoint = 'apply_promocode' THEN r.plan_type ELSE p.plan_name END AS check_plan_type
  FROM {_REQUESTS_SQL} r
  LEFT JOIN made m ON m.order_id = r.order_id AND m.user_id = r.user_id
  LEFT JOIN plans p ON p.id = CASE WHEN r.endpoint = 'razorpay_verify_payment' THEN m.order_plan_id
                                   ELSE r.plan_id END
  WHERE r.endpoint IN ('apply_promocode', 'razorpay_create_order', 'razorpay_verify_payment',
                       'verify_apple_payment')),
{_promo_cte("vq", "vc")}
SELECT request_id,
       CASE WHEN plan_name IS NULL THEN 'unknown_plan'
            ELSE promo_outcome END AS outcome,
       CASE WHEN plan_name IS NULL THEN NULL
            WHEN promo_outcome = 'valid' THEN promocode_type END AS promocode_type,
       CASE WHEN plan_name IS NULL THEN NULL
            WHEN promo_outcome = 'valid' THEN promocode_value END AS promocode_value
FROM vc
"""

PROMO_USAGE_SQL = f"""
WITH {_ORDERS_CTE},
vq AS (
  SELECT r.request_id, r.endpoint, r.ts, r.promocode, p.plan_name,
         CASE WHEN r.endpoint = 'apply_promocode' THEN r.plan_type ELSE p.plan_name END AS check_plan_type
  FROM {_REQUESTS_SQL} r
  LEFT JOIN made m ON m.order_id = r.order_id AND m.user_id = r.user_id
  LEFT JOIN plans p ON p.id = CASE WHEN r.endpoint = 'razorpay_verify_payment' THEN m.order_plan_id
                                   ELSE r.plan_id END
  WHERE r.endpoint IN ('apply_promocode', 'razorpay_create_order', 'razorpay_verify_payment',
                       'verify_apple_payment')),
{_promo_cte("vq", "vc")}
SELECT lower(promocode) AS code_key, endpoint,
       CASE WHEN plan_name IS NULL THEN 'unknown_plan'
            ELSE promo_outcome END AS outcome,
       COUNT(*) AS requests
FROM vc WHERE promocode IS NOT NULL AND promocode <> ''
GROUP BY 1, 2, 3
"""


def roll_subscriptions_sql(key: str) -> str:
    return f"""WITH {_payments_cte(key)},
payers AS (SELECT DISTINCT user_id FROM posted p JOIN plans pl ON pl.id = p.plan_id),
last AS (SELECT p.user_id, max((p.ts, p.payment_id)) AS last_key
         FROM posted p JOIN plans pl ON pl.id = p.plan_id GROUP BY 1)
SELECT s.user_id, s.plan_id, s.plan_type, s.payment_id, s.start_date, s.end_date, s.created_at,
       CASE WHEN s.user_id IN (SELECT user_id FROM payers) THEN false ELSE s.is_active END
         AS is_active
FROM subscriptions s
UNION ALL
SELECT p.user_id, p.plan_id, pl.plan_name, p.payment_id,
       CAST(p.ts AT TIME ZONE 'UTC' AS DATE),
       CAST(p.ts AT TIME ZONE 'UTC' AS DATE) + pl.duration_days,
       CAST(CAST(p.ts AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC',
       (p.ts, p.payment_id) = l.last_key
FROM posted p JOIN plans pl ON pl.id = p.plan_id JOIN last l ON l.user_id = p.user_id"""
