"""Billing jobs over the request log: quotes, orders, payments, postings, subscriptions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import billing
from marketframe.session import checkpoint_root, run_location
from marketframe.sources.tables import distinct_requests, read_table, write_table

# Where the payment gateway's signing key is found: a session setting, else an environment variable.
GATEWAY_KEY_SETTING = "marketframe.gateway.key"
GATEWAY_KEY_VARIABLE = "MARKETFRAME_GATEWAY_KEY"


def gateway_key(spark: SparkSession) -> str:
    key = spark.conf.get(GATEWAY_KEY_SETTING, None) or os.environ.get(GATEWAY_KEY_VARIABLE)
    if not key:
        raise ValueError(f"the gateway's signing key is missing: set {GATEWAY_KEY_SETTING} or {GATEWAY_KEY_VARIABLE}")
    return key


def _tables(spark: SparkSession, tables_dir: str):
    requests = distinct_requests(read_table(spark, tables_dir, "api_requests"))
    return requests, read_table(spark, tables_dir, "plans"), read_table(spark, tables_dir,
                                                                       "promo_codes")


def active_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.active_plans(read_table(spark, tables_dir, "plans"))


def price_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, plans, promos = _tables(spark, tables_dir)
    return billing.price_quotes(requests, plans, promos)


def order_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order outcomes, checkpointed: payments, promo checks and postings all read them."""
    checkpoint_root(spark)
    requests, plans, promos = _tables(spark, tables_dir)
    return billing.create_payment_orders(requests, plans, promos).checkpoint()


def create_payment_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_outcomes(spark, tables_dir).select(*billing.ORDER_COLUMNS)


def validate_promos(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, plans, promos = _tables(spark, tables_dir)
    checks = billing.validate_promos(requests, order_outcomes(spark, tables_dir), plans, promos)
    return checks.select("request_id", "outcome", "promocode_type", "promocode_value")


def promo_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, plans, promos = _tables(spark, tables_dir)
    return billing.promo_usage(billing.validate_promos(requests, order_outcomes(spark, tables_dir), plans,
                                                       promos))


def _reconciled(spark: SparkSession, tables_dir: str, orders: DataFrame | None = None) -> DataFrame:
    requests, _, _ = _tables(spark, tables_dir)
    if orders is None:
        orders = order_outcomes(spark, tables_dir)
    return billing.reconcile_payments(requests, orders, gateway_key(spark))


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reconciled(spark, tables_dir).select("request_id", "payment_id", "order_id", "outcome")


def posted_transactions(spark: SparkSession, tables_dir: str, orders: DataFrame | None = None) -> DataFrame:
    """Transactions posted over the whole log, checkpointed for the reports built on them.

    ``orders`` are the log's order outcomes, if the caller has them already.
    """
    requests, plans, promos = _tables(spark, tables_dir)
    cands = billing.payment_candidates(requests, _reconciled(spark, tables_dir, orders), plans, promos)
    return billing.post_transactions(cands).select(*billing.TRANSACTION_COLUMNS).checkpoint()


def post_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post payments; write the transactions, and the orders with those paid marked."""
    out = out_dir or run_location(spark, "transactions")
    requests, plans, promos = _tables(spark, tables_dir)
    orders = order_outcomes(spark, tables_dir)
    reconciled = billing.reconcile_payments(requests, orders, gateway_key(spark))
    write_table(billing.post_transactions(
        billing.payment_candidates(requests, reconciled, plans, promos)), f"{out}/transactions")
    posted = spark.read.parquet(f"{out}/transactions")
    write_table(billing.mark_orders_paid(orders, posted), f"{out}/orders")
    return posted.select(*billing.TRANSACTION_COLUMNS)


def roll_subscriptions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the posted payments to the subscriptions and write them as a new snapshot."""
    out = out_dir or run_location(spark, "subscriptions")
    write_table(billing.roll_subscriptions(read_table(spark, tables_dir, "subscriptions"),
                                           posted_transactions(spark, tables_dir),
                                           read_table(spark, tables_dir, "plans")), out)
    return spark.read.parquet(out)


def revenue_by_plan_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.revenue_by_plan_month(posted_transactions(spark, tables_dir),
                                         read_table(spark, tables_dir, "plans"))


def billing_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                previous: str | None = None) -> DataFrame:
    """Price and record orders, verify and post payments, mark orders paid, roll subscriptions.

    Writes one version of the billing tables: ``order_outcomes``, ``orders``
    (created or paid), ``transactions`` (each payment id once),
    ``subscriptions`` and ``outcomes`` (one per request of this log).

    ``previous`` is the folder of the version to start from.  Its orders and
    transactions are carried over and never decided again, and subscriptions
    follow from the stored table and all transactions.  So a rerun over the
    same log writes the same tables, and a log may be processed in slices.
    Returns the transactions that this run posted.
    """
    out = out_dir or run_location(spark, "billing")
    requests, plans, promos = _tables(spark, tables_dir)

    def saved(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    def carried(name: str) -> DataFrame | None:
        return spark.read.parquet(f"{previous}/{name}") if previous else None

    orders, before = billing.create_payment_orders(requests, plans, promos), carried("order_outcomes")
    if before is not None:
        orders = before.unionByName(orders.join(before.select("request_id"), "request_id", "left_anti"))
    orders = saved(orders, "order_outcomes")
    reconciled = billing.reconcile_payments(requests, orders, gateway_key(spark))
    candidates = billing.payment_candidates(requests, reconciled, plans, promos)
    before = carried("transactions")
    posted = saved(billing.post_transactions(candidates, before), "posted")
    transactions = saved(posted if before is None else before.unionByName(posted), "transactions")
    saved(billing.mark_orders_paid(orders, transactions), "orders")
    saved(billing.roll_subscriptions(read_table(spark, tables_dir, "subscriptions"), transactions,
                                     plans), "subscriptions")
    asked = requests.filter(F.col("endpoint") == billing.ORDER).select("request_id")
    saved(orders.join(asked, "request_id", "left_semi").select("request_id", "outcome")
          .unionByName(billing.payment_outcomes(reconciled, candidates, transactions)), "outcomes")
    return posted.select(*billing.TRANSACTION_COLUMNS)
