"""Billing jobs against their reference SQL, plus hand-computed pricing cases."""

from __future__ import annotations

import hashlib
import hmac
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import GATEWAY_KEY, assert_same_rows
from marketframe.functions.text import hmac_sha256_hex
from marketframe.operators import billing
from marketframe.plans import billing as jobs

KEY = GATEWAY_KEY

CASES = {
    "active_plans": (jobs.active_plans, billing.ACTIVE_PLANS_SQL),
    "price_quotes": (jobs.price_quotes, billing.PRICE_QUOTES_SQL),
    "create_payment_orders": (jobs.create_payment_orders, billing.CREATE_PAYMENT_ORDERS_SQL),
    "validate_promos": (jobs.validate_promos, billing.VALIDATE_PROMOS_SQL),
    "promo_usage": (jobs.promo_usage, billing.PROMO_USAGE_SQL),
    "reconcile_payments": (jobs.reconcile_payments, billing.reconcile_payments_sql(KEY)),
    "post_transactions": (jobs.post_transactions, billing.post_transactions_sql(KEY)),
    "billing_run": (jobs.billing_run, billing.post_transactions_sql(KEY)),
    "revenue_by_plan_month": (jobs.revenue_by_plan_month, billing.revenue_by_plan_month_sql(KEY)),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    job, sql = CASES[name]
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables), sql, tables)


def test_hmac_matches_python(spark):
    # Made-up messages signed with the test key.
    msgs = ["order_1|pay_1", "", "ünïcode|ids", "x" * 300]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r[0] for r in df.select(hmac_sha256_hex(KEY, F.col("m"))).collect()]
    want = [hmac.new(KEY.encode(), m.encode(), hashlib.sha256).hexdigest() for m in msgs]
    assert got == want


def test_percent_discount_floors_binary_double(spark):
    # Made-up plan, promo and quote rows.  29% of 100: 29/100*100 is
    # 28.999999999999996 in binary doubles, so the shown discount is 28 and
    # the final price 83.
    plans = spark.createDataFrame(
        [(1, "ANNUAL", 100.0, 365)], "id long, plan_name string, price_before_tax double, "
        "duration_days int").withColumn("price_before_tax", F.col("price_before_tax").cast(
            "decimal(18,6)"))
    ts = datetime(2025, 6, 1, tzinfo=timezone.utc)
    promos = spark.createDataFrame(
        [("YEARLY29", "active", "annual", "percent_discount", 29.0,
          datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 12, 31, tzinfo=timezone.utc))],
        "promocode string, status string, applicable_plan string, promocode_type string, "
        "promocode_value double, valid_from timestamp, valid_to timestamp")
    reqs = spark.createDataFrame(
        [(1, "apply_promocode", ts, 1, "yearly29", "Annual"),
         (2, "apply_promocode", ts, 1, "YEARLY29", "MONTHLY"),
         (3, "apply_promocode", ts, 9, None, "ANNUAL"),
         (4, "apply_promocode", ts, 1, "", "ANNUAL")],
        "request_id long, endpoint string, ts timestamp, plan_id long, promocode string, "
        "plan_type string")
    rows = {r["request_id"]: r for r in billing.price_quotes(reqs, plans, promos).collect()}
    assert (rows[1]["outcome"], rows[1]["discount_amount"], rows[1]["gst"],
            rows[1]["final_price"]) == ("quoted", 28, 12, 83)
    assert rows[2]["outcome"] == "not_applicable"
    assert rows[3]["outcome"] == "unknown_plan"
    assert (rows[4]["outcome"], rows[4]["final_price"]) == ("quoted", 118)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_roll_subscriptions_match_reference_sql(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(jobs.roll_subscriptions(spark, tables), billing.roll_subscriptions_sql(KEY),
                     tables)


def test_a_missing_signing_key_is_an_error(spark, small_dir, monkeypatch):
    monkeypatch.delenv(jobs.GATEWAY_KEY_VARIABLE, raising=False)
    spark.conf.unset(jobs.GATEWAY_KEY_SETTING)
    try:
        with pytest.raises(ValueError, match="signing key"):
            jobs.gateway_key(spark)
        monkeypatch.setenv(jobs.GATEWAY_KEY_VARIABLE, "from the environment")
        assert jobs.gateway_key(spark) == "from the environment"
    finally:
        spark.conf.set(jobs.GATEWAY_KEY_SETTING, KEY)
