"""Streaming jobs over the API request log: the blocked-user filter and passcode sends."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from marketframe.functions.time import utc_date
from marketframe.operators import accounts
from marketframe.operators.engagement import blocked_user_ids
from marketframe.sources.tables import write_once
from marketframe.streaming.views import is_late, watermark

PASSED = "request_id long, ts timestamp, user_id long, endpoint string, event_date date, batch_id long"


def drop_blocked_requests_stream(spark: SparkSession, requests: DataFrame, users_path: str,
                                 checkpoint: str, output: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the blocked-user filter; returns the running query.

    Each micro-batch re-reads the users table at ``users_path``, so the blocked set is never older
    than one trigger interval (keep it at or under four hours).  Passing requests are written to
    ``output/batch_id=<id>``, by event date.

    A redelivered copy has the event time of its original, however late it comes.  So a request is
    looked up among those of its own days that passed before, without a time limit, and files may be
    read in any order.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        blocked = blocked_user_ids(spark.read.parquet(users_path))
        passed = (batch.dropDuplicates(["request_id"]).join(blocked, "user_id", "left_anti")
                  .select("request_id", "ts", "user_id", "endpoint", utc_date(F.col("ts")).alias("event_date")))
        if batch_id:
            days = [r[0] for r in batch.select(utc_date(F.col("ts"))).distinct().collect()]
            before = (spark.read.schema(PASSED).parquet(output)
                      .filter((F.col("batch_id") < batch_id) & F.col("event_date").isin(days)))
            passed = passed.join(before.select("request_id"), "request_id", "left_anti")
        write_once(passed, f"{output}/batch_id={batch_id}", partition_by=["event_date"])

    return (requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
            .trigger(**(trigger or {"availableNow": True})).start())


def passed_requests(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(PASSED).parquet(output).select("request_id", "ts", "user_id", "endpoint")


SEND = "request_id long, t long, email_key string, outcome string, code string"
SENDS_OF_GROUP = ("accepted array<struct<email_key:string,sent:int,last_t:long>>,"
                  "waiting array<struct<email_key:string,t:long,request_id:long,code:string,blocked:boolean>>")
EMAIL_GROUPS = 4096  # calls of the state function per micro-batch, at most; a call costs far more than an email


def _decide(cooldown_seconds: int = 60, limit: int = 3):
    """State function: decide a group of emails' sends in order of event time once the watermark has passed them.

    The state is, for each email, the number of accepted sends and the time of the last one, and the
    sends that wait.
    """
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before, waiting = state.get if state.exists else ([], [])
        accepted = {email: (sent, last_t) for email, sent, last_t in before}
        found = {(row[0], row[2]): tuple(row) for row in waiting}
        for batch in batches:
            found.update(((row[0], row[2]), row) for row in zip(
                batch.email_key, batch.t.tolist(), batch.request_id.tolist(), batch.code, batch.blocked.tolist()))
        bound = state.getCurrentWatermarkMs() * 1000
        out, rest = [], []
        for email, t, request_id, code, blocked in sorted(found.values(), key=lambda row: row[1:3]):
            if t > bound:
                rest.append((email, t, request_id, code, blocked))
                continue
            sent, last_t = accepted.get(email, (0, None))
            outcome = ("blocked" if blocked else "invalid" if email is None
                       else "cooldown" if last_t is not None and t - last_t < cooldown_seconds * 1_000_000
                       else "limit" if sent >= limit else "sent")
            if outcome == "sent":
                accepted[email] = sent + 1, t
            out.append((request_id, t, email, outcome, code))
        state.update(([(email, *of) for email, of in accepted.items()], rest))
        if rest:
            state.setTimeoutTimestamp(rest[0][1] // 1000 + 1)
        yield pd.DataFrame(out, columns=["request_id", "t", "email_key", "outcome", "code"])
    return update


def throttle_passcode_stream(spark: SparkSession, requests: DataFrame, users_path: str, checkpoint: str, output: str,
                             late_after_minutes: int = 10, trigger: dict | None = None,
                             groups: int = EMAIL_GROUPS) -> list[StreamingQuery]:
    """Start the passcode-send stream; returns its two running queries.

    A send that arrives more than ``late_after_minutes`` after its event time takes no part and goes
    to ``output/late``.  The others wait in their email's state until no earlier one can still arrive,
    are then decided by the batch rule, and go to ``output/decided``.  A redelivered copy either meets
    its original in the state or is behind the watermark.  Emails keep their state in ``groups`` groups,
    a number that must stay the same for a checkpoint.
    """
    sends = requests.filter(F.col("endpoint") == accounts.PASSCODE_SEND)
    blocked = (spark.read.parquet(users_path).filter("is_blocked").select(F.col("email").alias("email_key")).distinct()
               .withColumn("blocked", F.lit(True)))
    timely = (sends.filter(~is_late(late_after_minutes)).withWatermark("ts", watermark(late_after_minutes))
              .select("ts", "request_id", F.unix_micros("ts").alias("t"), F.lower("email").alias("email_key"), F.col("otp").alias("code"))
              .join(blocked, "email_key", "left").withColumn("blocked", F.coalesce("blocked", F.lit(False))))
    decided = (timely.withColumn("emails", F.pmod(F.xxhash64("email_key"), F.lit(groups))).groupBy("emails")
               .applyInPandasWithState(_decide(), SEND, SENDS_OF_GROUP, "append", "EventTimeTimeout"))

    def start(df: DataFrame, name: str) -> StreamingQuery:
        return (df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
                .trigger(**(trigger or {"availableNow": True})).start(f"{output}/{name}"))

    late = sends.filter(is_late(late_after_minutes)).select("request_id", F.lower("email").alias("email_key"))
    return [start(decided, "decided"), start(late, "late")]


def passcode_outcomes(spark: SparkSession, output: str, requests: DataFrame, users_path: str,
                      late_after_minutes: int = 10) -> DataFrame:
    """Outcome of every send in ``requests``: as the stream decided it, or for sends that still wait in
    its state, by the batch rule continued from the sends accepted so far."""
    decided = spark.read.schema(SEND).parquet(f"{output}/decided").withColumn("ts", F.timestamp_micros("t"))
    waiting = (requests.filter(~is_late(late_after_minutes)).dropDuplicates(["request_id"])
               .join(decided.select("request_id"), "request_id", "left_anti"))
    rest = accounts.throttle_passcode_requests(waiting, spark.read.parquet(users_path), prior=accounts.accepted_send_state(decided))
    columns = ["request_id", "email_key", "outcome", "expires_at"]
    expires = F.when(F.col("outcome") == "sent", F.col("ts") + F.make_dt_interval(mins=F.lit(5))).alias("expires_at")
    late = (spark.read.schema("request_id long, email_key string").parquet(f"{output}/late").distinct()
            .select("request_id", "email_key", F.lit("late").alias("outcome"), F.lit(None).cast("timestamp").alias("expires_at")))
    return decided.select("request_id", "email_key", "outcome", expires).unionByName(rest.select(columns)).unionByName(late)


# Reference SQL (DuckDB): requests of users who are not blocked, each once.
DROP_BLOCKED_REQUESTS_STREAM_SQL = """
SELECT DISTINCT request_id, ts, user_id, endpoint FROM api_requests
WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM app_users WHERE is_blocked)
"""
