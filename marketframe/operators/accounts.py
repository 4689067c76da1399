"""Accounts over the login and profile logs: profiles, passcodes, identities, sessions.

These jobs replay sign-in traffic against the user table; they authenticate
nobody.  Rules that look sequential are rewritten as set operations:

* passcode sends: an email gets at most ``limit`` accepted sends ever, so the
  accepted sends are found in ``limit`` rounds of "first request at least the
  cooldown after the previous accepted one", each a map-side ``min``;
* passcode attempts: an as-of join to at most ``limit`` accepted sends per
  email, then the first matching attempt per send;
* new users: logins that are first on both of their keys create users; the
  logins they match are set aside, and the rounds repeat until none is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.ordering import first_per_key
from marketframe.functions.text import strip_ws, version_literal, version_parts
from marketframe.functions.time import MICROS_PER_SECOND, utc_date
from marketframe.session import checkpoint_root

SOCIAL_LOGIN = "social_login"
PASSCODE_SEND = "generate_otp"
PASSCODE_ATTEMPT = "verify_otp"
LOGOUT = "logout"
PROFILE_PATCH = "update_user_profile"
SOCIAL_PROVIDERS = ("google", "apple")
SESSION_DAYS = 30
FREE_PLAN_DAYS = 3650

# App settings: minimum supported and latest app versions per platform.
VERSION_BOUNDS = {
    "android": ("3.10.0", "4.1.0"),
    "ios": ("4.0.0", "4.1.0"),
}


def _pair(first: str, second: str) -> F.Column:
    """A (time, request id) pair with fixed field names, so pairs compare as tuples."""
    return F.struct(F.col(first).alias("k1"), F.col(second).alias("k2"))


def active_subscription(subscriptions: DataFrame) -> DataFrame:
    """The subscription governing each user: active (true or NULL) with the latest start.

    Ties go to the latest ``created_at``, then the highest ``plan_id``.
    """
    active = subscriptions.filter(F.col("is_active").isNull() | F.col("is_active"))
    return first_per_key(active, ["user_id"], [
        F.col("start_date").isNull().cast("int"), -F.unix_date("start_date"),
        F.col("created_at").isNull().cast("int"), -F.unix_micros("created_at"),
        F.col("plan_id").isNull().cast("int"), -F.col("plan_id")])


def user_profiles(app_users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each user with the subscription that governs them, or NULLs."""
    subs = active_subscription(subscriptions).select(
        F.col("user_id").alias("id"), "plan_id", "plan_type", "start_date", "end_date")
    return app_users.join(subs, "id", "left").select(
        "id", "email", "first_name", "last_name", "phone_number", "is_blocked", "plan_id",
        "plan_type", "start_date", "end_date")


def free_users(subscriptions: DataFrame) -> DataFrame:
    """Users whose governing subscription is the free plan (quotas apply only to them)."""
    gov = active_subscription(subscriptions)
    return gov.filter(F.upper(F.trim(F.col("plan_type"))) == "FREE").select("user_id").distinct()


def classify_app_versions(requests: DataFrame,
                          bounds: dict[str, tuple[str, str]] = VERSION_BOUNDS) -> DataFrame:
    """Update advice for the app version of every social login.

    ``google`` uses the Android bounds, ``apple`` the iOS ones (any case);
    anything else is ``unsupported``.  A version whose dotted parts are not all
    ASCII digits is ``invalid``.  Below the minimum is ``ForceUpdate``, below
    the latest ``NormalUpdate``, else the text ``None``.
    """
    logins = requests.filter(F.col("endpoint") == SOCIAL_LOGIN)
    platform = F.lower(F.col("platform"))
    version = version_parts(F.col("appversion"))
    a_min, a_latest = (version_literal(v) for v in bounds["android"])
    i_min, i_latest = (version_literal(v) for v in bounds["ios"])
    low = F.when(platform == "google", a_min).otherwise(i_min)
    latest = F.when(platform == "google", a_latest).otherwise(i_latest)
    update = (F.when(~platform.isin(*SOCIAL_PROVIDERS) | platform.isNull(), F.lit("unsupported"))
              .when(version.isNull(), F.lit("invalid"))
              .when(version < low, F.lit("ForceUpdate"))
              .when(version < latest, F.lit("NormalUpdate"))
              .otherwise(F.lit("None")))
    return logins.select("request_id", "platform", "appversion", update.alias("update_type"))


def throttle_passcode_requests(requests: DataFrame, app_users: DataFrame,
                               cooldown_seconds: int = 60, limit: int = 3,
                               valid_minutes: int = 5, prior: DataFrame | None = None
                               ) -> DataFrame:
    """Decide every passcode send per lower-cased email.

    In (time, request) order: an email some blocked user has is ``blocked``;
    under ``cooldown_seconds`` after the latest accepted send is ``cooldown``;
    after ``limit`` accepted sends ever is ``limit``; otherwise ``sent`` with
    the request's code, valid ``valid_minutes``.  ``prior`` (``email_key,
    sent_count, last_t`` in epoch microseconds) carries sends accepted before
    these requests, all of which come later.  Returns ``request_id, ts,
    email_key, outcome, expires_at, code``.
    """
    sends = (requests.filter(F.col("endpoint") == PASSCODE_SEND)
             .select("request_id", "ts", F.lower("email").alias("email_key"),
                     F.col("otp").alias("code"))
             .withColumn("t", F.unix_micros("ts")))
    blocked = (app_users.filter(F.col("is_blocked") == F.lit(True))
               .select(F.col("email").alias("email_key")).distinct()
               .withColumn("blocked", F.lit(True)))
    marked = sends.join(blocked, "email_key", "left").withColumn(
        "blocked", F.coalesce(F.col("blocked"), F.lit(False)))
    open_ = marked.filter(~F.col("blocked") & F.col("email_key").isNotNull())
    gap = cooldown_seconds * MICROS_PER_SECOND
    seed = None
    if prior is not None:
        seed = prior.select("email_key", F.col("last_t").alias("prev_t"),
                            F.lit(-1).cast("long").alias("prev_rid"),
                            F.col("sent_count").cast("int").alias("send_index"))
    accepted = seed
    previous = seed
    for round_no in range(limit):
        # Round 1 starts every email without a seed; later rounds, and seeded
        # emails, continue from the previous accepted send.
        cands = None
        if previous is not None:
            cands = (open_.join(previous, "email_key")
                     .filter((F.col("t") >= F.col("prev_t") + F.lit(gap))
                             & (_pair("t", "request_id") > _pair("prev_t", "prev_rid")))
                     .select("email_key", "t", "request_id",
                             (F.col("send_index") + 1).alias("send_index")))
        if round_no == 0:
            fresh = open_ if seed is None else open_.join(seed.select("email_key"), "email_key",
                                                          "left_anti")
            fresh = fresh.select("email_key", "t", "request_id", F.lit(1).alias("send_index"))
            cands = fresh if cands is None else fresh.unionByName(cands)
        first = (cands.filter(F.col("send_index") <= limit).groupBy("email_key")
                 .agg(F.min(F.struct("t", "request_id", "send_index")).alias("f"))
                 .select("email_key", F.col("f.t").alias("prev_t"),
                         F.col("f.request_id").alias("prev_rid"),
                         F.col("f.send_index").alias("send_index")))
        accepted = first if accepted is None else accepted.unionByName(first)
        previous = first
    latest = (open_.join(accepted, "email_key")
              .filter(_pair("prev_t", "prev_rid") <= _pair("t", "request_id"))
              .groupBy("request_id")
              .agg(F.max(F.struct("prev_t", "prev_rid", "send_index")).alias("last")))
    decided = open_.join(latest, "request_id", "left")
    outcome = (F.when(F.col("last.prev_rid") == F.col("request_id"), F.lit("sent"))
               .when(F.col("t") - F.col("last.prev_t") < F.lit(gap), F.lit("cooldown"))
               .otherwise(F.lit("limit")))
    decided = decided.withColumn("outcome", outcome)
    others = marked.filter(F.col("blocked") | F.col("email_key").isNull()).withColumn(
        "outcome", F.when(F.col("blocked"), F.lit("blocked")).otherwise(F.lit("invalid")))
    cols = ["request_id", "ts", "email_key", "outcome", "code"]
    out = decided.select(*cols).unionByName(others.select(*cols))
    return out.withColumn(
        "expires_at", F.when(F.col("outcome") == "sent",
                             F.col("ts") + F.make_dt_interval(mins=F.lit(valid_minutes))))


def accepted_send_state(sends: DataFrame) -> DataFrame:
    """Per email: accepted-send count and last accepted send time (epoch microseconds)."""
    return (sends.filter(F.col("outcome") == "sent").groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("sent_count"),
                 F.max(F.unix_micros("ts")).alias("last_t")))


def audit_passcode_attempts(requests: DataFrame, sends: DataFrame) -> DataFrame:
    """Decide every passcode attempt against the email's latest accepted send.

    An attempt passes when an accepted send precedes it, its code stripped of
    surrounding white space equals that send's code, it is strictly before the
    expiry, and no earlier attempt passed on that send.  A new send replaces
    the code and resets use.  Returns ``request_id, ts, email_key, outcome``.
    """
    attempts = (requests.filter(F.col("endpoint") == PASSCODE_ATTEMPT)
                .select("request_id", "ts", F.lower("email").alias("email_key"), "otp")
                .withColumn("t", F.unix_micros("ts")))
    accepted = sends.filter(F.col("outcome") == "sent").select(
        "email_key", F.unix_micros("ts").alias("send_t"),
        F.col("request_id").alias("send_rid"), "code", "expires_at")
    latest = (attempts.join(accepted, "email_key")
              .filter(_pair("send_t", "send_rid") < _pair("t", "request_id"))
              .groupBy("request_id")
              .agg(F.max(F.struct("send_t", "send_rid", "code", "expires_at")).alias("s")))
    joined = attempts.join(latest, "request_id", "left")
    matches = (F.col("s.code").isNotNull() & (strip_ws(F.col("otp")) == F.col("s.code"))
               & (F.col("ts") < F.col("s.expires_at")))
    cands = joined.filter(F.coalesce(matches, F.lit(False)))
    winners = (cands.groupBy(F.col("s.send_rid").alias("send_rid"))
               .agg(F.min(F.struct("t", "request_id")).alias("w"))
               .select(F.col("w.request_id").alias("request_id"), F.lit(True).alias("passed")))
    return (attempts.join(winners, "request_id", "left")
            .select("request_id", "ts", "email_key",
                    F.when(F.col("passed"), F.lit("pass")).otherwise(F.lit("fail")).alias("outcome")))


def passcode_state(sends: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per email: latest accepted code and expiry, accepted-send count, whether it was used."""
    accepted = sends.filter(F.col("outcome") == "sent")
    latest = accepted.groupBy("email_key").agg(
        F.max(F.struct(F.unix_micros("ts").alias("t"), "request_id", "code", "expires_at"))
        .alias("s"), F.count(F.lit(1)).alias("send_count"))
    used = (attempts.filter(F.col("outcome") == "pass").groupBy("email_key")
            .agg(F.max(F.struct(F.unix_micros("ts").alias("t"), "request_id")).alias("last_pass")))
    return (latest.join(used, "email_key", "left")
            .select("email_key", F.col("s.code").alias("code"),
                    F.col("s.expires_at").alias("expires_at"), "send_count",
                    F.coalesce(F.col("last_pass") > F.struct("s.t", "s.request_id"), F.lit(False)).alias("used")))


def _login_requests(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Social logins and passing passcode logins with their matching keys."""
    passing = attempts.filter(F.col("outcome") == "pass").select("request_id")
    social = requests.filter(F.col("endpoint") == SOCIAL_LOGIN)
    passcode = requests.filter(F.col("endpoint") == PASSCODE_ATTEMPT).join(
        passing, "request_id", "left_semi")
    cols = ["request_id", "ts", "endpoint", "email", "platform", "appversion", "provider_user_id",
            "first_name", "last_name", "phone_number"]
    logins = social.select(*cols).unionByName(passcode.select(*cols))
    is_social = F.col("endpoint") == SOCIAL_LOGIN
    return (logins
            .withColumn("email_key", F.when(is_social, F.col("email"))
                        .otherwise(F.lower(F.col("email"))))
            .withColumn("provider", F.when(is_social, F.lower(F.col("platform")))
                        .otherwise(F.lit("email")))
            .withColumn("pid_key", F.when(is_social, F.col("provider_user_id"))))


def resolve_identities(requests: DataFrame, app_users: DataFrame, attempts: DataFrame,
                       bounds: dict[str, tuple[str, str]] = VERSION_BOUNDS) -> DataFrame:
    """Match every social login and passing passcode login to an existing user.

    Social logins need google or apple (``unsupported_platform``) and a
    readable version (``bad_version``).  They match users with the same email,
    or the same provider and provider id; an email match beats a provider
    match, then the lowest id.  Passcode logins match the lower-cased email.
    A blocked match is ``blocked``, another ``existing``, none ``new``.
    """
    logins = _login_requests(requests, attempts)
    versions = classify_app_versions(requests, bounds).select("request_id", "update_type")
    by_email = (app_users.filter(F.col("email").isNotNull())
                .groupBy(F.col("email").alias("email_key"))
                .agg(F.min(F.struct("id", "is_blocked")).alias("by_email")))
    by_pid = (app_users.filter(F.col("provider_user_id").isNotNull())
              .groupBy("provider", F.col("provider_user_id").alias("pid_key"))
              .agg(F.min(F.struct("id", "is_blocked")).alias("by_pid")))
    joined = (logins.join(versions, "request_id", "left")
              .join(by_email, "email_key", "left")
              .join(by_pid, ["provider", "pid_key"], "left"))
    is_social = F.col("endpoint") == SOCIAL_LOGIN
    match = F.when(F.col("by_email").isNotNull(), F.col("by_email")).otherwise(
        F.when(is_social, F.col("by_pid")))
    outcome = (F.when(is_social & ~F.coalesce(F.col("provider").isin(*SOCIAL_PROVIDERS),
                                              F.lit(False)),
                      F.lit("unsupported_platform"))
               .when(is_social & (F.col("update_type") == "invalid"), F.lit("bad_version"))
               .when(F.col("match").isNull(), F.lit("new"))
               .when(F.col("match.is_blocked") == F.lit(True), F.lit("blocked"))
               .otherwise(F.lit("existing")))
    resolved = joined.withColumn("match", match).withColumn("outcome", outcome)
    return resolved.select(
        "request_id", "ts", "endpoint", "outcome",
        F.when(F.col("outcome").isin("existing", "blocked"), F.col("match.id")).alias("user_id"),
        "email_key", "provider", "pid_key", "email", "provider_user_id", "first_name",
        "last_name", "phone_number")


def provision_users(spark: SparkSession, resolved: DataFrame) -> DataFrame:
    """Users created by logins that match nobody, seeing users created by earlier logins.

    Logins resolved ``new`` against the stored users are replayed in (time,
    request) order with the same matching rules.  A login first on both of its
    keys (email key; provider and provider id) among the undecided creates a
    user; undecided logins later on a shared key are matched to it and set
    aside; repeat until none is undecided.  Each round's state is checkpointed
    to the shared checkpoint folder, so the lineage stays short.

    Returns one row per created user with ``request_id`` of the creating login.
    """
    checkpoint_root(spark)
    undecided = (resolved.filter(F.col("outcome") == "new")
                 .withColumn("t", F.unix_micros("ts"))
                 .withColumn("pkey", F.when(F.col("pid_key").isNotNull(),
                                            F.struct("provider", "pid_key"))))
    created = None
    remaining = undecided.checkpoint()
    while not remaining.isEmpty():
        order = F.struct("t", "request_id")
        first_e = (remaining.filter(F.col("email_key").isNotNull()).groupBy("email_key")
                   .agg(F.min(order).alias("fe")))
        first_p = (remaining.filter(F.col("pkey").isNotNull()).groupBy("pkey")
                   .agg(F.min(order).alias("fp")))
        marked = (remaining.join(first_e, "email_key", "left").join(first_p, "pkey", "left")
                  .withColumn("creates",
                              (F.col("email_key").isNull() | (F.col("fe") == order))
                              & (F.col("pkey").isNull() | (F.col("fp") == order))))
        creators = marked.filter("creates").drop("fe", "fp", "creates").checkpoint()
        c_e = creators.filter(F.col("email_key").isNotNull()).select(
            "email_key", F.col("t").alias("ct"), F.col("request_id").alias("crid"))
        c_p = creators.filter(F.col("pkey").isNotNull()).select(
            "pkey", F.col("t").alias("ct"), F.col("request_id").alias("crid"))
        later = _pair("ct", "crid") < _pair("t", "request_id")
        matched = (remaining.join(c_e, "email_key").filter(later).select("request_id")
                   .unionByName(remaining.join(c_p, "pkey").filter(later).select("request_id")))
        remaining = (remaining.join(creators.select("request_id"), "request_id", "left_anti")
                     .join(matched, "request_id", "left_anti").checkpoint())
        created = creators if created is None else created.unionByName(creators)
    if created is None:
        created = undecided.limit(0)
    is_social = F.col("endpoint") == SOCIAL_LOGIN
    return created.select(
        "request_id", F.col("email_key").alias("email"), "provider",
        F.when(is_social, F.col("provider_user_id")).alias("provider_user_id"),
        F.when(is_social, F.col("first_name")).alias("first_name"),
        F.when(is_social, F.col("last_name")).alias("last_name"),
        F.nullif(F.col("phone_number"), F.lit("")).alias("phone_number"),
        F.col("ts").alias("created_at"))


def new_user_rows(app_users: DataFrame, created: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users-table rows and free subscriptions for created users.

    New ids are the largest stored id plus the creating request id: unique,
    unused and the same on every rerun, with no global numbering window.
    """
    top = app_users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top_id"),
                        F.lit(1).alias("_one"))
    users = created.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one")
    users = users.select(
        (F.col("top_id") + F.col("request_id")).alias("id"), "email", "phone_number",
        "first_name", "last_name", "provider", "provider_user_id",
        F.lit(0).cast("long").alias("analysis_views"),
        F.lit(None).cast("timestamp").alias("jwt_iat"), F.lit(None).cast("timestamp").alias("jwt_exp"),
        "created_at", F.col("created_at").alias("updated_at"),
        F.lit(False).alias("is_blocked"), F.lit(False).alias("is_deleted"))
    start = utc_date(F.col("created_at"))
    subs = users.select(
        F.col("id").alias("user_id"), F.lit(None).cast("long").alias("plan_id"),
        F.lit("FREE").alias("plan_type"), F.lit(None).cast("string").alias("payment_id"),
        start.alias("start_date"), F.date_add(start, FREE_PLAN_DAYS).alias("end_date"),
        "created_at", F.lit(True).alias("is_active"))
    return users, subs


def _session_events(app_users: DataFrame, requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Stamping events per existing user: social logins resolved existing, and logouts."""
    users = app_users.select(F.col("id").alias("user_id"))
    logins = (resolved.filter((F.col("endpoint") == SOCIAL_LOGIN)
                              & (F.col("outcome") == "existing"))
              .select("user_id", "ts", "request_id", F.col("ts").alias("iat"),
                      (F.col("ts") + F.make_dt_interval(days=F.lit(SESSION_DAYS))).alias("exp"),
                      F.lit(None).cast("timestamp").alias("logout_at")))
    logouts = (requests.filter((F.col("endpoint") == LOGOUT) & F.col("user_id").isNotNull())
               .join(users, "user_id", "left_semi")
               .select("user_id", "ts", "request_id", F.lit(None).cast("timestamp").alias("iat"),
                       F.col("ts").alias("exp"), F.col("ts").alias("logout_at")))
    return logins.unionByName(logouts)


def _last_non_null(value: str, order) -> F.Column:
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def session_stamps(app_users: DataFrame, requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Session issue and expiry times per existing user after all logins and logouts.

    A social login of an existing user sets issue time and a 30-day expiry; a
    logout sets expiry and ``updated_at`` to its time.  Fields an event does
    not set keep their earlier value.
    """
    events = _session_events(app_users, requests, resolved)
    order = F.struct("ts", "request_id")
    last = events.groupBy("user_id").agg(
        _last_non_null("iat", order).alias("iat"), _last_non_null("exp", order).alias("exp"),
        _last_non_null("logout_at", order).alias("logout_at"))
    return (last.join(app_users.withColumnRenamed("id", "user_id"), "user_id")
            .select(F.col("user_id").alias("id"),
                    F.coalesce("iat", "jwt_iat").alias("jwt_iat"),
                    F.coalesce("exp", "jwt_exp").alias("jwt_exp"),
                    F.coalesce("logout_at", "updated_at").alias("updated_at")))


PROFILE_FIELDS = ("email", "phone_number", "first_name", "last_name")


def patch_outcomes(requests: DataFrame, app_users: DataFrame) -> DataFrame:
    """Decide every profile patch: ``not_found``, ``blocked``, ``empty`` or ``patched``."""
    patches = requests.filter(F.col("endpoint") == PROFILE_PATCH).select(
        "request_id", "ts", "user_id", *PROFILE_FIELDS)
    users = app_users.select(F.col("id").alias("user_id"), F.lit(True).alias("known"),
                             F.col("is_blocked").alias("user_blocked"))
    joined = patches.join(users, "user_id", "left")
    empty = F.col(PROFILE_FIELDS[0]).isNull()
    for field in PROFILE_FIELDS[1:]:
        empty = empty & F.col(field).isNull()
    outcome = (F.when(F.col("known").isNull(), F.lit("not_found"))
               .when(F.col("user_blocked") == F.lit(True), F.lit("blocked"))
               .when(empty, F.lit("empty"))
               .otherwise(F.lit("patched")))
    return joined.withColumn("outcome", outcome).drop("known", "user_blocked")


def patch_profiles(requests: DataFrame, app_users: DataFrame) -> DataFrame:
    return patch_outcomes(requests, app_users).select("request_id", "user_id", "outcome")


def patched_users(app_users: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Users table after all accepted patches: each field takes its last non-NULL value."""
    order = F.struct("ts", "request_id")
    last = (outcomes.filter(F.col("outcome") == "patched").groupBy("user_id")
            .agg(*[_last_non_null(f, order).alias(f"new_{f}") for f in PROFILE_FIELDS],
                 F.max("ts").alias("patched_at")))
    joined = app_users.join(last.withColumnRenamed("user_id", "id"), "id", "left")
    return joined.select(
        *[F.coalesce(F.col(f"new_{c}"), F.col(c)).alias(c) if c in PROFILE_FIELDS
          else (F.coalesce(F.col("patched_at"), F.col(c)).alias(c) if c == "updated_at" else F.col(c))
          for c in app_users.columns])


def account_state(app_users: DataFrame, requests: DataFrame, resolved: DataFrame,
                  patches: DataFrame) -> DataFrame:
    """Every stored user after all logins, logouts and profile patches.

    ``updated_at`` is set by logouts and accepted patches alike; the later
    request wins.
    """
    order = F.struct("ts", "request_id")
    events = _session_events(app_users, requests, resolved)
    accepted = patches.filter(F.col("outcome") == "patched")
    stamps = events.select("user_id", "ts", "request_id", "iat", "exp",
                           F.col("logout_at").alias("touched"),
                           *[F.lit(None).cast("string").alias(f) for f in PROFILE_FIELDS])
    edits = accepted.select("user_id", "ts", "request_id",
                            F.lit(None).cast("timestamp").alias("iat"),
                            F.lit(None).cast("timestamp").alias("exp"),
                            F.col("ts").alias("touched"), *PROFILE_FIELDS)
    last = (stamps.unionByName(edits).groupBy("user_id")
            .agg(*[_last_non_null(c, order).alias(f"new_{c}")
                   for c in ("iat", "exp", "touched", *PROFILE_FIELDS)]))
    joined = app_users.join(last.withColumnRenamed("user_id", "id"), "id", "left")
    return joined.select(
        "id", *[F.coalesce(F.col(f"new_{f}"), F.col(f)).alias(f) for f in PROFILE_FIELDS],
        F.coalesce("new_iat", "jwt_iat").alias("jwt_iat"),
        F.coalesce("new_exp", "jwt_exp").alias("jwt_exp"),
        F.coalesce("new_touched", "updated_at").alias("updated_at"))


# Reference SQL (DuckDB)
USER_PROFILES_SQL = """
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
              ORDER BY start_date DESC NULLS LAST, created_at DESC NULLS LAST, plan_id DESC NULLS LAST) AS rn
    FROM subscriptions WHERE is_active IS NULL OR is_active) WHERE rn = 1)
SELECT u.id, u.email, u.first_name, u.last_name, u.phone_number, u.is_blocked, a.plan_id, a.plan_type,
       a.start_date, a.end_date
FROM app_users u LEFT JOIN a ON a.user_id = u.id
"""

CLASSIFY_APP_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT request_id, platform, appversion FROM api_requests WHERE endpoint = 'social_login'),
v AS (SELECT *, lower(platform) AS p,
             CASE WHEN appversion IS NOT NULL
                   AND list_bool_and(list_transform(string_split(appversion, '.'),
                                                    lambda x: regexp_full_match(x, '[0-9]+')))
                  THEN list_transform(string_split(appversion, '.'), lambda x: CAST(x AS DECIMAL(38,0))) END AS parts
      FROM r)
SELECT request_id, platform, appversion,
       CASE WHEN p IS NULL OR p NOT IN ('google', 'apple') THEN 'unsupported'
            WHEN parts IS NULL THEN 'invalid'
            WHEN parts < (CASE WHEN p = 'google' THEN [3, 10, 0] ELSE [4, 0, 0] END)::DECIMAL(38,0)[]
              THEN 'ForceUpdate'
            WHEN parts < [4, 1, 0]::DECIMAL(38,0)[] THEN 'NormalUpdate'
            ELSE 'None' END AS update_type
FROM v
"""

PATCH_PROFILES_SQL = """
WITH r AS (SELECT DISTINCT request_id, user_id, email, phone_number, first_name, last_name
           FROM api_requests WHERE endpoint = 'update_user_profile')
SELECT r.request_id, r.user_id,
       CASE WHEN u.id IS NULL THEN 'not_found'
            WHEN u.is_blocked THEN 'blocked'
            WHEN r.email IS NULL AND r.phone_number IS NULL AND r.first_name IS NULL
                 AND r.last_name IS NULL THEN 'empty'
            ELSE 'patched' END AS outcome
FROM r LEFT JOIN app_users u ON u.id = r.user_id
"""

# Reference SQL (DuckDB): session stamps from social logins of existing users and
# logouts.  Passcode logins stamp nothing, so only social logins are resolved.
SESSION_STAMPS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, endpoint, user_id, email, platform, appversion,
                  provider_user_id FROM api_requests),
social AS (
  SELECT *, lower(platform) AS provider,
         appversion IS NOT NULL
         AND list_bool_and(list_transform(string_split(appversion, '.'),
                                          lambda x: regexp_full_match(x, '[0-9]+'))) AS version_ok
  FROM r WHERE endpoint = 'social_login'),
by_email AS (SELECT email, min(id) AS id FROM app_users WHERE email IS NOT NULL GROUP BY 1),
by_pid AS (SELECT provider, provider_user_id, min(id) AS id FROM app_users
           WHERE provider_user_id IS NOT NULL GROUP BY 1, 2),
matched AS (
  SELECT s.request_id, s.ts, COALESCE(e.id, p.id) AS user_id
  FROM social s
  LEFT JOIN by_email e ON e.email = s.email
  LEFT JOIN by_pid p ON p.provider = s.provider AND p.provider_user_id = s.provider_user_id
  WHERE s.provider IN ('google', 'apple') AND s.version_ok),
logins AS (
  SELECT m.user_id, m.ts, m.request_id, m.ts AS iat, m.ts + INTERVAL 30 DAY AS exp,
         CAST(NULL AS TIMESTAMPTZ) AS logout_at
  FROM matched m JOIN app_users u ON u.id = m.user_id
  WHERE NOT COALESCE(u.is_blocked, false)),
logouts AS (
  SELECT user_id, ts, request_id, CAST(NULL AS TIMESTAMPTZ), ts, ts
  FROM r WHERE endpoint = 'logout' AND user_id IN (SELECT id FROM app_users)),
ev AS (SELECT * FROM logins UNION ALL SELECT * FROM logouts),
last AS (
  SELECT user_id,
         arg_max(iat, (ts, request_id)) FILTER (WHERE iat IS NOT NULL) AS iat,
         arg_max(exp, (ts, request_id)) AS exp,
         arg_max(logout_at, (ts, request_id)) FILTER (WHERE logout_at IS NOT NULL) AS logout_at
  FROM ev GROUP BY 1)
SELECT l.user_id AS id, COALESCE(l.iat, u.jwt_iat) AS jwt_iat, COALESCE(l.exp, u.jwt_exp) AS jwt_exp,
       COALESCE(l.logout_at, u.updated_at) AS updated_at
FROM last l JOIN app_users u ON u.id = l.user_id
"""

# Reference SQL (DuckDB): passcode sends in three rounds of "first send at least
# 60 s after the previous accepted one", then each send's outcome.
_PASSCODE_SENDS_TEMPLATE = r"""
r AS (SELECT DISTINCT request_id, endpoint, ts, received_at, email, otp FROM api_requests),
sends AS (SELECT request_id, ts, epoch_us(ts) AS t, lower(email) AS email_key, otp AS code
          FROM r WHERE endpoint = 'generate_otp' {timely}),
blocked AS (SELECT DISTINCT email AS email_key FROM app_users WHERE is_blocked AND email IS NOT NULL),
open AS (SELECT * FROM sends WHERE email_key IS NOT NULL
         AND email_key NOT IN (SELECT email_key FROM blocked)),
a1 AS (SELECT email_key, t, request_id FROM (
         SELECT *, row_number() OVER (PARTITION BY email_key ORDER BY t, request_id) AS rn FROM open)
       WHERE rn = 1),
a2 AS (SELECT email_key, t, request_id FROM (
         SELECT o.*, row_number() OVER (PARTITION BY o.email_key ORDER BY o.t, o.request_id) AS rn
         FROM open o JOIN a1 p ON p.email_key = o.email_key
         WHERE o.t >= p.t + 60000000 AND (o.t, o.request_id) > (p.t, p.request_id)) WHERE rn = 1),
a3 AS (SELECT email_key, t, request_id FROM (
         SELECT o.*, row_number() OVER (PARTITION BY o.email_key ORDER BY o.t, o.request_id) AS rn
         FROM open o JOIN a2 p ON p.email_key = o.email_key
         WHERE o.t >= p.t + 60000000 AND (o.t, o.request_id) > (p.t, p.request_id)) WHERE rn = 1),
acc AS (SELECT * FROM a1 UNION ALL SELECT * FROM a2 UNION ALL SELECT * FROM a3),
latest AS (
  SELECT o.request_id, o.t, a.t AS acc_t, a.request_id AS acc_rid,
         row_number() OVER (PARTITION BY o.request_id ORDER BY a.t DESC, a.request_id DESC) AS rn
  FROM open o JOIN acc a ON a.email_key = o.email_key AND (a.t, a.request_id) <= (o.t, o.request_id)),
decided AS (
  SELECT s.request_id, s.ts, s.t, s.email_key, s.code,
         CASE WHEN s.email_key IS NULL THEN 'invalid'
              WHEN s.email_key IN (SELECT email_key FROM blocked) THEN 'blocked'
              WHEN l.acc_rid = s.request_id THEN 'sent'
              WHEN s.t - l.acc_t < 60000000 THEN 'cooldown'
              ELSE 'limit' END AS outcome
  FROM sends s LEFT JOIN latest l ON l.request_id = s.request_id AND l.rn = 1)"""
_PASSCODE_SENDS_SQL = _PASSCODE_SENDS_TEMPLATE.replace("{timely}", "")

THROTTLE_PASSCODE_REQUESTS_SQL = f"""
WITH {_PASSCODE_SENDS_SQL}
SELECT request_id, email_key, outcome,
       CASE WHEN outcome = 'sent' THEN ts + INTERVAL 5 MINUTE END AS expires_at
FROM decided
"""

_PASSCODE_ATTEMPTS_SQL = _PASSCODE_SENDS_SQL + r""",
att AS (SELECT request_id, ts, epoch_us(ts) AS t, lower(email) AS email_key, otp
        FROM r WHERE endpoint = 'verify_otp'),
sent AS (SELECT request_id AS send_rid, t AS send_t, email_key, code,
                ts + INTERVAL 5 MINUTE AS expires_at
         FROM decided WHERE outcome = 'sent'),
prior AS (
  SELECT a.request_id, a.t, a.ts, a.otp, s.send_rid, s.code, s.expires_at,
         row_number() OVER (PARTITION BY a.request_id ORDER BY s.send_t DESC, s.send_rid DESC) AS rn
  FROM att a JOIN sent s ON s.email_key = a.email_key
   AND (s.send_t, s.send_rid) < (a.t, a.request_id)),
cands AS (
  SELECT *, row_number() OVER (PARTITION BY send_rid ORDER BY t, request_id) AS k
  FROM prior
  WHERE rn = 1 AND regexp_replace(otp, '^\s+|\s+$', '', 'g') = code AND ts < expires_at),
attempts AS (
  SELECT a.request_id, a.email_key,
         CASE WHEN c.request_id IS NOT NULL THEN 'pass' ELSE 'fail' END AS outcome
  FROM att a LEFT JOIN cands c ON c.request_id = a.request_id AND c.k = 1)"""

AUDIT_PASSCODE_ATTEMPTS_SQL = f"""
WITH {_PASSCODE_ATTEMPTS_SQL}
SELECT request_id, email_key, outcome FROM attempts
"""

PASSCODE_AUDIT_SQL = f"""
WITH {_PASSCODE_ATTEMPTS_SQL}
SELECT request_id, 'generate_otp' AS endpoint, email_key, outcome FROM decided
UNION ALL
SELECT request_id, 'verify_otp', email_key, outcome FROM attempts
"""

RESOLVE_IDENTITIES_SQL = f"""
WITH {_PASSCODE_ATTEMPTS_SQL},
logins AS (
  SELECT request_id, endpoint, email, lower(platform) AS provider, appversion, provider_user_id
  FROM (SELECT DISTINCT request_id, endpoint, email, platform, appversion, provider_user_id
        FROM api_requests) q
  WHERE endpoint = 'social_login'
     OR (endpoint = 'verify_otp'
         AND request_id IN (SELECT request_id FROM attempts WHERE outcome = 'pass'))),
by_email AS (SELECT email, min(id) AS id FROM app_users WHERE email IS NOT NULL GROUP BY 1),
by_pid AS (SELECT provider, provider_user_id, min(id) AS id FROM app_users
           WHERE provider_user_id IS NOT NULL GROUP BY 1, 2),
matched AS (
  SELECT l.*,
         CASE WHEN l.endpoint = 'social_login' THEN COALESCE(e.id, p.id) ELSE pe.id END AS match_id,
         l.appversion IS NOT NULL
         AND list_bool_and(list_transform(string_split(l.appversion, '.'),
                                          lambda x: regexp_full_match(x, '[0-9]+'))) AS version_ok
  FROM logins l
  LEFT JOIN by_email e ON l.endpoint = 'social_login' AND e.email = l.email
  LEFT JOIN by_pid p ON l.endpoint = 'social_login' AND p.provider = l.provider
                    AND p.provider_user_id = l.provider_user_id
  LEFT JOIN by_email pe ON l.endpoint = 'verify_otp' AND pe.email = lower(l.email)),
o AS (
  SELECT m.request_id, m.endpoint, m.match_id,
         CASE WHEN m.endpoint = 'social_login' AND COALESCE(m.provider NOT IN ('google', 'apple'), true)
                THEN 'unsupported_platform'
              WHEN m.endpoint = 'social_login' AND NOT m.version_ok THEN 'bad_version'
              WHEN m.match_id IS NULL THEN 'new'
              WHEN u.is_blocked THEN 'blocked'
              ELSE 'existing' END AS outcome
  FROM matched m LEFT JOIN app_users u ON u.id = m.match_id)
SELECT request_id, endpoint, outcome,
       CASE WHEN outcome IN ('existing', 'blocked') THEN match_id END AS user_id
FROM o
"""

# Reference SQL (DuckDB): the passcode stream is the batch rule over sends that
# arrive within ten minutes of their event time; later ones are late.
THROTTLE_PASSCODE_STREAM_SQL = "WITH " + _PASSCODE_SENDS_TEMPLATE.replace(
    "{timely}", "AND epoch_us(received_at) - epoch_us(ts) <= 600000000") + """
SELECT request_id, email_key, outcome,
       CASE WHEN outcome = 'sent' THEN ts + INTERVAL 5 MINUTE END AS expires_at
FROM decided
UNION ALL
SELECT request_id, lower(email), 'late', CAST(NULL AS TIMESTAMPTZ) FROM r
WHERE endpoint = 'generate_otp' AND epoch_us(received_at) - epoch_us(ts) > 600000000
"""

# Reference SQL (DuckDB): every stored user after logins, logouts and accepted
# profile patches; each field takes its value from the last request that sets it.
ACCOUNT_SYNC_SQL = SESSION_STAMPS_SQL.split("ev AS (")[0] + """
patches AS (
  SELECT p.request_id, p.ts, p.user_id, p.email, p.phone_number, p.first_name, p.last_name
  FROM (SELECT DISTINCT request_id, ts, endpoint, user_id, email, phone_number, first_name,
                        last_name FROM api_requests) p
  JOIN app_users u ON u.id = p.user_id
  WHERE p.endpoint = 'update_user_profile' AND NOT COALESCE(u.is_blocked, false)
    AND NOT (p.email IS NULL AND p.phone_number IS NULL AND p.first_name IS NULL
             AND p.last_name IS NULL)),
ev AS (
  SELECT user_id, ts, request_id, iat, exp, logout_at AS touched, CAST(NULL AS VARCHAR) AS email,
         CAST(NULL AS VARCHAR) AS phone_number, CAST(NULL AS VARCHAR) AS first_name,
         CAST(NULL AS VARCHAR) AS last_name
  FROM logins UNION ALL SELECT * , NULL, NULL, NULL, NULL FROM logouts
  UNION ALL
  SELECT user_id, ts, request_id, NULL, NULL, ts, email, phone_number, first_name, last_name
  FROM patches),
last AS (
  SELECT user_id,
         arg_max(iat, (ts, request_id)) FILTER (WHERE iat IS NOT NULL) AS iat,
         arg_max(exp, (ts, request_id)) FILTER (WHERE exp IS NOT NULL) AS exp,
         arg_max(touched, (ts, request_id)) FILTER (WHERE touched IS NOT NULL) AS touched,
         arg_max(email, (ts, request_id)) FILTER (WHERE email IS NOT NULL) AS email,
         arg_max(phone_number, (ts, request_id)) FILTER (WHERE phone_number IS NOT NULL)
           AS phone_number,
         arg_max(first_name, (ts, request_id)) FILTER (WHERE first_name IS NOT NULL) AS first_name,
         arg_max(last_name, (ts, request_id)) FILTER (WHERE last_name IS NOT NULL) AS last_name
  FROM ev GROUP BY 1)
SELECT u.id, COALESCE(l.email, u.email) AS email, COALESCE(l.phone_number, u.phone_number) AS phone_number,
       COALESCE(l.first_name, u.first_name) AS first_name, COALESCE(l.last_name, u.last_name) AS last_name,
       COALESCE(l.iat, u.jwt_iat) AS jwt_iat, COALESCE(l.exp, u.jwt_exp) AS jwt_exp,
       COALESCE(l.touched, u.updated_at) AS updated_at
FROM app_users u LEFT JOIN last l ON l.user_id = u.id
"""

# Reference SQL (DuckDB): new users, by one recursive pass over the logins that
# match no stored user, in time order, carrying the keys of users created so far.
PROVISION_USERS_SQL = RESOLVE_IDENTITIES_SQL.rsplit("SELECT request_id, endpoint, outcome,", 1)[0] \
    + """,
fresh AS (
  SELECT o.request_id, q.ts, q.endpoint, q.email, q.platform, q.provider_user_id, q.first_name,
         q.last_name, q.phone_number,
         CASE WHEN q.endpoint = 'social_login' THEN q.email ELSE lower(q.email) END AS email_key,
         CASE WHEN q.endpoint = 'social_login' AND q.provider_user_id IS NOT NULL
              THEN lower(q.platform) || chr(0) || q.provider_user_id END AS pkey,
         row_number() OVER (ORDER BY q.ts, o.request_id) AS k
  FROM o JOIN (SELECT DISTINCT request_id, ts, endpoint, email, platform, provider_user_id,
                      first_name, last_name, phone_number FROM api_requests) q USING (request_id)
  WHERE o.outcome = 'new'),
made AS (
  WITH RECURSIVE m(k, emails, pkeys, request_id, creates) AS (
    SELECT 0::BIGINT, CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]), NULL::BIGINT, NULL::BOOLEAN
    UNION ALL
    SELECT k, CASE WHEN creates AND email_key IS NOT NULL THEN list_append(emails, email_key)
                   ELSE emails END,
           CASE WHEN creates AND pkey IS NOT NULL THEN list_append(pkeys, pkey) ELSE pkeys END,
           request_id, creates
    FROM (
      SELECT f.k, m.emails, m.pkeys, f.request_id, f.email_key, f.pkey,
             NOT (COALESCE(list_contains(m.emails, f.email_key), false)
                  OR COALESCE(list_contains(m.pkeys, f.pkey), false)) AS creates
      FROM m JOIN fresh f ON f.k = m.k + 1))
  SELECT request_id FROM m WHERE creates)
SELECT request_id, email_key AS email,
       CASE WHEN endpoint = 'social_login' THEN lower(platform) ELSE 'email' END AS provider,
       CASE WHEN endpoint = 'social_login' THEN provider_user_id END AS provider_user_id,
       CASE WHEN endpoint = 'social_login' THEN first_name END AS first_name,
       CASE WHEN endpoint = 'social_login' THEN last_name END AS last_name,
       NULLIF(phone_number, '') AS phone_number, ts AS created_at
FROM fresh WHERE request_id IN (SELECT request_id FROM made)
"""
