"""Who an account belongs to: accounts of one person, and what a deleted user left in the logs.

A user is known by up to two identifiers, an email and a login key (provider and the provider's
user id).  Emails compare without surrounding white space and in lower case, login keys exactly.
Empty identifiers identify nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.components import connected_components
from marketframe.functions.text import strip_ws
from marketframe.operators.accounts import SOCIAL_LOGIN, SOCIAL_PROVIDERS

PERSONAL = ("email", "phone_number", "first_name", "last_name", "provider_user_id")


def email_identifier(email: Column) -> Column:
    """The identifier of an email, or NULL."""
    plain = F.lower(strip_ws(email))
    return F.when(plain != "", F.concat(F.lit("email:"), plain))


def login_identifier(provider: Column, provider_user_id: Column) -> Column:
    """The identifier of a provider's user, or NULL."""
    return F.when(provider_user_id != "", F.concat(F.lit("login:"), F.length(provider).cast("string"), F.lit(":"),
                                                   provider, provider_user_id))


def merge_duplicate_accounts(app_users: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per account: id, person_id (the lowest id of the person's accounts) and their number.

    Accounts that share an identifier belong to one person, also through a chain of other accounts.
    A social login that names an email ties it to its login key.  Blocked and deleted accounts take
    part.  An account that is joined to no other is its own person.

    Only identifiers are linked, each pair once, so an email that very many accounts share adds few
    links, and an account then looks up the group of any of its identifiers.
    """
    accounts = app_users.select("id", email_identifier(F.col("email")).alias("email"),
                                login_identifier(F.col("provider"), F.col("provider_user_id")).alias("login"))
    platform = F.lower("platform")
    ties = (requests.filter((F.col("endpoint") == SOCIAL_LOGIN) & platform.isin(*SOCIAL_PROVIDERS))
            .select(email_identifier(F.col("email")).alias("a"), login_identifier(platform, F.col("provider_user_id")).alias("b")))
    links = accounts.select(F.col("email").alias("a"), F.col("login").alias("b")).union(ties).dropna().distinct()
    groups = connected_components(links, "accounts/identifiers").withColumnRenamed("id", "identifier")

    known = (accounts.select("id", F.coalesce("email", "login").alias("identifier")).join(groups, "identifier", "left")
             .select("id", F.coalesce("component_id", "identifier").alias("person")))
    people = known.filter("person is not null").groupBy("person").agg(F.min("id").alias("person_id"), F.count("*").alias("accounts"))
    return (known.join(people, "person", "left")
            .select("id", F.coalesce("person_id", "id").alias("person_id"), F.coalesce("accounts", F.lit(1)).alias("accounts")))


def erased_requests(app_users: DataFrame, requests: DataFrame) -> DataFrame:
    """The request_id of every request that a deleted user made.

    A request without a session is a deleted user's if its email or login key is theirs, and neither
    is that of a user who is not deleted.
    """
    deleted = F.coalesce("is_deleted", F.lit(False))
    own = (requests.filter("user_id is not null").select("request_id", "user_id")
           .join(app_users.filter(deleted).select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi"))
    owners = (app_users.select(deleted.alias("deleted"), F.explode(F.array(
        email_identifier(F.col("email")), login_identifier(F.col("provider"), F.col("provider_user_id")))).alias("identifier"))
        .filter("identifier is not null").groupBy("identifier")
        .agg(F.bool_or("deleted").alias("of_deleted"), F.bool_or(~F.col("deleted")).alias("of_living")))
    named = (requests.filter("user_id is null").select("request_id", F.explode(F.array(
        email_identifier(F.col("email")), login_identifier(F.lower("platform"), F.col("provider_user_id")))).alias("identifier"))
        .filter("identifier is not null").join(owners, "identifier")
        .groupBy("request_id").agg(F.bool_or("of_deleted").alias("of_deleted"), F.bool_or("of_living").alias("of_living"))
        .filter("of_deleted and not of_living"))
    return own.select("request_id").union(named.select("request_id"))


def erase_requests(requests: DataFrame, erased: DataFrame) -> DataFrame:
    """The whole request log with ``erased`` added; personal fields of erased requests are NULL."""
    marked = (requests.join(erased.withColumn("erased", F.lit(True)), "request_id", "left")
              .withColumn("erased", F.coalesce("erased", F.lit(False))))
    return marked.select(*[F.when(~F.col("erased"), F.col(c)).alias(c) if c in (*PERSONAL, "contact") else c for c in requests.columns],
                         "erased")


def erase_users(app_users: DataFrame) -> DataFrame:
    """The users table with the personal fields of deleted users NULL."""
    kept = ~F.coalesce("is_deleted", F.lit(False))
    return app_users.select(*[F.when(kept, F.col(c)).alias(c) if c in PERSONAL else c for c in app_users.columns])


def request_owners(app_users: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request with ``owner``, the user it belongs to, or NULL and the ``reason`` why to nobody.

    A request of a session is its user's.  Another belongs to the one user whom its email and login
    key lead to; if they lead to several, it is nobody's, so that no one is handed another's data.
    Blocked and deleted users own theirs too.

    Each identifier is first reduced to the lowest and highest user it leads to, which is enough to
    tell one from several.
    """
    def leads(identifier: Column, name: str) -> DataFrame:
        return (app_users.select(identifier.alias(name), "id").dropna().groupBy(name)
                .agg(F.min("id").alias(f"{name}_low"), F.max("id").alias(f"{name}_high")))

    users = app_users.select(F.col("id").alias("user_id")).dropna().distinct().withColumn("known", F.lit(True))
    session = F.col("user_id").isNotNull()
    named = (requests.withColumn("_email", F.when(~session, email_identifier(F.col("email"))))
             .withColumn("_login", F.when(~session, login_identifier(F.lower("platform"), F.col("provider_user_id"))))
             .join(users, "user_id", "left")
             .join(leads(email_identifier(F.col("email")), "_email"), "_email", "left")
             .join(leads(login_identifier(F.col("provider"), F.col("provider_user_id")), "_login"), "_login", "left"))
    low, high = F.least("_email_low", "_login_low"), F.greatest("_email_high", "_login_high")
    owner = F.when(F.col("known"), F.col("user_id")).when(~session & (low == high), low)
    reason = (F.when(owner.isNotNull(), None).when(session, "unknown user").when(low.isNotNull(), "several users")
              .when(F.coalesce("_email", "_login").isNull(), "no identifier").otherwise("unknown identifier"))
    return named.select(*[F.col(c) for c in requests.columns], owner.alias("owner"), reason.alias("reason"))


def stored_about_users(app_users: DataFrame, subscriptions: DataFrame, view_events: DataFrame, owned: DataFrame) -> DataFrame:
    """All rows stored about each user: user_id, table_name, request_id, ts and the whole row, in a column named like its table.

    ``owned`` is the result of :func:`request_owners`.  A row that belongs to no known user is left out.
    :func:`as_records` turns the rows into JSON, which takes far more space: move them before.
    """
    users = app_users.select(F.col("id").alias("user_id")).dropna().distinct()

    def rows(name: str, df: DataFrame, user: str, ts: str, columns: list[str]) -> DataFrame:
        request = F.col("request_id") if "request_id" in columns else F.lit(None).cast("long")
        return df.select(F.col(user).alias("user_id"), F.lit(name).alias("table_name"), request.alias("request_id"),
                         F.col(ts).alias("ts"), F.struct(*columns).alias(name))

    requests = rows("api_requests", owned.filter("owner is not null"), "owner", "ts",
                    [c for c in owned.columns if c not in ("owner", "reason")])
    parts = [rows("subscriptions", subscriptions.join(users, "user_id", "left_semi"), "user_id", "created_at", subscriptions.columns),
             rows("view_events", view_events.join(users, "user_id", "left_semi"), "user_id", "ts", view_events.columns), requests]
    found = rows("app_users", app_users.filter("id is not null"), "id", "created_at", app_users.columns)
    for part in parts:
        found = found.unionByName(part, allowMissingColumns=True)
    return found


def as_records(stored: DataFrame) -> DataFrame:
    """Rows of :func:`stored_about_users` with the whole row as JSON in ``record``."""
    keys = ["user_id", "table_name", "request_id", "ts"]
    rows = [F.to_json(name, {"ignoreNullFields": "false"}) for name in stored.columns if name not in keys]
    return stored.select(*keys, F.coalesce(*rows).alias("record"))


# Reference SQL (DuckDB): the owner of each stored row, looked up among all candidates.
EXPORT_USER_DATA_SQL = r"""
WITH u AS (SELECT id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS e,
                  CASE WHEN provider_user_id <> '' THEN (provider, provider_user_id) END AS l
           FROM app_users WHERE id IS NOT NULL),
r AS (SELECT DISTINCT request_id, ts, user_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS e,
             CASE WHEN provider_user_id <> '' THEN (lower(platform), provider_user_id) END AS l
      FROM api_requests),
found AS (SELECT request_id, ts, user_id AS id FROM r WHERE user_id IS NOT NULL
          UNION SELECT request_id, ts, u.id FROM r JOIN u ON u.e = r.e WHERE r.user_id IS NULL
          UNION SELECT request_id, ts, u.id FROM r JOIN u ON u.l = r.l WHERE r.user_id IS NULL),
one AS (SELECT request_id, ts, min(id) AS id FROM found GROUP BY ALL HAVING count(DISTINCT found.id) = 1)
SELECT id AS user_id, 'app_users' AS table_name, NULL::BIGINT AS request_id, created_at AS ts FROM app_users WHERE id IS NOT NULL
UNION ALL SELECT user_id, 'subscriptions', NULL, created_at FROM subscriptions WHERE user_id IN (SELECT id FROM u)
UNION ALL SELECT user_id, 'view_events', request_id, ts FROM (SELECT DISTINCT request_id, user_id, ts FROM view_events)
          WHERE user_id IN (SELECT id FROM u)
UNION ALL SELECT id, 'api_requests', request_id, ts FROM one WHERE id IN (SELECT id FROM u)
"""

# Reference SQL (DuckDB): whose each request is, and the log without their personal data.
ERASE_DELETED_USERS_SQL = r"""
WITH u AS (SELECT id, coalesce(is_deleted, false) AS gone,
                  nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
                  CASE WHEN provider_user_id <> '' THEN (provider, provider_user_id) END AS login
           FROM app_users),
r AS (SELECT DISTINCT request_id, user_id, email, phone_number, first_name, last_name, provider_user_id, contact,
             nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS e,
             CASE WHEN provider_user_id <> '' THEN (lower(platform), provider_user_id) END AS l
      FROM api_requests),
f AS (SELECT *, CASE WHEN user_id IS NOT NULL THEN user_id IN (SELECT id FROM u WHERE gone)
                ELSE (coalesce(e IN (SELECT email FROM u WHERE gone AND email IS NOT NULL), false)
                      OR coalesce(l IN (SELECT login FROM u WHERE gone AND login IS NOT NULL), false))
                 AND NOT coalesce(e IN (SELECT email FROM u WHERE NOT gone AND email IS NOT NULL), false)
                 AND NOT coalesce(l IN (SELECT login FROM u WHERE NOT gone AND login IS NOT NULL), false) END AS erased
      FROM r)
SELECT request_id, erased, CASE WHEN NOT erased THEN email END AS email,
       CASE WHEN NOT erased THEN phone_number END AS phone_number,
       CASE WHEN NOT erased THEN first_name END AS first_name,
       CASE WHEN NOT erased THEN last_name END AS last_name,
       CASE WHEN NOT erased THEN provider_user_id END AS provider_user_id,
       CASE WHEN NOT erased THEN contact END AS contact
FROM f
"""
