"""Watchlists: replaying list and item requests, and the views over the result.

Requests apply one at a time in (time, request) order.  The replay is split
by what each rule depends on:

* stateless checks (ids present, names of 1 to 255 characters, the caller
  named in a bulk removal, listing existence, free plan) are column
  expressions and joins;
* list rules (free-plan list quota, a name unique per user ignoring case,
  ownership) depend on the user's earlier list requests: a fold per user over
  create, rename and delete requests only;
* item rules (ownership at that moment, free-plan item quota, duplicates,
  membership) depend on the list's earlier item requests: ownership is a join
  to each list's lifetime, the rest a fold per list.

A created list's id is the request id of its create request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.fold import is_missing, ordered_fold
from marketframe.functions.ordering import numbered
from marketframe.functions.text import strip_ws
from marketframe.functions.time import whole_days

CREATE = "create_watchlist"
RENAME = "rename_watchlist"
DELETE = "delete_watchlist"
ADD = "add_stock_to_watchlist"
REMOVE = "delete_stock_from_watchlist"
REMOVE_MANY = "delete_stocks_from_watchlist"
LIST_ENDPOINTS = (CREATE, RENAME, DELETE)
ITEM_ENDPOINTS = (ADD, REMOVE, REMOVE_MANY)
MAX_LISTS = 10
MAX_ITEMS = 20
MAX_NAME = 255

_LIST_OUT = T.StructType([T.StructField("request_id", T.LongType()),
                          T.StructField("outcome", T.StringType())])


class _UserLists:
    """One user's current lists: id -> lower-cased name."""

    def __init__(self, max_lists: int):
        self.lists: dict[int, str] = {}
        self.max_lists = max_lists

    def step(self, row) -> list[tuple]:
        rid = int(row.request_id)
        if not row.name_ok:
            return [(rid, "invalid_name")]
        if row.endpoint == CREATE:
            if row.is_free and len(self.lists) >= self.max_lists:
                return [(rid, "over_quota")]
            if row.name_key in self.lists.values():
                return [(rid, "duplicate_name")]
            self.lists[rid] = row.name_key
            return [(rid, "created")]
        wid = None if is_missing(row.watchlist_id) else int(row.watchlist_id)
        if row.endpoint == RENAME:
            if row.name_key in self.lists.values():
                return [(rid, "duplicate_name")]
            if wid not in self.lists:
                return [(rid, "not_found")]
            self.lists[wid] = row.name_key
            return [(rid, "renamed")]
        if wid in self.lists:
            del self.lists[wid]
            return [(rid, "deleted")]
        return [(rid, "not_found")]

    def finish(self) -> list[tuple]:
        return []


def list_request_outcomes(requests: DataFrame, free: DataFrame,
                          max_lists: int = MAX_LISTS) -> DataFrame:
    """Outcome of every create, rename and delete request.

    Returns the requests with ``name`` (stripped) and ``outcome``.
    """
    reqs = requests.filter(F.col("endpoint").isin(*LIST_ENDPOINTS)).select(
        "request_id", "endpoint", "ts", "user_id", "watchlist_id",
        F.when(F.col("endpoint") == CREATE, F.col("watchlist_name"))
        .when(F.col("endpoint") == RENAME, F.col("new_name")).alias("raw_name"))
    named = (reqs.withColumn("name", strip_ws(F.col("raw_name")))
             .withColumn("name_ok", (F.col("endpoint") == DELETE)
                         | F.coalesce(F.length("name").between(1, MAX_NAME), F.lit(False)))
             .withColumn("name_key", F.lower(F.col("name"))))
    with_plan = named.join(free.withColumn("is_free", F.lit(True)), "user_id", "left").withColumn(
        "is_free", F.coalesce(F.col("is_free"), F.lit(False)))
    anonymous = with_plan.filter(F.col("user_id").isNull()).withColumn(
        "outcome", F.when(F.col("endpoint") == CREATE, F.lit("invalid"))
        .when(~F.col("name_ok"), F.lit("invalid_name")).otherwise(F.lit("not_found")))
    known = with_plan.filter(F.col("user_id").isNotNull())
    folded = ordered_fold(
        known.select("user_id", "ts", "request_id", "endpoint", "watchlist_id", "name_ok",
                     "name_key", "is_free"),
        "user_id", ["ts", "request_id"], lambda _: _UserLists(max_lists), _LIST_OUT)
    decided = known.join(folded, "request_id")
    cols = ["request_id", "endpoint", "ts", "user_id", "watchlist_id", "name", "outcome"]
    return decided.select(*cols).unionByName(anonymous.select(*cols))


def list_lifetimes(list_outcomes: DataFrame) -> DataFrame:
    """Each created list: owner, creation and deletion (time, request) and current name."""
    created = list_outcomes.filter(F.col("outcome") == "created").select(
        F.col("request_id").alias("watchlist_id"), "user_id", F.col("ts").alias("created_at"),
        F.col("request_id").alias("created_rid"), F.col("name").alias("created_name"))
    renames = (list_outcomes.filter(F.col("outcome") == "renamed").groupBy("watchlist_id")
               .agg(F.max_by("name", F.struct("ts", "request_id")).alias("new_name")))
    deletes = (list_outcomes.filter(F.col("outcome") == "deleted")
               .select("watchlist_id", F.col("ts").alias("deleted_at"),
                       F.col("request_id").alias("deleted_rid")))
    return (created.join(renames, "watchlist_id", "left").join(deletes, "watchlist_id", "left")
            .select("watchlist_id", "user_id", "created_at", "created_rid", "deleted_at",
                    "deleted_rid",
                    F.coalesce("new_name", "created_name").alias("watchlist_name")))


_ITEM_OUT = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("watchlist_id", T.LongType()),
    T.StructField("request_id", T.LongType()), T.StructField("script_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("added_rid", T.LongType()),
    T.StructField("removed_count", T.IntegerType())])


class _ListItems:
    """One list's items: script id -> request id of the add that stored it."""

    def __init__(self, watchlist_id, max_items: int):
        self.wid = int(watchlist_id)
        self.items: dict[int, int] = {}
        self.max_items = max_items

    def step(self, row) -> list[tuple]:
        rid = int(row.request_id)
        if row.endpoint == ADD:
            sid = int(row.script_id)
            if row.is_free and len(self.items) >= self.max_items:
                return [("outcome", self.wid, rid, sid, "over_quota", None, None)]
            if not row.listing_exists:
                return [("outcome", self.wid, rid, sid, "unknown_listing", None, None)]
            if sid in self.items:
                return [("outcome", self.wid, rid, sid, "duplicate", None, None)]
            self.items[sid] = rid
            return [("outcome", self.wid, rid, sid, "added", None, None)]
        if row.endpoint == REMOVE:
            sid = None if is_missing(row.script_id) else int(row.script_id)
            if sid not in self.items:
                return [("outcome", self.wid, rid, sid, "not_in_list", None, None)]
            del self.items[sid]
            return [("outcome", self.wid, rid, sid, "removed", None, None)]
        named = [] if row.script_ids is None else row.script_ids
        logged = sorted({int(s) for s in named if not is_missing(s) and int(s) in self.items})
        rows = [("removed", self.wid, rid, s, None, self.items.pop(s), None) for s in logged]
        outcome = "removed" if logged else "not_in_list"
        return rows + [("outcome", self.wid, rid, None, outcome, None, len(logged))]

    def finish(self) -> list[tuple]:
        return [("item", self.wid, None, s, None, r, None) for s, r in self.items.items()]


def item_request_outcomes(requests: DataFrame, lifetimes: DataFrame, free: DataFrame,
                          listings: DataFrame, max_items: int = MAX_ITEMS):
    """Outcomes of every item request, removal log rows and the final items.

    Returns ``(outcomes, removals, items)``: outcomes per request, one row per
    audited removal (with the request id of the add it undoes) and one row per
    item left in a list.
    """
    reqs = requests.filter(F.col("endpoint").isin(*ITEM_ENDPOINTS)).select(
        "request_id", "endpoint", "ts", "user_id", "watchlist_id", "script_id", "script_ids",
        "body_user_id")
    bad_ids = (F.col("endpoint") == ADD) & (
        F.col("watchlist_id").isNull() | F.col("script_id").isNull()
        | (F.col("watchlist_id") == 0) | (F.col("script_id") == 0))
    forbidden = (F.col("endpoint") == REMOVE_MANY) & ~F.coalesce(
        F.col("body_user_id") == F.col("user_id"), F.lit(False))
    empty = (F.col("endpoint") == REMOVE_MANY) & (
        F.col("script_ids").isNull() | (F.size("script_ids") == 0))
    life = lifetimes.select("watchlist_id", F.col("user_id").alias("owner"), "created_at",
                            "created_rid", "deleted_at", "deleted_rid")
    at = F.struct(F.col("ts").alias("a"), F.col("request_id").alias("b"))
    alive = ((F.col("owner") == F.col("user_id"))
             & (F.struct(F.col("created_at").alias("a"), F.col("created_rid").alias("b")) < at)
             & (F.col("deleted_rid").isNull()
                | (at < F.struct(F.col("deleted_at").alias("a"), F.col("deleted_rid").alias("b")))))
    checked = (reqs.join(life, "watchlist_id", "left")
               .withColumn("precheck",
                           F.when(bad_ids, F.lit("invalid_id"))
                           .when(forbidden, F.lit("forbidden"))
                           .when(empty, F.lit("invalid"))
                           .when(~F.coalesce(alive, F.lit(False)), F.lit("not_found"))))
    known = listings.select("script_id").distinct().withColumn("listing_exists", F.lit(True))
    ready = (checked.filter(F.col("precheck").isNull())
             .join(free.select(F.col("user_id").alias("owner"), F.lit(True).alias("is_free")),
                   "owner", "left")
             .join(known, "script_id", "left")
             .select("watchlist_id", "ts", "request_id", "endpoint", "script_id", "script_ids",
                     F.coalesce("is_free", F.lit(False)).alias("is_free"),
                     F.coalesce("listing_exists", F.lit(False)).alias("listing_exists")))
    folded = ordered_fold(ready, "watchlist_id", ["ts", "request_id"],
                          lambda wid: _ListItems(wid, max_items), _ITEM_OUT)
    decided = folded.filter(F.col("kind") == "outcome").select(
        "request_id", "outcome", "removed_count")
    outcomes = (checked.join(decided, "request_id", "left")
                .select("request_id", "endpoint", "ts", "user_id", "watchlist_id", "script_id",
                        F.coalesce("precheck", "outcome").alias("outcome"),
                        F.coalesce("removed_count", F.lit(0)).alias("removed_count")))
    removals = folded.filter(F.col("kind") == "removed").select(
        "request_id", "watchlist_id", "script_id", "added_rid")
    items = folded.filter(F.col("kind") == "item").select("watchlist_id", "script_id",
                                                          "added_rid")
    return outcomes, removals, items


def replay(requests: DataFrame, listings: DataFrame, free: DataFrame,
           max_lists: int = MAX_LISTS, max_items: int = MAX_ITEMS,
           materialize: Callable[[str, DataFrame], DataFrame] | None = None
           ) -> dict[str, DataFrame]:
    """Apply every watchlist request to an empty store.

    Returns ``lists`` (existing at the end), ``items`` (in existing lists, with
    price and date of the add), ``history`` (additions and audited removals),
    ``list_outcomes`` and ``item_outcomes``.  ``materialize(name, df)`` may
    store each fold's result (and return it read back) so that the outputs
    derived from it do not run the fold again.
    """
    keep = materialize or (lambda _name, df: df)
    list_outcomes = keep("list_outcomes", list_request_outcomes(requests, free, max_lists))
    lifetimes = list_lifetimes(list_outcomes)
    item_outcomes, removals, items = item_request_outcomes(requests, lifetimes, free, listings,
                                                           max_items)
    item_outcomes = keep("item_outcomes", item_outcomes)
    removals = keep("removals", removals)
    items = keep("final_items", items)
    prices = listings.select("script_id", "latest_price")
    adds = requests.filter(F.col("endpoint") == ADD).select(
        F.col("request_id").alias("added_rid"), F.col("ts").alias("added_date"))
    lists = lifetimes.filter(F.col("deleted_rid").isNull()).select(
        "watchlist_id", "user_id", "watchlist_name", "created_at")
    final_items = (items.join(lists, "watchlist_id").join(adds, "added_rid")
                   .join(prices, "script_id", "left")
                   .select("watchlist_id", "user_id", "watchlist_name", "script_id",
                           F.col("latest_price").alias("added_price"), "added_date"))
    added = (item_outcomes.filter(F.col("outcome") == "added").join(prices, "script_id", "left")
             .select("user_id", "watchlist_id", "script_id", F.lit("added").alias("action"),
                     F.col("ts").alias("action_date"), F.col("latest_price").alias("price"),
                     F.lit(None).cast("int").alias("holding_duration_days")))
    removed = (removals.join(item_outcomes.select("request_id", "user_id", "ts"), "request_id")
               .join(adds, "added_rid").join(prices, "script_id", "left")
               .select("user_id", "watchlist_id", "script_id", F.lit("removed").alias("action"),
                       F.col("ts").alias("action_date"), F.col("latest_price").alias("price"),
                       whole_days(F.col("added_date"), F.col("ts")).alias("holding_duration_days")))
    return {"lists": lists, "items": final_items, "history": added.unionByName(removed),
            "list_outcomes": list_outcomes, "item_outcomes": item_outcomes}


def create_watchlists(list_outcomes: DataFrame) -> DataFrame:
    made = F.col("outcome") == "created"
    return list_outcomes.filter(F.col("endpoint") == CREATE).select(
        "request_id", "user_id", "outcome",
        F.when(made, F.col("request_id")).alias("watchlist_id"),
        F.when(made, F.col("name")).alias("watchlist_name"))


def rename_watchlists(list_outcomes: DataFrame) -> DataFrame:
    return list_outcomes.filter(F.col("endpoint") == RENAME).select(
        "request_id", "user_id", "watchlist_id", "outcome")


def delete_watchlists(list_outcomes: DataFrame) -> DataFrame:
    return list_outcomes.filter(F.col("endpoint") == DELETE).select(
        "request_id", "user_id", "watchlist_id", "outcome")


def add_watchlist_items(item_outcomes: DataFrame, listings: DataFrame) -> DataFrame:
    prices = listings.select("script_id", "latest_price")
    return (item_outcomes.filter(F.col("endpoint") == ADD).join(prices, "script_id", "left")
            .select("request_id", "user_id", "watchlist_id", "script_id", "outcome",
                    F.when(F.col("outcome") == "added", F.col("latest_price"))
                    .cast("decimal(18,6)").alias("added_price")))


def remove_watchlist_item(item_outcomes: DataFrame) -> DataFrame:
    return item_outcomes.filter(F.col("endpoint") == REMOVE).select(
        "request_id", "user_id", "watchlist_id", "script_id", "outcome")


def remove_watchlist_items_audited(item_outcomes: DataFrame) -> DataFrame:
    return item_outcomes.filter(F.col("endpoint") == REMOVE_MANY).select(
        "request_id", "user_id", "watchlist_id", "outcome",
        F.col("removed_count").cast("int").alias("removed_count"))


def user_watchlists(lists: DataFrame) -> DataFrame:
    """Each user's lists, newest first (ties by id)."""
    out = numbered(lists, ["user_id"], [F.col("created_at").desc(), F.col("watchlist_id").asc()])
    return out.select("user_id", "position", "watchlist_id", "watchlist_name", "created_at")


# Sort keys of the contents view and the column each one orders by.  The app
# sorts "latest_price" on the price stored at addition, and "sector" on the
# sector name, before missing values are blanked.
CONTENT_SORT_KEYS = {
    "added_date": "added_date",
    "latest_price": "added_price",
    "sector": "sectorname",
    "company_size": "company_size",
    "companyname": "companyname",
    "changed_percentage": "changed_percentage",
    "price_difference": "price_difference",
}


def watchlist_contents(items: DataFrame, listings: DataFrame, sector: str | None = None,
                       size: str | None = None, sort_by: str = "added_date",
                       order: str = "desc", page: int = 1,
                       limit: int | None = None) -> DataFrame:
    """Items of every list joined to current quotes, with totals, one page per list.

    Items whose listing is gone are hidden; missing text shows as '' and
    missing numbers as 0, the stored add price as it is.  Optional filters
    match the whole ``sectorname`` / ``company_size`` ignoring case.  Rows are
    ordered by ``sort_by`` (NULL first when descending, last when ascending),
    then ``script_id``; ``total_count`` is the list's row count after the
    filters.  With a ``limit`` only rows of ``page`` are returned; a limit of
    0 or None returns every row.
    """
    if sort_by not in CONTENT_SORT_KEYS:
        raise ValueError(f"sort_by must be one of {sorted(CONTENT_SORT_KEYS)}")
    if page < 1:
        raise ValueError("page starts at 1")
    quotes = listings.select("script_id", "companyname", "sector", "sectorname", "company_size",
                             "latest_price", "changed_percentage", "price_difference")
    rows = items.join(quotes, "script_id")
    if sector:
        rows = rows.filter(F.col("sectorname").ilike(sector))
    if size:
        rows = rows.filter(F.col("company_size").ilike(size))
    key = F.col(CONTENT_SORT_KEYS[sort_by])
    first = key.desc_nulls_first() if order.lower() == "desc" else key.asc_nulls_last()
    counted = rows.withColumn("total_count",
                              F.count(F.lit(1)).over(Window.partitionBy("watchlist_id")))
    out = numbered(counted, ["watchlist_id"], [first, F.col("script_id").asc()])
    if limit:
        out = out.filter((F.col("position") > (page - 1) * limit)
                         & (F.col("position") <= page * limit))
    return out.select(
        "watchlist_id", "position", "script_id",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("companyname", "sector",
                                                              "company_size")],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ("latest_price", "changed_percentage")],
        F.col("added_price").cast("double").alias("added_price"), "added_date", "total_count")


def watchlist_pages(lists: DataFrame, contents: DataFrame, page: int, limit: int) -> DataFrame:
    """Paging facts per existing list for a contents page.

    An empty list has one page; ``has_next_page`` and ``has_prev_page`` follow
    the requested page.  Built from the lists, so a list with no row on the
    page still gets its totals.
    """
    totals = contents.groupBy("watchlist_id").agg(F.max("total_count").alias("total_count"))
    pages = (lists.select("watchlist_id").join(totals, "watchlist_id", "left")
             .withColumn("total_count", F.coalesce("total_count", F.lit(0)).cast("long"))
             .withColumn("total_pages", F.when(F.col("total_count") > 0,
                                               F.ceil(F.col("total_count") / F.lit(limit)))
                         .otherwise(F.lit(1)).cast("long")))
    return pages.select("watchlist_id", "total_count", "total_pages",
                        (F.lit(page) < F.col("total_pages")).alias("has_next_page"),
                        F.lit(page > 1).alias("has_prev_page"))


def watchlist_page_table(lists: DataFrame, contents: DataFrame, per_page: int = 10) -> DataFrame:
    """Every page of every existing list, with the list's totals; an empty list has one page."""
    rows = contents.groupBy("watchlist_id").agg(F.count(F.lit(1)).alias("total_stocks"))
    totals = (lists.select("watchlist_id").join(rows, "watchlist_id", "left")
              .withColumn("total_stocks", F.coalesce("total_stocks", F.lit(0)))
              .withColumn("total_pages", F.greatest(F.ceil(F.col("total_stocks") / per_page), F.lit(1))))
    return totals.withColumn("page", F.explode(F.sequence(F.lit(1), F.col("total_pages").cast("int")))).select(
        "watchlist_id", "page", "total_stocks", "total_pages",
        (F.col("page") < F.col("total_pages")).alias("has_next_page"), (F.col("page") > 1).alias("has_prev_page"))


def watchlist_popularity(items: DataFrame) -> DataFrame:
    """Lists holding each listing and their distinct owners."""
    return items.groupBy("script_id").agg(F.count_distinct("watchlist_id").alias("lists"),
                                          F.count_distinct("user_id").alias("users"))


# Reference SQL (DuckDB).  The replay is two recursive folds: per user over list
# requests with a map of current lists (id -> lower-cased name) as state, then
# per list over item requests with a map of current items (listing -> adding
# request) as state.  Names are stripped of the same white space as in Spark.
_NAME_WS = (r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}"
            r"\x{2029}\x{202F}\x{205F}\x{3000}]")
_REPLAY_CTES = r"""
r AS (SELECT DISTINCT request_id, endpoint, ts, user_id, watchlist_id, watchlist_name, new_name,
                      script_id, script_ids, body_user_id
      FROM api_requests
      WHERE endpoint IN ('create_watchlist', 'rename_watchlist', 'delete_watchlist',
                         'add_stock_to_watchlist', 'delete_stock_from_watchlist',
                         'delete_stocks_from_watchlist')),
gov AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
              ORDER BY start_date DESC NULLS LAST, created_at DESC NULLS LAST, plan_id DESC NULLS LAST) AS rn
    FROM subscriptions WHERE is_active IS NULL OR is_active) WHERE rn = 1),
free AS (SELECT DISTINCT user_id FROM gov WHERE upper(trim(plan_type)) = 'FREE'),
le AS (
  SELECT r.request_id, r.endpoint, r.ts, r.user_id, r.watchlist_id, n.name,
         r.endpoint = 'delete_watchlist' OR COALESCE(length(n.name) BETWEEN 1 AND 255, false) AS name_ok,
         lower(n.name) AS name_key,
         r.user_id IN (SELECT user_id FROM free) AS is_free,
         row_number() OVER (PARTITION BY r.user_id ORDER BY r.ts, r.request_id) AS k
  FROM r, LATERAL (SELECT regexp_replace(
           CASE WHEN r.endpoint = 'create_watchlist' THEN r.watchlist_name
                WHEN r.endpoint = 'rename_watchlist' THEN r.new_name END,
           '^WS+|WS+$', '', 'g') AS name) n
  WHERE r.endpoint IN ('create_watchlist', 'rename_watchlist', 'delete_watchlist')),
lfold AS (
  WITH RECURSIVE f(user_id, k, lists, request_id, outcome) AS (
    SELECT DISTINCT user_id, 0::BIGINT, CAST(MAP {} AS MAP(BIGINT, VARCHAR)), NULL::BIGINT,
           NULL::VARCHAR
    FROM le WHERE user_id IS NOT NULL
    UNION ALL
    SELECT user_id, k,
           CASE outcome
             WHEN 'created' THEN map_concat(lists, MAP([request_id], [name_key]))
             WHEN 'renamed' THEN map_concat(lists, MAP([watchlist_id], [name_key]))
             WHEN 'deleted' THEN map_from_entries(
               list_filter(map_entries(lists), lambda x: x.key <> watchlist_id))
             ELSE lists END,
           request_id, outcome
    FROM (
      SELECT f.user_id, e.k, f.lists, e.request_id, e.watchlist_id, e.name_key,
             CASE
               WHEN NOT e.name_ok THEN 'invalid_name'
               WHEN e.endpoint = 'create_watchlist' AND e.is_free AND cardinality(f.lists) >= 10
                 THEN 'over_quota'
               WHEN e.endpoint <> 'delete_watchlist'
                    AND list_contains(map_values(f.lists), e.name_key) THEN 'duplicate_name'
               WHEN e.endpoint = 'create_watchlist' THEN 'created'
               WHEN NOT COALESCE(list_contains(map_keys(f.lists), e.watchlist_id), false)
                 THEN 'not_found'
               WHEN e.endpoint = 'rename_watchlist' THEN 'renamed'
               ELSE 'deleted' END AS outcome
      FROM f JOIN le e ON e.user_id = f.user_id AND e.k = f.k + 1))
  SELECT request_id, outcome FROM f WHERE k > 0),
list_outcomes AS (
  SELECT le.request_id, le.endpoint, le.ts, le.user_id, le.watchlist_id, le.name,
         COALESCE(o.outcome,
                  CASE WHEN le.endpoint = 'create_watchlist' THEN 'invalid'
                       WHEN NOT le.name_ok THEN 'invalid_name' ELSE 'not_found' END) AS outcome
  FROM le LEFT JOIN lfold o ON o.request_id = le.request_id),
lifetimes AS (
  SELECT c.request_id AS watchlist_id, c.user_id AS owner, c.ts AS created_at,
         c.request_id AS created_rid, d.ts AS deleted_at, d.request_id AS deleted_rid,
         COALESCE((SELECT arg_max(x.name, (x.ts, x.request_id)) FROM list_outcomes x
                   WHERE x.outcome = 'renamed' AND x.watchlist_id = c.request_id), c.name)
           AS watchlist_name
  FROM list_outcomes c
  LEFT JOIN list_outcomes d ON d.outcome = 'deleted' AND d.watchlist_id = c.request_id
  WHERE c.outcome = 'created'),
ie AS (
  SELECT r.*, l.owner, r.user_id IN (SELECT user_id FROM free) AS is_free,
         r.script_id IN (SELECT script_id FROM listings) AS listing_exists,
         CASE
           WHEN r.endpoint = 'add_stock_to_watchlist'
                AND (r.watchlist_id IS NULL OR r.script_id IS NULL OR r.watchlist_id = 0
                     OR r.script_id = 0) THEN 'invalid_id'
           WHEN r.endpoint = 'delete_stocks_from_watchlist'
                AND NOT COALESCE(r.body_user_id = r.user_id, false) THEN 'forbidden'
           WHEN r.endpoint = 'delete_stocks_from_watchlist'
                AND (r.script_ids IS NULL OR len(r.script_ids) = 0) THEN 'invalid'
           WHEN NOT COALESCE(l.owner = r.user_id
                             AND (l.created_at, l.created_rid) < (r.ts, r.request_id)
                             AND (l.deleted_rid IS NULL
                                  OR (r.ts, r.request_id) < (l.deleted_at, l.deleted_rid)), false)
             THEN 'not_found' END AS precheck
  FROM r LEFT JOIN lifetimes l ON l.watchlist_id = r.watchlist_id
  WHERE r.endpoint IN ('add_stock_to_watchlist', 'delete_stock_from_watchlist',
                       'delete_stocks_from_watchlist')),
ready AS (
  SELECT *, row_number() OVER (PARTITION BY watchlist_id ORDER BY ts, request_id) AS k
  FROM ie WHERE precheck IS NULL),
ifold AS (
  WITH RECURSIVE g(watchlist_id, k, items, request_id, outcome, removed) AS (
    SELECT DISTINCT watchlist_id, 0::BIGINT, CAST(MAP {} AS MAP(BIGINT, BIGINT)), NULL::BIGINT,
           NULL::VARCHAR, CAST([] AS BIGINT[])
    FROM ready
    UNION ALL
    SELECT watchlist_id, k,
           CASE
             WHEN outcome = 'added' THEN map_concat(items, MAP([script_id], [request_id]))
             WHEN outcome = 'removed' THEN map_from_entries(
               list_filter(map_entries(items), lambda x: NOT list_contains(removed, x.key)))
             ELSE items END,
           request_id, outcome, removed
    FROM (
      SELECT g.watchlist_id, e.k, g.items, e.request_id, e.script_id,
             CASE
               WHEN e.endpoint = 'add_stock_to_watchlist' AND e.is_free
                    AND cardinality(g.items) >= 20 THEN 'over_quota'
               WHEN e.endpoint = 'add_stock_to_watchlist' AND NOT e.listing_exists
                 THEN 'unknown_listing'
               WHEN e.endpoint = 'add_stock_to_watchlist'
                    AND list_contains(map_keys(g.items), e.script_id) THEN 'duplicate'
               WHEN e.endpoint = 'add_stock_to_watchlist' THEN 'added'
               WHEN e.endpoint = 'delete_stock_from_watchlist'
                    AND COALESCE(list_contains(map_keys(g.items), e.script_id), false) THEN 'removed'
               WHEN e.endpoint = 'delete_stock_from_watchlist' THEN 'not_in_list'
               WHEN len(list_filter(list_distinct(e.script_ids),
                                    lambda s: list_contains(map_keys(g.items), s))) > 0
                 THEN 'removed'
               ELSE 'not_in_list' END AS outcome,
             CASE
               WHEN e.endpoint = 'delete_stock_from_watchlist' THEN [e.script_id]
               WHEN e.endpoint = 'delete_stocks_from_watchlist'
                 THEN list_filter(list_distinct(e.script_ids),
                                  lambda s: list_contains(map_keys(g.items), s))
               ELSE CAST([] AS BIGINT[]) END AS removed
      FROM g JOIN ready e ON e.watchlist_id = g.watchlist_id AND e.k = g.k + 1))
  SELECT * FROM g),
item_outcomes AS (
  SELECT ie.request_id, ie.endpoint, ie.ts, ie.user_id, ie.watchlist_id, ie.script_id,
         COALESCE(ie.precheck, f.outcome) AS outcome,
         CAST(CASE WHEN ie.endpoint = 'delete_stocks_from_watchlist' AND f.outcome = 'removed'
                   THEN len(f.removed) ELSE 0 END AS INTEGER) AS removed_count
  FROM ie LEFT JOIN ifold f ON f.request_id = ie.request_id AND f.k > 0),
final_state AS (
  SELECT watchlist_id, arg_max(items, k) AS items FROM ifold GROUP BY 1),
final_items AS (
  SELECT s.watchlist_id, e.key AS script_id, e.value AS added_rid
  FROM final_state s, LATERAL (SELECT unnest(map_entries(s.items)) AS e) t(e)),
lists AS (SELECT watchlist_id, owner AS user_id, watchlist_name, created_at FROM lifetimes
          WHERE deleted_rid IS NULL),
items AS (
  SELECT i.watchlist_id, l.user_id, l.watchlist_name, i.script_id, p.latest_price AS added_price,
         a.ts AS added_date
  FROM final_items i JOIN lists l USING (watchlist_id)
  JOIN r a ON a.request_id = i.added_rid
  LEFT JOIN listings p ON p.script_id = i.script_id)""".replace("WS", _NAME_WS)

WATCHLIST_REPLAY_SQL = f"""WITH {_REPLAY_CTES}
SELECT watchlist_id, user_id, watchlist_name, script_id,
       CAST(added_price AS DECIMAL(18,6)) AS added_price, added_date
FROM items"""

CREATE_WATCHLISTS_SQL = f"""WITH {_REPLAY_CTES}
SELECT request_id, user_id, outcome,
       CASE WHEN outcome = 'created' THEN request_id END AS watchlist_id,
       CASE WHEN outcome = 'created' THEN name END AS watchlist_name
FROM list_outcomes WHERE endpoint = 'create_watchlist'"""

RENAME_WATCHLISTS_SQL = f"""WITH {_REPLAY_CTES}
SELECT request_id, user_id, watchlist_id, outcome
FROM list_outcomes WHERE endpoint = 'rename_watchlist'"""

DELETE_WATCHLISTS_SQL = f"""WITH {_REPLAY_CTES}
SELECT request_id, user_id, watchlist_id, outcome
FROM list_outcomes WHERE endpoint = 'delete_watchlist'"""

ADD_WATCHLIST_ITEMS_SQL = f"""WITH {_REPLAY_CTES}
SELECT o.request_id, o.user_id, o.watchlist_id, o.script_id, o.outcome,
       CAST(CASE WHEN o.outcome = 'added' THEN p.latest_price END AS DECIMAL(18,6)) AS added_price
FROM item_outcomes o LEFT JOIN listings p ON p.script_id = o.script_id
WHERE o.endpoint = 'add_stock_to_watchlist'"""

REMOVE_WATCHLIST_ITEM_SQL = f"""WITH {_REPLAY_CTES}
SELECT request_id, user_id, watchlist_id, script_id, outcome
FROM item_outcomes WHERE endpoint = 'delete_stock_from_watchlist'"""

REMOVE_WATCHLIST_ITEMS_AUDITED_SQL = f"""WITH {_REPLAY_CTES}
SELECT request_id, user_id, watchlist_id, outcome, removed_count
FROM item_outcomes WHERE endpoint = 'delete_stocks_from_watchlist'"""

USER_WATCHLISTS_SQL = f"""WITH {_REPLAY_CTES}
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, watchlist_id)
            AS INTEGER) AS position,
       watchlist_id, watchlist_name, created_at
FROM lists"""

WATCHLIST_CONTENTS_SQL = f"""WITH {_REPLAY_CTES}
SELECT i.watchlist_id,
       CAST(row_number() OVER (PARTITION BY i.watchlist_id ORDER BY i.added_date DESC, i.script_id)
            AS INTEGER) AS position,
       i.script_id, COALESCE(p.companyname, '') AS companyname, COALESCE(p.sector, '') AS sector,
       COALESCE(p.company_size, '') AS company_size,
       COALESCE(CAST(p.latest_price AS DOUBLE), 0) AS latest_price,
       COALESCE(CAST(p.changed_percentage AS DOUBLE), 0) AS changed_percentage,
       CAST(i.added_price AS DOUBLE) AS added_price, i.added_date,
       COUNT(*) OVER (PARTITION BY i.watchlist_id) AS total_count
FROM items i JOIN listings p ON p.script_id = i.script_id"""

WATCHLIST_POPULARITY_SQL = f"""WITH {_REPLAY_CTES}
SELECT script_id, COUNT(DISTINCT watchlist_id) AS lists, COUNT(DISTINCT user_id) AS users
FROM items GROUP BY 1"""

FLAG_WATCHLISTED_SQL = f"""WITH {_REPLAY_CTES},
page AS (
  SELECT script_id FROM listings
  WHERE exchange = 'NSE' AND latest_price IS NOT NULL AND latest_price <> 0
    AND market_cap IS NOT NULL AND market_cap <> 0
    AND trim(company_size) IS NOT NULL AND trim(company_size) NOT IN ('', '0', '0.0')
  ORDER BY market_cap DESC, script_id LIMIT 20)
SELECT l.watchlist_id, p.script_id,
       EXISTS (SELECT 1 FROM items i WHERE i.watchlist_id = l.watchlist_id
               AND i.script_id = p.script_id) AS watchlist_status
FROM lists l, page p"""

WATCHLIST_PAGES_SQL = f"""
WITH c AS ({WATCHLIST_CONTENTS_SQL}), l AS ({USER_WATCHLISTS_SQL}),
t AS (SELECT l.watchlist_id, COUNT(c.script_id) AS total_stocks,
             greatest(CAST(ceil(COUNT(c.script_id) / 10.0) AS BIGINT), 1) AS total_pages
      FROM l LEFT JOIN c USING (watchlist_id) GROUP BY 1)
SELECT watchlist_id, CAST(page AS INTEGER) AS page, total_stocks, total_pages,
       page < total_pages AS has_next_page, page > 1 AS has_prev_page
FROM (SELECT *, unnest(range(1, total_pages + 1)) AS page FROM t)
"""
