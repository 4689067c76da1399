"""Accounts of one person, and erasing deleted users; all personal data here is made up."""

from __future__ import annotations

import json
import random

import pyarrow.parquet as pq
import pytest
from marketframe.operators import identities
from marketframe.sources.tables import read_tables


def plain_people(users, logins):
    """(id, email, provider, provider id) rows and (platform, email, provider id) logins, by repeated merging."""
    def names(email, provider, own):
        email = (email or "").strip().lower()
        return {("email", email)} - {("email", "")} | ({(provider, own)} if own else set())

    groups = [({i}, names(*rest)) for i, *rest in users]
    groups += [(set(), names(e, p.lower(), own)) for p, e, own in logins if (p or "").lower() in ("google", "apple")]
    merged = True
    while merged:
        merged = False
        for i, (ids, keys) in enumerate(groups):
            for j in range(len(groups) - 1, i, -1):
                if keys & groups[j][1]:
                    ids |= groups[j][0]
                    keys |= groups[j][1]
                    del groups[j]
                    merged = True
    return {i: (min(ids), len(ids)) for ids, _ in groups for i in ids}


USERS = "id long, email string, provider string, provider_user_id string"
LOGINS = "request_id long, endpoint string, platform string, email string, provider_user_id string"


def test_people_through_chains_of_any_length(spark):
    pick = random.Random(8)
    users = [(i, f"u{i}@x.org", "google", f"g{i}") for i in range(40)]
    logins = [("Google", f" U{i + 1}@X.org", f"g{i}") for i in range(30)]  # one long chain
    users += [(100 + i, pick.choice([None, "", " ", "shared@x.org", f"v{i % 7}@x.org"]), pick.choice(["apple", "email"]),
               pick.choice([None, "", f"a{i % 5}"])) for i in range(40)]
    logins += [("web", "u35@x.org", "g36"), ("apple", None, "a1"), ("apple", "v1@x.org", None), (None, "u1@x.org", "g39")]
    want = plain_people(users, logins)
    for _ in range(2):
        pick.shuffle(users), pick.shuffle(logins)
        requests = spark.createDataFrame([(i, "social_login", *row) for i, row in enumerate(logins)], LOGINS)
        got = identities.merge_duplicate_accounts(spark.createDataFrame(users, USERS), requests).collect()
        assert len(got) == len(users) and {r.id: (r.person_id, r.accounts) for r in got} == want


def test_exported_rows_become_json_after_they_have_moved(spark, small_dir):
    users, subscriptions, views, requests = read_tables(spark, small_dir, "app_users", "subscriptions", "view_events", "api_requests")
    rows = identities.stored_about_users(users, subscriptions, views, identities.request_owners(users, requests))
    plan = identities.as_records(rows.repartitionByRange("user_id"))._jdf.queryExecution().optimizedPlan().toString()
    after, before = plan.split("RepartitionByExpression")
    assert "StructsToJson" in after and "StructsToJson" not in before


def test_a_request_that_leads_to_two_users_is_nobodys(spark):
    users = spark.createDataFrame([(1, "a@x.org", "google", "g1"), (2, " A@X.org", "apple", "p2"), (3, "c@x.org", "apple", "")], USERS)
    requests = spark.createDataFrame([
        (1, None, "google", "a@x.org", None), (2, None, "Google", "none@x.org", "g1"), (3, None, "apple", "C@x.org ", "p2"),
        (4, None, "apple", "c@x.org", ""), (5, None, "apple", "", ""), (6, 3, "google", "a@x.org", "g1"), (7, 9, None, None, None),
        (8, None, "google", "none@x.org", None),
    ], "request_id long, user_id long, platform string, email string, provider_user_id string")
    got = {r["request_id"]: (r["owner"], r["reason"]) for r in identities.request_owners(users, requests).collect()}
    assert got == {1: (None, "several users"), 2: (1, None), 3: (None, "several users"), 4: (3, None), 5: (None, "no identifier"),
                   6: (3, None), 7: (None, "unknown user"), 8: (None, "unknown identifier")}
