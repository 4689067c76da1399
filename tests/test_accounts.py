"""Account jobs against one-request-at-a-time Python models and reference SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from marketframe.operators import accounts


# --- one-request-at-a-time models -------------------------------------------------

def _load(tables: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{tables}/{name}.parquet").to_pandas()


def _requests(tables: str, *endpoints: str) -> list:
    df = _load(tables, "api_requests").drop_duplicates("request_id")
    df = df[df["endpoint"].isin(endpoints)].sort_values(["ts", "request_id"])
    return [r for r in df.itertuples(index=False)]


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT


def model_passcodes(tables: str):
    users = _load(tables, "app_users")
    blocked = set(users.loc[users["is_blocked"].eq(True), "email"].dropna())
    sends, attempts = {}, {}
    count, last, current = {}, {}, {}
    for r in _requests(tables, "generate_otp", "verify_otp"):
        key = None if _isnull(r.email) else r.email.lower()
        if r.endpoint == "generate_otp":
            if key is None:
                sends[r.request_id] = "invalid"
            elif key in blocked:
                sends[r.request_id] = "blocked"
            elif key in last and r.ts - last[key] < timedelta(seconds=60):
                sends[r.request_id] = "cooldown"
            elif count.get(key, 0) >= 3:
                sends[r.request_id] = "limit"
            else:
                sends[r.request_id] = "sent"
                count[key] = count.get(key, 0) + 1
                last[key] = r.ts
                current[key] = {"code": r.otp, "exp": r.ts + timedelta(minutes=5), "used": False}
        else:
            c = current.get(key) if key is not None else None
            ok = (c is not None and not _isnull(r.otp) and not c["used"]
                  and r.otp.strip() == c["code"] and r.ts < c["exp"])
            if ok:
                c["used"] = True
            attempts[r.request_id] = "pass" if ok else "fail"
    return sends, attempts


def _version_ok(v) -> bool:
    return not _isnull(v) and all(p.isascii() and p.isdigit() for p in v.split("."))


def model_logins(tables: str):
    """Resolve, provision and stamp logins one at a time."""
    users = _load(tables, "app_users")
    _, attempts = model_passcodes(tables)
    by_email, by_pid = {}, {}
    for u in users.sort_values("id").itertuples(index=False):
        if not _isnull(u.email):
            by_email.setdefault(u.email, u)
        if not _isnull(u.provider_user_id):
            by_pid.setdefault((u.provider, u.provider_user_id), u)
    resolved, created = {}, []
    made_email, made_pid = set(), set()
    for r in _requests(tables, "social_login", "verify_otp"):
        social = r.endpoint == "social_login"
        if not social and attempts.get(r.request_id) != "pass":
            continue
        provider = r.platform.lower() if social and not _isnull(r.platform) else None
        if social and provider not in ("google", "apple"):
            resolved[r.request_id] = ("unsupported_platform", None)
            continue
        if social and not _version_ok(r.appversion):
            resolved[r.request_id] = ("bad_version", None)
            continue
        ekey = (r.email if social else r.email.lower()) if not _isnull(r.email) else None
        pkey = (provider, r.provider_user_id) if social and not _isnull(r.provider_user_id) else None
        match = by_email.get(ekey) if ekey is not None else None
        if match is None and pkey is not None:
            match = by_pid.get(pkey)
        if match is None:
            resolved[r.request_id] = ("new", None)
            if not ((ekey is not None and ekey in made_email) or (pkey is not None and pkey in made_pid)):
                created.append(r.request_id)
                if ekey is not None:
                    made_email.add(ekey)
                if pkey is not None:
                    made_pid.add(pkey)
        else:
            resolved[r.request_id] = ("blocked" if match.is_blocked is True else "existing",
                                      match.id)
    return resolved, created


def test_throttle_timeline(spark):
    from datetime import datetime, timezone

    from marketframe.operators import accounts
    # Made-up sends from one address, and one blocked user.
    t0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(i + 1, "generate_otp", t0 + timedelta(seconds=s), "A@x.io", f"{i:06d}")
            for i, s in enumerate([0, 59, 60, 120, 150, 180])]
    reqs = spark.createDataFrame(rows, "request_id long, endpoint string, ts timestamp, "
                                       "email string, otp string")
    users = spark.createDataFrame([(1, "b@x.io", True)], "id long, email string, is_blocked boolean")
    got = [r["outcome"] for r in accounts.throttle_passcode_requests(reqs, users)
           .orderBy("request_id").collect()]
    assert got == ["sent", "cooldown", "sent", "sent", "cooldown", "limit"]


def model_accounts(tables: str) -> dict:
    """Every stored user after logins, logouts and patches, applied one at a time."""
    users = _load(tables, "app_users")
    resolved, _ = model_logins(tables)
    state = {u.id: {"email": u.email, "phone_number": u.phone_number,
                    "first_name": u.first_name, "last_name": u.last_name,
                    "jwt_iat": u.jwt_iat, "jwt_exp": u.jwt_exp, "updated_at": u.updated_at}
             for u in users.itertuples(index=False)}
    blocked = {u.id for u in users.itertuples(index=False) if u.is_blocked is True}
    fields = ("email", "phone_number", "first_name", "last_name")
    for r in _requests(tables, "social_login", "logout", "update_user_profile"):
        if r.endpoint == "social_login":
            outcome, uid = resolved.get(r.request_id, (None, None))
            if outcome == "existing":
                state[uid]["jwt_iat"] = r.ts
                state[uid]["jwt_exp"] = r.ts + timedelta(days=30)
        elif r.endpoint == "logout":
            if not _isnull(r.user_id) and int(r.user_id) in state:
                state[int(r.user_id)]["jwt_exp"] = r.ts
                state[int(r.user_id)]["updated_at"] = r.ts
        else:
            uid = None if _isnull(r.user_id) else int(r.user_id)
            if uid in state and uid not in blocked and any(
                    not _isnull(getattr(r, f)) for f in fields):
                for f in fields:
                    if not _isnull(getattr(r, f)):
                        state[uid][f] = getattr(r, f)
                state[uid]["updated_at"] = r.ts
    return state


def test_passcode_used_at_the_instant_it_was_sent(spark):
    # Made-up requests: of two with the same time, the higher request id is the later one.
    at = datetime(2025, 3, 1, 12)
    sends = spark.createDataFrame([(1, at, "a@x.org", "sent", at, "111"), (4, at, "b@x.org", "sent", at, "222")],
                                  "request_id long, ts timestamp, email_key string, outcome string, expires_at timestamp, code string")
    attempts = spark.createDataFrame([(2, at, "a@x.org", "pass"), (3, at, "b@x.org", "pass")],
                                     "request_id long, ts timestamp, email_key string, outcome string")
    state = accounts.passcode_state(sends, attempts)
    assert {r.email_key: r.used for r in state.collect()} == {"a@x.org": True, "b@x.org": False}
