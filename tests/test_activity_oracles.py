"""Activity-log jobs against their reference SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from marketframe.operators import bookmarks, engagement
from marketframe.plans import activity
from marketframe.sources import logs

CASES = {
    "load_api_requests": (activity.load_api_requests, logs.LOAD_API_REQUESTS_SQL),
    "endpoint_daily_outcomes": (activity.endpoint_daily_outcomes, logs.ENDPOINT_DAILY_OUTCOMES_SQL),
    "load_view_events": (activity.load_view_events, logs.LOAD_VIEW_EVENTS_SQL),
    "record_views": (activity.record_views, engagement.RECORD_VIEWS_SQL),
    "recently_viewed": (activity.recently_viewed, engagement.RECENTLY_VIEWED_SQL),
    "drop_blocked_users": (activity.drop_blocked_users, engagement.DROP_BLOCKED_USERS_SQL),
    "late_view_audit": (activity.late_view_audit, engagement.LATE_VIEW_AUDIT_SQL),
    "view_sessions": (activity.view_sessions, engagement.VIEW_SESSIONS_SQL),
    "trending_listings": (activity.trending_listings, engagement.TRENDING_LISTINGS_SQL),
    "co_viewed_listings": (activity.co_viewed_listings, engagement.CO_VIEWED_LISTINGS_SQL),
    "recommended_listings": (activity.recommended_listings, engagement.RECOMMENDED_LISTINGS_SQL),
    "bookmark_replay": (activity.bookmark_replay, bookmarks.BOOKMARK_REPLAY_SQL),
    "add_bookmarks": (activity.add_bookmarks, bookmarks.ADD_BOOKMARKS_SQL),
    "remove_bookmarks": (activity.remove_bookmarks, bookmarks.REMOVE_BOOKMARKS_SQL),
    "top_scanners": (activity.top_scanners, bookmarks.TOP_SCANNERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    job, sql = CASES[name]
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(job(spark, tables), sql, tables)
