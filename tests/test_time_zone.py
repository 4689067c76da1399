"""Calendar results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from marketframe.plans import activity, billing, reports, streams


@pytest.mark.parametrize("job", [activity.late_view_audit, activity.trending_listings,
                                 activity.view_sessions, billing.revenue_by_plan_month,
                                 reports.subscription_state_daily, streams.record_views_stream],
                         ids=lambda j: j.__name__)
def test_same_answer_in_another_session_zone(spark, small_dir, job):
    utc = sorted(tuple(r) for r in job(spark, small_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = sorted(tuple(r) for r in job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
