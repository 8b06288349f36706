"""Pageview reports against plain SQL over the same tables."""

import pytest

from silt.plans import pageviews as pv
from tests.conftest import assert_same_rows

CASES = [
    (pv.pageview_dedup_job, pv.PAGEVIEW_DEDUP_SQL),
    (pv.pageviews_daily_by_app_job, pv.PAGEVIEWS_DAILY_BY_APP_SQL),
    (pv.session_summary_job, pv.SESSION_SUMMARY_SQL),
    (pv.user_activity_job, pv.USER_ACTIVITY_SQL),
    (pv.top_pages_job, pv.TOP_PAGES_SQL),
    (pv.referrer_domains_job, pv.REFERRER_DOMAINS_SQL),
    (pv.page_transitions_job, pv.PAGE_TRANSITIONS_SQL),
    (pv.top_transitions_job, pv.TOP_TRANSITIONS_SQL),
    (pv.savings_funnel_job, pv.SAVINGS_FUNNEL_SQL),
    (pv.owner_monthly_activity_job, pv.OWNER_MONTHLY_ACTIVITY_SQL),
    (pv.weekly_retention_job, pv.WEEKLY_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tdir, duck, job, sql):
    assert_same_rows(job(spark, tdir), duck, sql)
