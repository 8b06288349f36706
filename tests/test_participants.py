"""Participant jobs against plain SQL over the same tables."""

import pytest

from silt.plans import participants as pt
from tests.conftest import assert_same_rows

CASES = [
    (pt.participant_current_job, pt.PARTICIPANT_CURRENT_SQL),
    (pt.enrollment_event_rows_job, pt.ENROLLMENT_EVENT_ROWS_SQL),
    (pt.account_rows_job, pt.ACCOUNT_ROWS_SQL),
    (pt.latest_enrollment_job, pt.LATEST_ENROLLMENT_SQL),
    (pt.latest_enrollment_reference_job, pt.LATEST_ENROLLMENT_REFERENCE_SQL),
    (pt.income_payout_job, pt.INCOME_PAYOUT_SQL),
    (pt.income_payout_reference_job, pt.INCOME_PAYOUT_REFERENCE_SQL),
    (pt.participant_quality_report_job, pt.PARTICIPANT_QUALITY_REPORT_SQL),
    (pt.owner_keeper_mismatch_job, pt.OWNER_KEEPER_MISMATCH_SQL),
    (pt.duplicate_participant_keys_job, pt.DUPLICATE_PARTICIPANT_KEYS_SQL),
    (pt.participant_tier_history_job, pt.PARTICIPANT_TIER_HISTORY_SQL),
    (pt.stoplight_summary_job, pt.STOPLIGHT_SUMMARY_SQL),
    (pt.savings_by_age_band_job, pt.SAVINGS_BY_AGE_BAND_SQL),
    (pt.plan_owner_report_job, pt.PLAN_OWNER_REPORT_SQL),
    (pt.enrollment_channel_mix_job, pt.ENROLLMENT_CHANNEL_MIX_SQL),
    (pt.payout_by_objective_job, pt.PAYOUT_BY_OBJECTIVE_SQL),
    (pt.holdings_asset_counts_job, pt.HOLDINGS_ASSET_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tdir, duck, job, sql):
    assert_same_rows(job(spark, tdir), duck, sql)
