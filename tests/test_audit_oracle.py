"""Each job compared with plain SQL stating the same result, on regular and odd rows."""

import pytest

from traycount import jobs
from traycount.plans import attendance, audit, notices

from .conftest import compare_with_sql

CASES = [
    (jobs.prepare_attendance, attendance.PREPARE_ATTENDANCE_SQL),
    (jobs.normalize_feed_dates, attendance.NORMALIZE_FEED_DATES_SQL),
    (jobs.attendance_rejects, attendance.ATTENDANCE_REJECTS_SQL),
    (jobs.attendance_key_conflicts, attendance.ATTENDANCE_KEY_CONFLICTS_SQL),
    (jobs.average_daily_attendance, attendance.AVERAGE_DAILY_ATTENDANCE_SQL),
    (jobs.claim_audit, audit.CLAIM_AUDIT_SQL),
    (jobs.clean_claims_export, audit.CLEAN_CLAIMS_EXPORT_SQL),
    (jobs.unmatched_claims, audit.UNMATCHED_CLAIMS_SQL),
    (jobs.daily_participation, audit.DAILY_PARTICIPATION_SQL),
    (jobs.over_claim_weekly_summary, audit.OVER_CLAIM_WEEKLY_SUMMARY_SQL),
    (jobs.feed_arrival_latency, attendance.FEED_ARRIVAL_LATENCY_SQL),
    (jobs.claim_resubmissions, audit.CLAIM_RESUBMISSIONS_SQL),
    (jobs.school_name_repairs, audit.SCHOOL_NAME_REPAIRS_SQL),
    (jobs.issues_by_school, notices.ISSUES_BY_SCHOOL_SQL),
    (jobs.notice_routing, notices.NOTICE_ROUTING_SQL),
    (jobs.unroutable_schools, notices.UNROUTABLE_SCHOOLS_SQL),
    (jobs.campus_contact_ambiguity, notices.CAMPUS_CONTACT_AMBIGUITY_SQL),
    (jobs.weekly_claim_review, notices.WEEKLY_CLAIM_REVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf01(spark, sf01, job, sql):
    compare_with_sql(spark, sf01, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    compare_with_sql(spark, odd, job, sql)
