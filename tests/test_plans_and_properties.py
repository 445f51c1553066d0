"""Plan shapes and properties that must hold whatever the data size."""

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from traycount import jobs
from traycount.operators.first_match import first_per_key
from traycount.plans import attendance, audit
from traycount.sources.tables import Tables

BATCH_JOBS = [
    jobs.attendance_key_conflicts, jobs.average_daily_attendance, jobs.unmatched_claims,
    jobs.daily_participation, jobs.over_claim_weekly_summary, jobs.participation_percentiles,
    jobs.issues_by_school, jobs.notice_routing, jobs.unroutable_schools, jobs.campus_contact_ambiguity,
    jobs.feed_load_report, jobs.sales_extract_region, jobs.claims_from_sales, jobs.audit_from_sales,
    jobs.claims_sales_reconciliation, jobs.monthly_reimbursable_counts, jobs.voided_person_lines,
    jobs.sales_site_unknown, jobs.orphan_sale_lines, jobs.access_sync_changes, jobs.user_roles,
    jobs.duplicate_accounts,
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_pairwise_join_or_python_udf(spark, sf01, job):
    df = job(spark, os.path.join(os.path.dirname(sf01), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{word} in plan of {job.__name__}"


def test_percentiles_within_rank_tolerance(spark, sf01):
    t = Tables(spark, sf01)
    prepared = attendance.prepare_attendance(t.attendance_feed)
    rates = audit.participation_with_region(t.meal_claims, prepared)
    got = {r.region: r for r in audit.participation_percentiles(rates).collect()}
    by_region = {}
    for r in rates.where(F.col("participation_rate").isNotNull()).collect():
        by_region.setdefault(r.region, []).append(r.participation_rate)
    assert set(got) == set(by_region)
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        assert got[region].n == n
        for q, v in ((0.5, got[region].p50), (0.9, got[region].p90)):
            lo = bisect.bisect_left(values, v) + 1
            hi = bisect.bisect_right(values, v)
            assert lo <= hi, f"{v} is not a rate of {region}"
            slack = max(0.01 * n, 1.0)
            assert lo - slack <= q * n <= hi + slack or math.isclose(q * n, lo, abs_tol=slack)


def test_audit_does_not_change_under_repartition(spark, sf01):
    t = Tables(spark, sf01)
    base = audit.claim_audit(t.meal_claims, attendance.prepare_attendance(t.attendance_feed))
    shuffled = audit.claim_audit(
        t.meal_claims.repartition(7, "site"), attendance.prepare_attendance(t.attendance_feed.repartition(3))
    )
    assert sorted(base.collect()) == sorted(shuffled.collect())


def test_first_per_key_with_a_hot_key(spark):
    # Made-up rows: one key holds most of the rows.
    rows = [(0, i, float(i)) for i in range(5000)] + [(k, k * 10 + 1, float(k)) for k in range(1, 50)]
    df = spark.createDataFrame(rows, "k long, seq long, v double").repartition(8)
    got = {r.k: (r.seq, r.v) for r in first_per_key(df, ["k"], "seq").collect()}
    assert got[0] == (0, 0.0)
    assert all(got[k] == (k * 10 + 1, float(k)) for k in range(1, 50))


def test_merged_attendance_conserves_membership(spark, sf01):
    t = Tables(spark, sf01)
    raw = attendance.tag_members(attendance.parsed_feed_rows(t.attendance_feed))
    members = raw.where(F.col("_prefix").isNotNull() & F.col("att_date").isNotNull())
    merged = attendance.fold_members(members)
    before = members.agg(F.coalesce(F.sum("membership"), F.lit(0))).first()[0]
    after = merged.agg(F.coalesce(F.sum("membership"), F.lit(0))).first()[0]
    assert before == after


def test_routing_expansion_is_bounded_by_name_length(spark):
    from traycount.operators.substring_match import name_substrings

    df = spark.createDataFrame([("Oak Hill Academy",), ("aaaa",)], "school_name string")
    names = name_substrings(df, "school_name", [2, 4, 30]).groupBy("school_name").count()
    # Of 'Oak Hill Academy', 15 substrings have two characters and 13 have four; none is repeated.
    assert {r.school_name: r["count"] for r in names.collect()} == {"aaaa": 2, "Oak Hill Academy": 28}
