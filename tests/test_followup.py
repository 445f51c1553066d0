"""Follow-up of flagged claims, against plain SQL and against one audit per run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import compare_with_sql
from traycount import jobs
from traycount.plans import followup
from traycount.plans.attendance import prepare_attendance
from traycount.plans.audit import claim_audit
from traycount.sources.tables import Tables


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_site_mixups_equal_sql(spark, tables):
    _, rows = compare_with_sql(spark, tables, jobs.site_mixups, followup.SITE_MIXUPS_SQL)
    assert rows


def test_replay_equals_an_audit_per_run(spark, odd):
    t = Tables(spark, odd)
    first, last = dt.datetime(2024, 4, 15, 8, 30, tzinfo=dt.UTC), dt.datetime(2024, 4, 29, 8, 30, tzinfo=dt.UTC)
    runs = [first + dt.timedelta(weeks=k) for k in range(3)]
    seen = {}
    for run in runs:
        known = F.col("loaded_at") < F.lit(run.strftime("%F %T")).cast("timestamp")
        for r in claim_audit(t.meal_claims.where(known), prepare_attendance(t.attendance_feed.where(known))).collect():
            seen.setdefault((r.line_no, r.school_name), []).append((run.date(), r.meals_over))
    expected = {(*key, x[0][0], x[-1][0], len(x), x[0][1], x[-1][1], x[-1][0] == last.date()) for key, x in seen.items()}
    got = [tuple(r) for r in followup.weekly_run_replay(t.meal_claims, t.attendance_feed, first, last).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_flagged_days_report_all_sites_once(spark):
    day = dt.date(2024, 1, 8)
    claims = spark.createDataFrame(
        [(1, "Oak", "Academy", "2024-01-08", "Lunch", 9), (2, "Oak", "Academy", "2024-01-08", "Snack", 9), (3, "Elm", "Academy", "2024-01-08", "Lunch", 1)],
        "line_no long, campus string, site string, sale_date string, meal_type string, total_meal_count long",
    )
    attendance = spark.createDataFrame([(1, "Oak Academy", day, 5.0), (2, "Elm Academy", day, 5.0)], "line_no long, school_name string, att_date date, attendance double")
    sold = [("Oak", day, "Academy", 2), ("Oak", day, "Academy", None), ("Oak", day, None, 3), ("Elm", day, "Academy", 4), ("Oak", dt.date(2024, 1, 9), "Academy", 5)]
    extract = spark.createDataFrame(
        [(c, d, s, "Lunch", "Tray", n, 0, 0, n) for c, d, s, n in sold],
        "campus string, sale_date date, site string, meal_type string, menu_item string, free_count long, reduced_count long, paid_count long, total_meal_count long",
    )
    got = followup.flagged_day_menu_sales(claims, attendance, extract).collect()
    assert sorted((r.campus, str(r.site), r.free_count, r.total_meal_count) for r in got) == [("Oak", "Academy", 2, 2), ("Oak", "None", 3, 3)]
