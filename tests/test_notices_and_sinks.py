"""Notices, the weekly review's written outputs and the delimited sinks."""

import datetime as dt
import os

from pyspark.sql import functions as F

from traycount import jobs
from traycount.plans import loads, notices
from traycount.plans.audit import ISSUE_COLUMNS
from traycount.sources.tables import SCHEMAS

from .conftest import compare_with_sql, duck, rows_of

AS_OF = dt.datetime(2024, 6, 16, 8, 30)


def test_feed_load_report_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        compare_with_sql(spark, d, jobs.feed_load_report, loads.FEED_LOAD_REPORT_SQL)


def _issues(spark, rows):
    schema = ("line_no long, school_name string, region string, att_date date, meal_type string, "
              "total_meal_count long, attendance double, meals_over double")
    return spark.createDataFrame(rows, schema)


def _roster(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["staff_roster"])


def test_period_from_first_issue_in_claim_order(spark):
    d = dt.date
    issues = _issues(spark, [(5, "Oak Academy", "R1", d(2024, 4, 18), "Lunch", 10, 5.0, 5.0),
                             (7, "Oak Academy", "R1", d(2024, 4, 15), "Lunch", 10, 4.0, 6.0),
                             (9, "Oak Academy", "R1", d(2024, 4, 30), "Lunch", 10, 2.5, 7.5)])
    row = notices.issues_by_school(issues).first()
    assert (row.start_date, row.end_date, row.issue_count) == (d(2024, 4, 18), d(2024, 4, 24), 3)


def test_routing_outcomes(spark):
    d = dt.date(2024, 4, 15)
    # Made-up contacts for the test.
    roster = _roster(spark, [
        (1, "Ann Oak", "ann@example.org", "Oak", "R1", "Cafeteria Manager", None),
        (2, "Hal Oak Hill", "hal@example.org", "Oak Hill", "R1", "Sr. Cafeteria Manager", None),
        (3, "Reg One", "reg1@example.org", "HQ", "R1", "Regional Manager", None),
        (4, "Reg Two", "reg2@example.org", "HQ", "R2", "Regional Manager", None),
        (5, "Ash Blank", "   ", "Ash", "R3", "Cafeteria Manager", None),
        (6, "Asst Elm", "elm@example.org", "Elm", "R2", "Cafeteria Assistant Manager", None),
    ])
    issues = _issues(spark, [(1, "Oak Hill Academy", "R1", d, "Lunch", 9, 1.0, 8.0),
                             (2, "Pine Academy", "R2", d, "Lunch", 9, 1.0, 8.0),
                             (3, "Ash Academy", "R3", d, "Lunch", 9, 1.0, 8.0),
                             (4, "Elm Academy", "R9", d, "Lunch", 9, 1.0, 8.0)])
    flagged = notices.issues_by_school(issues)
    got = {r.school_name: r for r in notices.notice_routing(flagged, roster).collect()}
    assert got["Oak Hill Academy"].to_name == "Ann Oak"          # first contact wins, not the longest
    assert got["Oak Hill Academy"].cc_name == "Reg One"
    assert got["Pine Academy"].to_name == "Reg Two" and got["Pine Academy"].cc_name == "Reg Two"
    assert got["Ash Academy"].to_name == "Ash Blank" and got["Ash Academy"].to_email is None
    assert got["Ash Academy"].cc_name is None
    assert "Elm Academy" not in got                               # assistant managers are not addressed
    unroutable = [r.school_name for r in notices.unroutable_schools(flagged, roster).collect()]
    assert unroutable == ["Elm Academy"]


def test_body_escapes_and_prints_whole_numbers(spark):
    d = dt.date(2024, 4, 15)
    issues = _issues(spark, [(2, "Ash & <Elm> Academy", "R1", d, "Lunch", 304, 301.0, 3.0),
                             (1, "Ash & <Elm> Academy", "R1", d, "Breakfast", 12, 2.5, 9.5)])
    roster = _roster(spark, [(1, "Tom <T>", "t@example.org", "Ash", "R1", "Cafeteria Manager", None)])
    flagged = notices.issues_by_school(issues)
    routing = notices.notice_routing(flagged, roster)
    n = notices.claim_notices(issues, routing, flagged, AS_OF).first()
    assert "Ash &amp; &lt;Elm&gt; Academy" in n.body and "<Elm>" not in n.body
    assert "Tom &lt;T&gt;" in n.body
    assert "<td>301</td>" in n.body and "<td>2.5</td>" in n.body and "301.0" not in n.body
    assert n.body.index("Breakfast") < n.body.index("<td>Lunch</td>")   # claim order
    assert "Copy:" not in n.body
    assert "8:00 A.M. on 2024-06-23" in n.body
    assert n.subject == "Weekly Claim Review Ash & <Elm> Academy (2024-04-15 to 2024-04-21)"
    assert n.file_name == "email_preview_Ash & <Elm> Academy_2024-04-15.html"


def test_weekly_review_writes_every_output(spark, sf01, tmp_path):
    out = str(tmp_path / "review")
    result = jobs.weekly_claim_review(spark, sf01, out_dir=out)
    rows = rows_of(result)
    notified = [r for r in rows if r[2]]
    files = os.listdir(out + "/notices")
    assert sorted(files) == sorted(r[3] for r in notified)
    body = open(os.path.join(out, "notices", files[0]), encoding="utf-8").read()
    assert body.startswith("<!DOCTYPE html>")
    assert spark.read.parquet(out + "/issues").count() == sum(r[1] for r in rows)
    assert spark.read.parquet(out + "/attendance").count() > 0
    assert os.path.isdir(out + "/clean_claims") and os.path.isdir(out + "/load_report")
    expected = duck(sf01).execute(notices.ISSUES_BY_SCHOOL_SQL).fetchall()
    assert len(rows) == len(expected)


def test_normalized_feeds_written_per_feed(spark, sf01, tmp_path):
    out = str(tmp_path / "norm")
    rows = jobs.normalize_feed_dates(spark, sf01, out_dir=out)
    feeds = sorted(p.split("=", 1)[1] for p in os.listdir(out + "/tsv") if p.startswith("source="))
    assert feeds == sorted(r[0] for r in rows.select("feed").distinct().collect())
    back = spark.read.option("header", True).option("sep", "\t").csv(out + "/tsv")
    assert back.count() == rows.count()


def test_issue_columns_are_stable(spark, sf01):
    assert tuple(jobs.claim_audit(spark, sf01).columns) == ISSUE_COLUMNS
    assert jobs.claim_audit(spark, sf01).where(F.col("meals_over") <= 0).count() == 0
