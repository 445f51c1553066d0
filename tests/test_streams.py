"""Streamed tables: repeated batches count once, late rows change earlier verdicts, and a restart goes on."""

import datetime as dt
import glob

from traycount.plans.attendance import MEMBER_SUFFIXES, SPLIT_FEED
from traycount.sources.tables import SCHEMAS, read_table_stream
from traycount.streaming import alerts
from traycount.streaming.attendance import read_attendance, start_attendance_ingest
from traycount.streaming.audit import audit_batch, read_issues, tag_inputs

D1, D2 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
COLUMNS = "x long, d date"


def _table(spark, name, *rows):
    """Rows made up for the test, with null in the columns they don't name."""
    names = SCHEMAS[name].names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


def _member(line_no, school, membership):
    return {"line_no": line_no, "feed": SPLIT_FEED, "school_name": school, "att_date": "2024-01-08", "membership": membership, "absences": 0.0}


def test_attendance_folds_members_of_different_runs(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "table")
    members = [_member(k, f"Oak{suffix}", 10 + k) for k, suffix in enumerate(MEMBER_SUFFIXES)]
    for member in members:
        _table(spark, "attendance_feed", member).write.mode("append").parquet(landing)
        start_attendance_ingest(read_table_stream(spark, landing, "attendance_feed"), root).awaitTermination()
    assert [(r.line_no, r.membership) for r in read_attendance(spark, root).collect()] == [(0, 21)]


def test_an_issue_goes_when_more_attendance_comes(spark, tmp_path):
    claim = {"line_no": 7, "campus": "Oak", "site": MEMBER_SUFFIXES[1].strip(), "sale_date": "2024-01-08", "total_meal_count": 15}
    feed = [_table(spark, "attendance_feed", _member(k, f"Oak{suffix}", 10)) for k, suffix in enumerate(MEMBER_SUFFIXES)]
    claims, none = _table(spark, "meal_claims", claim), _table(spark, "meal_claims")
    found = []
    for batch_id, batch in [(0, tag_inputs(feed[0].limit(0), claims)), (1, tag_inputs(feed[0], none)), (1, tag_inputs(feed[0], none)), (2, tag_inputs(feed[1], none))]:
        audit_batch(batch, batch_id, str(tmp_path))
        found.append([(r.line_no, r.meals_over) for r in read_issues(spark, str(tmp_path)).collect()])
    assert found == [[], [(7, 5.0)], [(7, 5.0)], []]


def _claim(line_no, campus, day):
    return {"line_no": line_no, "campus": campus, "site": "Academy", "sale_date": "2024-01-08", "loaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(day)}


def _report(line_no, school, day, date="2024-01-08"):
    return {"line_no": line_no, "feed": "central", "school_name": school, "att_date": date, "loaded_at": dt.datetime(2024, 1, 1) + dt.timedelta(day)}


def _alert_batch(spark, root, batch_id, claims, reports):
    alerts.alert_batch(alerts.tag_inputs(_table(spark, "meal_claims", *claims), _table(spark, "attendance_feed", *reports)), batch_id, root)
    return sorted(r.line_no for r in alerts.read_alerts(spark, root).collect())


def test_alerts_come_once_when_both_inputs_are_past_the_wait(spark, tmp_path):
    root = str(tmp_path)
    claims = [_claim(1, "Oak", 8), _claim(2, "Elm", 8), _claim(3, "Ash", 8), _claim(3, "Ash", 8)]
    assert _alert_batch(spark, root, 0, claims, []) == []
    assert _alert_batch(spark, root, 1, [], [_report(1, "Elm Academy", 22), _report(2, "Ash Academy", 23)]) == []
    # A claim without a school shows that the claims have gone past the wait.
    for _ in range(2):
        assert _alert_batch(spark, root, 2, [_claim(4, None, 23)], []) == [1, 3, 3]
    assert _alert_batch(spark, root, 3, [_claim(5, "Oak", 60)], [_report(3, "Oak Academy", 60)]) == [1, 3, 3]


def test_alerts_leave_settled_claims_and_other_months_unread(spark, tmp_path):
    root = str(tmp_path)
    assert _alert_batch(spark, root, 0, [_claim(1, "Oak", 8), _claim(2, None, 30)], [_report(1, "Elm Academy", 30, "2023-11-06")]) == [1]
    settled = glob.glob(f"{root}/claims/*/*/*/*.parquet") + glob.glob(f"{root}/reports/*/*/*/*.parquet")
    assert len(settled) == 2
    for file in settled:
        with open(file, "wb") as f:
            f.write(b"damaged on purpose for this test")
    assert _alert_batch(spark, root, 1, [_claim(3, "Ash", 31), _claim(4, None, 60)], [_report(2, "Ash Academy", 60)]) == [1, 3]
