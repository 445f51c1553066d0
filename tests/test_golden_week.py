"""One school week with invented names that reproduces the published sample notices:
eight over-claims at four schools, three addressed to a campus manager and one
falling back to the regional manager."""

import datetime as dt

from traycount.plans import attendance, audit, notices
from traycount.sources.tables import SCHEMAS

AS_OF = dt.datetime(2024, 6, 16, 8, 30)


def _feed(spark):
    rows = []
    n = 0

    def add(feed, school, day, membership, absences):
        nonlocal n
        n += 1
        rows.append((n, f"{feed}.txt", feed, school, day, membership, float(absences), None, None))

    for day, absences in (("2024-04-15", 39), ("2024-04-16", 18), ("2024-04-17", 30), ("2024-04-18", 22),
                          ("2024-04-19", 25)):
        add("bayou", "Alder Creek College Preparatory", day, 340, absences)
    for day, absences in (("2024-04-15", 40), ("2024-04-16", 5), ("2024-04-17", 60), ("2024-04-18", 18),
                          ("2024-04-19", 22)):
        add("central", "Birch Ford College Preparatory", day, 267, absences)
    add("bayou", "Cedar Run Academy", "2024-04-16", 353, 52)
    add("central", "Dogwood Hill College Preparatory", "2024-04-15", 356, 22)
    return spark.createDataFrame(rows, SCHEMAS["attendance_feed"])


def _claims(spark):
    c = [("Alder Creek", "College Preparatory", "EAST", "2024-04-15", "Lunch", 370),
         ("Alder Creek", "College Preparatory", "EAST", "2024-04-16", "Lunch", 351),
         ("Alder Creek", "College Preparatory", "EAST", "2024-04-17", "Lunch", 250),
         ("Alder Creek", "College Preparatory", "EAST", "2024-04-18", "Lunch", 379),
         ("Birch Ford", "College Preparatory", "WEST", "2024-04-16", "Lunch", 282),
         ("Birch Ford", "College Preparatory", "WEST", "2024-04-18", "Lunch", 258),
         ("Birch Ford", "College Preparatory", "WEST", "2024-04-19", "Lunch", 258),
         ("Birch Ford", "College Preparatory", "WEST", "2024-04-17", "Lunch", 207),
         ("Cedar Run", "Academy", "EAST", "2024-04-16", "Lunch", 304),
         ("Dogwood Hill", "College Preparatory", "NORTH", "2024-04-15", "Breakfast", 337)]
    rows = [(i + 1, "claims.csv", *r, None) for i, r in enumerate(c)]
    return spark.createDataFrame(rows, SCHEMAS["meal_claims"])


def _roster(spark):
    # Invented staff for the test.
    r = [(1, "Ines Alder", "ines@example.org", "Alder Creek", "EAST", "Cafeteria Manager", None),
         (2, "Bo Birch", "bo@example.org", "Birch Ford", "WEST", "Sr. Cafeteria Manager", None),
         (3, "Dee Dogwood", "dee@example.org", "Dogwood Hill", "NORTH", "Cafeteria Manager", None),
         (4, "Eve East", "eve@example.org", "HQ", "EAST", "Regional Manager", None),
         (5, "Wes West", "wes@example.org", "HQ", "WEST", "Regional Manager", None),
         (6, "Nia North", "nia@example.org", "HQ", "NORTH", "Regional Manager", None)]
    return spark.createDataFrame(r, SCHEMAS["staff_roster"])


def test_eight_issues_four_notices(spark):
    att = attendance.prepare_attendance(_feed(spark))
    issues = audit.claim_audit(_claims(spark), att)
    got = sorted((r.school_name, str(r.att_date), r.meal_type, r.total_meal_count, r.attendance, r.meals_over)
                 for r in issues.collect())
    assert got == [
        ("Alder Creek College Preparatory", "2024-04-15", "Lunch", 370, 301.0, 69.0),
        ("Alder Creek College Preparatory", "2024-04-16", "Lunch", 351, 322.0, 29.0),
        ("Alder Creek College Preparatory", "2024-04-18", "Lunch", 379, 318.0, 61.0),
        ("Birch Ford College Preparatory", "2024-04-16", "Lunch", 282, 262.0, 20.0),
        ("Birch Ford College Preparatory", "2024-04-18", "Lunch", 258, 249.0, 9.0),
        ("Birch Ford College Preparatory", "2024-04-19", "Lunch", 258, 245.0, 13.0),
        ("Cedar Run Academy", "2024-04-16", "Lunch", 304, 301.0, 3.0),
        ("Dogwood Hill College Preparatory", "2024-04-15", "Breakfast", 337, 334.0, 3.0),
    ]
    by_school = notices.issues_by_school(issues)
    routing = notices.notice_routing(by_school, _roster(spark))
    out = {r.school_name: r for r in notices.claim_notices(issues, routing, by_school, AS_OF).collect()}
    assert len(out) == 4
    assert (out["Alder Creek College Preparatory"].to_name, out["Alder Creek College Preparatory"].cc_name) == (
        "Ines Alder", "Eve East")
    assert (out["Birch Ford College Preparatory"].to_name, out["Birch Ford College Preparatory"].cc_name) == (
        "Bo Birch", "Wes West")
    assert (out["Cedar Run Academy"].to_name, out["Cedar Run Academy"].cc_name) == ("Eve East", "Eve East")
    assert out["Dogwood Hill College Preparatory"].to_name == "Dee Dogwood"
    assert out["Alder Creek College Preparatory"].start_date == dt.date(2024, 4, 15)
    assert out["Birch Ford College Preparatory"].start_date == dt.date(2024, 4, 16)
    assert all(r.resolve_by == dt.date(2024, 6, 23) for r in out.values())
    assert out["Cedar Run Academy"].file_name == "email_preview_Cedar Run Academy_2024-04-16.html"
    assert out["Alder Creek College Preparatory"].body.count("<tr><td>") == 3
