"""Contacts, serving periods, forecasts and subtotals against plain SQL and hand-worked rows."""

import datetime as dt
import itertools
import math
import random

import pytest

from traycount import jobs
from traycount.plans import contacts, serving
from traycount.plans.audit import matched_claims, school_name_repairs
from traycount.plans.reimbursement import reimbursement_subtotals
from traycount.sources.tables import Tables

from .conftest import compare_with_sql

CASES = [
    (jobs.misspelt_campus_contacts, contacts.MISSPELT_CAMPUS_CONTACTS_SQL),
    (jobs.staff_at_notice, contacts.STAFF_AT_NOTICE_SQL),
    (jobs.serving_periods, serving.SERVING_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, odd, job, sql):
    for tables in (sf01, odd):
        compare_with_sql(spark, tables, job, sql)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_no_close_pair_is_missed(spark):
    """Made-up names, each with a few random edits."""
    r = random.Random(8)
    names = {"".join(r.choices("abé ", k=n)) for n in range(45) for _ in range(4)}

    def changed(text: str) -> str:
        for _ in range(r.randrange(5)):
            k = r.randrange(len(text) + 1)
            text = text[:k] + r.choice(["", "x", "é"]) + text[k + r.randrange(2) :]
        return text

    others = {changed(n) for n in names for _ in range(3)}
    expected = {(a, b, edits(a, b)) for a in names for b in others if edits(a, b) * 8 <= max(len(a), len(b))}
    frame = lambda texts, name: spark.createDataFrame([(t,) for t in texts], f"{name} string")
    assert {tuple(x) for x in contacts.close_texts(frame(names, "a"), frame(others, "b")).select("a", "b", "edits").collect()} == expected
    assert len(expected) > 100


def test_forecast_of_a_weekday(spark):
    day = lambda n: dt.date(2024, 3, n)  # 4 March 2024 is a Monday
    rows = [("Oak", "Lunch", day(4), 100), ("Oak", "Lunch", day(18), 110), ("Oak", "Lunch", day(25), 90), ("Oak", "Lunch", day(27), 7), ("Elm", None, day(22), 0)]
    got = serving.meals_to_prepare(spark.createDataFrame(rows, "campus string, meal_type string, sale_date date, meals long")).collect()
    found = {(x.campus, x.forecast_date): (round(x.expected_meals, 6), x.days_seen, x.mean_error) for x in got}
    # Level of Mondays: 100, then 103, then 99.1; it was 10 and 13 off.
    assert found == {("Oak", dt.date(2024, 4, 1)): (99.1, 3, 11.5), ("Oak", dt.date(2024, 4, 3)): (7.0, 1, None), ("Elm", dt.date(2024, 3, 29)): (0.0, 1, None)}


def test_subtotals_add_up(spark):
    columns = "state string, region string, campus string, sale_date date, meal_type string, total_meal_count long, free_count long, reduced_count long, paid_count long"
    rows = [
        ("TX", "hill", "Oak", dt.date(2024, 1, 9), "Lunch", 5, 5, 0, 0), ("TX", "hill", None, dt.date(2024, 2, 9), "Lunch", 2, 1, 1, None),
        ("TX", None, "Elm", dt.date(2024, 2, 1), "lunch", None, None, None, None), (None, "bay", "Oak", dt.date(2024, 1, 9), "Snack", 3, 3, 0, 0),
    ]
    rates = spark.createDataFrame([("Lunch", 1, dt.date(2024, 1, 1), None, 1, 400)], "meal_type string, tier int, valid_from date, valid_to date, rate_id long, rate_cents long")
    got = {tuple(x)[:5]: tuple(x)[5:] for x in reimbursement_subtotals(spark.createDataFrame(rows, columns), rates).collect()}
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert got["all", None, None, None, None] == (10, 2400, 4)
    assert got["all", None, None, None, january] == (8, 2000, 3) and got["all", None, None, None, february] == (2, 400, 1)
    assert got["state", "TX", None, None, None] == (7, 2400, 1) and got["state", None, None, None, None] == (3, 0, 3)
    assert got["region", "TX", None, None, february] == (0, 0, 0) and got["region", "TX", "hill", None, None] == (7, 2400, 1)
    assert got["campus", "TX", "hill", None, None] == (2, 400, 1) and got["campus", "TX", "hill", None, february] == (2, 400, 1)
    assert len(got) == 3 + 5 + 7 + 8  # by level, months and all together
    assert reimbursement_subtotals(spark.createDataFrame([], columns), rates).collect() == []


def test_name_with_a_final_line_break_is_another_name(spark):
    claims = spark.createDataFrame([("Oak", "College Prep\n", 1), ("Oak", "College Prep", 2)], "campus string, site string, line_no long")
    attendance = spark.createDataFrame([("Oak College Preparatory",)], "school_name string")
    assert [x.claim_name for x in school_name_repairs(claims, attendance).collect()] == ["Oak College Prep"]


def test_quantiles_of_periods_are_close(spark, sf01):
    t = Tables(spark, sf01)
    rows = matched_claims(t.meal_claims, jobs.prepare_attendance(spark, sf01)).where("attendance <> 0 and total_meal_count is not null").collect()
    got = jobs.participation_by_period(spark, sf01).collect()
    assert len(got) > 10 and len({(x.date_from, x.date_to, x.region) for x in got}) == len(got)
    for x in got:
        rates = [r.total_meal_count / r.attendance for r in rows if r.region == x.region and x.date_from <= r.att_date <= x.date_to]
        assert x.n == len(rates)
        for q, value in ((0.5, x.p50), (0.9, x.p90)):
            assert sum(r < value for r in rates) <= (q + 0.02) * x.n and sum(r <= value for r in rates) >= (q - 0.02) * x.n
