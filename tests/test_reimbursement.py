"""Priced meal counts and late sales on hand-worked rows."""

import datetime as dt

from traycount import jobs
from traycount.plans.reimbursement import late_sales_restatement, reimbursement_amounts

EXTRACT = (
    "sale_id long, entry_method string, state string, region string, sale_date date, meal_type string, "
    "free_count long, reduced_count long, paid_count long, total_meal_count long"
)
RATES = "rate_id long, meal_type string, tier int, valid_from date, valid_to date, rate_cents long"
FEB, LEAP, MARCH = dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 1)


def _made_up(spark):
    """Sales, rates and headers that are made up for these tests."""
    sales = [
        (1, "Person", "TX", "hill", FEB, "Lunch", 2, 1, None, 4),
        (1, "Bulk", "TX", "hill", LEAP, "LUNCH", 10, 0, 0, 10),
        (2, "Person", "TX", "hill", LEAP, "Lunch", 1, 0, 3, 4),
        (3, "Person", "TX", "hill", MARCH, "Snack", None, 5, 0, None),
    ]
    rates = [
        (1, "lunch", 1, dt.date(2023, 7, 1), None, 100),
        (2, "Lunch", 1, LEAP, LEAP, 200),  # a later beginning wins
        (3, "Lunch", 1, LEAP, None, 300),  # of equal beginnings the greatest id
        (4, "Lunch", 2, FEB, FEB, 50),
        (5, "Lunch", 3, FEB, None, None),  # known, but without an amount
    ]
    return spark.createDataFrame(sales, EXTRACT), spark.createDataFrame(rates, RATES)


def test_rate_of_the_day(spark):
    extract, rates = _made_up(spark)
    got = {r.sale_month: tuple(r)[3:] for r in reimbursement_amounts(extract, rates).collect()}
    assert got == {FEB: (2 * 100 + 11 * 300, 50, 0, 3550, 3), MARCH: (0, 0, 0, 0, 5)}
    assert reimbursement_amounts(extract.where("false"), rates).count() == 0


def test_late_from_the_first_second_after_the_month(spark):
    extract, rates = _made_up(spark)
    person = spark.sql(
        "SELECT * FROM VALUES (1L, date'2024-02-01', timestamp'2024-02-29 23:59:59.9Z'), (2L, date'2024-02-29', timestamp'2024-03-01 00:00:00Z'), "
        "(3L, date'2024-03-01', timestamp'2024-03-02 00:00:00Z') AS t(person_sale_id, sale_date, posted_at)"
    )
    bulk = spark.sql("SELECT 1L AS bulk_sale_id, date'2024-02-29' AS transaction_date, timestamp'2024-02-29 12:00:00Z' AS entered_at")
    got = {r.sale_month: tuple(r)[3:] for r in late_sales_restatement(extract, bulk, person, rates).collect()}
    assert got == {FEB: (14, 4, 2 * 100 + 50 + 10 * 300, 300), MARCH: (0, 0, 0, 0)}


def test_reports_agree_with_each_other(spark, sf01):
    key = lambda r: (r.state, r.region, r.sale_month)
    amounts = {key(r): r.total_amount for r in jobs.reimbursement_amounts(spark, sf01).collect()}
    late = {key(r): r for r in jobs.late_sales_restatement(spark, sf01).collect()}
    counts = {key(r): r.total_meal_count for r in jobs.monthly_reimbursable_counts(spark, sf01).collect()}
    assert {k: r.filed_amount + r.late_amount for k, r in late.items()} == amounts
    assert {k: r.filed_count + r.late_count for k, r in late.items()} == counts
