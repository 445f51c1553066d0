"""Runnable jobs: each takes a session and the folder holding the programme tables.

These are the entry points a scheduler calls.  They read the tables with
declared schemas, run one plan from ``traycount.plans`` and, where the job
produces a deliverable, write it to a new folder under the session's output
root (see ``traycount.session.output_root``).  Each returns the result as a
DataFrame; a written result is returned by reading the written copy back, so
it is computed once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traycount.plans import access
from traycount.plans import attendance as att
from traycount.plans import audit
from traycount.plans import contacts
from traycount.plans import followup
from traycount.plans import history
from traycount.plans import notices
from traycount.plans import reimbursement
from traycount.plans import sales
from traycount.plans import serving
from traycount.plans.loads import feed_load_report as _load_report
from traycount.session import new_run_folder
from traycount.sources.files import read_feed_files, read_text_table
from traycount.sources.sinks import write_delimited, write_documents, write_parquet, write_per_feed_tsv
from traycount.sources.tables import SCHEMAS, Tables

# Run time of the weekly review the jobs reproduce.
DEFAULT_AS_OF = dt.datetime(2024, 6, 16, 8, 30, 0)


# ---------------------------------------------------------------- attendance

def prepare_attendance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean attendance table, written to a new folder and read back."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "attendance")
    return write_parquet(att.prepare_attendance(t.attendance_feed), out)


def normalize_feed_dates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows with ISO date text, written as one tab-separated folder per feed."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "normalized_feeds")
    rows = write_parquet(att.normalize_feed_dates(t.attendance_feed), out + "/_table")
    write_per_feed_tsv(rows, out + "/tsv")
    return rows


def attendance_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed rows that cannot give an attendance figure, written to a quarantine folder."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "attendance_quarantine")
    return write_parquet(att.attendance_rejects(t.attendance_feed), out)


def attendance_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.attendance_key_conflicts(Tables(spark, tables_dir).attendance_feed)


def average_daily_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.average_daily_attendance(att.prepare_attendance(Tables(spark, tables_dir).attendance_feed))


# --------------------------------------------------------------------- audit

def _attendance(t: Tables) -> DataFrame:
    return att.prepare_attendance(t.attendance_feed)


def claim_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The issues table: every over-claim, written and read back."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "issues")
    return write_parquet(audit.claim_audit(t.meal_claims, _attendance(t)), out)


def claim_audit_from_files(
    spark: SparkSession,
    claims_path: str,
    feed_paths: Mapping[str, str],
    folded_schools: DataFrame,
    optional_feeds: tuple[str, ...] = (),
    out_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """The claim audit over comma-separated claims and one tab-separated file or folder per feed.

    ``folded_schools`` (feed, source, target) names the schools whose attendance is
    added up under another name. Feeds in ``optional_feeds`` may be missing.
    Without ``multi_line``, values may hold no line breaks, and several tasks share a large file.
    """
    out = out_dir or new_run_folder(spark, "issues_from_files")
    attendance = att.prepare_attendance_with_aliases(read_feed_files(spark, feed_paths, optional_feeds, multi_line=multi_line), folded_schools)
    claims = read_text_table(spark, claims_path, SCHEMAS["meal_claims"], multi_line=multi_line)
    return write_parquet(audit.claim_audit(claims, attendance), out)


def school_name_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim schools without attendance, with the attendance school they most likely mean."""
    t = Tables(spark, tables_dir)
    return audit.school_name_repairs(t.meal_claims, _attendance(t))


def clean_claims_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keyed claims with parsed dates, exported as comma-separated text with a header."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "clean_claims")
    rows = write_parquet(audit.keyed_claims(t.meal_claims), out + "/_table")
    write_delimited(rows, out + "/csv")
    return rows


def unmatched_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.unmatched_claims(t.meal_claims, _attendance(t))


def daily_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.daily_participation(t.meal_claims, _attendance(t))


def over_claim_weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.over_claim_weekly_summary(audit.claim_audit(t.meal_claims, _attendance(t)))


def participation_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.participation_percentiles(audit.participation_with_region(t.meal_claims, _attendance(t)))


# ------------------------------------------------------------------- notices

#: The semester, a month, the weeks around the spring break, and one week.
PERIODS = [
    (dt.date(2024, 1, 8), dt.date(2024, 5, 31)),
    (dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
    (dt.date(2024, 3, 4), dt.date(2024, 3, 22)),
    (dt.date(2024, 4, 15), dt.date(2024, 4, 19)),
]


def participation_by_period(
    spark: SparkSession, tables_dir: str, periods: Sequence[tuple[dt.date, dt.date]] = PERIODS, summaries_dir: str | None = None
) -> DataFrame:
    """Participation quantiles per region and period, from daily summaries that are written first."""
    t = Tables(spark, tables_dir)
    daily = audit.participation_summaries(t.meal_claims, _attendance(t))
    return audit.participation_by_period(write_parquet(daily, summaries_dir or new_run_folder(spark, "participation_summaries")), periods)


def _issues(t: Tables) -> DataFrame:
    return audit.claim_audit(t.meal_claims, _attendance(t))


def issues_by_school(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notices.issues_by_school(_issues(Tables(spark, tables_dir)))


def notice_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notices.notice_routing(notices.issues_by_school(_issues(t)), t.staff_roster)


def unroutable_schools(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return notices.unroutable_schools(notices.issues_by_school(_issues(t)), t.staff_roster)


def campus_contact_ambiguity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    schools = _attendance(t).select("school_name").where(F.col("school_name").isNotNull()).distinct()
    return notices.campus_contact_ambiguity(schools, t.staff_roster)


def claim_notices(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rendered notices, also written as one HTML file per notice; no mail is sent."""
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "notices")
    issues = write_parquet(_issues(t), out + "/_issues")
    by_school = notices.issues_by_school(issues)
    routing = notices.notice_routing(by_school, t.staff_roster)
    result = write_parquet(notices.claim_notices(issues, routing, by_school, as_of), out + "/_table")
    write_documents(result, out + "/html").count()
    return result


def misspelt_campus_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cafeteria managers suggested for schools whose campus the roster spells differently."""
    t = Tables(spark, tables_dir)
    return contacts.misspelt_campus_contacts(_attendance(t), t.staff_roster)


def staff_at_notice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held each school's cafeteria manager job when its notices went out."""
    t = Tables(spark, tables_dir)
    return contacts.staff_at_notice(t.notice_log, history.staff_history(t.staff_roster))


def notice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school's notice beside that of the weekly run before."""
    return history.notice_history(Tables(spark, tables_dir).notice_log)


def site_mixups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-claims that the campus's other site could absorb."""
    t = Tables(spark, tables_dir)
    return followup.site_mixups(t.meal_claims, _attendance(t))


def weekly_run_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which weekly reviews flagged each claim, on the data known at the time."""
    t = Tables(spark, tables_dir)
    return followup.weekly_run_replay(t.meal_claims, t.attendance_feed)


# --------------------------------------------------------------------- sales

SEMESTER_START = dt.date(2024, 1, 1)
SEMESTER_END = dt.date(2024, 6, 30)


def _extract(t: Tables, start, end, region=None) -> DataFrame:
    return sales.sales_extract(
        t.bulk_sales, t.bulk_sale_lines, t.person_sales, t.person_sale_lines, t.schools, t.code_values,
        start, end, region,
    )


def sales_extract(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    start=SEMESTER_START,
    end=SEMESTER_END,
    region: str | None = None,
) -> DataFrame:
    """Reimbursable student meal sales for a date range, written as gzip-compressed CSV with a header."""
    sales.check_range(start, end)
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "sales_extract")
    rows = write_parquet(_extract(t, start, end, region), out + "/_table")
    write_delimited(rows, out + "/csv", compression="gzip")
    return rows


def sales_extract_region(
    spark: SparkSession,
    tables_dir: str,
    start=dt.date(2024, 4, 17),
    end=dt.date(2024, 4, 19),
    region: str | None = "hill",
) -> DataFrame:
    """The extract for one region over three school days."""
    sales.check_range(start, end)
    return _extract(Tables(spark, tables_dir), start, end, region)


def claims_from_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.claims_from_sales(_extract(Tables(spark, tables_dir), SEMESTER_START, SEMESTER_END))


def audit_from_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sold = sales.claims_from_sales(_extract(t, SEMESTER_START, SEMESTER_END))
    return sales.audit_from_sales(sold, _attendance(t))


def claims_sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sold = sales.claims_from_sales(_extract(t, SEMESTER_START, SEMESTER_END))
    return sales.claims_sales_reconciliation(audit.keyed_claims(t.meal_claims), sold)


def monthly_reimbursable_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_reimbursable_counts(_extract(Tables(spark, tables_dir), SEMESTER_START, SEMESTER_END))


def reimbursement_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reimbursement in cents per state, region and month, by meal tier."""
    t = Tables(spark, tables_dir)
    return reimbursement.reimbursement_amounts(_extract(t, SEMESTER_START, SEMESTER_END), t.reimbursement_rates)


def reimbursement_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meals and cents per campus, region, state and in all, by month and for the whole period."""
    t = Tables(spark, tables_dir)
    return reimbursement.reimbursement_subtotals(_extract(t, SEMESTER_START, SEMESTER_END), t.reimbursement_rates)


def late_sales_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meals and cents that arrived after their month had ended, beside those that were there in time."""
    t = Tables(spark, tables_dir)
    extract = _extract(t, SEMESTER_START, SEMESTER_END)
    return reimbursement.late_sales_restatement(extract, t.bulk_sales, t.person_sales, t.reimbursement_rates)


def serving_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and pace of each school's meal services."""
    return serving.serving_periods(Tables(spark, tables_dir).person_sales)


def meals_to_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meals that each campus can expect to serve in the week after the last sale."""
    days = serving.daily_meals(_extract(Tables(spark, tables_dir), SEMESTER_START, SEMESTER_END))
    return serving.meals_to_prepare(write_parquet(days, new_run_folder(spark, "daily_meals")))


def flagged_day_menu_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu item sales of each campus on the dates it is flagged for, to compare with its own counts."""
    t = Tables(spark, tables_dir)
    return followup.flagged_day_menu_sales(t.meal_claims, _attendance(t), _extract(t, SEMESTER_START, SEMESTER_END))


def menu_item_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu items by student meals served, per region and meal type."""
    return sales.menu_item_ranking(_extract(Tables(spark, tables_dir), SEMESTER_START, SEMESTER_END))


def items_sold_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs and triples of menu items that students take together."""
    baskets = sales.sale_baskets(_extract(Tables(spark, tables_dir), SEMESTER_START, SEMESTER_END))
    return sales.items_sold_together(write_parquet(baskets, new_run_folder(spark, "sale_baskets")))


def voided_person_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.voided_person_lines(t.person_sales, t.person_sale_lines)


def sales_site_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    causes = sales.extract_with_cause(
        t.bulk_sales, t.bulk_sale_lines, t.person_sales, t.person_sale_lines, t.schools, t.code_values,
        SEMESTER_START, SEMESTER_END,
    )
    return sales.sales_site_unknown(causes)


def orphan_sale_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.orphan_sale_lines(t.bulk_sales, t.bulk_sale_lines, t.person_sales, t.person_sale_lines)


# -------------------------------------------------------------------- access

def _sync(t: Tables, as_of: dt.datetime, with_exceptions: bool = False):
    exc = access.active_exceptions(t.role_exceptions, as_of) if with_exceptions else None
    return access.sync_access(
        t.app_users, t.role_grants, access.roster_requests(t.staff_roster), t.code_values, as_of, exc
    )


def _write_snapshots(spark: SparkSession, snaps, out_dir: str | None, job: str):
    out = out_dir or new_run_folder(spark, job)
    users = write_parquet(snaps.users, out + "/users")
    grants = write_parquet(snaps.grants, out + "/role_grants")
    return users, grants


def sync_access_users(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Next users snapshot after applying the roster; both snapshots are written as a new version."""
    users, _ = _write_snapshots(spark, _sync(Tables(spark, tables_dir), as_of), out_dir, "access_snapshot")
    return users


def sync_access_grants(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Next role grants snapshot after applying the roster; written as a new version."""
    _, grants = _write_snapshots(spark, _sync(Tables(spark, tables_dir), as_of), out_dir, "access_snapshot")
    return grants


def access_sync_changes(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Preview of what a sync would change, without writing anything."""
    t = Tables(spark, tables_dir)
    snaps = _sync(t, as_of)
    return access.access_sync_changes(t.app_users, t.role_grants, snaps.users, snaps.grants)


def sync_access_with_exceptions(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Grants snapshot when active role exceptions, not sticky Agent, decide roles."""
    _, grants = _write_snapshots(
        spark, _sync(Tables(spark, tables_dir), as_of, with_exceptions=True), out_dir, "access_snapshot_exceptions"
    )
    return grants


def user_access_lookup(spark: SparkSession, tables_dir: str, email: str | None = None) -> DataFrame:
    """What one person may do: accounts, grants and exceptions; by default of the first exception's address."""
    t = Tables(spark, tables_dir)
    if email is None:
        first = t.role_exceptions.orderBy("exception_id").select("email").first()
        email = first[0] if first else ""
    return access.user_access(email, t.app_users, t.role_grants, t.role_exceptions, t.code_values)


def access_review(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Accounts whose role neither their title nor an active exception explains."""
    t = Tables(spark, tables_dir)
    return access.access_review(t.app_users, t.role_grants, t.role_exceptions, t.code_values, as_of)


def staff_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held which job at which campus, from when to when."""
    return history.staff_history(Tables(spark, tables_dir).staff_roster)


def user_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return access.user_roles(t.app_users, t.role_grants, t.code_values)


def duplicate_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.duplicate_accounts(Tables(spark, tables_dir).app_users)


# -------------------------------------------------------------- weekly review

def feed_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _load_report(spark, t.attendance_feed, t.meal_claims, t.staff_roster)


def weekly_claim_review(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The whole weekly review, writing every deliverable under one new run folder.

    Writes ``attendance/`` (Parquet), ``clean_claims/`` (CSV with a header),
    ``issues/`` (Parquet), ``notices/`` (one HTML file per notified school) and
    ``load_report/`` (Parquet).  Inputs are only read.  Each stage reads the
    previous stage's written output, so nothing is computed twice.
    """
    t = Tables(spark, tables_dir)
    out = out_dir or new_run_folder(spark, "weekly_claim_review")
    attendance = write_parquet(att.prepare_attendance(t.attendance_feed), out + "/attendance")
    claims = write_parquet(audit.keyed_claims(t.meal_claims), out + "/_clean_claims")
    write_delimited(claims, out + "/clean_claims")
    issues = write_parquet(audit.claim_audit(t.meal_claims, attendance), out + "/issues")
    by_school = notices.issues_by_school(issues)
    routing = notices.notice_routing(by_school, t.staff_roster)
    rendered = write_parquet(notices.claim_notices(issues, routing, by_school, as_of), out + "/_notices")
    write_documents(rendered, out + "/notices").count()
    write_parquet(_load_report(spark, t.attendance_feed, t.meal_claims, t.staff_roster), out + "/load_report")
    sent = rendered.select("school_name", "file_name", F.lit(True).alias("_sent"))
    return by_school.join(sent, "school_name", "left").select(
        "school_name",
        "issue_count",
        F.coalesce(F.col("_sent"), F.lit(False)).alias("notified"),
        "file_name",
    )


def feed_arrival_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: rows received, late rows and days late."""
    return att.feed_arrival_latency(Tables(spark, tables_dir).attendance_feed)


def claim_resubmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim keys sent in more than one row."""
    return audit.claim_resubmissions(Tables(spark, tables_dir).meal_claims)
