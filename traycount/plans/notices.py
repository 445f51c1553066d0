"""Weekly claim review notices: group issues by school, route, render.

Routing finds the school's cafeteria manager (a roster contact whose campus
occurs in the school name) and its regional manager.  Contacts are reduced to
one row per lower-cased campus and per region before any join, so a campus
or region shared by many roster rows cannot blow up the match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traycount.functions.rules import CAMPUS_MANAGER_TITLE, REGIONAL_MANAGER_TITLE
from traycount.functions.text import html_escape, is_blank, number_text
from traycount.operators.first_match import first_per_key
from traycount.operators.substring_match import match_fragments

REVIEW_DAYS = 6  # the review week ends six days after its first issue
RESOLVE_DAYS = 7  # notices ask for resolution seven days after the run date
# Issues are concatenated in chunks of this many claim line numbers, then the
# chunks per school, so no single aggregation buffer holds a school's whole list.
BODY_CHUNK_LINES = 4096


def issues_by_school(issues: DataFrame) -> DataFrame:
    """One row per flagged school; region and start date come from its first issue in claim order."""
    return (
        issues.groupBy("school_name")
        .agg(
            F.min_by("region", "line_no").alias("region"),
            F.min_by("att_date", "line_no").alias("start_date"),
            F.count(F.lit(1)).alias("issue_count"),
            F.sum("meals_over").alias("meals_over_total"),
        )
        .select(
            "school_name",
            "region",
            "start_date",
            F.date_add("start_date", REVIEW_DAYS).alias("end_date"),
            "issue_count",
            "meals_over_total",
        )
    )


def campus_contacts(roster: DataFrame, title: str = CAMPUS_MANAGER_TITLE) -> DataFrame:
    """Cafeteria-manager contacts, one row per lower-cased campus (its smallest ``roster_seq``)."""
    rows = roster.where(F.col("job_title").contains(title) & F.col("campus").isNotNull()).select(
        F.lower("campus").alias("campus_key"), "roster_seq", "campus", "display_name", "email"
    )
    return first_per_key(rows, ["campus_key"], "roster_seq")


def regional_contacts(roster: DataFrame, title: str = REGIONAL_MANAGER_TITLE) -> DataFrame:
    """Regional-manager contacts, one row per exact region text (its smallest ``roster_seq``)."""
    rows = roster.where(F.col("job_title").contains(title) & F.col("region").isNotNull()).select(
        "region", "roster_seq", "display_name", "email"
    )
    return first_per_key(rows, ["region"], "roster_seq")


def campus_matches(schools: DataFrame, roster: DataFrame) -> DataFrame:
    """(school_name, campus contact) pairs where the contact's campus occurs in the name."""
    return match_fragments(schools.select("school_name"), "school_name", campus_contacts(roster), "campus_key")


def campus_manager_per_school(schools: DataFrame, roster: DataFrame) -> DataFrame:
    """The matching campus contact with the smallest ``roster_seq`` for each school."""
    m = campus_matches(schools, roster)
    return first_per_key(m, ["school_name"], "roster_seq", ["campus", "display_name", "email"])


def _routed(flagged: DataFrame, roster: DataFrame) -> DataFrame:
    campus = campus_manager_per_school(flagged, roster).select(
        "school_name",
        F.col("display_name").alias("c_name"),
        F.col("email").alias("c_email"),
        F.lit(True).alias("_campus_found"),
    )
    regional = regional_contacts(roster).select(
        "region",
        F.col("display_name").alias("r_name"),
        F.col("email").alias("r_email"),
        F.lit(True).alias("_regional_found"),
    )
    return flagged.join(campus, "school_name", "left").join(regional, "region", "left")


def notice_routing(flagged: DataFrame, roster: DataFrame) -> DataFrame:
    """Addressee and copy per flagged school; schools with neither manager are left out.

    ``flagged`` holds ``school_name`` and ``region`` (from ``issues_by_school``).
    """
    r = _routed(flagged, roster)
    found = F.coalesce(F.col("_campus_found"), F.lit(False))
    to_name = F.when(found & ~is_blank("c_name"), F.col("c_name")).otherwise(F.col("r_name"))
    to_email = F.when(found & ~is_blank("c_email"), F.col("c_email")).otherwise(F.col("r_email"))
    return r.where(F.col("_campus_found").isNotNull() | F.col("_regional_found").isNotNull()).select(
        "school_name",
        "region",
        to_name.alias("to_name"),
        to_email.alias("to_email"),
        F.col("r_name").alias("cc_name"),
        F.col("r_email").alias("cc_email"),
        found.alias("campus_manager_found"),
    )


def unroutable_schools(flagged: DataFrame, roster: DataFrame) -> DataFrame:
    """Flagged schools with neither a campus nor a regional manager."""
    r = _routed(flagged, roster)
    return r.where(F.col("_campus_found").isNull() & F.col("_regional_found").isNull()).select(
        "school_name", "region", "issue_count"
    )


def campus_contact_ambiguity(schools: DataFrame, roster: DataFrame) -> DataFrame:
    """Schools matched by two or more distinct campus texts, and the contact routing picks."""
    m = campus_matches(schools, roster)
    return (
        m.groupBy("school_name")
        .agg(
            F.count(F.lit(1)).alias("match_count"),
            F.min("roster_seq").alias("chosen_roster_seq"),
            F.min_by("campus", "roster_seq").alias("chosen_campus"),
        )
        .where(F.col("match_count") >= 2)
    )


def _cell(c: F.Column) -> F.Column:
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(c), F.lit("")), F.lit("</td>"))


def _issue_row_html(issues: DataFrame) -> DataFrame:
    cell = _cell
    row = F.concat(
        F.lit("<tr>"),
        cell(F.col("school_name")),
        cell(F.col("meal_type")),
        cell(F.date_format("att_date", "yyyy-MM-dd")),
        cell(number_text("total_meal_count")),
        cell(number_text("attendance")),
        cell(number_text("meals_over")),
        F.lit("</tr>\n"),
    )
    return issues.select("school_name", "line_no", F.coalesce(row, F.lit("<tr></tr>\n")).alias("row_html"))


def issue_tables(issues: DataFrame, chunk_lines: int = BODY_CHUNK_LINES) -> DataFrame:
    """Per school, all its issue rows as HTML table rows in claim ``line_no`` order."""
    rows = _issue_row_html(issues).withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines))
    chunks = rows.groupBy("school_name", "_chunk").agg(
        F.expr("listagg(row_html, '') WITHIN GROUP (ORDER BY line_no)").alias("rows_html")
    )
    return chunks.groupBy("school_name").agg(
        F.expr("listagg(rows_html, '') WITHIN GROUP (ORDER BY _chunk)").alias("rows_html")
    )


def _esc(c: str):
    return F.coalesce(html_escape(F.col(c)), F.lit(""))


def render_body(rows_html: str = "rows_html") -> F.Column:
    """The notice as an HTML document built from the routed school's columns."""
    cc_line = F.when(
        F.trim(F.col("cc_name")) != "",
        F.concat(F.lit("<p>Copy: "), _esc("cc_name"), F.lit("</p>\n")),
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit("<!DOCTYPE html>\n<html>\n<head><meta charset=\"utf-8\"><title>"),
        _esc("subject"),
        F.lit("</title></head>\n<body>\n<p>Hello "),
        _esc("to_name"),
        F.lit(",</p>\n<p>The meal claims below for "),
        _esc("school_name"),
        F.lit(" exceed the number of students present on the day. Please review each one and "
              "send a resolution by 8:00 A.M. on "),
        F.date_format("resolve_by", "yyyy-MM-dd"),
        F.lit(".</p>\n<table border=\"1\">\n<tr><th>School</th><th>Meal type</th><th>Date</th>"
              "<th>Claimed</th><th>Attendance</th><th>Meals over</th></tr>\n"),
        F.coalesce(F.col(rows_html), F.lit("")),
        F.lit("</table>\n<p>Next steps:</p>\n<ol>\n"
              "<li>Check the point-of-sale counts for each listed day.</li>\n"
              "<li>Compare them with the attendance taken that day.</li>\n"
              "<li>Correct the claim or record why it stands.</li>\n"
              "<li>Reply to this notice with the outcome.</li>\n</ol>\n"),
        cc_line,
        F.lit("</body>\n</html>\n"),
    )


def claim_notices(issues: DataFrame, routing: DataFrame, by_school: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One rendered notice per routed school: subject, deadline, body and file name."""
    resolve_by = F.date_add(F.lit(as_of.date()), RESOLVE_DAYS)
    base = routing.join(by_school.select("school_name", "start_date", "end_date"), "school_name").join(
        issue_tables(issues), "school_name", "left"
    )
    start_txt = F.date_format("start_date", "yyyy-MM-dd")
    end_txt = F.date_format("end_date", "yyyy-MM-dd")
    with_fields = base.select(
        "*",
        resolve_by.alias("resolve_by"),
        F.concat(F.lit("Weekly Claim Review "), F.col("school_name"), F.lit(" ("), start_txt, F.lit(" to "),
                 end_txt, F.lit(")")).alias("subject"),
        F.concat(F.lit("email_preview_"), F.col("school_name"), F.lit("_"), start_txt, F.lit(".html")).alias(
            "file_name"
        ),
    )
    return with_fields.select(
        "school_name",
        "region",
        "start_date",
        "end_date",
        "resolve_by",
        "to_name",
        "to_email",
        "cc_name",
        "cc_email",
        "subject",
        render_body().alias("body"),
        "file_name",
    )


# ------------------------------------------------------------ SQL of the results
# Plain SQL (DuckDB dialect) stating what the routing jobs return.

def _notice_ctes() -> str:
    from traycount.plans.audit import AUDIT_CTES

    return f"""{AUDIT_CTES},
by_school AS (
  SELECT school_name, arg_min(region, line_no) AS region, arg_min(att_date, line_no) AS start_date,
         CAST(arg_min(att_date, line_no) + INTERVAL 6 DAY AS DATE) AS end_date,
         count(*) AS issue_count, sum(meals_over) AS meals_over_total
  FROM (SELECT line_no, school_name, att_date, meals_over, coalesce(region, chr(0)) AS region FROM issues)
  GROUP BY school_name
),
by_school_fixed AS (
  SELECT school_name, CASE WHEN region = chr(0) THEN NULL ELSE region END AS region, start_date, end_date,
         issue_count, meals_over_total FROM by_school
),
campus_hit AS (
  SELECT f.school_name, c.display_name, c.email, c.roster_seq
  FROM by_school_fixed f JOIN staff_roster c
    ON contains(c.job_title, 'Cafeteria Manager') AND c.campus IS NOT NULL
   AND contains(lower(f.school_name), lower(c.campus))
  QUALIFY row_number() OVER (PARTITION BY f.school_name ORDER BY c.roster_seq) = 1
),
regional AS (
  SELECT region, display_name, email FROM staff_roster
  WHERE contains(job_title, 'Regional Manager') AND region IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY roster_seq) = 1
),
routed AS (
  SELECT f.*, h.school_name IS NOT NULL AS campus_found, r.region IS NOT NULL AS regional_found,
         h.display_name AS c_name, h.email AS c_email, r.display_name AS r_name, r.email AS r_email
  FROM by_school_fixed f LEFT JOIN campus_hit h ON f.school_name = h.school_name
  LEFT JOIN regional r ON f.region = r.region
)"""


NOTICE_CTES = _notice_ctes()

ISSUES_BY_SCHOOL_SQL = f"WITH {NOTICE_CTES}\nSELECT * FROM by_school_fixed"

NOTICE_ROUTING_SQL = f"""
WITH {NOTICE_CTES}
SELECT school_name, region,
       CASE WHEN campus_found AND NOT (c_name IS NULL OR regexp_full_match(c_name, '\\s*')) THEN c_name
            ELSE r_name END AS to_name,
       CASE WHEN campus_found AND NOT (c_email IS NULL OR regexp_full_match(c_email, '\\s*')) THEN c_email
            ELSE r_email END AS to_email,
       r_name AS cc_name, r_email AS cc_email, campus_found AS campus_manager_found
FROM routed WHERE campus_found OR regional_found"""

UNROUTABLE_SCHOOLS_SQL = f"""
WITH {NOTICE_CTES}
SELECT school_name, region, issue_count FROM routed WHERE NOT campus_found AND NOT regional_found"""

CAMPUS_CONTACT_AMBIGUITY_SQL = f"""
WITH {NOTICE_CTES},
names AS (SELECT DISTINCT school_name FROM prepared WHERE school_name IS NOT NULL),
hits AS (
  SELECT n.school_name, c.roster_seq, c.campus
  FROM names n JOIN staff_roster c
    ON contains(c.job_title, 'Cafeteria Manager') AND c.campus IS NOT NULL
   AND contains(lower(n.school_name), lower(c.campus))
)
SELECT school_name, count(DISTINCT lower(campus)) AS match_count, min(roster_seq) AS chosen_roster_seq,
       arg_min(campus, roster_seq) AS chosen_campus
FROM hits GROUP BY school_name HAVING count(DISTINCT lower(campus)) >= 2"""

WEEKLY_CLAIM_REVIEW_SQL = f"""
WITH {NOTICE_CTES}
SELECT school_name, issue_count, campus_found OR regional_found AS notified,
       CASE WHEN campus_found OR regional_found
            THEN 'email_preview_' || school_name || '_' || strftime(start_date, '%Y-%m-%d') || '.html' END AS file_name
FROM routed"""
