"""Claim audit: compare each claimed meal count with the students present that day.

A claim is keyed by ``campus + ' ' + site`` and its parsed sale date and looked
up in the attendance table, where the row with the smallest ``line_no`` wins.
The lookup side is first reduced to one row per key (an aggregate with
map-side combine), so the join never multiplies claims. AQE turns the join into a
broadcast when it measures the lookup as small; otherwise it splits a school
day that holds many claims over several tasks (``operators.hot_keys``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traycount.functions.dates import CLAIM_DATE_FORMATS, parse_date, week_start
from traycount.functions.text import school_key
from traycount.operators.hot_keys import join_hot_keys
from traycount.plans.attendance import attendance_lookup

ISSUE_COLUMNS = (
    "line_no",
    "school_name",
    "region",
    "att_date",
    "meal_type",
    "total_meal_count",
    "attendance",
    "meals_over",
)


def keyed_claims(claims: DataFrame) -> DataFrame:
    """Claims with their school key and parsed date, the five columns the audit keeps.

    Output: ``line_no, school_name, region, sale_date, meal_type, total_meal_count``.
    Nothing is trimmed; repeats stay.
    """
    return claims.select(
        "line_no",
        school_key("campus", "site").alias("school_name"),
        "region",
        parse_date("sale_date", CLAIM_DATE_FORMATS).alias("sale_date"),
        "meal_type",
        "total_meal_count",
    )


def match_attendance(keyed: DataFrame, attendance: DataFrame) -> DataFrame:
    """Keyed claims with the attendance of their school and day; claims without it go."""
    lookup = attendance_lookup(attendance).select("school_name", F.col("att_date").alias("sale_date"), "attendance")
    return join_hot_keys(keyed, lookup, ["school_name", "sale_date"]).select(
        "line_no", "school_name", "region", F.col("sale_date").alias("att_date"), "meal_type", "total_meal_count", "attendance"
    )


def matched_claims(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """Keyed claims that find their attendance row, with that row's attendance."""
    keyed = keyed_claims(claims).where(F.col("school_name").isNotNull() & F.col("sale_date").isNotNull())
    return match_attendance(keyed, attendance)


def over_claims(matched: DataFrame) -> DataFrame:
    """Claims strictly above attendance, with ``meals_over``; nulls are never issues."""
    return matched.where(F.col("total_meal_count") > F.col("attendance")).select(
        *ISSUE_COLUMNS[:-1], (F.col("total_meal_count") - F.col("attendance")).alias("meals_over")
    )


def claim_audit(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every claim row that claims more meals than students present; one row per claim row.

    Repeated rows and meal types are judged one by one, never summed.
    """
    return over_claims(matched_claims(claims, attendance))


def unmatched_claims(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """Claim rows the audit cannot compare, with the first reason that applies.

    Rows without a key or date are classified without any join, so a mass of
    null keys never lands in one shuffle partition.
    """
    keyed = keyed_claims(claims)
    reason = F.when(F.col("school_name").isNull(), F.lit("no_school")).when(
        F.col("sale_date").isNull(), F.lit("bad_date")
    )
    early = keyed.select("line_no", "school_name", "sale_date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    dated = keyed.where(F.col("school_name").isNotNull() & F.col("sale_date").isNotNull())
    keys = attendance_lookup(attendance).select(
        "school_name", F.col("att_date").alias("sale_date")
    )
    missing = join_hot_keys(dated, keys, ["school_name", "sale_date"], "left_anti").select(
        "line_no", "school_name", "sale_date", F.lit("no_attendance").alias("reason")
    )
    return early.unionByName(missing)


def daily_participation(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """Each matched claim's share of present students fed (null when undefined)."""
    m = matched_claims(claims, attendance)
    rate = F.when(F.col("attendance") != 0, F.col("total_meal_count") / F.col("attendance"))
    return m.select(
        "line_no",
        "school_name",
        "att_date",
        "meal_type",
        "total_meal_count",
        "attendance",
        rate.alias("participation_rate"),
    )


def over_claim_weekly_summary(issues: DataFrame) -> DataFrame:
    """Issues per claim region and school week (Monday start)."""
    return (
        issues.withColumn("week_start", week_start("att_date"))
        .groupBy("region", "week_start")
        .agg(
            F.count(F.lit(1)).alias("issue_count"),
            F.countDistinct("school_name").alias("school_count"),
            F.sum("meals_over").alias("meals_over_total"),
        )
    )


def participation_percentiles(rates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of participation per claim region.

    ``rates`` holds ``region`` and ``participation_rate``.  ``percentile_approx``
    keeps a bounded sketch per group (rank error about 1/accuracy), so a region
    holding most rows costs no more memory than a small one.
    """
    rows = rates.where(F.col("participation_rate").isNotNull())
    q = F.percentile_approx("participation_rate", [0.5, 0.9], accuracy)
    return rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def participation_with_region(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """``daily_participation`` rows plus the claim's raw region text."""
    m = matched_claims(claims, attendance)
    rate = F.when(F.col("attendance") != 0, F.col("total_meal_count") / F.col("attendance"))
    return m.select("line_no", "region", rate.alias("participation_rate"))


#: Size of a stored quantile sketch; ranks are off by under one in a hundred, also after sketches are merged.
SKETCH_SIZE = 1000


def participation_summaries(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """One quantile sketch of the participation rates of each claim region and day."""
    rate = F.when(F.col("attendance") != 0, F.col("total_meal_count") / F.col("attendance"))
    rates = matched_claims(claims, attendance).select("region", "att_date", rate.alias("rate")).where("rate is not null")
    return rates.groupBy("region", "att_date").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("rate", SKETCH_SIZE).alias("sketch"))


def participation_by_period(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Median and 90th percentile of participation per region for each period, both ends included.

    Only the daily ``summaries`` are read. Periods may overlap; a region without rates in a period has no row.
    """
    spans = summaries.sparkSession.createDataFrame(list(periods), "date_from date, date_to date")
    within = F.col("att_date").between(F.col("date_from"), F.col("date_to"))
    merged = summaries.join(F.broadcast(spans), within).groupBy("date_from", "date_to", "region").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("date_from", "date_to", "region", "n", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


# ------------------------------------------------------------ SQL of the results
# Plain SQL (DuckDB dialect) stating what the audit jobs return.

def claim_date_sql(col: str) -> str:
    """SQL text parsing a claim date as ``parse_date`` with the claim layouts does."""
    return (
        f"coalesce(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({col}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)"
    )


def _audit_ctes() -> str:
    from traycount.plans.attendance import PREPARED_ATTENDANCE_CTE

    return f"""{PREPARED_ATTENDANCE_CTE},
keyed_claims AS (
  SELECT line_no, campus || ' ' || site AS school_name, region, {claim_date_sql('sale_date')} AS sale_date,
         meal_type, total_meal_count
  FROM meal_claims
),
matched AS (
  SELECT c.line_no, c.school_name, c.region, l.att_date, c.meal_type, c.total_meal_count, l.attendance
  FROM keyed_claims c JOIN lookup l ON c.school_name = l.school_name AND c.sale_date = l.att_date
),
issues AS (
  SELECT *, total_meal_count - attendance AS meals_over FROM matched WHERE total_meal_count > attendance
)"""


AUDIT_CTES = _audit_ctes()

CLAIM_AUDIT_SQL = f"WITH {AUDIT_CTES}\nSELECT * FROM issues"

CLEAN_CLAIMS_EXPORT_SQL = f"WITH {AUDIT_CTES}\nSELECT * FROM keyed_claims"

UNMATCHED_CLAIMS_SQL = f"""
WITH {AUDIT_CTES}
SELECT line_no, school_name, sale_date, reason FROM (
  SELECT c.line_no, c.school_name, c.sale_date,
         CASE WHEN c.school_name IS NULL THEN 'no_school'
              WHEN c.sale_date IS NULL THEN 'bad_date'
              WHEN NOT EXISTS (SELECT 1 FROM lookup l WHERE l.school_name = c.school_name
                               AND l.att_date = c.sale_date) THEN 'no_attendance' END AS reason
  FROM keyed_claims c) WHERE reason IS NOT NULL"""

DAILY_PARTICIPATION_SQL = f"""
WITH {AUDIT_CTES}
SELECT line_no, school_name, att_date, meal_type, total_meal_count, attendance,
       CASE WHEN attendance <> 0 THEN total_meal_count / attendance END AS participation_rate
FROM matched"""

OVER_CLAIM_WEEKLY_SUMMARY_SQL = f"""
WITH {AUDIT_CTES}
SELECT region, CAST(date_trunc('week', att_date) AS DATE) AS week_start, count(*) AS issue_count,
       count(DISTINCT school_name) AS school_count, sum(meals_over) AS meals_over_total
FROM issues GROUP BY region, week_start"""


def _spelling(name: str) -> Column:
    """A school name without the differences people make when typing it."""
    words = F.regexp_replace(F.trim(F.lower(name)), " +", " ")
    return F.regexp_replace(words, r"college prep\z", "college preparatory")


def school_name_repairs(claims: DataFrame, attendance: DataFrame) -> DataFrame:
    """Claim schools that no attendance row names, but one does in another spelling.

    Case, extra spaces and a short "College Prep" are ignored. Of several such
    attendance schools the one with most rows is suggested, then the first by name.
    """
    known = attendance.where("school_name is not null").groupBy("school_name").agg(F.count(F.lit(1)).alias("attendance_rows"))
    best = known.groupBy(_spelling("school_name").alias("_spelling")).agg(
        F.min(F.struct((-F.col("attendance_rows")).alias("n"), "school_name")).alias("_best")
    )
    claimed = claims.groupBy(school_key("campus", "site").alias("claim_name")).agg(F.count(F.lit(1)).alias("claim_rows"))
    unknown = claimed.where("claim_name is not null").join(known, F.col("claim_name") == F.col("school_name"), "left_anti")
    return unknown.withColumn("_spelling", _spelling("claim_name")).join(best, "_spelling").select(
        "claim_name", F.col("_best.school_name").alias("suggested_name"), (-F.col("_best.n")).alias("attendance_rows"), "claim_rows"
    )


SCHOOL_NAME_REPAIRS_SQL = rf"""
WITH {AUDIT_CTES},
known AS (SELECT school_name, count(*) AS n FROM prepared WHERE school_name IS NOT NULL GROUP BY school_name),
claimed AS (SELECT school_name AS claim_name, count(*) AS claim_rows FROM keyed_claims WHERE school_name IS NOT NULL GROUP BY ALL)
SELECT claim_name, k.school_name, k.n, claim_rows FROM claimed c JOIN known k
  ON regexp_replace(regexp_replace(trim(lower(claim_name)), ' +', ' ', 'g'), 'college prep\z', 'college preparatory')
   = regexp_replace(regexp_replace(trim(lower(k.school_name)), ' +', ' ', 'g'), 'college prep\z', 'college preparatory')
WHERE claim_name NOT IN (SELECT school_name FROM known)
QUALIFY row_number() OVER (PARTITION BY claim_name ORDER BY k.n DESC, k.school_name) = 1"""


def claim_resubmissions(claims: DataFrame) -> DataFrame:
    """Claim keys (school, day, lower-cased meal type) sent in more than one row.

    Each row is audited on its own, so a re-sent claim with other counts can
    raise a second issue; this lists such keys with the number of rows, files
    and distinct counts, and the first row in arrival order.
    """
    keyed = claims.select(
        school_key("campus", "site").alias("school_name"),
        parse_date("sale_date", CLAIM_DATE_FORMATS).alias("sale_date"),
        F.lower("meal_type").alias("meal_type"),
        "line_no",
        "source_file",
        "total_meal_count",
    )
    return (
        keyed.where(F.col("school_name").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("school_name", "sale_date", "meal_type")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("source_file").alias("file_count"),
            F.countDistinct("total_meal_count").alias("count_values"),
            F.min("line_no").alias("first_line_no"),
        )
        .where(F.col("row_count") > 1)
    )


CLAIM_RESUBMISSIONS_SQL = f"""
SELECT campus || ' ' || site AS school_name, {claim_date_sql('sale_date')} AS sale_date, lower(meal_type) AS meal_type,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count,
       count(DISTINCT total_meal_count) AS count_values, min(line_no) AS first_line_no
FROM meal_claims WHERE campus || ' ' || site IS NOT NULL AND {claim_date_sql('sale_date')} IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""
