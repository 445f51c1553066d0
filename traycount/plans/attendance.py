"""Attendance: one clean table from the regional feeds, and checks on the feeds.

``prepare_attendance`` parses the dates, folds a split-reporting feed's middle
schools into their college prep, rounds that feed's absences and recomputes
attendance as membership minus absences.  The fold is a single aggregate over
the affected feed's rows only; every other row passes through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traycount.functions.dates import FEED_DATE_FORMATS, iso_date_text, parse_date
from traycount.functions.text import is_blank
from traycount.operators.broadcast import broadcast_if_small
from traycount.operators.first_match import first_per_key

ATTENDANCE_COLUMNS = ("line_no", "feed", "school_name", "att_date", "membership", "absences", "attendance")

# Feed that reports middle schools apart from their college prep, and whose
# absences come in half students.
SPLIT_FEED = "plains"
# Name endings of the rows folded together, and the ending of the merged name.
MEMBER_SUFFIXES = (" Middle School", " College Preparatory")
MERGED_SUFFIX = " College Preparatory"


def _absences(col: Column) -> Column:
    """NaN absences are treated as missing."""
    return F.nanvl(col, F.lit(None).cast("double"))


def parsed_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows with ``att_date`` as a date and NaN absences as null."""
    return feed.select(
        "line_no",
        "feed",
        "school_name",
        parse_date("att_date", FEED_DATE_FORMATS).alias("att_date"),
        "membership",
        _absences(F.col("absences")).alias("absences"),
    )


def _member_prefix(name: Column, suffixes: Sequence[str]) -> Column:
    expr = None
    for sfx in suffixes:
        cond = name.endswith(sfx)
        val = name.substr(F.lit(1), F.length(name) - len(sfx))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def tag_members(
    parsed: DataFrame, split_feed: str = SPLIT_FEED, member_suffixes: Sequence[str] = MEMBER_SUFFIXES
) -> DataFrame:
    """Parsed rows plus ``_prefix``: the name prefix of rows to fold, null for the others."""
    prefix = _member_prefix(F.col("school_name"), member_suffixes)
    return parsed.withColumn("_prefix", F.when(F.col("feed") == split_feed, prefix))


def reported_days(feed: DataFrame) -> DataFrame:
    """School, day and arrival of each feed row; folded members have the name of the school they are folded into."""
    prefix = F.when(F.col("feed") == SPLIT_FEED, _member_prefix(F.col("school_name"), MEMBER_SUFFIXES))
    school = F.coalesce(F.concat(prefix, F.lit(MERGED_SUFFIX)), "school_name")
    return feed.select(school.alias("school_name"), parse_date("att_date", FEED_DATE_FORMATS).alias("att_date"), "loaded_at")


def fold_members(members: DataFrame, split_feed: str = SPLIT_FEED, merged_suffix: str = MERGED_SUFFIX) -> DataFrame:
    """One row per name prefix and date: sums (missing values add 0), smallest ``line_no``."""
    return (
        members.where(F.col("_prefix").isNotNull() & F.col("att_date").isNotNull())
        .groupBy("_prefix", "att_date")
        .agg(
            F.min("line_no").alias("line_no"),
            F.coalesce(F.sum("membership"), F.lit(0)).cast("long").alias("membership"),
            F.coalesce(F.sum("absences"), F.lit(0.0)).alias("absences"),
        )
        .select(
            "line_no",
            F.lit(split_feed).alias("feed"),
            F.concat(F.col("_prefix"), F.lit(merged_suffix)).alias("school_name"),
            "att_date",
            "membership",
            "absences",
        )
    )


def finish_attendance(rows: DataFrame, rounded_feeds: Sequence[str] = (SPLIT_FEED,)) -> DataFrame:
    """Round the named feeds' absences half to even and recompute attendance."""
    absences = F.when(F.col("feed").isin(*rounded_feeds), F.bround("absences", 0)).otherwise(F.col("absences"))
    return rows.select(
        "line_no",
        "feed",
        "school_name",
        "att_date",
        "membership",
        absences.alias("absences"),
        (F.col("membership") - absences).cast("double").alias("attendance"),
    )


def prepare_attendance(
    feed: DataFrame,
    split_feed: str = SPLIT_FEED,
    member_suffixes: Sequence[str] = MEMBER_SUFFIXES,
    merged_suffix: str = MERGED_SUFFIX,
    rounded_feeds: Sequence[str] = (SPLIT_FEED,),
) -> DataFrame:
    """One attendance row per feed row, except folded members (one row per school and day).

    * Members: rows of ``split_feed`` whose name ends (case-sensitively) in one
      of ``member_suffixes``.  Those with a date become one row per name prefix
      and date named ``prefix + merged_suffix``; membership and absences are
      summed (missing values add 0), ``line_no`` is the smallest member's.
      Members without a date are dropped.
    * Absences of ``rounded_feeds`` are rounded half to even; null stays null.
    * ``attendance = membership - absences``; the stored figure is ignored and
      the result is never clamped.
    """
    rows = tag_members(parsed_feed_rows(feed), split_feed, member_suffixes)
    passthrough = rows.where(F.col("_prefix").isNull()).drop("_prefix")
    merged = fold_members(rows, split_feed, merged_suffix)
    return finish_attendance(passthrough.unionByName(merged), rounded_feeds)


def relabel_schools(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Give aliased schools their target name; ``aliases`` holds ``feed, source, target``.

    The alias list is a handful of rows per feed; it is broadcast after a size check.  Adds
    ``_aliased`` (true for rows whose name was listed, the target included
    when it lists itself as a source).
    """
    a = broadcast_if_small(aliases.select(
        F.col("feed").alias("_a_feed"), F.col("source").alias("_a_source"), F.col("target").alias("_a_target")
    ))
    j = rows.join(a, (rows["feed"] == a["_a_feed"]) & (rows["school_name"] == a["_a_source"]), "left")
    return j.select(
        *[F.coalesce(F.col("_a_target"), F.col(c)).alias(c) if c == "school_name" else F.col(c) for c in rows.columns],
        F.col("_a_target").isNotNull().alias("_aliased"),
    )


def prepare_attendance_with_aliases(
    feed: DataFrame, aliases: DataFrame, rounded_feeds: Sequence[str] = (SPLIT_FEED,)
) -> DataFrame:
    """Variant of ``prepare_attendance`` whose folding follows an explicit alias list.

    Aliased rows with a date are summed per target name and date (missing
    values add 0, smallest ``line_no``); aliased rows without a date are
    dropped; other rows pass through.  Rounding and attendance as in
    ``prepare_attendance``.
    """
    rows = relabel_schools(parsed_feed_rows(feed), aliases)
    passthrough = rows.where(~F.col("_aliased")).drop("_aliased")
    merged = (
        rows.where(F.col("_aliased") & F.col("att_date").isNotNull())
        .groupBy("feed", "school_name", "att_date")
        .agg(
            F.min("line_no").alias("line_no"),
            F.coalesce(F.sum("membership"), F.lit(0)).cast("long").alias("membership"),
            F.coalesce(F.sum("absences"), F.lit(0.0)).alias("absences"),
        )
    )
    return finish_attendance(passthrough.unionByName(merged), rounded_feeds)


def attendance_lookup(attendance: DataFrame) -> DataFrame:
    """The row each (school_name, att_date) lookup uses: the smallest ``line_no``.

    Output: ``school_name, att_date, att_line_no, attendance``.
    """
    keyed = attendance.where(F.col("school_name").isNotNull() & F.col("att_date").isNotNull())
    return first_per_key(keyed, ["school_name", "att_date"], "line_no", ["attendance"]).withColumnRenamed(
        "line_no", "att_line_no"
    )


def normalize_feed_dates(feed: DataFrame) -> DataFrame:
    """Feed rows unchanged except ``att_date``, rewritten as ``yyyy-MM-dd`` text (or null)."""
    return feed.select(
        "line_no",
        "feed",
        "school_name",
        iso_date_text(parse_date("att_date", FEED_DATE_FORMATS)).alias("att_date"),
        "membership",
        "absences",
        "attendance",
    )


# Reasons a feed row cannot give an attendance figure, in the order they are checked.
REJECT_REASONS = ("no_school", "bad_date", "no_membership", "no_absences", "negative")


def attendance_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows (before any merge) that fail a check, each with the first reason that applies."""
    date = parse_date("att_date", FEED_DATE_FORMATS)
    absences = _absences(F.col("absences"))
    reason = (
        F.when(is_blank("school_name"), F.lit("no_school"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(F.col("membership").isNull(), F.lit("no_membership"))
        .when(absences.isNull(), F.lit("no_absences"))
        .when(F.col("membership") - absences < 0, F.lit("negative"))
    )
    return feed.select(
        "line_no", "feed", "source_file", "school_name", "att_date", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def attendance_key_conflicts(feed: DataFrame) -> DataFrame:
    """School days (exact name, parsed date) sent by more than one raw feed row."""
    rows = parsed_feed_rows(feed).where(F.col("school_name").isNotNull() & F.col("att_date").isNotNull())
    return (
        rows.groupBy("school_name", "att_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("feed").alias("feed_count"),
            F.min("line_no").alias("first_line_no"),
            F.countDistinct(F.col("membership") - F.col("absences")).alias("value_count"),
        )
        .where(F.col("row_count") > 1)
    )


def average_daily_attendance(attendance: DataFrame) -> DataFrame:
    """Per school: days with attendance, mean attendance (ADA) and mean membership.

    The day row of a school and date is the lookup row (smallest ``line_no``).
    """
    keyed = attendance.where(F.col("school_name").isNotNull() & F.col("att_date").isNotNull())
    days = first_per_key(keyed, ["school_name", "att_date"], "line_no", ["attendance", "membership"])
    return days.groupBy("school_name").agg(
        F.count("attendance").alias("school_days"),
        F.avg("attendance").alias("ada"),
        F.avg("membership").cast("double").alias("mean_membership"),
    )


# ------------------------------------------------------------ SQL of the results
# Plain SQL (DuckDB dialect) stating what the attendance jobs return, over the
# tables registered as views under their own names.  Tests compare the Spark
# jobs with it.

def feed_date_sql(col: str) -> str:
    """SQL text parsing a feed date exactly as ``parse_date`` does (strict layouts)."""
    parts = [
        ("\\d{4}-\\d{2}-\\d{2}", "%Y-%m-%d"),
        ("\\d{1,2}/\\d{1,2}/\\d{4}", "%m/%d/%Y"),
        ("\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}", "%m/%d/%Y %H:%M"),
        ("\\d{1,2}/\\d{1,2}/\\d{4} \\d{1,2}:\\d{2}:\\d{2}", "%m/%d/%Y %H:%M:%S"),
    ]
    cases = [
        f"CASE WHEN regexp_full_match({col}, '{rx}') THEN CAST(try_strptime({col}, '{fmt}') AS DATE) END"
        for rx, fmt in parts
    ]
    return "coalesce(" + ", ".join(cases) + ")"


PREPARED_ATTENDANCE_CTE = f"""
parsed_feed AS (
  SELECT line_no, feed, school_name, {feed_date_sql('att_date')} AS att_date, membership,
         CASE WHEN isnan(absences) THEN NULL ELSE absences END AS absences,
         CASE WHEN feed = 'plains' AND suffix(school_name, ' Middle School')
                THEN left(school_name, length(school_name) - 14)
              WHEN feed = 'plains' AND suffix(school_name, ' College Preparatory')
                THEN left(school_name, length(school_name) - 20) END AS prefix
  FROM attendance_feed
),
folded AS (
  SELECT line_no, feed, school_name, att_date, membership, absences FROM parsed_feed WHERE prefix IS NULL
  UNION ALL
  SELECT min(line_no), 'plains', prefix || ' College Preparatory', att_date,
         CAST(coalesce(sum(membership), 0) AS BIGINT), CAST(coalesce(sum(absences), 0) AS DOUBLE)
  FROM parsed_feed WHERE prefix IS NOT NULL AND att_date IS NOT NULL GROUP BY prefix, att_date
),
rounded AS (
  SELECT line_no, feed, school_name, att_date, membership,
         CASE WHEN feed = 'plains' THEN round_even(absences, 0) ELSE absences END AS absences
  FROM folded
),
prepared AS (
  SELECT line_no, feed, school_name, att_date, membership, absences,
         CAST(membership - absences AS DOUBLE) AS attendance
  FROM rounded
),
lookup AS (
  SELECT school_name, att_date, line_no AS att_line_no, attendance, membership FROM prepared
  WHERE school_name IS NOT NULL AND att_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY school_name, att_date ORDER BY line_no) = 1
)"""

PREPARE_ATTENDANCE_SQL = f"WITH {PREPARED_ATTENDANCE_CTE}\nSELECT * FROM prepared"

NORMALIZE_FEED_DATES_SQL = f"""
SELECT line_no, feed, school_name, strftime({feed_date_sql('att_date')}, '%Y-%m-%d') AS att_date,
       membership, absences, attendance
FROM attendance_feed"""

ATTENDANCE_REJECTS_SQL = f"""
SELECT line_no, feed, source_file, school_name, att_date, reason FROM (
  SELECT *, CASE
      WHEN school_name IS NULL OR regexp_full_match(school_name, '\\s*') THEN 'no_school'
      WHEN {feed_date_sql('att_date')} IS NULL THEN 'bad_date'
      WHEN membership IS NULL THEN 'no_membership'
      WHEN absences IS NULL OR isnan(absences) THEN 'no_absences'
      WHEN membership - absences < 0 THEN 'negative' END AS reason
  FROM attendance_feed) WHERE reason IS NOT NULL"""

ATTENDANCE_KEY_CONFLICTS_SQL = f"""
WITH {PREPARED_ATTENDANCE_CTE}
SELECT school_name, att_date, count(*) AS row_count, count(DISTINCT feed) AS feed_count,
       min(line_no) AS first_line_no, count(DISTINCT membership - absences) AS value_count
FROM parsed_feed WHERE school_name IS NOT NULL AND att_date IS NOT NULL
GROUP BY school_name, att_date HAVING count(*) > 1"""

AVERAGE_DAILY_ATTENDANCE_SQL = f"""
WITH {PREPARED_ATTENDANCE_CTE}
SELECT school_name, count(attendance) AS school_days, avg(attendance) AS ada,
       CAST(avg(membership) AS DOUBLE) AS mean_membership
FROM lookup GROUP BY school_name"""


LATE_AFTER_DAYS = 1  # a feed row is late when it arrives more than a day after its school day


def feed_arrival_latency(feed: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per feed: how many rows arrived, how many were late and by how many days.

    Days late is the UTC arrival date minus the parsed school day; rows
    without a usable date count in ``row_count`` only.
    """
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))  # UTC day
    days = F.datediff(arrival_day, parse_date("att_date", FEED_DATE_FORMATS))
    return (
        feed.select("feed", days.alias("days"))
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("days").alias("dated_rows"),
            F.count(F.when(F.col("days") > late_after_days, F.lit(1))).alias("late_rows"),
            F.max("days").cast("long").alias("max_days_late"),
            F.avg("days").alias("mean_days_late"),
        )
    )


FEED_ARRIVAL_LATENCY_SQL = f"""
SELECT feed, count(*) AS row_count, count(days) AS dated_rows,
       count(CASE WHEN days > {LATE_AFTER_DAYS} THEN 1 END) AS late_rows,
       CAST(max(days) AS BIGINT) AS max_days_late, avg(days) AS mean_days_late
FROM (SELECT feed, date_diff('day', {feed_date_sql('att_date')}, CAST(timezone('UTC', loaded_at) AS DATE)) AS days
      FROM attendance_feed)
GROUP BY feed"""
