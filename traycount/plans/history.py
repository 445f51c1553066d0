"""Histories: schools noticed week after week, and who held which job when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traycount.functions.text import is_blank

#: Roster records, by range of ``roster_seq``, of one address that one task puts in order.
PART_RECORDS = 1_000_000
HELD = ["display_name", "campus", "region", "job_title"]


def notice_history(notice_log: DataFrame) -> DataFrame:
    """Each school's notice of a weekly run beside its notice of the run before.

    A run is a week, from Monday, in which any school had a notice. A school's
    last notice in it counts. ``runs_in_row`` is how many runs in a row, up to this
    one, the school had a notice.
    """
    rows = notice_log.where(F.col("school_name").isNotNull() & F.col("run_date").isNotNull()).withColumn("run_week", F.trunc("run_date", "week"))
    noticed = rows.groupBy("school_name", "run_week").agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by(F.struct("recipient", "outcome"), "notice_id").alias("last")
    )
    # One row per week of the calendar, so numbering and broadcasting them stays cheap.
    runs = rows.select("run_week").distinct().withColumn("run", F.row_number().over(Window.orderBy("run_week")))
    by_school = Window.partitionBy("school_name").orderBy("run")
    numbered = (
        noticed.join(F.broadcast(runs), "run_week")
        .withColumn("before", F.when(F.lag("run").over(by_school) == F.col("run") - 1, F.lag("last").over(by_school)))
        .withColumn("streak", F.col("run") - F.row_number().over(by_school))
    )
    return numbered.select(
        "school_name",
        "run_week",
        "attempts",
        "last.recipient",
        "last.outcome",
        F.col("before.recipient").alias("previous_recipient"),
        F.col("before.outcome").alias("previous_outcome"),
        F.row_number().over(Window.partitionBy("school_name", "streak").orderBy("run")).cast("long").alias("runs_in_row"),
    )


def staff_history(roster: DataFrame, part_records: int = PART_RECORDS) -> DataFrame:
    """Dated versions of each address: a new one begins whenever name, campus, region or title changes.

    An address's records are compared in parts of limited size; what a part needs
    from its neighbours is one row per part. An address with very many records is
    thus never put in order as a whole.
    """
    part = ["email_key", "part"]
    in_part, of_address = Window.partitionBy(*part).orderBy("roster_seq"), Window.partitionBy("email_key").orderBy("part")
    records = roster.where(~is_blank("email")).select(
        F.lower("email").alias("email_key"), F.floor(F.col("roster_seq") / part_records).alias("part"), "roster_seq", "sent_at", F.struct(*HELD).alias("held")
    )
    carried = records.groupBy(*part).agg(F.max_by("held", "roster_seq").alias("held")).select(*part, F.lag("held").over(of_address).alias("carried"))
    starts = (
        records.withColumn("previous", F.lag("held").over(in_part)).join(carried, part)
        .where(~F.coalesce("previous", "carried").eqNullSafe(F.col("held")))
        .select(*part, "roster_seq", "sent_at", "held")
    )
    neighbours = starts.groupBy(*part).agg(F.count(F.lit(1)).alias("n"), F.min_by("sent_at", "roster_seq").alias("first")).select(
        *part,
        F.coalesce(F.sum("n").over(of_address.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lead("first").over(of_address).alias("following"),
    )
    return (
        starts.withColumn("place", F.row_number().over(in_part)).withColumn("next", F.lead("sent_at").over(in_part))
        .join(neighbours, part)
        .select(
            "email_key",
            (F.col("earlier") + F.col("place")).alias("version_no"),
            *[f"held.{c}" for c in HELD],
            F.col("sent_at").alias("valid_from"),
            F.coalesce("next", "following").alias("valid_to"),
        )
    )


# ------------------------------------------------------------------ plain SQL

NOTICE_HISTORY_SQL = """
WITH kept AS (
  SELECT *, CAST(date_trunc('week', run_date) AS DATE) AS run_week
  FROM notice_log WHERE school_name IS NOT NULL AND run_date IS NOT NULL
), runs AS (
  SELECT run_week, row_number() OVER (ORDER BY run_week) AS run FROM (SELECT DISTINCT run_week FROM kept)
), counted AS (
  SELECT school_name, run_week, run, count(*) AS attempts, max(notice_id) AS notice_id
  FROM kept JOIN runs USING (run_week) GROUP BY ALL
), noticed AS (
  SELECT c.*, n.recipient, n.outcome FROM counted c JOIN notice_log n USING (notice_id)
), breaks AS (
  SELECT a.school_name, a.run FROM noticed a
  WHERE NOT EXISTS (SELECT 1 FROM noticed b WHERE b.school_name = a.school_name AND b.run = a.run - 1)
)
SELECT a.school_name, a.run_week, a.attempts, a.recipient, a.outcome,
       b.recipient AS previous_recipient, b.outcome AS previous_outcome,
       a.run + 1 - (SELECT max(k.run) FROM breaks k WHERE k.school_name = a.school_name AND k.run <= a.run) AS runs_in_row
FROM noticed a LEFT JOIN noticed b ON b.school_name = a.school_name AND b.run = a.run - 1
"""

STAFF_HISTORY_SQL = r"""
WITH records AS (
  SELECT lower(email) AS email_key, * FROM staff_roster WHERE regexp_matches(email, '\S')
), compared AS (
  SELECT *, lag(roster_seq) OVER w IS NULL
    OR display_name IS DISTINCT FROM lag(display_name) OVER w OR campus IS DISTINCT FROM lag(campus) OVER w
    OR region IS DISTINCT FROM lag(region) OVER w OR job_title IS DISTINCT FROM lag(job_title) OVER w AS begins
  FROM records WINDOW w AS (PARTITION BY email_key ORDER BY roster_seq)
)
SELECT email_key, row_number() OVER v AS version_no, display_name, campus, region, job_title,
       CAST(sent_at AS TIMESTAMP) AS valid_from, CAST(lead(sent_at) OVER v AS TIMESTAMP) AS valid_to
FROM compared WHERE begins WINDOW v AS (PARTITION BY email_key ORDER BY roster_seq)
"""
