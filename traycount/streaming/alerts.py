"""Alerts for claims whose attendance is overdue, while claims and feeds arrive.

A batch appends its claims and its reported days to tables. Claims are partitioned by the day on which
their wait ends, reported days by month. Once both inputs have gone past that end, no report in time
can come any more, so the batch that brings them there looks up the claim, once, and writes the alert.
Each batch thus reads the claims that fall due and the reports of their months, however much is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from traycount.functions.dates import parse_date
from traycount.functions.text import school_key
from traycount.operators.hot_keys import join_hot_keys
from traycount.plans.attendance import MEMBER_SUFFIXES, MERGED_SUFFIX, SPLIT_FEED, feed_date_sql, reported_days
from traycount.plans.audit import CLAIM_DATE_FORMATS, claim_date_sql
from traycount.streaming.appended import append_batch, checkpoint_of, last_write, read_appended

#: Days that a claim waits for its attendance.
WAIT_DAYS = 14
ALERTS = "line_no long, school_name string, region string, sale_date date, loaded_at timestamp, overdue_at timestamp"
CLAIMS = f"{ALERTS}, due_day long"
REPORTS = "school_name string, sale_date date, loaded_at timestamp, month date"
#: Latest arrivals of a batch, in microseconds since 1970.
ARRIVED = "claims long, reports long"
_DAY = 86_400_000_000


def tag_inputs(claims: DataFrame, feed: DataFrame) -> DataFrame:
    """One stream of claims and reported days; ``is_claim`` tells them apart."""
    keyed = claims.select(
        F.lit(True).alias("is_claim"), "line_no", school_key("campus", "site").alias("school_name"), "region", parse_date("sale_date", CLAIM_DATE_FORMATS).alias("sale_date"), "loaded_at"
    )
    days = reported_days(feed).withColumnRenamed("att_date", "sale_date").withColumn("is_claim", F.lit(False))
    return keyed.unionByName(days, allowMissingColumns=True)


def _passed(arrived: DataFrame) -> int | None:
    """The time that both inputs have reached; None while one of them has no rows."""
    latest = tuple(arrived.agg(F.max("claims"), F.max("reports")).first())
    return None if None in latest else min(latest)


def alert_batch(batch: DataFrame, batch_id: int, root: str, wait_days: int = WAIT_DAYS) -> None:
    """Append a batch of ``tag_inputs`` to the tables under ``root``, with the alerts that are due by its end."""
    spark = batch.sparkSession
    keyed = batch.where("school_name is not null and sale_date is not null")
    claims = keyed.where("is_claim").withColumn("overdue_at", F.expr(f"loaded_at + INTERVAL {wait_days} DAYS")).drop("is_claim")
    reports = keyed.where("not is_claim").select("school_name", "sale_date", "loaded_at")
    append_batch(claims.withColumn("due_day", F.floor(F.unix_micros("overdue_at") / _DAY)), f"{root}/claims", batch_id, "due_day")
    append_batch(reports.withColumn("month", F.trunc("sale_date", "month")), f"{root}/reports", batch_id, "month")
    # Rows without a school or a date show how far their input has come, too.
    arrived = batch.agg(*[F.max(F.when(of, F.unix_micros("loaded_at"))).alias(name) for name, of in (("claims", F.col("is_claim")), ("reports", ~F.col("is_claim")))])
    append_batch(arrived, f"{root}/arrived", batch_id)

    seen = read_appended(spark, f"{root}/arrived", ARRIVED)
    before, now = (_passed(seen.where(F.col("batch_id") < end)) for end in (batch_id, batch_id + 1))
    stored = read_appended(spark, f"{root}/claims", CLAIMS)
    falls_due = F.lit(False) if now is None else (F.col("due_day") <= now // _DAY) & (F.unix_micros("overdue_at") < now)
    if before is not None:
        falls_due &= (F.col("due_day") >= before // _DAY) & (F.unix_micros("overdue_at") >= before)
    waited = stored.where(falls_due)
    due = last_write(waited, "batch_id").drop("due_day")
    # Months are few, and as literals they let the scan skip the others.
    months = [m for (m,) in waited.select(F.trunc("sale_date", "month")).distinct().collect()]
    first = read_appended(spark, f"{root}/reports", REPORTS).where(F.col("month").isin(months)).groupBy("school_name", "sale_date").agg(F.min("loaded_at").alias("reported_at"))
    late = join_hot_keys(due, first, ["school_name", "sale_date"], "left").where("reported_at is null or reported_at > overdue_at")
    append_batch(late.drop("reported_at"), f"{root}/alerts", batch_id)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts written by ``start_late_attendance_alerts``."""
    names = [c.split()[0] for c in ALERTS.split(", ")]
    return last_write(read_appended(spark, f"{root}/alerts", ALERTS), "batch_id").select(*names)


def start_late_attendance_alerts(claims: DataFrame, feed: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append alerts under ``root`` for claims without attendance ``WAIT_DAYS`` after they came.

    Both are streams whose rows arrive in order of ``loaded_at``. Attendance may come any time before its claim.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            alert_batch(batch, batch_id, root)
        finally:
            batch.unpersist()

    writer = tag_inputs(claims, feed).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_of(root))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


LATE_ATTENDANCE_ALERTS_SQL = rf"""
WITH claims AS (
  SELECT line_no, campus || ' ' || site AS school_name, region, {claim_date_sql('sale_date')} AS sale_date,
         CAST(loaded_at AS TIMESTAMP) AS loaded_at, CAST(loaded_at AS TIMESTAMP) + INTERVAL {WAIT_DAYS} DAY AS overdue_at
  FROM meal_claims
), days AS (
  SELECT CASE WHEN feed = '{SPLIT_FEED}' THEN regexp_replace(school_name, '({"|".join(MEMBER_SUFFIXES)})\z', '{MERGED_SUFFIX}') ELSE school_name END AS school_name,
         {feed_date_sql('att_date')} AS att_date, CAST(loaded_at AS TIMESTAMP) AS loaded_at
  FROM attendance_feed
)
SELECT * FROM claims c WHERE school_name IS NOT NULL AND sale_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM days d WHERE d.school_name = c.school_name AND d.att_date = c.sale_date AND d.loaded_at <= c.overdue_at)
  AND overdue_at < (SELECT max(loaded_at) FROM days) AND overdue_at < (SELECT max(loaded_at) FROM claims)"""
