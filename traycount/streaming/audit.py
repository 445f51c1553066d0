"""Claim audit as a stream: issues stay current as claims and attendance arrive.

Claims and attendance rows come in one stream (a union of the two inputs). A batch appends
both to their tables and audits anew every date it touched: issues of a date depend only on
that date's claims and attendance. So a claim that arrives before its attendance row, or whose
verdict changes when a folded attendance row gains members, is settled when the later row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from traycount.plans.attendance import parsed_feed_rows, tag_members
from traycount.plans.audit import CLAIM_AUDIT_SQL, ISSUE_COLUMNS, keyed_claims, match_attendance, over_claims
from traycount.sources.tables import SCHEMAS
from traycount.streaming.appended import append_batch, checkpoint_of, last_write, read_appended
from traycount.streaming.attendance import FEED_ROWS, attendance_of

CLAIMS = "line_no long, school_name string, region string, sale_date date, meal_type string, total_meal_count long"
ISSUES = (
    "line_no long, school_name string, region string, att_date date, meal_type string, "
    "total_meal_count long, attendance double, meals_over double"
)


def tag_inputs(attendance_stream: DataFrame, claims_stream: DataFrame) -> DataFrame:
    """One stream of both inputs; ``_input`` tells them apart."""
    feed, claims = attendance_stream.withColumn("_input", F.lit("attendance")), claims_stream.withColumn("_input", F.lit("claims"))
    return feed.unionByName(claims, allowMissingColumns=True)


def audit_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Append a batch of ``tag_inputs`` to the tables under ``root``, with the issues of all dates it touches."""
    spark = batch.sparkSession
    feed = tag_members(parsed_feed_rows(batch.where("_input = 'attendance'").select(SCHEMAS["attendance_feed"].names))).where("att_date is not null")
    claims = keyed_claims(batch.where("_input = 'claims'").select(SCHEMAS["meal_claims"].names)).where("school_name is not null and sale_date is not null")
    append_batch(feed, f"{root}/feed_rows", batch_id)
    append_batch(claims, f"{root}/claims", batch_id)

    # Dates are few, and as literals they let the scans skip files of other dates.
    dates = [d for (d,) in feed.select("att_date").union(claims.select("sale_date")).distinct().collect()]
    known_feed = last_write(read_appended(spark, f"{root}/feed_rows", FEED_ROWS).where(F.col("att_date").isin(dates)), "batch_id")
    known_claims = last_write(read_appended(spark, f"{root}/claims", CLAIMS).where(F.col("sale_date").isin(dates)), "batch_id")
    issues = over_claims(match_attendance(known_claims, attendance_of(known_feed)))
    # A date without issues gets a row of nulls, which takes the place of issues found earlier.
    touched = spark.createDataFrame([(d,) for d in dates], "att_date date")
    append_batch(touched.join(issues, "att_date", "left"), f"{root}/issues", batch_id)


def read_issues(spark: SparkSession, root: str) -> DataFrame:
    """The issues table written by ``start_claim_audit_stream``."""
    return last_write(read_appended(spark, f"{root}/issues", ISSUES), "att_date").where("meals_over is not null").select(*ISSUE_COLUMNS)


def start_claim_audit_stream(attendance_stream: DataFrame, claims_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the issues table under ``root`` equal to the audit of everything read so far."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            audit_batch(batch, batch_id, root)
        finally:
            batch.unpersist()

    writer = tag_inputs(attendance_stream, claims_stream).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_of(root))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# Once both inputs have been read, the streamed issues equal the batch audit.
CLAIM_AUDIT_STREAM_SQL = CLAIM_AUDIT_SQL
