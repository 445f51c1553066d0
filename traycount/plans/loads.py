"""Load report: rows and files received from each input, zeros included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The regional attendance feeds the programme expects every school day.
FEEDS = ("central", "coast", "bayou", "lakes", "plains")


def feed_load_report(
    spark: SparkSession,
    attendance_feed: DataFrame,
    meal_claims: DataFrame,
    staff_roster: DataFrame,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """One row per expected feed plus ``meal_claims`` and ``staff_roster``.

    Counts are partial aggregates, so the inputs are read once each; the
    expected-feed list is a handful of names and is broadcast.
    """
    expected = F.broadcast(spark.createDataFrame([(f,) for f in feeds], "input_name string"))
    per_feed = attendance_feed.groupBy(F.col("feed").alias("input_name")).agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("source_file").alias("file_count")
    )
    feeds_out = expected.join(per_feed, "input_name", "left").select(
        "input_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
    )
    claims_out = meal_claims.agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("source_file").alias("file_count")
    ).select(F.lit("meal_claims").alias("input_name"), "row_count", "file_count")
    roster_out = staff_roster.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("staff_roster").alias("input_name"), "row_count", F.lit(None).cast("long").alias("file_count")
    )
    return feeds_out.unionByName(claims_out).unionByName(roster_out)


FEED_LOAD_REPORT_SQL = """
WITH expected(input_name) AS (VALUES ('central'), ('coast'), ('bayou'), ('lakes'), ('plains'))
SELECT e.input_name, count(a.line_no) AS row_count, count(DISTINCT a.source_file) AS file_count
FROM expected e LEFT JOIN attendance_feed a ON a.feed = e.input_name GROUP BY e.input_name
UNION ALL
SELECT 'meal_claims', count(*), count(DISTINCT source_file) FROM meal_claims
UNION ALL
SELECT 'staff_roster', count(*), CAST(NULL AS BIGINT) FROM staff_roster"""
