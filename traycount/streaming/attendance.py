"""Attendance ingest as a stream: feed files become the attendance table as they arrive.

Spark's Parquet sink appends each parsed feed row exactly once. Rows of schools that are folded
into one stay apart in the files and are summed when the table is read, so it doesn't matter
in which order or batch they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.query import StreamingQuery

from traycount.plans.attendance import PREPARE_ATTENDANCE_SQL, finish_attendance, fold_members, parsed_feed_rows, tag_members
from traycount.streaming.appended import checkpoint_of

FEED_ROWS = "line_no long, feed string, school_name string, att_date date, membership long, absences double, _prefix string"


def attendance_of(feed_rows: DataFrame) -> DataFrame:
    """The attendance table that stored feed rows make up."""
    plain = feed_rows.where("_prefix is null").drop("_prefix")
    return finish_attendance(plain.unionByName(fold_members(feed_rows)))


def read_attendance(spark: SparkSession, root: str) -> DataFrame:
    """The attendance table written by ``start_attendance_ingest``."""
    return attendance_of(spark.read.schema(FEED_ROWS).parquet(root))


def start_attendance_ingest(feed_stream: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the attendance table under ``root`` current as feed rows stream in.

    ``feed_stream`` is a streaming read of ``attendance_feed`` rows (declared
    schema). A restarted query goes on after the last batch it wrote.
    """
    writer = tag_members(parsed_feed_rows(feed_stream)).writeStream.format("parquet").option("checkpointLocation", checkpoint_of(root))
    return writer.trigger(**(trigger or {"availableNow": True})).start(root)


# Once every row has been read, the streamed table equals the batch attendance table.
ATTENDANCE_STREAM_SQL = PREPARE_ATTENDANCE_SQL
