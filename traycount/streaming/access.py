"""Access sync as a stream: roster records are applied batch by batch as they are sent.

Batch ``N`` reads version ``N`` of users and grants and appends version ``N+1``, so a batch that
is repeated after a stop starts from the same version and no request is applied twice.
Version 0 is the starting snapshot. Applying the requests batch by batch equals applying them
all at once, because each batch starts from the state the earlier requests left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from traycount.plans.access import GRANT_COLUMNS, SYNC_ACCESS_USERS_SQL, USER_COLUMNS, roster_requests, sync_access
from traycount.sources.tables import SCHEMAS
from traycount.streaming.appended import append_batch, checkpoint_of, last_write, read_appended


def _versions(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_appended(spark, f"{root}/{table}", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields))


def _append_version(users: DataFrame, grants: DataFrame, root: str, version: int) -> None:
    append_batch(users.select(*USER_COLUMNS), f"{root}/app_users", version)
    append_batch(grants.select(*GRANT_COLUMNS), f"{root}/role_grants", version)


def apply_roster(roster: DataFrame, batch_id: int, root: str, code_values: DataFrame, as_of: dt.datetime) -> None:
    """Apply a batch of roster records to version ``batch_id`` of the snapshots under ``root``."""
    users, grants = (last_write(_versions(roster.sparkSession, root, t).where(F.col("batch_id") == batch_id), "batch_id") for t in ("app_users", "role_grants"))
    snapshots = sync_access(users, grants, roster_requests(roster), code_values, as_of)
    _append_version(snapshots.users, snapshots.grants, root, batch_id + 1)


def start_access_sync_stream(
    roster_stream: DataFrame,
    users: DataFrame,
    grants: DataFrame,
    code_values: DataFrame,
    root: str,
    as_of: dt.datetime,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply roster records as they stream in, one snapshot version per batch.

    ``users`` and ``grants`` are the starting snapshot, used until the first batch has been applied.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            _append_version(users, grants, root, 0)
        apply_roster(batch, batch_id, root, code_values, as_of)

    writer = roster_stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_of(root))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _latest(spark: SparkSession, root: str, table: str) -> DataFrame:
    versions = _versions(spark, root, table)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return last_write(versions.where(F.col("batch_id") == F.lit(newest)), "batch_id")


def read_latest_users(spark: SparkSession, root: str) -> DataFrame:
    """Users after the last batch; while a batch is being written, they can be ahead of the grants."""
    return _latest(spark, root, "app_users")


def read_latest_grants(spark: SparkSession, root: str) -> DataFrame:
    """Grants after the last batch."""
    return _latest(spark, root, "role_grants")


# Whatever the batch boundaries, the final users snapshot equals the one-run sync.
ACCESS_SYNC_STREAM_SQL = SYNC_ACCESS_USERS_SQL
