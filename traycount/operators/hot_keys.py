"""Join rows to one row per key when a single key may hold a large share of the rows.

Spark splits a skewed join partition only if each side was shuffled for the join.
A side that was just grouped by the join's keys keeps that grouping instead, and then
a hot key stays in one task.  Joining on a hash of the keys as well asks for
a shuffle of its own on both sides, and a later grouping by the keys alone is
combined before it is shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_hot_keys(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``lookup`` on ``keys``, which must have the same types on both sides.

    ``lookup`` holds at most one row per key; null keys match nothing.
    """
    key = F.xxhash64(*keys)
    return rows.withColumn("_key", key).join(lookup.withColumn("_key", key), [*keys, "_key"], how).drop("_key")
