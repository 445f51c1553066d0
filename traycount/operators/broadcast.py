"""Broadcast a join side only after checking its size.

Dimension tables such as ``schools`` grow with the data.  Their row count is
read first (a metadata-cheap action on a small table); below the limit the
side is broadcast, above it the join stays a shuffle join, which AQE may still
turn into a broadcast at run time if it measures the side as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow dimension that fit comfortably in every executor's memory.
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
