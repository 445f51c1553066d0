"""Keep one row per key: the row with the smallest ordering value.

Built as an aggregate of ``min_by`` columns rather than a window, so a hot
key is combined map-side before the shuffle instead of being sorted in one
task.  The ordering column must be non-null and unique within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the values of ``columns`` from the row with the smallest ``order``.

    The output holds ``keys``, ``order`` (its minimum) and ``columns``.
    """
    keys = list(keys)
    cols = [c for c in (columns if columns is not None else df.columns) if c not in keys and c != order]
    aggs = [F.min(order).alias(order)] + [F.min_by(c, order).alias(c) for c in cols]
    return df.groupBy(*keys).agg(*aggs)
