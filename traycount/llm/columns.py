"""Keep columns that an operator doesn't need out of its way."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, needed: Collection[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns renamed but those ``needed``, and the columns that bring the names back."""
    names = [name if name in needed else f"aside_{k}" for k, name in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(new).alias(old) for new, old in zip(names, docs.columns)]
