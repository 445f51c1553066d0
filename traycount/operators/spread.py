"""Deal rows out by a key into partitions whose size does not grow with the table.

Left to itself, Spark merges small shuffle partitions until there are about as many as
cores. With narrow rows, a task then groups tens of millions of keys in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Narrow rows that one task groups in a few hundred MB.
ROWS_PER_PARTITION = 4_000_000


def spread_by(rows: DataFrame, key: str, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``rows`` partitioned by ``key``. Counting them first reads little more than the files' footers."""
    parts = rows.count() // rows_per_partition + 1
    return rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), key)
