"""A key that holds most rows is split over tasks, and the join's result is unchanged."""

import pytest
from pyspark.sql import functions as F

from traycount.operators.first_match import first_per_key
from traycount.operators.hot_keys import join_hot_keys

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture
def small_partitions(spark):
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    for k, v in SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_hot_key_is_split(spark, small_partitions):
    # Made-up rows: nine in ten share one key.
    rows = spark.range(0, 300_000, 1, 8).select("id", F.when(F.col("id") % 10 < 9, 0).otherwise(F.col("id") % 1000).alias("key"))
    lookup = first_per_key(spark.range(2000).select((F.col("id") % 1000).alias("key"), F.col("id").alias("n")), ["key"], "n")
    joined = join_hot_keys(rows, lookup, ["key"])
    assert joined.columns == ["key", "id", "n"]
    result = joined.select(F.xxhash64("id", "key", "n").alias("h"))
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    assert joined.where("n <> key").count() == 0 and joined.count() == 300_000
