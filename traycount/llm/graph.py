"""Connected components of a link table, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traycount.operators.hot_keys import join_hot_keys
from traycount.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only the tasks that were running on it.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Label each node of ``links`` (a long, b long) with the smallest node it is connected to.

    Returns node, component; nodes without a link are absent. Each round hangs a
    node's larger neighbours, then its smaller ones, on its smallest neighbour,
    until every link points at a component's smallest node. A node with very many
    links is only ever aggregated or joined, never gathered.
    """
    def hang(edges: DataFrame, keep: str) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        moved = join_hot_keys(edges, smallest, ["a"]).select(F.explode(F.expr(keep)).alias("e")).select("e.a", "e.b")
        return moved.where("a <> b").distinct()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both, "if(b > a, array(named_struct('a', b, 'b', low)), array())")
        small = hang(large, "array(named_struct('a', b, 'b', low), named_struct('a', a, 'b', low))")
        following = stored(small, name)
        # Settled once each node has one link and no node with a link is pointed at.
        open_links = following.groupBy("a").count().where("count > 1").select("a").union(following.select("a").intersect(following.select("b")))
        edges = following
        if open_links.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
