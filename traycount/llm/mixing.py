"""Mix sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies. Documents are
laid end to end in an order of size, each as long as its expected copies; with
one offset per source, a document is taken once for every whole number
its stretch crosses. The order keeps each source's words close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traycount.llm.columns import set_aside
from traycount.llm.graph import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of about the same size are dealt into a part for each so many rows, so no source or size is numbered in one task.
PART_ROWS = 100_000
#: Offsets that are tried for each source.
OFFSETS = 32


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], max_repeats: float) -> DataFrame:
    """source, source_size and target of each source in ``sizes`` (source, size).

    Sources in order of code points, null last, weigh ``weights`` in turn and share
    the sum of all sizes. Targets stop at ``max_repeats`` times the source's size;
    what is cut is shared again by weight, until none is above.
    """
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    table = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("most", F.lit(float(max_repeats)) * F.col("source_size"))
    )
    # Sources reach their limit in this order; the first that doesn't settles the share of a unit of weight.
    limit = F.col("most") / F.col("weight")
    order = Window.orderBy(limit, "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_sources = Window.partitionBy()
    table = (
        table.withColumn("room", F.sum("source_size").over(all_sources) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("unit", F.col("room") / F.col("open"))
        .withColumn("unit", F.min(F.when(F.col("unit") * F.col("weight") <= F.col("most"), F.struct(limit.alias("limit"), "place", "unit"))).over(all_sources))
    )
    return table.select("source", "source_size", F.least("most", F.coalesce(F.col("unit.unit") * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Add size, source_size, target and copies to each row of ``docs`` (doc_id, text, source, ...).

    ``copies`` is how often the mix takes the document, at most ``max_repeats``. Of ``OFFSETS``
    offsets, spread evenly from one that ``seed`` gives, each source uses the one that brings it closest
    to its target. The same rows and ``seed`` give the same mix. Null and empty texts have size 0;
    a source without words takes none of its documents. Columns named like the four results are replaced.
    """
    docs, names = set_aside(docs.drop("size", "source_size", "target", "copies"), ["doc_id", "text", "source"])
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    parts = max(16, sizes.count() // PART_ROWS)

    # Number the documents of a source in order of size without gathering them: cells, then rows of a cell.
    step = F.floor(8 * F.log2(F.col("size") + 1)).cast("int").alias("step")
    part = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(parts)).cast("int").alias("part")
    before = Window.partitionBy("source").orderBy("step", "part").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(float(max_repeats)), F.col("target") / F.col("source_size"))).otherwise(0.0)
    targets = source_targets(sizes, weights, max_repeats).select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))
    cells = (
        sizes.groupBy("source", step, part).agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("step").alias("of_step"), F.col("part").alias("of_part"), "before", "source_size", "target", "rate")
    )

    def placed(rows: DataFrame, cells: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("source", "step", "part").orderBy("size", "doc_id"))
        same = F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("of_step")) & (F.col("part") == F.col("of_part"))
        return rows.select("*", step, part).withColumn("rank", rank).join(cells, same).withColumn("end", F.col("before") + F.col("rank"))

    def copies(offset: Column) -> Column:
        crossed = F.floor(F.col("end") * F.col("rate") + offset) - F.floor((F.col("end") - 1) * F.col("rate") + offset)
        return F.least(crossed, F.lit(max_repeats)).cast("long")

    start = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / float(1 << 30)
    offsets = [F.pmod(start + k / OFFSETS, F.lit(1.0)) for k in range(OFFSETS)]
    misses = [F.abs(F.sum(F.col("size") * copies(offset)) - F.max("target")) for offset in offsets]
    closest = placed(sizes, cells).groupBy("source").agg(F.array_min(F.array(*[F.struct(miss, F.lit(k).alias("k")) for k, miss in enumerate(misses)]))["k"].alias("k"))
    chosen = closest.select(F.col("source").alias("chosen_for"), F.get(F.array(*offsets), F.col("k")).alias("offset"))
    cells = cells.join(chosen, F.col("of").eqNullSafe(F.col("chosen_for"))).drop("chosen_for")
    return placed(docs.withColumn("size", word_count(F.col("text"))), cells).select(*names, "size", "source_size", "target", copies(F.col("offset")).alias("copies"))
