"""Near-duplicate documents: banded SetSketch registers propose, full shingle sets decide.

A document is the set of its distinct runs of words. Its sketch holds the
truncated logarithm of the smallest of many exponential draws per element, so
sketches of parts merge by maximum and similar sets agree in many registers.
Documents that share a whole band of registers are gathered in loose groups.
Within a group, pairs whose registers make the wanted similarity plausible are
checked on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traycount.llm.graph import components, stored
from traycount.llm.words import find_words, mix, multipliers, segment_starts, text_slices
from traycount.operators.hot_keys import join_hot_keys

#: Registers: bands of four 16-bit values, each band one long. At similarity 0.8 all bands miss a pair once in 300,000.
BANDS, PER_BAND = 24, 4
#: Spacing of register values, and rate of the exponential draws.
SPACING, RATE = 1.001, 20.0
#: Bits cut from a shingle's hash to make room for the number of its text in a slice.
_CUT = np.uint64(12)
#: Members of a loose group that one task compares.
CHUNK = 1500


def _shingles(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct run of ``n`` words, sorted; a shorter text is one run."""
    words = find_words(data, offsets, fold_case=True)
    first, key = words.runs(n)
    text, counts = words.text[first], words.counts()
    for k in np.flatnonzero((counts > 0) & (counts < n)):
        whole = words.hash[np.searchsorted(words.text, k) :][: counts[k]]
        text = np.append(text, k)
        key = np.append(key, mix(np.array([(whole * multipliers(n, 2)[: counts[k]]).sum() + np.uint64(counts[k])], np.uint64)))
    packed = np.sort((text.astype(np.uint64) << (np.uint64(64) - _CUT)) | (key >> _CUT))
    packed = packed[segment_starts(packed)]
    return (packed >> (np.uint64(64) - _CUT)).astype(np.int64), mix(packed & np.uint64((1 << (64 - int(_CUT))) - 1))


def _sketches(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    draws = multipliers(BANDS * PER_BAND, 3)
    for batch, data, offsets in text_slices(batches):
        text, key = _shingles(data, offsets, n)
        starts = segment_starts(text)
        filled = text[starts]
        registers = np.zeros((len(batch), len(draws)), np.uint16)
        low = np.zeros((len(draws), len(starts)), np.uint32)
        for a in range(0, len(starts), 64):  # few texts at a time stay in the processor's cache
            part = slice(starts[a], starts[a + 64] if a + 64 < len(starts) else len(key))
            for k, m in enumerate(draws) if len(starts) else ():
                low[k, a : a + 64] = np.maximum.reduceat(((key[part] * m) >> np.uint64(32)).astype(np.uint32), starts[a : a + 64] - starts[a])
        smallest = -np.log((low.T + 0.5) / 2.0**32) / RATE
        registers[filled] = np.clip(np.floor(1 - np.log(smallest) / np.log(SPACING)), 0, 65535)
        size, sums = np.zeros(len(batch), np.int64), np.zeros((2, len(batch)), np.uint64)
        size[filled] = np.diff(np.append(starts, len(text)))
        if len(starts):
            sums[0, filled], sums[1, filled] = np.add.reduceat(key, starts), np.add.reduceat(mix(key), starts)
        bands = registers.view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "n_shingles": size,
                "sum_a": sums[0].view(np.int64),
                "sum_b": sums[1].view(np.int64),
                "bands": pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * BANDS, bands.ravel()),
            }
        )


def _sets(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Each document's sorted shingle hashes as bytes, beside its other columns."""
    for batch, data, offsets in text_slices(batches):
        text, key = _shingles(data, offsets, n)
        edges = np.searchsorted(text, np.arange(len(batch) + 1))
        yield batch.drop_columns(["text"]).append_column("shingles", pa.array([np.sort(key[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary()))


def likely_similarity(registers: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of one set to others, from how many registers are above, below and equal.

    With u and v the sets' shares of their summed sizes, a register of the first
    is larger with probability about u - v*J, smaller with v - u*J, and equal
    with J; the likelihood is maximised over a grid of J that these bounds allow.
    """
    above, below = (registers > others).sum(axis=1), (registers < others).sum(axis=1)
    equal = others.shape[1] - above - below
    u = (size / (size + sizes))[:, None]
    grid = np.linspace(0, 1, 101)[None, :]
    floor = 1e-9
    likelihood = (
        above[:, None] * np.log(np.maximum(u - (1 - u) * grid, floor))
        + below[:, None] * np.log(np.maximum((1 - u) - u * grid, floor))
        + equal[:, None] * np.log(np.maximum(grid, floor))
    )
    return grid[0, np.argmax(likelihood, axis=1)]


def _link(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join up the group's members as all its similar pairs would.

    Pairs that are already connected are not looked at again, so the result has
    fewer rows than the group.
    """
    ids = group["node"].to_numpy()
    order = np.argsort(-group["n_shingles"].to_numpy(), kind="stable")
    ids = ids[order]
    registers = np.stack(group["bands"].to_numpy()[order]).astype(np.int64).view(np.uint16)
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_numpy()[order]]
    sizes = np.array([len(x) for x in sets])
    label, links = np.arange(len(ids)), []
    # Registers of a sample of this many draws stray from the similarity by under five deviations.
    plausible = percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / registers.shape[1])
    for k in range(len(ids) - 1):
        rest = np.arange(k + 1, len(ids))
        rest = rest[(label[rest] != label[k]) & (100 * sizes[rest] >= percent * sizes[k])]
        if len(rest):
            rest = rest[likely_similarity(registers[k], sizes[k], registers[rest], sizes[rest]) >= plausible]
        if not len(rest):
            continue
        flat = np.concatenate([sets[x] for x in rest])
        found = sets[k][np.minimum(np.searchsorted(sets[k], flat), sizes[k] - 1)] == flat
        shared = np.add.reduceat(found, np.concatenate(([0], np.cumsum(sizes[rest])[:-1])), dtype=np.int64)
        for x in rest[100 * shared >= percent * (sizes[k] + sizes[rest] - shared)]:
            if label[x] != label[k]:
                links.append((ids[k], ids[x]))
                label[label == label[x]] = label[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """Group documents (doc_id, text) linked by a Jaccard similarity of ``percent`` / 100 or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether that is the document itself). Case of A to Z is
    ignored. A text shorter than ``shingle_words`` is one shingle; null or empty
    texts have none and stand alone. A document with a null doc_id joins its group
    but is never its smallest member; without a group its component is null and it is kept.

    Equal sets are one node from the start. A loose group larger than ``CHUNK``
    is compared piece by piece, every piece with every other, so no task holds it whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(partial(_sketches, n=shingle_words), "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>"), "sketches")
    same = ["n_shingles", "sum_a", "sum_b"]
    nodes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node"))
    kept_sketches = sketches.join(nodes.select("node"), F.col("doc_id") == F.col("node")).select("node", "n_shingles", "bands")

    banded = kept_sketches.select("node", F.posexplode("bands").alias("band", "value"))
    heads = banded.groupBy("band", "value").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    proposed = banded.join(heads, ["band", "value"]).where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    loose = components(proposed, "near-proposed")

    pieces = loose.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("pieces"))
    members = (
        join_hot_keys(loose, pieces, ["component"])
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int"))
        .withColumn("other", F.explode(F.expr("if(pieces = 1, array(0), filter(sequence(0, pieces - 1), x -> x <> own))")))
        .select("node", "component", F.least("own", "other").alias("piece_a"), F.greatest("own", "other").alias("piece_b"))
    )
    # The members grow with the corpus, so they are never broadcast.
    wanted = docs.join(loose.select("node").hint("merge"), F.col("doc_id") == F.col("node")).select("node", "text")
    sets = wanted.mapInArrow(partial(_sets, n=shingle_words), "node long, shingles binary")
    links = (
        join_hot_keys(members, sets, ["node"])
        .join(kept_sketches, "node")
        .groupBy("component", "piece_a", "piece_b")
        .applyInPandas(lambda group: _link(group, percent), "a long, b long")
    )
    final = components(links, "near-linked")
    return (
        join_hot_keys(sketches, nodes, same, "left")
        .join(final, "node", "left")
        .withColumn("component_id", F.coalesce("component", "node", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("component_id").eqNullSafe(F.col("doc_id")), F.lit(True)).alias("kept"))
    )
