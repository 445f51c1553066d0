"""Exact duplicates of a new batch against an immutable snapshot and within itself.

The snapshot keeps one row per distinct text in buckets by digest, and for each
bucket a static binary-fuse filter of about nine bits a text. Digests of the
batch that a filter has never seen need no look at the snapshot; the others are
joined with the exact bucket and their texts compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traycount.llm.graph import stored
from traycount.llm.words import mix, text_slices
from traycount.operators.hot_keys import join_hot_keys

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _slots(keys: np.ndarray, seed: int, length: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Three places of each key in neighbouring segments, and its 8-bit fingerprint."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    segment = ((h >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    inner = mix(h)
    places = [(segment + np.uint64(k)) * np.uint64(length) + ((inner >> np.uint64(20 * k)) & np.uint64(length - 1)) for k in range(3)]
    return np.stack(places).astype(np.int64), (mix(inner) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """Binary-fuse filter of distinct 64-bit keys: no key is missed, others pass once in 256."""
    n = max(2, len(keys))
    length = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    segments = max(1, int(np.ceil(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n)) / length)) - 2)
    seed = 0
    while True:
        seed += 1
        if seed % 10 == 0:  # only tiny sets need more room
            segments += 1
        places, prints = _slots(keys, seed, length, segments)
        size = (segments + 2) * length
        count = np.bincount(places.ravel(), minlength=size)
        total = np.bincount(places.ravel(), weights=np.tile(np.arange(len(keys), dtype=float), 3), minlength=size).astype(np.int64)
        rounds, alone, left = [], np.flatnonzero(count == 1), len(keys)
        while len(alone):
            owner, at = np.unique(total[alone], return_index=True)
            rounds.append((owner, alone[at]))
            left -= len(owner)
            touched = places[:, owner].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(total, touched, np.tile(owner, 3))
            alone = np.unique(touched[count[touched] == 1])
        if not left:
            break
    table = np.zeros(size, np.uint8)
    for owner, slot in reversed(rounds):
        table[slot] = 0
        table[slot] = prints[owner] ^ np.bitwise_xor.reduce(table[places[:, owner]], axis=0)
    return np.array([seed, length, segments], np.int64).tobytes() + table.tobytes()


def may_contain(filter_bytes: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those the filter was built from."""
    seed, length, segments = np.frombuffer(filter_bytes[:24], np.int64)
    places, prints = _slots(keys, int(seed), int(length), int(segments))
    return np.bitwise_xor.reduce(np.frombuffer(filter_bytes, np.uint8, offset=24)[places], axis=0) == prints


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        raw = data.tobytes().lower()  # of bytes: A to Z only
        digests = [hashlib.sha256(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        keys = np.frombuffer(b"".join(x.digest()[:8] for x in digests), np.int64)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_sha256": [x.hexdigest() for x in digests], "key": keys})


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the text with A to Z lower-cased (null counts as empty), and its first 64 bits."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_digests, "doc_id long, text_sha256 string, key long")


@dataclass
class Snapshot:
    """Deduplicated texts that never change: exact buckets, a filter per bucket, and the texts themselves."""

    docs: DataFrame
    rows: DataFrame
    exact: DataFrame
    filters: DataFrame
    buckets: int


def _distinct(rows: DataFrame, buckets: int) -> DataFrame:
    return rows.groupBy("text_sha256", "key").agg(F.max("doc_id").alias("top_id"), F.count("*").alias("n")).withColumn("bucket", F.pmod("key", F.lit(buckets)))


def build_snapshot(docs: DataFrame, buckets: int | None = None) -> Snapshot:
    """Digest ``docs`` once into ``buckets`` exact buckets with a filter each."""
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(digests(docs), "snapshot-digests")
    exact = stored(_distinct(rows, buckets), "snapshot-buckets")
    make = lambda group: pd.DataFrame({"bucket": group["bucket"][:1], "filter": [build_filter(np.unique(group["key"].to_numpy()).astype(np.uint64))]})
    filters = stored(exact.select("bucket", "key").groupBy("bucket").applyInPandas(make, "bucket long, filter binary"), "snapshot-filters")
    return Snapshot(docs, rows, exact, filters, buckets)


def _screen(batch: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    hit = may_contain(filters["filter"].iloc[0], batch["key"].to_numpy().astype(np.uint64)) if len(filters) and len(batch) else np.zeros(len(batch), bool)
    return batch[hit][["text_sha256", "top_id"]]


def exact_duplicates(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """Group all documents of the snapshot and of ``batch`` (doc_id, text) by equal text.

    Texts are equal if identical after lower-casing A to Z; null counts as empty.
    Returns doc_id, keep_id (largest doc_id of the group, null only if all are),
    group_size, kept and text_sha256, one row for each row given; rows with a null doc_id are not
    kept unless their whole group has none.
    """
    rows = stored(digests(batch), "batch-digests")
    fresh = stored(_distinct(rows, snapshot.buckets), "batch-texts")
    suspects = fresh.groupBy("bucket").cogroup(snapshot.filters.groupBy("bucket")).applyInPandas(_screen, "text_sha256 string, top_id long")
    known = snapshot.exact.select("text_sha256", F.col("top_id").alias("known_id"))
    pairs = stored(suspects.join(known, "text_sha256"), "suspects")

    plain = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER).alias("plain")
    # The pairs grow with the corpus, so they are never broadcast.
    ours = batch.select(F.col("doc_id").alias("top_id"), "text").join(pairs.hint("merge"), "top_id").select("text_sha256", plain)
    theirs = snapshot.docs.select(F.col("doc_id").alias("known_id"), "text").join(pairs.hint("merge"), "known_id").select("text_sha256", plain)
    differ = ours.union(theirs).groupBy("text_sha256").agg(F.min("plain").alias("a"), F.max("plain").alias("b")).where("a <> b").select("text_sha256")
    equal = pairs.select("text_sha256").join(differ, "text_sha256", "left_anti")

    # Texts of the batch that the snapshot has too; all others are grouped on their own side.
    size = F.col("n").alias("more")
    seen = equal.join(fresh.select("text_sha256", "top_id", size), "text_sha256").union(equal.join(snapshot.exact.select("text_sha256", "top_id", size), "text_sha256"))
    seen = stored(seen.groupBy("text_sha256").agg(F.max("top_id").alias("all_id"), F.sum("more").alias("all_n")), "seen-before")

    def grouped(members: DataFrame, groups: DataFrame) -> DataFrame:
        groups = groups.select("text_sha256", "top_id", "n").join(seen, "text_sha256", "left")
        groups = groups.select("text_sha256", F.coalesce("all_id", "top_id").alias("keep_id"), F.coalesce("all_n", "n").alias("group_size"))
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return join_hot_keys(members, groups, ["text_sha256"]).select("doc_id", "keep_id", "group_size", kept, "text_sha256")

    return grouped(snapshot.rows, snapshot.exact).union(grouped(rows, fresh))
