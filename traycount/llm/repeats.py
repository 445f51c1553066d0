"""Remove passages that stand elsewhere already: seeds on winnowed anchors, extended to maximal repeats.

Anchors are short runs of words picked by winnowing, so two equal windows of the
threshold length always share one. Anchors found once are done with. Around each
anchor found again, the match is extended to both sides, window by window, and
every window learns whether the same words begin earlier. Windows that do make
up the repeats; overlapping ones merge into maximal repeats.

Tasks settle what they can see alone and send each distinct key once with one
address, packed in sorted arrays. A passage in a third of all documents is thus
one key per task, and no pairs of documents are formed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traycount.llm.graph import stored
from traycount.llm.words import Words, find_words, mix, pack_integers, segment_starts, text_slices, unpack_integers

#: Words of an anchor. With windows of n words, one of each n - ANCHOR + 1 neighbouring anchors is picked.
ANCHOR = 8
#: Bytes of text whose keys a task gathers before sending them.
GATHER_BYTES = 24 << 20

#: Either keys for a bucket to compare, or places already found for the documents of a slot.
_SENT = "slot int, bucket int, keys binary, docs binary, places binary"


def _picked_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the anchors that have the smallest hash among ``window`` neighbours."""
    first, key = words.runs(ANCHOR)
    if len(key) < window:
        return first[:0], key[:0]
    best = _smallest(key, window)
    best = np.unique(best[first[window - 1 :] - first[: len(best)] == window - 1])  # all within one text
    return first[best], key[best]


def _smallest(key: np.ndarray, window: int) -> np.ndarray:
    """Index of the first smallest of each ``window`` neighbours, by doubling spans."""
    at, span = np.arange(len(key)), 1
    while span < window:
        step = min(span, window - span)
        left, right = at[:-step], at[step:]
        at, span = np.where(key[right] < key[left], right, left), span + step
    return at


class _Gathered:
    """Keys of one task with the document and word they came from."""

    def __init__(self, buckets: int):
        self.buckets, self.bytes = buckets, 0
        self.keys: list[np.ndarray] = []
        self.docs: list[np.ndarray] = []
        self.places: list[np.ndarray] = []

    def add(self, keys: np.ndarray, docs: np.ndarray, places: np.ndarray, size: int) -> None:
        self.keys.append(keys)
        self.docs.append(docs)
        self.places.append(places)
        self.bytes += size

    def send(self, first_only: bool) -> Iterator[pa.RecordBatch]:
        """Places settled here, by slot of their documents, and keys for each bucket.

        ``first_only``: the earliest of equal keys is sent, later ones are settled as
        repeats. Otherwise all of equal keys are settled as found again, and one is sent
        without an address (place -1), since others still have to hear of it.
        """
        if not self.keys:
            return
        keys, docs, places = np.concatenate(self.keys), np.concatenate(self.docs), np.concatenate(self.places).astype(np.int32)
        self.__init__(self.buckets)
        order = np.lexsort((places, docs, keys))
        keys, docs, places = keys[order], docs[order], places[order]
        starts = segment_starts(keys)
        sizes = np.diff(np.append(starts, len(keys)))
        settled = np.repeat(sizes > 1, sizes)
        if first_only:
            settled[starts] = False
            settled &= ~_same_place(docs, places, starts, sizes)
        yield from _packed("slot", _slots(docs[settled], self.buckets), self.buckets, docs=docs[settled], places=places[settled])
        keys, docs, places = keys[starts], docs[starts], places[starts]
        if not first_only:
            places[sizes > 1] = -1
        bucket = (keys >> np.uint64(32)).astype(np.int64) * self.buckets >> 32  # sorted as the keys are
        yield from _packed("bucket", bucket, self.buckets, keys=keys, docs=docs, places=places)


def _slots(docs: np.ndarray, slots: int) -> np.ndarray:
    return (mix(docs.astype(np.uint64)) % np.uint64(slots)).astype(np.int64)


def _packed(name: str, numbers: np.ndarray, limit: int, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each of ``numbers`` (column ``name``) with its values as bytes."""
    if (np.diff(numbers) < 0).any():
        order = np.argsort(numbers, kind="stable")
        numbers, columns = numbers[order], {k: x[order] for k, x in columns.items()}
    edges = np.searchsorted(numbers, np.arange(limit + 1))
    full = np.flatnonzero(np.diff(edges))
    for part in (full[k : k + 64] for k in range(0, len(full), 64)):
        row = {"slot": pa.nulls(len(part), pa.int32()), "bucket": pa.nulls(len(part), pa.int32()), "keys": pa.nulls(len(part), pa.binary())}
        row[name] = pa.array(part, pa.int32())
        row |= {k: pa.array([_written(k, x[edges[n] : edges[n + 1]]) for n in part], pa.binary()) for k, x in columns.items()}
        yield pa.record_batch(row)


def _send_anchors(batches: Iterable[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    gathered = _Gathered(buckets)
    for batch, data, offsets in text_slices(batches):
        words = find_words(data, offsets)
        first, key = _picked_anchors(words, window - ANCHOR + 1)
        text = words.text[first]
        gathered.add(key, batch.column("doc_id").to_numpy()[text], first - np.searchsorted(words.text, text), len(data))
        if gathered.bytes > GATHER_BYTES:
            yield from gathered.send(first_only=False)
    yield from gathered.send(first_only=False)


def _send_windows(batches: Iterable[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Extend each seed (a place in ``seeds``) to all windows that hold it."""
    gathered = _Gathered(buckets)
    for batch, data, offsets in text_slices(batches):
        words = find_words(data, offsets)
        begin = np.searchsorted(words.text, np.arange(len(batch)))
        wanted = np.zeros(len(words.hash) + 1, np.int64)
        for k, seeds in enumerate(batch.column("seeds").to_pylist()):
            at = np.frombuffer(seeds, np.int32) + begin[k]
            np.add.at(wanted, np.maximum(at - (window - ANCHOR), begin[k]), 1)
            np.add.at(wanted, at + 1, -1)
        first, key = words.runs(window)
        inside = np.cumsum(wanted)[first] > 0
        first, key = first[inside], key[inside]
        text = words.text[first]
        gathered.add(key, batch.column("doc_id").to_numpy()[text], first - begin[text], len(data))
        if gathered.bytes > GATHER_BYTES:
            yield from gathered.send(first_only=True)
    yield from gathered.send(first_only=True)


def _same_place(docs: np.ndarray, places: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each entry is the very place of its key's first one, as when a row is given twice."""
    return (docs == np.repeat(docs[starts], sizes)) & (places == np.repeat(places[starts], sizes))


def _written(name: str, values: np.ndarray) -> bytes:
    """Keys come sorted, and their steps are smaller than they are."""
    return pack_integers(np.diff(values, prepend=np.uint64(0)) if name == "keys" else values)


def _joined(group: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    parts = [unpack_integers(x, kind) for x in group[column]]
    return np.concatenate([np.cumsum(x, dtype=kind) for x in parts] if column == "keys" else parts)


def _answer(group: pd.DataFrame, first_only: bool, slots: int) -> pd.DataFrame:
    """Places whose key was sent by another task too (and earlier in the corpus, if ``first_only``)."""
    keys, docs, places = _joined(group, "keys", np.uint64), _joined(group, "docs", np.int64), _joined(group, "places", np.int32)
    order = np.lexsort((places, docs, keys))
    keys, docs, places = keys[order], docs[order], places[order]
    starts = segment_starts(keys)
    sizes = np.diff(np.append(starts, len(keys)))
    again = np.repeat(sizes > 1, sizes)
    if first_only:
        again[starts] = False
        again &= ~_same_place(docs, places, starts, sizes)
    again &= places >= 0
    rows = [x.to_pandas() for x in _packed("slot", _slots(docs[again], slots), slots, docs=docs[again], places=places[again])]
    return pd.concat(rows)[["slot", "docs", "places"]] if rows else pd.DataFrame({"slot": [], "docs": [], "places": []})


def _of_documents(group: pd.DataFrame) -> pd.DataFrame:
    docs, places = _joined(group, "docs", np.int64), _joined(group, "places", np.int32)
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    starts = segment_starts(docs)
    return pd.DataFrame({"doc_id": docs[starts], "found": [x.tobytes() for x in np.split(places, starts[1:])]})


def _places_found(sent: DataFrame, first_only: bool, slots: int) -> DataFrame:
    """doc_id and its sorted places (``found``, 32-bit integers) that tasks settled or heard of."""
    heard = sent.where("bucket is not null").groupBy("bucket").applyInPandas(lambda group: _answer(group, first_only, slots), "slot int, docs binary, places binary")
    settled = sent.where("slot is not null").select("slot", "docs", "places")
    return settled.union(heard).groupBy("slot").applyInPandas(_of_documents, "doc_id long, found binary")


def _cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        words = find_words(data, offsets)
        counts = words.counts()
        begin = np.concatenate(([0], np.cumsum(counts)))
        raw, kept, spans = data.tobytes(), [], []
        for k, found in enumerate(batch.column("found").to_pylist()):
            own = raw[offsets[k] : offsets[k + 1]].split()
            if found:
                at = np.frombuffer(found, np.int32)
                breaks = np.flatnonzero(np.diff(at) > window)
                starts, ends = at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)] + window
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)])
                pieces = zip(np.append(0, ends), np.append(starts, len(own)))
                own = [x for a, b in pieces for x in own[a:b]]
            else:
                spans.append([])
            kept.append(b" ".join(own))
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(counts), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "repeats", "text"],
        )


def remove_repeats(docs: DataFrame, window: int = 20, buckets: int | None = None) -> DataFrame:
    """Cut from each document (doc_id, text) every word in a ``window``-word passage that begins earlier.

    Earlier means in a smaller doc_id, or before in the same document; all passages
    are judged on the texts as given. Returns doc_id, n_words, repeats (maximal
    repeats as word positions, end exclusive) and text (the kept words joined by
    one space). Null and empty texts have no words. Rows repeated with their doc_id are
    one document, given back as often; rows with a null doc_id are given back whole.
    ``buckets`` is the number of tasks that compare keys.
    """
    if window < ANCHOR:
        raise ValueError(f"window must be at least {ANCHOR} words")
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id is not null")
    anchors = stored(named.mapInArrow(partial(_send_anchors, window=window, buckets=buckets), _SENT), "repeat-anchors")
    seeds = _places_found(anchors, first_only=False, slots=buckets).withColumnRenamed("found", "seeds")
    windows = stored(docs.join(seeds.hint("merge"), "doc_id").mapInArrow(partial(_send_windows, window=window, buckets=buckets), _SENT), "repeat-windows")
    repeats = _places_found(windows, first_only=True, slots=buckets)
    return docs.join(repeats.hint("merge"), "doc_id", "left").mapInArrow(
        partial(_cut, window=window), "doc_id long, n_words long, repeats array<struct<start: long, end: long>>, text string"
    )

