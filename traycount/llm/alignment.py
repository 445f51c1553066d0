"""Align the tokens of two tokenizers, and count which ids end together over the whole corpus.

Both tokenizers spell a text as the same bytes, so the places where a token of each
ends cut the text into groups, and the last tokens of a group are linked. Links are
sorted by pair and document, dealt into buckets by pair, and written as compressed
runs. For each bucket a heap merges its runs in order of the second tokenizer's id,
counts each pair, and tells every run the counts of its own pairs, from which the run
sums up its documents.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from traycount.llm.graph import stored
from traycount.llm.words import compress_integers, expand_integers, mix, segment_starts, text_slices

#: How a byte-level vocabulary splits text before it joins bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the fast encoder's pattern could not match for lack of stack.
_WIDE = re.compile(r"\s{10000}")
#: Bytes of text whose links make up one set of runs.
BLOCK_BYTES = 8 << 20
#: Bits of an id, and of a document's number in a block.
ID_BITS, DOC_BITS = 20, 24
_ID, _DOC = np.uint64(ID_BITS), np.uint64(DOC_BITS)

_ENCODED = "ref long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, docs long, bucket int, pairs binary, counts binary, records binary"
_MERGED = "block long, bucket int, totals binary, ids binary, most binary"
_SUMS = "ref long, n_best long, count_sum long"


class _Side:
    """A tokenizer's ids as bytes, and as digits with the mark that follows them."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: list[bytes], within: str, last: str):
        if len(spelled) >> ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << ID_BITS} ids")
        self.encode, self.spelled = encode, spelled
        self.sizes = np.array([len(x) for x in spelled])
        written = np.array([f"{k}{mark}" for mark in (within, last) for k in range(len(spelled))], "S8")
        self.written = written.view(np.uint64).reshape(2, -1)


def _byte_level(path: str) -> _Side:
    """The byte-level tokenizer of a ``tokenizers`` file, run by a faster library where that can."""
    # A character of the vocabulary stands for a byte: for its own if that can be printed, else for the next one that can't.
    shown = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {x["id"] for x in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in content["model"]["vocab"].items() if rank not in special}
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelled[rank] = token
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @lru_cache(maxsize=1)
    def thorough() -> Tokenizer:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings are ordinary text
        return tokenizer

    def encode(text: str) -> list[int]:
        return thorough().encode(text, add_special_tokens=False).ids if _WIDE.search(text) else fast.encode_ordinary(text)

    return _Side(lambda texts: [encode(" " + x) for x in texts], spelled, ",", "|")


def _pieces(path: str) -> _Side:
    """The tokenizer of a sentence piece model; it puts a space before the text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    # A piece is text, with U+2581 for a space, or a single byte written as <0xHH>.
    spelled = [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("\u2581", " ").encode() for k in range(model.get_piece_size())]
    return _Side(lambda texts: model.encode(texts, num_threads=1), spelled, ",", ";")


@lru_cache(maxsize=1)
def _sides(byte_level: str, pieces: str) -> tuple[_Side, _Side]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _byte_level(byte_level), _pieces(pieces)


def _align(texts: list[str], sides: tuple[_Side, _Side]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, pa.Array]:
    """Tokens of each text by side, links and the text each is in, and the groups as text."""
    tokens = [side.encode(texts) for side in sides]
    for k, text in enumerate(texts):
        wanted = b" " + text.encode()
        if not text or any(b"".join(map(side.spelled.__getitem__, own[k])) != wanted for side, own in zip(sides, tokens)):
            tokens[0][k] = tokens[1][k] = []
    counts = [np.array([len(x) for x in own]) for own in tokens]
    ids = [np.fromiter((i for x in own for i in x), np.int64, n.sum()) for own, n in zip(tokens, counts)]
    # Both sides spell the same bytes, so ends can be compared over all texts at once.
    ends = [np.cumsum(side.sizes[x]) for side, x in zip(sides, ids)]
    last = [np.isin(ends[0], ends[1], assume_unique=True), np.isin(ends[1], ends[0], assume_unique=True)]
    links = (ids[1][last[1]].astype(np.uint64) << _ID) | ids[0][last[0]].astype(np.uint64)
    text_of = np.repeat(np.arange(len(texts)), counts[1])[last[1]]
    group = [np.cumsum(x) - x for x in last]
    order = np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")
    written = np.concatenate([side.written[x.astype(int), i] for side, x, i in zip(sides, last, ids)])[order]
    width = np.count_nonzero(written.view(np.uint8).reshape(-1, 8), axis=1)
    at = np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(counts[0] + counts[1])))]
    raw = written.tobytes().translate(None, b"\0")
    groups = pa.array([raw[a : b - 1].decode() if b > a else "" for a, b in zip(at[:-1], at[1:])], pa.string())
    return counts, links, text_of, groups


def _runs(links: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By bucket: its distinct pairs in order, how often each is linked, and a record for each link (pair's place, document)."""
    links = np.sort(links)
    pairs = links >> _DOC
    first = segment_starts(pairs)
    count = np.diff(np.append(first, len(pairs)))
    distinct = pairs[first]
    bucket = ((mix(distinct) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    of_link = np.argsort(np.repeat(bucket, count), kind="stable")
    documents = (links & np.uint64((1 << DOC_BITS) - 1))[of_link]
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    link_edges = np.concatenate(([0], np.cumsum(count[order])))[edges]
    for b in np.flatnonzero(np.diff(edges)):
        own = order[edges[b] : edges[b + 1]]
        place = np.repeat(np.arange(len(own), dtype=np.uint64), count[own])
        yield int(b), distinct[own], count[own], (place << _DOC) | documents[link_edges[b] : link_edges[b + 1]]


def _encode(batches: Iterable[pa.RecordBatch], byte_level: str, pieces: str, buckets: int) -> Iterator[pa.RecordBatch]:
    sides = _sides(byte_level, pieces)
    number, docs, held, size = TaskContext.get().partitionId() << 16, 0, [], 0

    def runs() -> Iterator[pa.RecordBatch]:
        for bucket, pairs, counts, records in _runs(np.concatenate(held), buckets):
            scale = (records >> _DOC) * np.uint64(docs) + (records & np.uint64((1 << DOC_BITS) - 1))
            # Steps between sorted numbers are smaller than the numbers.
            row = {"block": number, "docs": docs, "bucket": bucket, "pairs": compress_integers(np.diff(pairs, prepend=np.uint64(0))), "counts": compress_integers(counts.astype(np.uint32)), "records": compress_integers(np.diff(scale, prepend=np.uint64(0)))}
            yield _rows(_ENCODED, row)

    for batch, data, offsets in text_slices(batches):
        texts = [x or "" for x in batch.column("text").to_pylist()]
        (n_a, n_b), links, text_of, groups = _align(texts, sides)
        linked = np.bincount(text_of, minlength=len(texts))
        refs = (number << DOC_BITS) + docs + np.arange(len(texts))
        yield _columns(_ENCODED, ref=refs, doc_id=batch.column("doc_id"), n_a=n_a, n_b=n_b, n_groups=linked, n_links=linked, groups=groups)
        held.append((links << _DOC) | (docs + text_of).astype(np.uint64))
        docs, size = docs + len(texts), size + len(data) + 100 * len(batch)
        if size >= BLOCK_BYTES:
            yield from runs()
            number, docs, held, size = number + 1, 0, [], 0
    if held:
        yield from runs()


def _columns(schema: str, **columns: object) -> pa.RecordBatch:
    """A batch with all columns of ``schema``; those not given are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    n = len(next(iter(columns.values())))
    fields = [x.split() for x in schema.split(", ")]
    return pa.record_batch([pa.array(columns[name], kinds[kind]) if name in columns else pa.nulls(n, kinds[kind]) for name, kind in fields], names=[name for name, _ in fields])


def _rows(schema: str, row: dict[str, object]) -> pa.RecordBatch:
    return _columns(schema, **{name: [value] for name, value in row.items()})


def _sorted_run(pairs: np.ndarray, counts: np.ndarray, run: int) -> Iterator[tuple[int, int, int]]:
    for k in range(0, len(pairs), 1000):
        yield from zip(pairs[k : k + 1000].tolist(), [run] * 1000, counts[k : k + 1000].tolist())


def _merge(runs: pa.Table) -> pa.Table:
    """Total of each pair for every run of one bucket, and for each of the second tokenizer's ids its highest total here."""
    pairs = [np.cumsum(expand_integers(x, np.uint64), dtype=np.uint64) for x in runs["pairs"]]
    counts = [expand_integers(x, np.uint32) for x in runs["counts"]]
    totals = [array("Q") for _ in pairs]
    most: dict[int, int] = {}
    merged = heapq.merge(*[_sorted_run(p, n, k) for k, (p, n) in enumerate(zip(pairs, counts))])
    for pair, found in groupby(merged, lambda x: x[0]):
        found = list(found)  # at most one of each run
        total = sum([x[2] for x in found])
        for _, run, _ in found:
            totals[run].append(total)
        side = pair >> ID_BITS
        if total > most.get(side, 0):
            most[side] = total
    answers = _columns(_MERGED, block=runs["block"].combine_chunks(), bucket=runs["bucket"].combine_chunks(), totals=[compress_integers(np.frombuffer(x, np.uint64)) for x in totals])
    own = _rows(_MERGED, {"ids": np.array([*most.keys()], np.int64).tobytes(), "most": np.array([*most.values()], np.int64).tobytes()})
    return pa.Table.from_batches([answers, own])


def _highest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, most in zip(batch.column("ids"), batch.column("most")):
            yield pa.record_batch([pa.array(np.frombuffer(x.as_buffer(), np.int64)) for x in (ids, most)], names=["id", "most"])


def _sum_up(runs: pa.Table, answers: pa.Table, most: np.ndarray) -> pa.Table:
    """For each document of one block: links whose pair is the commonest of its second id, and the sum of all links' totals."""
    if not len(runs):
        return pa.Table.from_batches([_columns(_SUMS, ref=[])])
    docs, block = runs["docs"][0].as_py(), runs["block"][0].as_py()
    told = dict(zip(answers["bucket"].to_pylist(), answers["totals"]))
    best, sums = np.zeros(docs, np.int64), np.zeros(docs, np.int64)
    for bucket, pairs, records in zip(runs["bucket"].to_pylist(), runs["pairs"], runs["records"]):
        total = expand_integers(told[bucket], np.uint64).astype(np.int64)
        side = (np.cumsum(expand_integers(pairs, np.uint64), dtype=np.uint64) >> _ID).astype(np.int64)
        place, doc = np.divmod(np.cumsum(expand_integers(records, np.uint64), dtype=np.uint64).astype(np.int64), docs)
        best += np.bincount(doc, weights=(total == most[side])[place], minlength=docs).astype(np.int64)
        np.add.at(sums, doc, total[place])
    return pa.Table.from_batches([_columns(_SUMS, ref=(block << DOC_BITS) + np.arange(docs), n_best=best, count_sum=sums)])


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, groups_as: Callable[[Column], Column] = lambda groups: groups, buckets: int | None = None) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text) with two tokenizers and compare their tokens.

    ``byte_level`` is the file of a byte-level tokenizer, which gets the text with a space
    before it; ``pieces`` is a sentence piece model, which adds one itself. Every executor must
    be able to read both. Strings of special tokens are ordinary text.

    Returns a row for each row given: doc_id; n_a and n_b, its tokens; n_groups; n_links (one
    a group, as every token has bytes); groups, as ``a1,a2|b1;a3|b2,b3`` with ids in order;
    n_best, links whose pair is linked most of all pairs with its second id, ties included;
    and count_sum, the sum over links of how often their pair is linked in all ``docs``.
    Null and empty texts, and those that a tokenizer doesn't spell byte for byte, have no tokens.
    Repeated rows count as often as they occur.

    ``groups`` is larger than the text. ``groups_as`` says what to keep of it before anything
    is written, such as a digest. ``buckets`` is the number of tasks that merge runs.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = rows.mapInArrow(lambda batches: _encode(batches, byte_level, pieces, buckets), _ENCODED)
    encoded = stored(encoded.withColumn("groups", F.when(F.col("ref").isNotNull(), groups_as(F.col("groups")))), "aligned-runs")
    runs = encoded.where("bucket is not null")
    merged = stored(runs.select("block", "bucket", "pairs", "counts").groupBy("bucket").applyInArrow(_merge, _MERGED), "aligned-counts")
    # One row for each id of the second vocabulary.
    highest = merged.where("ids is not null").select("ids", "most").mapInArrow(_highest, "id long, most long").groupBy("id").agg(F.max("most").alias("most")).toPandas()
    most = np.zeros(1 << ID_BITS if not len(highest) else int(highest["id"].max()) + 1, np.int64)
    most[highest["id"]] = highest["most"]
    sums = (
        runs.select("block", "docs", "bucket", "pairs", "records").groupBy("block")
        .cogroup(merged.where("ids is null").select("block", "bucket", "totals").groupBy("block"))
        .applyInArrow(lambda a, b: _sum_up(a, b, most), _SUMS)
    )
    none = F.lit(0).cast("long")
    return encoded.where("ref is not null").select("ref", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups").join(sums, "ref", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups"
    )
