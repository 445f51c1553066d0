"""Pack tokenised documents into sequences of fixed length, first-fit decreasing.

Documents are dealt into groups by a random key, and each group is packed on its
own. A document longer than a sequence is cut; full pieces get a sequence each.
The other pieces go, longest first, into the first sequence with room, which a
tournament tree over the free room finds in logarithmic time.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from traycount.llm.words import find_words, ranges, text_slices

#: Documents of a group, on average.
GROUP = 1000
#: Words whose ids a worker keeps before it forgets those that only one slice of text had since the last time.
KEPT_WORDS = 2_000_000
#: A character with an id of its own.
MARK = b"|"
PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class FreeRoom:
    """Tournament tree over bins: each node holds the most room of the bins below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, (bins - 1).bit_length())
        self.most = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the first bin with room for it; the bin, and the room it had."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        room, bin_number = most[node], node - self.leaves
        most[node] = room - length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return bin_number, room


class WordIds:
    """Token ids of words, for a tokenizer that drops white space and case.

    Such a tokenizer never joins characters across white space, so each distinct word
    is encoded once and looked up by its hash after that.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget(np.empty(0, np.int64))

    def forget(self, keep: np.ndarray) -> None:
        """Forget all words but those at the places ``keep``."""
        if not len(keep):
            self.keys, self.first, self.size, self.met, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)
            return
        size = self.size[keep]
        self.ids = self.ids[ranges(self.first[keep], size)]
        self.keys, self.first, self.size, self.met = self.keys[keep], np.cumsum(size) - size, size, np.zeros(len(keep), np.int64)

    def _encode(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, keys: np.ndarray, new: list[bytes]) -> None:
        """Encode ``new`` words, which have these hashes."""
        # Many words are encoded as one text, with a mark between them that none of them holds.
        mark, found = self._encode(MARK)[0], []
        alone = [k for k, w in enumerate(new) if MARK in w]
        for k in range(0, len(new), 200):
            found.append(self._encode(b" ".join([x for w in new[k : k + 200] for x in (b"" if MARK in w else w, MARK)])))
        ids = np.concatenate(found)
        ends = np.flatnonzero(ids == mark)
        size = np.diff(ends, prepend=-1) - 1
        first = ends - size
        for k in alone:
            own = self._encode(new[k])
            first[k], size[k] = len(ids), len(own)
            ids = np.concatenate((ids, own))
        order = np.argsort(np.concatenate((self.keys, keys)), kind="stable")
        join = lambda old, more: np.concatenate((old, more))[order]
        self.keys, self.first, self.size, self.met = join(self.keys, keys), join(self.first, first + len(self.ids)), join(self.size, size), join(self.met, np.zeros(len(keys), np.int64))
        self.ids = np.concatenate((self.ids, ids))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that lie back to back in ``data``, and how many each text has."""
        words = find_words(data, offsets, fold_case=True)
        distinct, first, at = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.keys) > KEPT_WORDS:
            self.forget(np.flatnonzero(self.met > 1))
        place = np.searchsorted(self.keys, distinct)
        new = np.flatnonzero(place == len(self.keys)) if not len(self.keys) else np.flatnonzero(self.keys[np.minimum(place, len(self.keys) - 1)] != distinct)
        if len(new):
            raw, some = data.tobytes(), first[new]
            self._learn(distinct[new], [raw[a:b] for a, b in zip(words.start[some].tolist(), words.end[some].tolist())])
            place = np.searchsorted(self.keys, distinct)
        self.met[place] += 1
        size = self.size[place][at]
        counts = np.bincount(words.text, weights=size, minlength=len(offsets) - 1).astype(np.int64)
        return self.ids[ranges(self.first[place][at], size)], counts


_word_ids = lru_cache(maxsize=1)(WordIds)


def _pack(batches: Iterator[pa.RecordBatch], path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    ids, docs, group = [], [], 0
    end = np.array([end_id], np.uint32).tobytes()
    for batch, data, offsets in text_slices(batches):
        group = batch.column("group")[0].as_py()
        found, counts = _word_ids(path).encode(data, offsets)
        raw, edges = found.tobytes(), (4 * np.concatenate(([0], np.cumsum(counts)))).tolist()
        ids += [raw[a:b] + end for a, b in zip(edges[:-1], edges[1:])]
        docs += batch.column("doc_id").to_pylist()
    sizes = [len(x) // 4 for x in ids]
    # Copies of a document are packed apart, so that none shares a sequence with another.
    copies, copy = Counter(), []
    for d, x in zip(docs, ids):
        key = x if d is None else d
        copy.append(copies[key])
        copies[key] += 1
    pieces = [(min(length, size - start), d, start) for d, size in enumerate(sizes) for start in range(0, size, length)]
    # Rows arrive in any order; equal pieces are told apart by document and ids.
    pieces.sort(key=lambda p: (copy[p[1]], -p[0], docs[p[1]] is None, docs[p[1]] or 0, p[2], ids[p[1]] if docs[p[1]] is None else b""))
    rows, used = [], 0
    for _, own in groupby(pieces, lambda p: copy[p[1]]):
        own = list(own)
        tree, before = FreeRoom(len(own), length), used
        for size, d, start in own:
            sequence, room = tree.place(size)
            used = max(used, before + sequence + 1)
            rows.append((docs[d], start, size, ids[d][4 * start : 4 * (start + size)], sizes[d], (group << 32) + before + sequence, length - room))
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    for k in range(0, len(rows), 2000):
        columns = zip(*rows[k : k + 2000])
        yield pa.record_batch([pa.array(x, pa.binary() if n == "ids" else pa.int64()) for n, x in zip(names, columns)], names=names)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, seed: int = 17) -> DataFrame:
    """Pack all rows of ``docs`` (doc_id, text) into sequences of ``length`` tokens.

    Each document is its token ids followed by ``end_id``; a null text is an empty
    one. Returns a row for each piece: doc_id, start (ids of the document before
    it), length, ids (32-bit little-endian integers), doc_tokens, sequence_id, and
    offset in the sequence. Repeated rows are packed as often as they occur, in different sequences.
    """
    groups = -(-docs.count() // GROUP)
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(max(1, groups))).alias("group"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack(batches, tokenizer_path, length, end_id)

    return keyed.groupBy("group").applyInArrow(packed, PACKED)
