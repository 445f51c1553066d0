"""Words of whole texts as arrays, inside a task.

A word is a maximal run of characters other than space and U+0009 to U+000D.
All of these are single bytes in UTF-8 and never part of a longer character, so
words are found on the bytes of an Arrow text column, a megabyte at a time.
Each word gets a 64-bit hash; a run of words gets the hash of its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: Rows and bytes of text handled at once; arrays take some 100 bytes for each byte of text. A longer text is handled alone.
SLICE_ROWS, SLICE_BYTES = 4096, 1 << 20
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit numbers that depend on ``seed`` alone."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)
_VALUES = multipliers(256, 1)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(b" \t\n\v\f\r")] = False


@dataclass
class Words:
    """Words of some texts: ``data[start:end]`` is a word of text number ``text``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=len(self.offsets) - 1)

    def folded(self) -> Words:
        """The same words with hashes that ignore the case of A to Z."""
        return replace(self, hash=_hashes(self.data, self.start, self.end, _FOLDED))

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies within one text."""
        count = max(0, len(self.hash) - n + 1)
        total = np.zeros(count, np.uint64)
        for j, m in enumerate(multipliers(n, 2)):
            total += self.hash[j : j + count] * m
        first = np.flatnonzero(self.text[:count] == self.text[n - 1 :][:count])
        return first, mix(total[first])


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches so that each holds about a megabyte of ``column``; add its bytes and offsets.

    A null text counts as an empty one.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        row = 0
        while row < len(texts):
            end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
            end = min(max(end, row + 1), row + SLICE_ROWS, len(texts))
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def find_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """The words of texts that lie back to back in ``data``; ``fold_case`` ignores the case of A to Z."""
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, start, end, np.searchsorted(offsets, start, "right") - 1, _hashes(data, start, end, _FOLDED if fold_case else _VALUES))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, from running sums over blocks of the text."""
    out, a = np.empty(len(start), np.uint64), 0
    while a < len(start):
        low = start[a]
        b = max(a + 1, int(np.searchsorted(end, low + _BLOCK, "right")))
        high = end[b - 1]
        up, down = (_UP, _DOWN) if high - low <= _BLOCK else (_powers(_BASE, high - low), _DOWN)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=sums[1:])
        out[a:b] = (sums[end[a:b] - low] - sums[start[a:b] - low]) * down[start[a:b] - low]
        a = b
    return mix(out)


def segment_starts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    return np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1]))) if len(groups) else np.empty(0, np.int64)


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them, one range after the other."""
    return np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())


def pack_integers(values: np.ndarray) -> bytes:
    """Bytes of integers, all first bytes before all second ones, which compresses small numbers well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def compress_integers(values: np.ndarray) -> bytes:
    """``pack_integers``, compressed here, so that rows stay small wherever they are held."""
    return zstandard.compress(pack_integers(values), 1)


def expand_integers(data: pa.Scalar, kind: type) -> np.ndarray:
    """The integers that ``compress_integers`` was given."""
    return unpack_integers(zstandard.decompress(data.as_buffer()), kind)


def unpack_integers(data: bytes | pa.Scalar, kind: type) -> np.ndarray:
    """The integers that ``pack_integers`` was given."""
    raw = np.frombuffer(data.as_buffer() if isinstance(data, pa.Scalar) else data, np.uint8)
    return raw.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
