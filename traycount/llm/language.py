"""Language of a text: known words first, shorter and shorter character n-grams for the rest.

The model holds, for each language, log frequencies of words and of character
n-grams. A word that the model knows counts by its own frequencies. In any other
word each position counts by the longest known n-gram that begins there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from traycount.llm.graph import stored
from traycount.llm.words import mix, multipliers, ranges, segment_starts, text_slices
from traycount.operators.broadcast import broadcast_if_small

#: Lengths of n-grams, tried in this order.
LENGTHS = (4, 3, 2, 1)
WORD = 0
UNKNOWN = "und"


@dataclass
class Entries:
    """Sorted keys; for each its languages, ``size`` of them from ``first`` on, and their log frequency above that of a language without it."""

    keys: np.ndarray
    first: np.ndarray
    size: np.ndarray
    language: np.ndarray
    gain: np.ndarray


@dataclass
class LanguageModel:
    """Per order (WORD or an n-gram length), what it says of the languages that have an entry."""

    languages: list[str]
    tables: dict[int, Entries]


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Of every code point: its lower case, and whether it is a letter."""
    lower = np.arange(0x110000, dtype=np.uint32)
    for k in range(0x20000):
        if len(x := chr(k).lower()) == 1:
            lower[k] = ord(x)
    return lower, np.fromiter((chr(k).isalpha() for k in range(0x110000)), bool, 0x110000)


@dataclass
class _Letters:
    """Runs of letters of some texts, and the characters they are made of."""

    codes: np.ndarray
    is_letter: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    words: np.ndarray

    def grams(self, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Key of the ``n`` characters from each place on, and whether only letters lie inside them.

        The first and last character may be a word's boundary.
        """
        fits = at + n <= len(self.codes)
        at = np.where(fits, at, 0)
        total = np.zeros(len(at), np.uint64)
        for j, m in enumerate(multipliers(n, 10 + n)):
            total += self.codes[at + j] * m
            if 0 < j < n - 1:
                fits &= self.is_letter[at + j]
        return mix(total), fits


def _letters(data: np.ndarray, offsets: np.ndarray) -> _Letters:
    lower, alphabetic = _characters()
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    inside = alphabetic[points]
    codes = np.where(inside, lower[points], 32).astype(np.uint64)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    a, b = begins[:-1][begins[:-1] < len(points)], begins[1:][begins[1:] > 0] - 1
    first[a], last[b] = inside[a], inside[b]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    # A word's key is the sum of its characters times their place's number, which wraps after 64.
    place = np.arange(len(codes)) - np.repeat(np.append(0, start), np.diff(np.concatenate(([0], start, [len(codes)]))))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(codes + np.uint64(1)) * multipliers(64, 9)[place % 64], dtype=np.uint64)))
    return _Letters(codes, inside, start, end, np.searchsorted(begins, start, "right") - 1, mix(sums[end] - sums[start]))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_slices(batches):
        letters = _letters(data, offsets)
        langs, code = np.unique(np.array(batch.column("lang").to_pylist(), str), return_inverse=True)
        text_of = np.searchsorted(np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets], np.arange(len(letters.codes)), "right") - 1
        for order in (WORD, *LENGTHS):
            if order == WORD:
                keys, owner = letters.words, code[letters.text]
            else:
                at = np.flatnonzero(letters.is_letter | np.append(letters.is_letter[1:], False))
                keys, fits = letters.grams(at, order)
                keys, owner = keys[fits], code[text_of[at[fits]]]
            for k, lang in enumerate(langs):
                found, n = np.unique(keys[owner == k], return_counts=True)
                yield pa.record_batch([pa.array([str(lang)] * len(found), pa.string()), pa.array(np.full(len(found), order, np.int32)), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "order", "key", "n"])


def fit_languages(labelled: DataFrame, texts_per_language: int = 400, entries: int = 20_000, all_entries: int = 4_000_000) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows without a text or language are left out.

    Every language is learnt, from ``texts_per_language`` distinct texts (those of smallest
    hash). The model keeps the ``entries`` commonest words and n-grams of each length and
    language; many languages get fewer, so that there are about ``all_entries`` in all.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where("text is not null and lang is not null")
    by_hash = Window.partitionBy("lang").orderBy("hash")
    picked = labelled.select("lang", "hash").distinct().withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= texts_per_language)
    limits = stored(picked.groupBy("lang").agg(F.max("hash").alias("limit")), "language-limits")
    kept = max(100, min(entries, all_entries // (len(LENGTHS) + 1) // max(1, limits.count())))
    sample = labelled.join(broadcast_if_small(limits), "lang").where("hash <= limit").dropDuplicates(["lang", "hash"])
    common = Window.partitionBy("lang", "order").orderBy(F.desc("n"), "key")
    counts = (
        sample.select("text", "lang").mapInArrow(_count, "lang string, order int, key long, n long")
        .groupBy("lang", "order", "key").agg(F.sum("n").alias("n"))
        .withColumn("total", F.sum("n").over(Window.partitionBy("lang", "order")))
        .withColumn("place", F.row_number().over(common)).where((F.col("place") <= kept) & (F.col("n") > 1))
        .select("lang", "order", "key", "n", "total").toPandas()
    )
    languages, tables = sorted(counts["lang"].unique()), {}
    for order, rows in counts.groupby("order"):
        keys = rows["key"].to_numpy().astype(np.uint64)
        by = np.argsort(keys, kind="stable")
        first = segment_starts(keys[by])
        # An entry that a language lacks is rarer than any that another one has, however much text each has.
        gain = np.log((rows["n"] / rows["total"]).to_numpy()[by]) - np.log(0.5 / rows["total"].max())
        tables[int(order)] = Entries(keys[by][first], first, np.diff(np.append(first, len(keys))), np.searchsorted(languages, rows["lang"])[by], gain)
    return LanguageModel(languages, tables)


def _look_up(table: Entries | None, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a model table, -1 if it has none."""
    if table is None:
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table.keys, keys), len(table.keys) - 1)
    return np.where(table.keys[at] == keys, at, -1)


def _choose(pairs: np.ndarray, gains: np.ndarray, texts: int, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each text and how sure it is, from gains of pairs (text * languages + language)."""
    best, sure = np.zeros(texts, np.int64), np.full(texts, 1 / languages)
    found, at = np.unique(pairs, return_inverse=True)
    if len(found):
        total = np.bincount(at, weights=gains)
        text, language = np.divmod(found, languages)
        first = segment_starts(text)
        size = np.diff(np.append(first, len(text)))
        top = np.maximum.reduceat(total, first)
        leads = np.flatnonzero(total == np.repeat(top, size))
        best[text[leads[::-1]]] = language[leads[::-1]]  # of equals the first
        others = (languages - size) * np.exp(-top)  # languages without a gain
        sure[text[first]] = 1 / (np.add.reduceat(np.exp(total - np.repeat(top, size)), first) + others)
    return best, sure


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel, keep: list[str]) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], object)
    for batch, data, offsets in text_slices(batches):
        letters, n = _letters(data, offsets), len(batch)
        pairs, gains = [np.empty(0, np.int64)], [np.empty(0)]

        def add(order: int, rows: np.ndarray, texts: np.ndarray, weight: float) -> None:
            table = model.tables[order]
            at = ranges(table.first[rows], table.size[rows])
            pairs.append(np.repeat(texts, table.size[rows]) * len(model.languages) + table.language[at])
            gains.append(weight * table.gain[at])

        row = _look_up(model.tables.get(WORD), letters.words)
        if (row >= 0).any():
            add(WORD, row[row >= 0], letters.text[row >= 0], 1.0)
        unseen = row < 0
        begin, size = letters.start[unseen], (letters.end - letters.start)[unseen]
        at = np.arange(size.sum()) + np.repeat(begin - np.concatenate(([0], np.cumsum(size)[:-1])) if len(size) else begin, size)
        texts = np.repeat(letters.text[unseen], size)
        for order in LENGTHS:
            if not len(at) or order not in model.tables:
                continue
            keys, fits = letters.grams(at, order)
            row = np.where(fits, _look_up(model.tables[order], keys), -1)
            # The n-grams of a word overlap, so each counts by its share of it.
            add(order, row[row >= 0], texts[row >= 0], 1.0 / order) if (row >= 0).any() else None
            at, texts = at[row < 0], texts[row < 0]
        lettered = np.bincount(letters.text, minlength=n) > 0
        best, sure = _choose(np.concatenate(pairs), np.concatenate(gains), n, len(model.languages)) if model.languages else (np.zeros(n, int), np.zeros(n))
        best = np.where(lettered, best, len(model.languages))
        found = [pa.array(names[best], pa.string()), pa.array(np.where(lettered, sure, 0.0))]
        yield pa.record_batch([*map(batch.column, keep), *found], names=[*keep, "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """Add lang_pred and score (0 to 1) to each row of ``docs``, which needs a column text.

    The text itself is left out unless ``keep_text``; columns named like the results are
    replaced. A null text, or one without a letter, is ``und`` with score 0. With a
    model of no languages every text is.
    """
    docs = docs.drop("lang_pred", "score")
    keep = [c for c in docs.columns if keep_text or c != "text"]
    schema = StructType([docs.schema[c] for c in keep] + [StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(partial(_predict, model=model, keep=keep), schema)
