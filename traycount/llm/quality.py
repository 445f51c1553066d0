"""Quality rules: repetition and symbol counts, then divergence from the language's usual text.

Each document's characters (by class) and words (the language's commonest, and
all others) form two histograms. Both are compared with the histograms of every
language by Jensen-Shannon distance; the document is judged by the language it
is closest to, so a wrong language label does no harm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traycount.llm.words import Words, find_words, segment_starts, text_slices

#: Classes of UTF-8 bytes: a-z, A-Z, digits, white space, sentence marks, other ASCII, start of another character.
N_CLASSES = 7
_CLASS = np.full(256, 5, np.uint8)
_CLASS[list(range(97, 123))], _CLASS[list(range(65, 91))], _CLASS[list(range(48, 58))] = 0, 1, 2
_CLASS[list(b" \t\n\v\f\r")], _CLASS[list(b".,;:!?'\"()-")] = 3, 4
_CLASS[0x80:0xC0], _CLASS[0xC0:] = N_CLASSES, 6  # bytes within a character count for none
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

#: Words per language that each task keeps to find the commonest; a count is short by at most 1/20,000 of the task's words.
SUMMARY_WORDS = 20_000
#: Parts in which a language's words are ranked first, so that no task ranks them all.
RANKED_PARTS = 64
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _class_shares(words: Words) -> np.ndarray:
    classes = _CLASS[words.data]
    counts = np.stack([_per_text(classes == k, words.offsets) for k in range(N_CLASSES)], axis=1).astype(float)
    return counts / np.maximum(1, counts.sum(axis=1, keepdims=True))


def _repeated_words(words: Words, n: int) -> np.ndarray:
    """Per text, words in a window of ``n`` words that the text holds at least twice."""
    first, key = words.runs(n)
    order = np.lexsort((key, words.text[first]))
    key, text, first = key[order], words.text[first][order], first[order]
    twin = (key[1:] == key[:-1]) & (text[1:] == text[:-1])
    covered = np.zeros(len(words.hash) + 1, np.int64)
    if twin.any():
        starts = first[np.concatenate((twin, [False])) | np.concatenate(([False], twin))]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + n, -1)
    return np.bincount(words.text, weights=np.cumsum(covered)[:-1] > 0, minlength=len(words.offsets) - 1).astype(np.int64)


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def _counts(words: Words) -> dict[str, np.ndarray]:
    data, offsets = words.data, words.offsets
    n_words = words.counts()
    characters = _per_text((data & 0xC0) != 0x80, offsets)
    repeated = _repeated_words(words, 5)
    raw = data.tobytes()
    return {
        "n_words": n_words,
        "word_chars": characters - _per_text(_CLASS[data] == 3, offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.array([_duplicate_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.int64),
        "n_repeat_words": repeated,
        "base_failed": (n_words < 10) | (100 * repeated > 20 * n_words),
    }


def _passing(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Words, dict[str, np.ndarray]]]:
    """Words regardless of case, and for each language which texts are in it and pass the counting rules."""
    for batch, data, offsets in text_slices(batches):
        words = find_words(data, offsets)
        passed = ~_counts(words)["base_failed"]
        langs = np.array(batch.column("lang").to_pylist(), object)
        yield words.folded(), {lang: passed & (langs == lang) for lang in {x for x in langs if x is not None}}


def _summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language of the task's passing texts: class shares (keys below N_CLASSES), then frequent words."""
    shares: dict[str, np.ndarray] = {}
    frequent: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    totals: dict[str, int] = {}
    for words, texts in _passing(batches):
        classes = _class_shares(words)
        for lang, own in texts.items():
            hashes = words.hash[own[words.text]].view(np.int64)
            keys, counts = np.unique(hashes, return_counts=True)
            if lang in frequent:
                keys, at = np.unique(np.concatenate((frequent[lang][0], keys)), return_inverse=True)
                counts = np.bincount(at, weights=np.concatenate((frequent[lang][1], counts))).astype(np.int64)
            if len(keys) > SUMMARY_WORDS:
                counts = counts - np.partition(counts, -SUMMARY_WORDS - 1)[-SUMMARY_WORDS - 1]
                keys, counts = keys[counts > 0], counts[counts > 0]
            frequent[lang] = keys, counts
            totals[lang] = totals.get(lang, 0) + len(hashes)
            shares[lang] = shares.get(lang, 0) + np.append(classes[own].sum(axis=0), own.sum())
    for lang, (keys, counts) in frequent.items():
        kind = ["class"] * (N_CLASSES + 1) + ["total"] + ["word"] * len(keys)
        key = np.concatenate((np.arange(N_CLASSES + 2), keys))
        yield pa.record_batch({"lang": [lang] * len(key), "kind": kind, "key": key, "amount": np.concatenate((shares[lang], [totals[lang]], counts)).astype(float)})


def _count_candidates(batches: Iterable[pa.RecordBatch], candidates: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often the task's passing texts hold each of their language's ``candidates`` (sorted)."""
    counts = {lang: np.zeros(len(keys), np.int64) for lang, keys in candidates.items()}
    for words, texts in _passing(batches):
        for lang in texts.keys() & candidates.keys():
            keys, hashes = candidates[lang], words.hash[texts[lang][words.text]].view(np.int64)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            counts[lang] += np.bincount(at[keys[at] == hashes], minlength=len(keys))
    for lang, found in counts.items():
        if found.any():
            yield pa.record_batch({"lang": [lang] * len(found), "key": candidates[lang], "amount": found})


def language_references(docs: DataFrame, common_words: int = 40, enough_words: int = 1000) -> dict[str, dict]:
    """Histograms of each language over all documents that pass the counting rules.

    Every language with ``enough_words`` words has one, of about ``common_words`` numbers.
    """
    by_kind = Window.partitionBy("lang", "kind")
    # The commonest words of a language are among the commonest of each hashed part of its words.
    by_part = Window.partitionBy("lang", "kind", F.pmod(F.xxhash64("key"), F.lit(RANKED_PARTS)))
    parts = (
        docs.select("text", "lang")
        .mapInArrow(_summarise, "lang string, kind string, key long, amount double")
        .groupBy("lang", "kind", "key")
        .agg(F.sum("amount").alias("amount"))
        .withColumn("rank", F.row_number().over(by_part.orderBy(F.desc("amount"), "key")))
        .where(F.col("rank") <= SUMMARY_WORDS)
        .withColumn("total", F.max(F.when(F.col("kind") == "total", F.col("amount"))).over(Window.partitionBy("lang")))
        .where(F.col("total") >= enough_words)
        .withColumn("rank", F.row_number().over(by_kind.orderBy(F.desc("amount"), "key")))
        .withColumn("least", F.min(F.when(F.col("rank") <= common_words, F.col("amount"))).over(by_kind))
        # A word among the commonest may be short by this much in the summaries.
        .where((F.col("kind") != "word") | (F.col("rank") <= SUMMARY_WORDS) & (F.col("amount") >= F.col("least") - F.col("total") / SUMMARY_WORDS))
    )
    out: dict[str, dict] = {}
    for lang, kind, key, amount in parts.select("lang", "kind", "key", "amount").collect():
        out.setdefault(lang, {"class": {}, "word": {}, "total": {}})[kind][key] = amount
    candidates = {lang: np.array(sorted(x["word"]), np.int64) for lang, x in out.items() if x["word"]}
    exact: dict[str, list[tuple[int, int]]] = {lang: [] for lang in out}
    if candidates:
        counted = docs.select("text", "lang").mapInArrow(partial(_count_candidates, candidates=candidates), "lang string, key long, amount long")
        for lang, key, amount in counted.groupBy("lang", "key").agg(F.sum("amount")).collect():
            exact[lang].append((-amount, key))
    for lang, x in out.items():
        x["word"] = {key: -amount for amount, key in sorted(exact[lang])[:common_words]}
    return {
        lang: {
            "classes": np.array([x["class"].get(k, 0.0) for k in range(N_CLASSES)]) / max(x["class"].get(N_CLASSES, 0), 1),
            "words": np.array(sorted(x["word"]), np.int64),
            "shares": np.array([x["word"][k] for k in sorted(x["word"])]) / next(iter(x["total"].values())),
        }
        for lang, x in sorted(out.items())
    }


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of ``p`` from ``q``."""
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        x = np.broadcast_to(x, middle.shape)
        return np.sum(np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0), axis=1)

    return np.sqrt(np.maximum(0, (divergence(p) + divergence(q)) / 2))


def _word_shares(words: Words, reference: dict) -> tuple[np.ndarray, np.ndarray]:
    n, k = len(words.offsets) - 1, len(reference["words"])
    hashes = words.hash.view(np.int64)
    at = np.minimum(np.searchsorted(reference["words"], hashes), k - 1)
    column = np.where(reference["words"][at] == hashes, at, k)
    counts = np.bincount(words.text * (k + 1) + column, minlength=n * (k + 1)).reshape(n, k + 1)
    return counts / np.maximum(1, counts.sum(axis=1, keepdims=True)), np.append(reference["shares"], max(0.0, 1 - reference["shares"].sum()))


def word_limit(n_words: np.ndarray, max_word: float, full_words: int, short_margin: float) -> np.ndarray:
    """Largest word distance allowed: ``max_word`` from ``full_words`` on, wider for shorter texts.

    Chance moves the word shares of a text by about one over the root of its length.
    """
    return max_word + short_margin * np.maximum(0, np.sqrt(full_words / np.maximum(1, n_words)) - 1)


def _judge(batches: Iterable[pa.RecordBatch], references: dict[str, dict], max_class: float, max_word: float, min_chars: int, full_words: int, short_margin: float) -> Iterator[pa.RecordBatch]:
    names = [*references, None]
    for batch, data, offsets in text_slices(batches):
        words = find_words(data, offsets)
        counts, classes = _counts(words), _class_shares(words)
        words = words.folded()
        n = len(batch)
        by_class, by_word = np.zeros((len(references), n)), np.zeros((len(references), n))
        for k, reference in enumerate(references.values()):
            by_class[k] = js_distance(classes, reference["classes"])
            by_word[k] = js_distance(*_word_shares(words, reference)) if len(reference["words"]) else 0
        closest = np.argmin(by_class + by_word, axis=0) if references else np.full(n, 0)
        pick = (closest, np.arange(n))
        class_distance, word_distance = (by_class[pick], by_word[pick]) if references else (np.zeros(n), np.zeros(n))
        # A language without a reference would be measured by another one's words.
        comparable = np.array([x is None or x in references for x in batch.column("lang").to_pylist()], bool)
        too_far = (counts["word_chars"] >= min_chars) & (class_distance > max_class) | (word_distance > word_limit(counts["n_words"], max_word, full_words, short_margin))
        yield pa.record_batch(
            {"doc_id": batch.column("doc_id"), **counts, "closest_lang": [names[k] for k in closest], "class_distance": class_distance, "word_distance": word_distance, "kept": ~counts["base_failed"] & ~(comparable & too_far)}
        )


def judge_quality(docs: DataFrame, max_class: float = 0.3, max_word: float = 0.45, min_chars: int = 200, full_words: int = 100, short_margin: float = 0.15) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang): one row each with its counts and verdict.

    A document fails the counting rules with fewer than 10 words, or with over 20%
    of its words in repeated five-word windows, where case counts. Otherwise it is dropped if its
    character classes (from ``min_chars`` on) or common words lie further from the
    closest language than ``max_class`` or ``max_word``. The limit for words is wider
    below ``full_words`` words, by ``short_margin`` at a quarter of them.
    Null and empty texts have no words and fail. With no labelled language there
    is no reference, and the counting rules decide alone, as they do for documents
    of a language with too little text for a reference.
    """
    judge = partial(_judge, references=language_references(docs), max_class=max_class, max_word=max_word, min_chars=min_chars, full_words=full_words, short_margin=short_margin)
    schema = f"doc_id long, {COUNTS}, closest_lang string, class_distance double, word_distance double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(judge, schema)
