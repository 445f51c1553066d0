"""Score texts with a Katz back-off language model that is learnt from the same table.

The model is a bigram model over words, with a mark at the end of each text. Counts
up to five are discounted by Good-Turing; what a context saves goes to the words
never seen after it, by their own probability, scaled so that all probabilities
sum to one. One event stands for every word that training never saw.

Texts are encoded into blocks. Each block sends the keys of its distinct n-grams to
the tables of counts, which are partitioned by key, and gets the totals back in
the order it sent them. Frequent n-grams are thus one key per block, and nothing
that grows with the corpus is held in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traycount.llm.graph import stored
from traycount.llm.words import compress_integers, expand_integers, find_words, mix, multipliers, segment_starts, text_slices
from traycount.operators.hot_keys import join_hot_keys

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: Highest count that is discounted.
DISCOUNTED = 5
#: Key of the end of a text, which is also the context of the next text's first word.
END = np.uint64(0x0123456789ABCDEF)

_BLOCKS = "block long, docs array<long>, sizes binary, train binary, words binary, tokens binary"
_ASKED = "ngram int, bucket int, block long, keys binary, counts binary"
_TOLD = "ngram int, bucket int, block long, totals binary, owned binary, summary array<long>"
_PARTS = "ref long, doc_id long, n_tokens long, n_known long, base_score double, score double, context long, seen double, lower double"


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number, held, size = TaskContext.get().partitionId(), 0, [], 0  # a block is numbered by partition and place

    def block() -> pa.RecordBatch:
        tokens, sizes, train = (np.concatenate([x[k] for x in held]) for k in range(3))
        words, at, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words), dtype=np.uint32)
        docs = pa.concat_arrays([x[3] for x in held])
        row = [compress_integers(sizes.astype(np.uint32)), train.tobytes(), words[order].tobytes(), compress_integers(rank[at])]
        return pa.record_batch(
            [pa.array([(part << 16) + number]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs), *[pa.array([x], pa.binary()) for x in row]],
            names=["block", "docs", "sizes", "train", "words", "tokens"],
        )

    for batch, data, offsets in text_slices(batches):
        words = find_words(data, offsets, fold_case=True)
        counts = words.counts()
        tokens = np.full(len(words.hash) + len(counts), END)
        tokens[np.arange(len(words.hash)) + words.text] = words.hash
        held.append((tokens, counts + 1, batch.column("train").to_numpy(zero_copy_only=False).astype(np.uint8), batch.column("doc_id")))
        size += len(data) + 100 * len(batch)
        if size >= BLOCK_BYTES:
            yield block()
            number, held, size = number + 1, [], 0
    if held:
        yield block()


class _Block:
    """A block's texts with their distinct words and bigrams, both in order of key."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.number = row["block"].as_py()
        self.sizes = expand_integers(row["sizes"], np.uint32).astype(np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        words = np.frombuffer(row["words"].as_buffer(), np.uint64)
        order = np.argsort(words)
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words), dtype=np.int32)
        self.words, self.tokens = words[order], rank[expand_integers(row["tokens"], np.uint32)]
        before = np.empty_like(self.tokens)
        before[1:] = self.tokens[:-1]
        before[self.starts] = np.searchsorted(self.words, END)
        a, b = multipliers(2, 20)
        keys = self.words[before]
        keys *= a
        keys += self.words[self.tokens] * b
        keys = mix(keys)
        order = np.argsort(keys)
        keys = keys[order]
        first = segment_starts(keys)
        self.pairs, one = keys[first], order[first]
        self.context, self.word = before[one], self.tokens[one]
        self.pair = np.empty(len(order), np.int32)
        self.pair[order] = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(np.append(first, len(keys))))
        self.train = np.repeat(np.frombuffer(row["train"].as_buffer(), np.uint8), self.sizes).astype(bool)


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted keys."""
    return np.searchsorted(((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1))


def _ask(batches: Iterable[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            block = _Block({name: batch.column(name)[k] for name in batch.schema.names})
            for ngram, keys, at in ((1, block.words, block.tokens), (2, block.pairs, block.pair)):
                counts = np.bincount(at[block.train], minlength=len(keys)).astype(np.uint32)
                edges = _buckets(keys, buckets)
                for b in np.flatnonzero(np.diff(edges)):
                    own = slice(edges[b], edges[b + 1])
                    # Steps between sorted keys are smaller than the keys.
                    steps = np.diff(keys[own], prepend=np.uint64(0))
                    yield pa.record_batch([pa.array([ngram], pa.int32()), pa.array([b], pa.int32()), pa.array([block.number]), pa.array([compress_integers(steps)]), pa.array([compress_integers(counts[own])])], names=["ngram", "bucket", "block", "keys", "counts"])


def _tell(asked: pa.Table) -> pa.Table:
    """Totals of one bucket of the count table for every block that asked, and how many n-grams have which count."""
    asked = asked.sort_by("block").combine_chunks()
    keys = [np.cumsum(expand_integers(x, np.uint64), dtype=np.uint64) for x in asked["keys"]]
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    found, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(at, weights=np.concatenate([expand_integers(x, np.uint32) for x in asked["counts"]]), minlength=len(found)).astype(np.int64)
    owned = np.zeros(len(at), np.uint8)
    owned[first] = 1  # by one of the blocks that hold it
    summary = [int((totals > 0).sum()), int(totals.sum()), *(int((totals == r).sum()) for r in range(1, DISCOUNTED + 2))]
    return pa.table(
        {
            "ngram": asked["ngram"],
            "bucket": asked["bucket"],
            "block": asked["block"],
            "totals": pa.array([compress_integers(x) for x in np.split(totals[at], cuts)], pa.binary()),
            "owned": pa.array([np.packbits(x).tobytes() for x in np.split(owned, cuts)], pa.binary()),
            "summary": pa.array([summary] + [None] * (len(keys) - 1), pa.list_(pa.int64())),
        }
    )


def discounts(of_count: list[int]) -> np.ndarray:
    """Katz's factor for counts 0 to DISCOUNTED + 1, from the numbers of n-grams seen 1, 2, ... times.

    Where these are too irregular for Good-Turing, half an occurrence is taken off.
    """
    out = np.ones(DISCOUNTED + 2)
    n = np.array([0, *of_count], float)
    r = np.arange(1, DISCOUNTED + 1)
    out[r] = 1 - 0.5 / r
    if (n[1:] > 0).all():
        cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if cut != 1 else np.zeros(len(r))
        if ((turing > 0) & (turing < 1)).all():
            out[r] = turing
    return out


def _expect(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * factors[np.minimum(counts, DISCOUNTED + 1)]


def _evaluate(block_rows: pa.Table, told: pa.Table, summaries: dict[int, list[int]], unseen: float) -> pa.Table:
    """Rows for texts (score without back-off weights), for back-offs (text and context), and for contexts."""
    row = {name: block_rows[name][0] for name in block_rows.schema.names}
    block = _Block(row)
    del block.pairs, block.train
    told = told.sort_by([("ngram", "ascending"), ("bucket", "ascending")])
    answers = list(zip(told["ngram"].to_pylist(), told["totals"], told["owned"]))
    single = np.concatenate([expand_integers(data, np.int64) for ngram, data, _ in answers if ngram == 1])
    distinct, n = summaries[1][:2]
    alone = np.where(single > 0, _expect(single, discounts(summaries[1][2:])) / (n + 1), unseen)
    # Of each bigram its probability; those never seen have that of their word, without the back-off weight.
    log, backs = np.empty(len(block.word)), np.empty(len(block.word), bool)
    sums, factors, at = np.zeros((2, len(block.words))), discounts(summaries[2][2:]), 0
    for data, own in [x[1:] for x in answers if x[0] == 2]:  # a bucket at a time takes little memory
        double = expand_integers(data, np.int64)
        part = slice(at, at := at + len(double))
        context, lower = block.context[part], alone[block.word[part]]
        # One more event than was counted leaves something for new words after any context.
        after = _expect(double, factors) / (single[context] + 1)
        log[part] = np.log10(np.where(double > 0, after, lower))
        backs[part] = (double == 0) & (single[context] > 0)
        mine = (double > 0) & np.unpackbits(np.frombuffer(own.as_buffer(), np.uint8), count=len(double)).astype(bool)
        for k, x in enumerate((after, lower)):
            np.add.at(sums[k], context[mine], x[mine])
    total = lambda x, at: np.add.reduceat(x[at], block.starts)
    refs = block.number * (1 << 24) + np.arange(len(block.sizes))
    texts = pa.table(
        {
            "ref": refs,
            "doc_id": row["docs"].values,
            "n_tokens": block.sizes,
            "n_known": total((single > 0).astype(np.int64), block.tokens),
            "base_score": total(np.log10((single + 0.1) / (n + 0.1 * (distinct + 1))), block.tokens),
            "score": total(log, block.pair),
        }
    )
    back = np.flatnonzero(backs[block.pair])
    contexts = block.words.view(np.int64)
    back_offs = pa.table({"ref": refs[np.searchsorted(block.starts, back, "right") - 1], "context": contexts[block.context[block.pair[back]]]})
    some = np.flatnonzero(sums[0])
    saved = pa.table({"context": contexts[some], "seen": sums[0][some], "lower": sums[1][some]})
    return pa.concat_tables([texts, back_offs, saved], promote_options="default").select([x.split()[0] for x in _PARTS.split(", ")])


def score_documents(docs: DataFrame, train: Column, buckets: int | None = None) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) where ``train`` is true, and score all of them.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that training has),
    train_tokens, base_score (log10 probability by single words, 0.1 added to each
    count) and score (by the model). Case of A to Z is ignored. A null or empty text
    is an end alone. Repeated rows are learnt and scored as often as they occur. With
    nothing to learn from, every token has probability 1 in the model. ``buckets`` is
    the number of partitions of each table of counts.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    blocks = stored(rows.mapInArrow(_encode, _BLOCKS), "score-blocks")
    told = stored(blocks.drop("docs").mapInArrow(lambda batches: _ask(batches, buckets), _ASKED).groupBy("ngram", "bucket").applyInArrow(_tell, _TOLD), "score-counts")
    entries = F.array(*[F.sum(F.col("summary")[k]) for k in range(DISCOUNTED + 3)])
    summaries = {x.ngram: x.entries for x in told.where("summary is not null").groupBy("ngram").agg(entries.alias("entries")).collect()}  # two rows
    words = summaries.get(1, [0] * (DISCOUNTED + 3))
    factors = discounts(words[2:])
    # What single words leave over: the one event added, and the discounts.
    unseen = (1 + sum(r * words[1 + r] * (1 - factors[r]) for r in range(1, DISCOUNTED + 1))) / (words[1] + 1)
    parts = stored(
        blocks.groupBy("block").cogroup(told.drop("summary").groupBy("block")).applyInArrow(lambda a, b: _evaluate(a, b, summaries, unseen), _PARTS), "score-parts"
    )
    weights = (
        parts.where("ref is null").groupBy("context").agg(F.sum("seen").alias("seen"), F.sum("lower").alias("lower"))
        .select("context", (F.log10(1 - F.col("seen")) - F.log10(F.greatest(1 - F.col("lower"), F.lit(unseen)))).alias("weight"))
    )
    backed = parts.where("ref is not null and context is not null").select("ref", "context")
    backed = join_hot_keys(backed, weights, ["context"]).groupBy("ref").agg(F.sum("weight").alias("weight"))
    return parts.where("n_tokens is not null").drop("context", "seen", "lower").join(backed, "ref", "left").select(
        "doc_id", "n_tokens", "n_known", F.lit(words[1]).cast("long").alias("train_tokens"), "base_score", (F.col("score") + F.coalesce("weight", F.lit(0.0))).alias("score")
    )
