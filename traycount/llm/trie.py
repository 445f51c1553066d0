"""Prefix trie of conversations: which first turns they share, and how much text that saves.

Each turn gets an id from its role and text, and equal conversations become one row. The
rows are dealt into shards by range, so that a node's members are neighbours. A shard
sorts its rows as padded matrices of turn ids; where a column changes from one row to the next, a
node starts, and sums over the rows up to the next start describe it. Nodes that
reach across the border of a shard are put together from their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traycount.llm.graph import stored
from traycount.operators.hot_keys import join_hot_keys

#: Turns of a shard, about.
SHARD_TURNS = 200_000
#: Columns of a matrix; longer conversations go on in another one.
WIDTH = 32
#: Conversation ids that are written together when a node's ids are digested.
PIECE = 10_000
_PAD = np.iinfo(np.int64).min

_PARTS = "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, sequence string, key binary, parent_key binary"


@dataclass
class _Sequences:
    """Turn ids of many conversations, back to back."""

    ids: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def matrix(self, rows: np.ndarray, column: int) -> np.ndarray:
        """Ids of ``rows`` from ``column`` on; a conversation that has ended is padded and comes first."""
        inside = column + np.arange(WIDTH) < self.length[rows, None]
        at = np.where(inside, self.start[rows, None] + column + np.arange(WIDTH), 0)
        return np.where(inside[..., None], self.ids[at], _PAD)

    def order(self) -> np.ndarray:
        """Row numbers in order of turn ids."""
        rows, column = np.arange(len(self.length)), 0
        order, slots, group = rows.copy(), rows, np.zeros(len(rows), np.int64)
        while len(rows):
            matrix = self.matrix(rows, column)
            keys = matrix.reshape(len(rows), -1)
            by = np.lexsort([self.length[rows] > column + WIDTH, *keys.T[::-1], group])  # those that end here come first
            rows, keys, group = rows[by], keys[by], group[by]
            order[slots] = rows
            changed = np.append(True, (keys[1:] != keys[:-1]).any(axis=1) | (group[1:] != group[:-1]))
            column += WIDTH
            longer = self.length[rows] > column
            slots, rows, group = slots[longer], rows[longer], np.cumsum(changed)[longer]
        return order

    def shared(self, order: np.ndarray) -> np.ndarray:
        """How many first turns each row in ``order`` shares with the one before it; -1 for the first."""
        out = np.zeros(len(order), np.int64)
        out[:1] = -1
        at, column = np.arange(1, len(order)), 0
        while len(at):
            changes = (self.matrix(order[at], column) != self.matrix(order[at - 1], column)).any(axis=2)
            same = (~np.logical_or.accumulate(changes, axis=1)).sum(axis=1)
            shorter = np.minimum(self.length[order[at]], self.length[order[at - 1]])
            out[at] = np.minimum(column + same, shorter)
            column += WIDTH
            at = at[(same == WIDTH) & (shorter > column)]
        return out


def _path_keys(ids: np.ndarray) -> list[bytes]:
    """A key for each prefix of a row, from the empty one on."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.digest()]
    for turn in ids:
        state.update(turn.tobytes())
        keys.append(state.copy().digest())
    return keys


def _shard_nodes(rows: pa.Table) -> Iterator[pa.Table]:
    """Nodes of one shard. Rows of no conversations are the neighbours of its first and last row."""
    turns = rows["turns"].combine_chunks()
    flat = turns.flatten()
    field = lambda name: flat.field(name).to_numpy(zero_copy_only=False)
    sizes = field("size")
    length = np.diff(turns.offsets.to_numpy())
    sequences = _Sequences(np.stack((field("a"), field("b")), axis=1), turns.offsets.to_numpy()[:-1].astype(np.int64) - turns.offsets[0].as_py(), length.astype(np.int64))
    order = sequences.order()
    shared = sequences.shared(order)
    after = np.append(shared[1:], -1)
    convs = rows["n_convs"].to_numpy()[order]
    own = convs > 0
    order, shared, after, convs = order[own], shared[own], after[own], convs[own]
    smallest, names = rows["conv_id"].to_numpy()[order], rows["sequence"].to_pylist()
    length, start = sequences.length[order], sequences.start[order]

    active = [np.arange(len(order))]
    while len(deeper := active[-1][length[active[-1]] >= len(active)]):
        active.append(deeper)
    # From the deepest turns up: bytes that all conversations have from a depth on, less one copy a node.
    spared = np.zeros(len(order), np.int64)
    saved = [np.empty(0)] * len(active)
    for depth in range(len(active) - 1, -1, -1):
        at = active[depth]
        if depth:
            text = sizes[start[at] + depth - 1]
            spared[at] += (convs[at] - (shared[at] < depth)) * text
        saved[depth] = spared[at]

    ends = {False: _path_keys(sequences.ids[start[0] : start[0] + length[0]]), True: _path_keys(sequences.ids[start[-1] : start[-1] + length[-1]])}
    above, above_key = np.full(len(order), -1), np.zeros(len(order), np.int8)  # of each row: its parent's conversation, and on which border that lies
    for depth, at in enumerate(active):
        begins = shared[at] < depth
        begins[0] = True
        first = np.flatnonzero(begins)
        add = lambda values: np.add.reduceat(values.astype(np.int64), first)
        low = np.minimum.reduceat(smallest[at], first)
        border = np.zeros(len(first), np.int8)  # 1: begun in an earlier shard, 2: goes on in a later one
        border[-1] = 2 * (after[at[-1]] >= depth)
        if shared[at[0]] >= depth:
            border[0] = 1
        heads = at[first]
        keys = lambda border, depth: pa.array([ends[x == 2][depth] if x else None for x in border.tolist()], pa.binary())
        yield pa.table(
            {
                "depth": pa.array(np.full(len(first), depth)),
                "conv_id": low,
                "parent_conv_id": pa.array(above[heads], mask=np.full(len(first), depth == 0) | (above_key[heads] > 0)),
                "n_convs": add(convs[at]),
                "n_children": add((shared[at] <= depth) & (length[at] > depth)),
                "n_leaves": add(after[at] < length[at]),
                "saved_bytes": add(saved[depth]),
                "sequence": pa.array([names[r] if n == depth else None for r, n in zip(order[heads].tolist(), length[heads].tolist())], pa.string()),
                "key": keys(border, depth),
                "parent_key": keys(above_key[heads] if depth else np.zeros(len(first), np.int8), depth - 1),
            }
        )
        members = np.diff(np.append(first, len(at)))
        above[at], above_key[at] = np.repeat(low, members), np.repeat(border, members)


@dataclass
class PrefixTrie:
    """``nodes`` of the trie, and the conversations that end at one (``ends``: sequence, conv_id)."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(messages: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """Build the trie of all conversations in ``messages`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name more, which have no turns. A null role or text
    is an empty one; null turns come first, and rows of equal turn are ordered by a hash of role and text.
    Messages with a null conv_id are left out. Turns are equal if role and text are, by 128 bits of hash.

    A node stands for a distinct sequence of first turns, from the root without any. Its columns:
    conv_id, the smallest of the conversations that begin with it; depth; parent_conv_id, the
    parent's conv_id, null for the root; n_convs, how many begin with it; n_children; n_leaves, nodes
    without children from it down; saved_bytes, from it down the UTF-8 bytes of each node's last text
    times all but one of its conversations; and sequence, which names it in ``ends``, null where
    no conversation ends. No conversations give no nodes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The smallest number is kept for padding.
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.greatest(F.xxhash64(role, text), F.lit(_PAD + 1)).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    said = messages.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        said = said.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    spoken = said.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns"))
    sequence = F.concat_ws(":", F.xxhash64("turns"), F.xxhash64(F.lit(1), "turns"))
    spoken = stored(spoken.withColumn("sequence", sequence), "trie-turns")
    distinct = stored(spoken.groupBy("sequence", "turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "trie-sequences")

    total = distinct.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranged = stored(distinct.repartitionByRange(total // shard_turns + 1, "turns").withColumn("shard", F.spark_partition_id()), "trie-shards")
    by_shard = Window.orderBy("shard")  # one row for each shard
    borders = ranged.groupBy("shard").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    borders = borders.select("shard", F.lag("high").over(by_shard).alias("before"), F.lead("low").over(by_shard).alias("after"))
    borders = borders.select("shard", F.explode(F.array("before", "after")).alias("turns")).where("turns is not null")
    neighbours = borders.select(F.lit(None).cast("string").alias("sequence"), "turns", F.lit(None).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n_convs"), "shard")

    def nodes_of(rows: pa.Table) -> pa.Table:
        return pa.concat_tables(_shard_nodes(rows.set_column(rows.schema.get_field_index("conv_id"), "conv_id", rows["conv_id"].fill_null(0))))

    parts = stored(ranged.unionByName(neighbours).groupBy("shard").applyInArrow(nodes_of, _PARTS), "trie-parts")
    add = lambda name: F.sum(name).alias(name)
    across = parts.where("key is not null").groupBy("key").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        add("n_convs"), add("n_children"), add("n_leaves"), add("saved_bytes"), F.max("sequence").alias("sequence"), F.max("parent_key").alias("parent_key"),
    )
    nodes = parts.where("key is null").unionByName(across)
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    below = join_hot_keys(nodes.where("parent_key is not null"), parents, ["parent_key"]).withColumn("parent_conv_id", F.col("found"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sequence"]
    return PrefixTrie(nodes.where("parent_key is null").select(columns).union(below.select(columns)), spoken.select("sequence", "conv_id"))


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, state = None, None
    for batch in batches:
        done: list[tuple[str, str]] = []
        for sequence, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist()):
            if sequence == name:
                state.update(b"," + ids.encode())
                continue
            if state:
                done.append((name, state.hexdigest()))
            name, state = sequence, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array([x[k] for x in done], pa.string()) for k in range(2)], names=["sequence", "ends_sha256"])
    if state:
        yield pa.record_batch([pa.array([name]), pa.array([state.hexdigest()])], names=["sequence", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 (ends_sha256) of each sequence's conversation ids in ascending order, joined by commas.

    A sequence with very many ids is written in pieces by range of id, which are
    then digested one after the other, so none is ever held whole.
    """
    pieces = ends.groupBy("sequence", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids").mapInArrow(_digest, "sequence string, ends_sha256 string")
