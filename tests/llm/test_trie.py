import collections
import hashlib
import random

from traycount.llm.queries import shared_prefixes
from traycount.llm.trie import prefix_trie

MESSAGES = "conv_id long, turn long, role string, text string"


def direct_nodes(said: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = collections.defaultdict(list)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved, ends = collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for conv, turns in said.items():
        ends[tuple(turns)].append(conv)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += children[path] == 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted(
        (min(convs), len(path), min(members[path[:-1]]) if path else -1, len(convs), children[path], leaves[path], saved[path], digest(ends.get(path, [])))
        for path, convs in members.items()
    )


def found(spark, rows, ids=()):
    conversations = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
    return sorted(tuple(-1 if x is None else x for x in r) for r in shared_prefixes(spark.createDataFrame(rows, MESSAGES), conversations).collect())


def test_nodes_equal_those_found_directly(spark, monkeypatch):
    """Made-up chats with few different turns, some without any and some longer than one matrix."""
    monkeypatch.setattr(prefix_trie, "__defaults__", (None, 60))  # many shards, whose borders cut through nodes
    pick = random.Random(5)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["a", "é", "yes, please"]))
    said = {conv: [turn() for _ in range(pick.choice([0, 1, 2, 3, 5]))] for conv in range(-20, 200)}
    long = [turn() for _ in range(70)]
    said |= {1000: long, 1001: long[:33], 1002: long[:32], 1003: [*long[:64], ("user", "other")], 1004: long}
    said |= {conv: [("user", "hello"), ("assistant", "hi")] for conv in range(20_000, 20_050)}
    rows = [(conv, k, *t) for conv, turns in said.items() for k, t in enumerate(turns)]
    pick.shuffle(rows)
    assert found(spark, rows, list(said)) == direct_nodes(said)


def test_nulls_repeated_turns_and_no_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "x"), (2, 0, "", ""), (2, 1, "user", "x"), (None, 0, "user", "lost"), (3, 0, "user", "x"), (3, 0, "user", "x")]
    x, empty = ("user", "x"), ("", "")
    assert found(spark, rows) == direct_nodes({1: [empty, x], 2: [empty, x], 3: [x, x]})
    assert found(spark, []) == []
