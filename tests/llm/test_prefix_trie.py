"""The trie of conversations equals one built from sets of prefixes in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from sensorgrid.llm import prefix_trie as trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def by_hand(rows):
    members, ends = {}, {}
    for conv_id, turns in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    children = {p: sum(q[:-1] == p for q in members if q) for p in members}
    out = []
    for path, ids in members.items():
        below = [q for q in members if q[: len(path)] == path]
        saved = sum((len(members[q]) - 1) * len(q[-1][1]) for q in below if q)
        digest = sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        out.append((min(ids), len(path), parent, len(ids), children[path], sum(children[q] == 0 for q in below), saved, digest))
    return sorted(out, key=repr)


def made_up(seed, n):
    """Made-up turns from few words, so that many conversations start alike."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["yes", "né", "", None, "a longer turn"]))
    same = [("user", "hello"), ("assistant", "hi")]
    rows = [(i, same if i % 3 == 0 else [turn() for _ in range(rng.choice([0, 1, 2, 4, 7]))]) for i in rng.sample(range(10_000), n)]
    return [*rows, (20_000, None), (20_001, [("user", "on")] * 60), (20_002, [("user", "on")] * 59), rows[0]]


@pytest.mark.parametrize("n", [1, 30, 400])
def test_equals_sets_of_prefixes(spark, n):
    rows = made_up(n, n)
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, trie.prefix_trie(df).collect()), key=repr) == by_hand(rows)


def test_short_runs_merge(spark):
    """Prefixes that many runs share come out whole, their ends in order."""
    rows = made_up(5, 200)
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert sorted(map(tuple, trie.prefix_trie(df, run_rows=7).collect()), key=repr) == by_hand(rows)


def test_turn_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (2, 0, "user", "x"), (1, 2, "user", "b")]
    got = trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got.collect()} == {
        1: [("", "a"), ("user", ""), ("user", "b"), ("user", "c")], 2: [("user", "x")]
    }


def test_empty_table(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
