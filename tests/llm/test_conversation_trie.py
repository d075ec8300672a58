"""The conversation trie against sets of prefixes."""

from __future__ import annotations

import random
from hashlib import sha256

from shelfcast.llm import conversation_trie as trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    """Rows by comparing every prefix of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        inner = {p[:-1] for p in below if p}
        ends = sorted(c for c in ids if len(conversations[c]) == len(prefix))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        rows.append((
            min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids), sum(len(p) == len(prefix) + 1 for p in below),
            sum(p not in inner for p in below), saved, sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def found(spark, rows, conversations=None):
    """Turns are made up for the test; the columns path and size are not the operator's."""
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, path int, size string")
    return sorted((tuple(r[c] for c in COLUMNS) for r in trie.conversation_trie(df, conversations).collect()), key=repr)


def test_equals_sets_of_prefixes(spark):
    """Made-up conversations that branch at every depth, with one of 300 turns and many equal ones."""
    draw = random.Random(5)
    talks = {i: [("user", "ab"[draw.random() < 0.3] * draw.randint(1, 2)) for _ in range(draw.randint(0, 9))] for i in range(150)}
    talks |= {200 + i: [("user", "same"), ("assistant", "é" * 9)] for i in range(60)} | {300: [("user", "a")] * 300}
    rows = [(c, n, *turn) for c, turns in talks.items() for n, turn in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(spark, rows, ids) == expected(talks)


def test_small_tries_and_parts_add_up(spark):
    """Made-up conversations, expanded after each batch and with ids joined in many parts."""
    rows = [(c, n, "user", "ab"[c >> n & 1]) for c in range(64) for n in range(6)] + [(c, 0, "user", "same") for c in range(100, 160)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    paths = trie.conversation_paths(df).repartition(3)

    def merged(limit):
        return sorted(map(repr, trie.trie_nodes(paths, limit).collect()))

    assert merged(0) == merged(500_000)
    assert sorted(trie.ending_digests(paths, 7).collect()) == sorted(trie.ending_digests(paths).collect())


def test_odd_turns(spark):
    """Made-up turns: null numbers come first, null roles and texts are empty, repeated rows count twice."""
    rows = [(1, None, None, "first"), (1, 2, "user", None), (1, 2, "user", None), (2, 0, "", "first"), (None, 0, "user", "nobody's")]
    talks = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]}
    assert found(spark, rows) == expected(talks)
    assert found(spark, []) == []


def test_very_long_text(spark):
    rows = [(i, 0, "user", "long " * 400_000) for i in range(2)]
    assert found(spark, rows) == expected({i: [("user", "long " * 400_000)] for i in range(2)})


def test_two_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            best = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert trie.two_fattest(low, high) == best
