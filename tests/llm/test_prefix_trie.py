"""The trie of conversations against one built from plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shoplens.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, ids in members.items())


@pytest.mark.parametrize("block_rows", [2, 3, 7, 2048])
def test_trie_equals_plain_one(spark, block_rows):
    # Invented chat turns: few different ones, so that beginnings are shared and often equal.
    rng = random.Random(block_rows)
    conversations = {i: [(rng.choice(("user", "bot")), "é" * rng.randrange(3)) for _ in range(rng.choice((0, 1, 2, 2, 5)))] for i in range(-5, 150)}
    conversations |= {200 + i: [("user", "hello")] * 2 for i in range(40)} | {300: [("user", f"{i}") for i in range(300)]}
    rows = [(c, t if t else None, role or None, text or None, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", "x")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = conversation_trie(turns, ids, block_rows).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == plain_trie(conversations)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (2, 0, "user", "a", "")]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.depth, r.n_convs, r.saved_tokens) for r in found) == [(0, 2, 1), (1, 2, 1), (2, 1, 0)]
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
