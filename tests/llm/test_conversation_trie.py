"""The tree of conversation openings against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from dockflow.llm import conversation_trie
from dockflow.llm.conversation_trie import conversation_tree

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)

    def below(node: tuple) -> tuple[int, int]:
        parts = [below(child) for child in children[node]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return sum(p[0] for p in parts) + (not parts), sum(p[1] for p in parts) + (len(members[node]) - 1) * words

    return {
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *below(node),
         hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
        for node, ids in members.items()
    }


def tree(spark, conversations):
    """Made-up conversations as rows, in any order."""
    rows = [(c, place, role, text) for c, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    found = conversation_tree(spark.createDataFrame(rows, COLUMNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("shard_turns", [1, 40, 500_000])
def test_equals_plain_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(7)
    said = [(role, text) for role in ("user", "assistant", "") for text in ("", "hello there", "one two  three", "é b c", "hello there ")]
    conversations = {c: [rng.choice(said[: rng.choice([2, 15])]) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))] for c in range(-3, 300)}
    conversations |= {1000 + c: [said[0], said[1]] for c in range(150)}  # many equal ones
    conversations[5000] = [said[1]] * 120
    assert tree(spark, conversations) == plain_tree(conversations)


def test_ids_of_equal_conversations_come_in_parts(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 7)
    conversations = {c: [("user", "same")] for c in range(95, 130)}
    assert tree(spark, conversations) == plain_tree(conversations)


def test_nulls_repeated_rows_and_ties(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 3, "", ""), (2, 4, "user", "b"), (None, 0, "user", "lost")]
    got = conversation_tree(spark.createDataFrame(rows, COLUMNS))
    expected = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]}
    assert {tuple(row) for row in got.collect()} == plain_tree(expected)


def test_no_conversations_make_no_tree(spark):
    assert conversation_tree(spark.createDataFrame([], COLUMNS)).count() == 0


def test_double_array_holds_every_sequence_and_nothing_else():
    import numpy as np

    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 6, 400)
    turns, starts = rng.integers(0, 50, lengths.sum()), np.cumsum(lengths) - lengths
    trie = conversation_trie.DoubleArray(turns, starts, lengths)
    prefixes = {tuple(turns[s : s + k].tolist()) for s, n in zip(starts, lengths, strict=True) for k in range(n + 1)}

    def count(slot: int) -> int:
        return 1 + sum(count(child) for child in np.flatnonzero(trie.check == slot) if child)

    assert count(0) == len(prefixes)
