"""The trie of conversation beginnings against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from logtide.llm.prefix_trie import prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, turns string, head string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def brute_force(rows):
    """Every node by walking all beginnings of all conversations."""
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    found = Counter()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = ",".join(map(str, sorted(c for c in convs if talks[c] == node)))
        found[
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest(),
        ] += 1
    return found


def conversations(seed: int, count: int):
    """Made-up chat turns: few different texts, so that many conversations begin alike or are equal."""
    pick = random.Random(seed)
    rows = []
    for conv_id in range(count):
        for turn in range(pick.choice([1, 2, 3, 5, 9])):
            rows.append((conv_id, turn, "user" if turn % 2 == 0 else "assistant", pick.choice(["yes", "no", "why?", "日本 👍"][: 1 + (turn > 1) * 3])))
    return rows


@pytest.mark.parametrize("container", [1, 3, 20, 10_000])
def test_every_node_matches_brute_force(spark, container):
    """The size of a container decides how the work is dealt, never the result."""
    rows = conversations(1, 120)
    rows += [(900 + i, t, "user", "the same") for i in range(150) for t in range(3)]
    rows += [(2000, t, "user", f"long {t}") for t in range(300)]
    found = prefix_trie(turn_sequences(table(spark, rows)), container)
    assert Counter(map(tuple, found.collect())) == brute_force(rows)


def test_odd_rows(spark):
    """Null turn numbers come first, null roles and texts are empty, repeated rows are turns, rows without an id are none."""
    rows = [
        (1, 0, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a"), (2, 6, "user", "b"), (3, 0, None, None), (4, 0, "", ""),
        (5, 0, "us", "era"), (6, 0, "user", "a"), (6, 0, "user", "a"), (None, 0, "user", "lost"), (7, 0, None, "x" * 100_000),
    ]
    for container in (1, 100):
        found = prefix_trie(turn_sequences(table(spark, rows)), container)
        assert Counter(map(tuple, found.collect())) == brute_force(rows)


def test_conversations_without_turns(spark):
    turnless = spark.createDataFrame([(3, bytearray()), (5, bytearray())], "conv_id long, turns binary")
    assert [tuple(r) for r in prefix_trie(turnless).collect()] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())]
    assert prefix_trie(turn_sequences(table(spark, []))).collect() == []
