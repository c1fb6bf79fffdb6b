"""The trie of conversations against one built turn by turn. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from dockyard.llm import trie
from dockyard.llm.trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes, from the members of every beginning."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = set()
    for path, inside in members.items():
        subtree = [other for other in members if other[: len(path)] == path]
        children = [other for other in subtree if len(other) == len(path) + 1]
        leaves = [leaf for leaf in subtree if not any(len(other) > len(leaf) and other[: len(leaf)] == leaf for other in subtree)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in subtree if other)
        ends = ",".join(str(conv_id) for conv_id in sorted(inside) if len(conversations[conv_id]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        nodes.add((min(inside), len(path), parent, len(inside), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def made_up(count: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations from few different turns, a third of them equal, some without turns."""
    rng = random.Random(seed)
    text = lambda: rng.choice(["", "Hi.", "Ü 🙂", "Why?"])
    common = [("user", "Hi."), ("assistant", "Ü 🙂"), ("user", "Why?")]
    return {conv_id: common if conv_id % 3 == 0 else [(rng.choice(["user", "assistant"]), text()) for _ in range(rng.randrange(6))]
            for conv_id in rng.sample(range(-50, 10_000), count)}


@pytest.mark.parametrize("count", [1, 2, 400])
def test_equals_a_plain_trie(spark, monkeypatch, count):
    monkeypatch.setattr(trie, "SAMPLES_PER_RANGE", 2)
    conversations = made_up(count, count)
    rows = [(conv_id, at, *turn, "other") for conv_id, turns in conversations.items() for at, turn in enumerate(turns)]
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id bigint")
    nodes = [tuple(row) for row in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(nodes) == len(set(nodes))
    assert set(nodes) == plain_trie(conversations)


@pytest.mark.parametrize("ids_per_part", [3, 50_000])
def test_ranges_add_up_wherever_they_are_cut(monkeypatch, ids_per_part):
    monkeypatch.setattr(trie, "IDS_PER_PART", ids_per_part)
    conversations = made_up(60, 7)
    digest = lambda turn: hashlib.sha256(repr(turn).encode()).hexdigest()[: trie.DIGEST]
    rows = sorted(("".join(map(digest, turns)), conv_id, [len(text) for _, text in turns]) for conv_id, turns in conversations.items())
    for cuts in ([], [1], [20, 21, 22], list(range(1, 60))):
        borders = [0, *cuts, len(rows)]
        parts, finished = [], 0
        for number, (start, end) in enumerate(zip(borders, borders[1:])):
            lower, upper = rows[start][0] if start else None, rows[end][0] if end < len(rows) else None
            for row in trie.range_nodes(number, lower, upper, ((conv_id, path, points) for path, conv_id, points in rows[start:end])):
                if row[8] is None:
                    finished += 1
                else:
                    parts.append((row[8], row[10], row[11], row[9], row[1], row[0], *row[3:7], row[12]))
        parts.sort(key=lambda part: part[:3])
        skeleton = list(trie.add_parts((key, *rest) for key, _, _, *rest in parts))
        expected = plain_trie(conversations)
        assert len(skeleton) + finished == len(expected)
        assert {node[:2] + node[3:8] for node in skeleton} <= {node[:2] + node[3:] for node in expected}


def test_odd_turns(spark):
    rows = [(1, None, None, None, ""), (1, 5, "user", "x" * 300_000, ""), (2, None, "", "", ""), (None, 1, "user", "Hi.", "")]
    found = {(row["conv_id"], row["depth"]): (row["n_convs"], row["saved_tokens"]) for row in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(1, 0): (2, 0), (1, 1): (2, 0), (1, 2): (1, 0)}
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
