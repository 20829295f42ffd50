"""The prefix trie against a plain dictionary of prefixes, over made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from wareshift.llm import trie

TURNS = "conv_id bigint, turn bigint, role string, text string, path string, ids int"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                   len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Few distinct turns, so that beginnings repeat; a group of copies, a long one and one without turns."""
    rng = random.Random(seed)
    turns = [("user", "Hallo"), ("assistant", "ja"), ("user", ""), ("", "été"), ("system", "a:b"), ("system:a", "b")]
    found = {rng.randrange(1 << 40): [rng.choice(turns) for _ in range(rng.randint(0, 6))] for _ in range(150)}
    found |= {5000 + i: turns[:4] for i in range(60)}
    return found | {7: [turns[i % 6] for i in range(400)], 3: []}


@pytest.mark.parametrize("shard_turns", [1, 20, 1 << 18])
def test_nodes_match_a_plain_trie(spark, shard_turns):
    conversations = made_up(shard_turns)
    rows = spark.createDataFrame(list(conversations.items()), "conv_id bigint, turns array<struct<role:string,text:string>>")
    found = trie.prefix_nodes(rows.repartition(5), shard_turns).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_nodes(conversations)


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c", "p", 1), (1, None, None, None, "p", 1), (1, 1, "user", "b", "p", 1),
            (1, 1, "user", "a", "p", 1), (1, 2, "user", "c", "p", 1), (None, 1, "user", "x", "p", 1)]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in trie.gather_turns(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {1: [("", ""), ("user", "a"), ("user", "b"), ("user", "c"), ("user", "c")]}


def test_no_conversations(spark):
    assert trie.prefix_nodes(trie.gather_turns(spark.createDataFrame([], TURNS))).count() == 0
