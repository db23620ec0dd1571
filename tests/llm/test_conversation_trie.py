"""The conversation trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlens.llm import conversation_trie as trie

TURN = "conv_id long, turn int, role string, text string, words string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows.add((own[0], len(path), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard, row_turns", [(4096, 64), (3, 2)])
def test_nodes_equal_plain_prefixes(spark, monkeypatch, shard, row_turns):
    # Made-up chats: many share their first turns or everything, one has no turn, one is very long.
    monkeypatch.setattr(trie, "SHARD", shard)
    monkeypatch.setattr(trie, "ROW_TURNS", row_turns)
    rng = random.Random(4)
    said = [("user", "a b"), ("user", "c"), ("assistant", "a b"), ("", "d  e\nf"), ("user", "")]
    chats = {i: [said[int(rng.random() ** 2 * 5)] for _ in range(rng.randrange(1, 6))] for i in range(90)}
    chats |= {i: chats[7] for i in range(100, 140)} | {-5: [], 200: chats[3] + said * 40}
    rows = [(c, t if t else None, role or None, text, "extra") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", None)], TURN)
    nodes, ends = trie.conversation_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    got = [tuple(r) for r in trie.trie_digests(nodes, ends).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_nodes(chats)


def test_no_conversations(spark):
    nodes, ends = trie.conversation_trie(spark.createDataFrame([], TURN))
    assert nodes.collect() == ends.collect() == []
