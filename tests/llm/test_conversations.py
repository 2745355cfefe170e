"""The prefix tree of made-up conversations, against a plain one."""

import hashlib
import random
from collections import defaultdict

import pytest

from rankweave.llm import conversation_trie
from rankweave.llm.conversation_trie import prefix_tree

COLUMNS = "conv_id bigint, turn int, role string, text string, words int, depth string"


def plain_tree(conversations):
    """``conversations`` maps an id to its list of (role, text)."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in below if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(convs), len(node), parent, len(convs), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [1, 2, 4, 5])
def test_prefix_tree(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    monkeypatch.setattr(conversation_trie, "IDS_IN_TEXT", 3)
    rng, conversations = random.Random(block), {}
    for conv in rng.sample(range(-50, 5000), 150):
        kind = rng.random()
        base = list(rng.choice(list(conversations.values()))) if conversations and kind < 0.8 else []
        turns = base if kind < 0.2 else base[: rng.randint(0, len(base))]
        if kind >= 0.2:
            turns = turns + [(rng.choice("ua"), " ".join(rng.choices("xyz", k=rng.randint(0, 3)))) for _ in range(rng.randint(0, 6))]
        conversations[conv] = turns
    rows = [(conv, i, *turn, 1, "x") for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    got = [tuple(r) for r in prefix_tree(turns, ids).collect()]
    assert set(got) == plain_tree(conversations) and len(set(got)) == len(got)


def test_odd_turns(spark):
    """Null turns come first, repeated turns stay, and null texts are empty."""
    rows = [(1, 2, "u", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 5, "u", "b"), (2, 5, "u", "b"), (None, 1, "u", "x"),
            (3, 1, "u", None), (4, 1, "u", ""), (5, 1, "", "u"), (6, 1, "u", "long " * 100_000)]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], COLUMNS)
    want = plain_tree({
        1: [("", "a"), ("u", "b")], 2: [("", "a"), ("u", "b"), ("u", "b")], 3: [("u", "")], 4: [("u", "")], 5: [("", "u")],
        6: [("u", "long " * 100_000)],
    })
    assert {tuple(r) for r in prefix_tree(turns).collect()} == want
    assert prefix_tree(turns.where("false")).count() == 0
