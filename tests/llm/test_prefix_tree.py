"""The tree of beginnings against building it in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridrisk.llm import prefix_tree as tree

TURNS = "conv_id long, turn int, role string, text string, depth int, node string"


def built(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = set()
    for node, of in members.items():
        under = [n for n in members if n[:len(node)] == node]
        childless = [n for n in under if not any(len(m) == len(n) + 1 and m[:-1] == n for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in under)
        parent = min(members[node[:-1]]) if node else None
        found.add((min(of), len(node), parent, len(of), children, len(childless), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("height, together, ids", [(8, 4096, 10_000), (2, 3, 2), (3, 1, 1)])
def test_nodes_match_a_tree_in_python(spark, monkeypatch, height, together, ids):
    monkeypatch.setattr(tree, "TURNS_TOGETHER", together)
    monkeypatch.setattr(tree, "IDS_TOGETHER", ids)
    # Made-up chat turns: few different ones, so that beginnings are shared; two long conversations and many copies.
    draw, says = random.Random(5), [("user", "hi"), ("assistant", "Grüße"), ("user", ""), ("", "hi"), ("user", "hi there 👋")]
    talks = {c: [draw.choice(says) for _ in range(draw.choice([1, 1, 2, 3, 5]))] for c in range(40)}
    long = [says[k % 3] for k in range(31)]
    talks |= {50: long, 51: long[:29] + [says[3]], 9: [("user", "x" * 20_000)]} | {c: [says[0], says[1]] for c in range(60, 75)}
    rows = [(c, k - 2 if k else None, r or None, t or None, 7, "x") for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi", 7, "x")], TURNS).repartition(4)
    others = spark.createDataFrame([(3,), (80,), (81,), (81,), (None,)], "conv_id long")
    got = [tuple(r) for r in tree.prefix_tree(turns, others, height).collect()]
    want = built(talks | {80: [], 81: []})
    assert len(got) == len(want) and set(got) == want


def test_repeated_turns_and_no_turns(spark):
    twice = spark.createDataFrame([(1, 0, "user", "b", 0, "")] * 2 + [(2, None, "user", "b", 0, "")], TURNS)
    rows = {(r.conv_id, r.depth): (r.n_convs, r.n_children) for r in tree.prefix_tree(twice).collect()}
    assert rows == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0)}
    assert tree.prefix_tree(twice.limit(0)).count() == 0
