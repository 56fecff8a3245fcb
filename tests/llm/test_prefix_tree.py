"""The tree of common beginnings equals one that plain Python builds from whole conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from postlens.llm import prefix_tree


def plain_tree(conversations):
    """Rows of the tree for ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:d])].append(conv)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node],
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("band", [2, 16])
def test_tree_equals_plain_python(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_tree, "BAND", band)
    monkeypatch.setattr(prefix_tree, "ID_CHUNK", 7)
    rng = random.Random(4)
    # Chat turns made up for the test, with nulls, empty texts, repeated turns and a common conversation.
    talks = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "", "é日x", "ok"]))
                 for _ in range(rng.choice([1, 2, 5, 9]))] for i in range(60)}
    talks |= {i: [("user", "hello"), ("assistant", "hello"), ("user", "hello")] for i in range(100, 160)}
    talks |= {200: [("user", "long")] * 41, 201: [("user", "long")] * 40 + [("user", "end")], -5: [("", ""), ("user", "")]}
    rows = [(conv, None if t == 0 else t * 3, role, text, "clash")
            for conv, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rows = [(c, t, None if r == "" else r, None if x == "" and c % 2 else x, e) for c, t, r, x, e in rows]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "clash")],
                                  "conv_id long, turn long, role string, text string, depth string")
    empty = spark.createDataFrame([(300,), (200,), (None,), (300,)], "conv_id long")
    found = prefix_tree.prefix_tree(turns, empty)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain_tree(talks | {300: []})


def test_no_conversations_give_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(none).count() == 0
