"""The tree of conversation beginnings against building it turn by turn."""

import hashlib
import random

import pytest

from panelkit.llm import prefix_tree
from panelkit.llm.prefix_tree import NODE

TURNS = "conv_id bigint, turn int, role string, text string, depth string, a string, conv string"


def brute_force(conversations):
    """``conversations`` maps each id to its turns in order."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [other for other in members if other[:-1] == node and other] for node in members}

    def totals(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below = [totals(child) for child in children[node]]
        return (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))

    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def made_up_conversations(seed):
    """Invented chat turns: shared beginnings, copies, one word apart, empty and long ones."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hello", "héllo", "", "why?", "b" * 300, str(rng.random())]))
    stem = [turn() for _ in range(9)]
    out = {n: stem[:rng.randint(0, 9)] + [turn() for _ in range(rng.randint(0, 4))] for n in range(60)}
    out |= {100 + n: out[n % 3] for n in range(20)} | {-5: [], 7000000000: stem}
    return out


@pytest.mark.parametrize("seed, most_counters", [(1, 1 << 26), (2, 16), (3, 2)])
def test_equals_brute_force(spark, monkeypatch, seed, most_counters):
    # With few counters hardly any beginning is proved unique, and results stay the same.
    monkeypatch.setattr(prefix_tree, "MOST_COUNTERS", most_counters)
    made_up = made_up_conversations(seed)
    rows = [(c, n if n else None, role or None, text or None, "x", "y", "z") for c, turns in made_up.items() for n, (role, text) in enumerate(turns)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "y", "z")], TURNS)
    tree = prefix_tree.prefix_tree(turns, spark.createDataFrame([(c,) for c in made_up], "conv_id bigint"))
    assert tree.columns == NODE
    assert sorted(map(tuple, tree.collect())) == brute_force(made_up)


def test_empty_table_and_ties(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)).collect() == []
    tied = [(c, 1, "user", text) for c in (1, 2) for text in ("a", "b")[:: 1 if c == 1 else -1]]
    tree = prefix_tree.prefix_tree(spark.createDataFrame(tied, "conv_id bigint, turn int, role string, text string"))
    assert sorted((r.depth, r.n_convs) for r in tree.collect()) == [(0, 2), (1, 2), (2, 2)]
