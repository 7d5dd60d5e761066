"""The prefix trie against one built from whole conversations.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from roster_engine.llm import prefixes

SCHEMA = "conv_id long, turn int, role string, text string, node int, depth string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below, convs = children[node], members[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = (len(convs) - 1) * (len(node[-1][1].split()) if node else 0) + sum(saved[x] for x in below)
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(3)
    made = {}
    for conv in range(0, 60_000, 500):
        start = made[pick.choice(list(made))] if made and pick.random() < 0.7 else []
        own = [(pick.choice(["user", ""]), " ".join(["word"] * pick.randrange(4))) for _ in range(pick.randrange(9))]
        made[conv] = start[: pick.randrange(30)] + own
    made[7] = made[3500] = [("user", "same")] * 40
    return made


@pytest.mark.parametrize("band", [2, 3, 32])
def test_every_node_and_its_totals(spark, conversations, band):
    rows = [(c, i or None, r or None, t or None, 1, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefixes.trie_digests(turns, ids, band)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_trie(conversations)


def test_repeated_turns_count_and_missing_ids_make_one_conversation(spark):
    rows = [(1, 0, "user", "a b"), (1, 0, "user", "a b"), (None, 0, "user", "a b"), (None, 1, None, None)]
    nodes, ends = prefixes.prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted((r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in nodes.collect()) == [(0, 2, 2, 2), (1, 2, 2, 2), (2, 1, 1, 0), (2, 1, 1, 0)]
    assert ends.count() == 2


def test_an_empty_table_has_no_nodes(spark):
    assert prefixes.trie_digests(spark.createDataFrame([], SCHEMA)).collect() == []
