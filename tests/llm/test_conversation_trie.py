"""The conversation trie against plain Python on small made-up chats."""

import hashlib
import random

import pytest

from fleetlens.llm.conversation_trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(chats):
    members, ends = {}, {}
    for conv_id, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    children = {node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node] for node in members}

    def below(node):
        return [node] + [m for child in children[node] for m in below(child)]

    rows = []
    for node, ids in members.items():
        tree = below(node)
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in tree if m)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        leaves = sum(not children[m] for m in tree)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), leaves, saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_equals_plain_trie(spark, partitions):
    rng = random.Random(5)
    said = ["hi", "", "who are you?", "né 𝒳", "bye"]  # made up for the test
    chats = {i: [(rng.choice(["user", "bot"]), rng.choice(said)) for _ in range(rng.randrange(6))] for i in range(120)}
    chats |= {i: [("user", "hi"), ("bot", "hello")] for i in range(200, 260)}
    chats |= {i: [("user", "hi")] * n for i, n in ((300, 150), (301, 149), (302, 150))}
    rows = [(i, n, role, text, "x") for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path string")
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = conversation_trie(turns, ids)
        assert found.columns == COLUMNS
        assert sorted(map(tuple, found.collect()), key=str) == plain(chats)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_rows(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = [(1, 0, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "user", "b"), (None, 0, "user", "lost"), (3, 1, "a", "b"), (3, 1, "a", "b")]
    chats = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("a", "b"), ("a", "b")]}
    found = conversation_trie(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect()), key=str) == plain(chats)
    assert conversation_trie(spark.createDataFrame([], schema)).count() == 0
