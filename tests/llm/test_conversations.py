"""Prefix trie of conversations against a plain version. The turns are made up for these tests."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerlens.llm import conversations


def plain_trie(sequences):
    members = {}
    for conv, turns in sequences.items():
        for k in range(len(turns) + 1):
            members.setdefault(turns[:k], []).append(conv)
    children, leaves, saved, out = {}, {}, {}, []
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * size
        ends = ",".join(str(c) for c in sorted(members[node]) if len(sequences[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found_trie(paths):
    return sorted((tuple(row) for row in conversations.prefix_trie(paths).collect()), key=str)


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_trie_equals_a_plain_one_when_copies_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 40)
    random.seed(3)
    sequences = {}
    for conv in range(400):
        if conv % 3 == 0:  # a third of all conversations are equal
            sequences[conv] = (("user", "hello"), ("assistant", "é, hi"))
        else:
            sequences[conv] = tuple(("user", random.choice("abc")) for _ in range(random.randint(1, 6)))
    rows = [(c, i, role, text) for c, turns in sequences.items() for i, (role, text) in enumerate(turns)]
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several tasks even for few rows
    try:
        assert found_trie(conversations.conversation_paths(table(spark, rows))) == plain_trie(sequences)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)


def test_nulls_repeats_and_grafts(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "user", "b"), (2, 3, "user", "a"), (9, 0, "", "")]
    paths = conversations.conversation_paths(table(spark, rows))
    one, two = (("", "first"), ("user", ""), ("user", "")), (("user", "a"), ("user", "b"))
    assert found_trie(paths) == plain_trie({1: one, 2: two, 9: (("", ""),)})
    # The first two turns of conversation 2 give way to those of 1; 9 takes its own from one that is absent, and keeps none.
    stem = F.when(F.col("conv_id") == 9, 77).otherwise(1)
    assert found_trie(conversations.graft(paths, stem, F.lit(2))) == plain_trie({1: one, 2: one[:2], 9: ()})


def test_no_conversation_gives_no_node(spark):
    assert found_trie(conversations.conversation_paths(table(spark, []))) == []
