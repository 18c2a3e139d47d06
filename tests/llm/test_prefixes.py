"""The prefix trie against counting every beginning of every conversation. All turns are made up for the tests."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from wordloom.llm import prefixes


def every_beginning(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """The trie's nodes by listing the beginnings of each conversation."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(ids), len(node), parent, len(ids), children[node], sum(not children[n] for n in below), saved, ends or None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tree_turns", [1, 7, 200_000])
def test_trie_equals_every_beginning(spark, monkeypatch, tree_turns):
    monkeypatch.setattr(prefixes, "TREE_TURNS", tree_turns)
    rng = random.Random(5)
    said = [("user", "Hello there"), ("user", "one two three"), ("assistant", "Yes"), ("", ""), ("assistant", "é  漢 .")]
    conversations = {i: [rng.choice(said[: 2 + i % 4]) for _ in range(rng.choice([0, 1, 3, 6]))] for i in range(120)}
    conversations |= {200 + i: said[:3] for i in range(60)}  # a large group of equal ones
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows = [(c, n or None, role or None, text or None) for c, n, role, text in rows] + [(None, 1, "user", "No conversation.")]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    df = df.withColumns({c: F.lit("other") for c in ("path", "key", "words", "n", "ends", "depth")})
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = sorted((tuple(r) for r in prefixes.prefix_trie(df, ids).collect()), key=repr)
    assert got == every_beginning(conversations)


def test_empty_and_long_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(none).count() == 0
    alone = prefixes.prefix_trie(none, spark.range(3, 5).withColumnRenamed("id", "conv_id")).collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 2, 0, 1, 0, [3, 4])]
    long = spark.range(20_000).selectExpr("id % 2 conv_id", "id turn", "'user' role", "'a b ' || least(id div 2, 9000) text")
    got = prefixes.prefix_trie(long)
    assert got.count() == 10_001
    assert got.where("depth = 0").select("n_convs", "n_leaves", "saved_tokens").first()[:] == (2, 1, 30_000)
