"""Label propagation on graphs with known groups."""

from __future__ import annotations

import random

from wordloom.operators.communities import communities


def found(spark, rows):
    """Members by community, from edges."""
    out = {}
    for r in communities(spark.createDataFrame(rows, "src string, dst string, weight double")).collect():
        out.setdefault(r.community, set()).add(r.word)
        assert r["size"] > 0
    return out


def test_planted_groups_and_a_common_word(spark):
    rng = random.Random(8)
    groups = [[f"g{g}w{i}" for i in range(8)] for g in range(6)]
    rows = [(a, b, rng.uniform(10, 40)) for g in groups for a in g for b in g if a < b]
    every = [w for g in groups for w in g]
    rows += [(*rng.sample(every, 2), rng.uniform(0.2, 3)) for _ in range(100)]
    rows += [("everywhere", w, 1.0 + (w[:2] == "g3")) for w in every]
    got = found(spark, rows)
    assert got == {min(g): set(g) for g in groups if g[0] != "g3w0"} | {"everywhere": {"everywhere", *groups[3]}}
    assert found(spark, [(b, a, 2 * w) for a, b, w in rows]) == got


def test_chains_loops_and_lone_words(spark):
    rows = [("b", "a", 1.0), ("c", "c", 5.0), ("x", "y", 1.0), ("x", "y", 1.0), (None, "x", 3.0)]
    assert found(spark, rows) == {"a": {"a", "b"}, "c": {"c"}, "x": {"x", "y"}}
    chain = [(f"n{i:03}", f"n{i + 1:03}", 1.0) for i in range(60)]
    linked = found(spark, chain)
    for members in linked.values():  # each is an unbroken part of the chain
        numbers = sorted(int(w[1:]) for w in members)
        assert numbers == list(range(numbers[0], numbers[-1] + 1))
    assert found(spark, rows[:0]) == {}
