"""Conversation repair against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from wordloom.llm import repair

FOLLOWING = {"": "sua", "s": "u", "u": "a", "a": "u"}


def every_repair(codes: str, most: int, last: str = "", cost: int = 0, edits: str = ""):
    """All repairs of at most a cost, as (cost, edits), by trying each edit in turn."""
    if cost > most:
        return
    if not codes and last in ("", "a"):
        yield cost, edits
    for role in FOLLOWING[last].replace("a", "" if last == "" else "a"):
        if role != "s":
            yield from every_repair(codes, most, role, cost + 3, edits + "I")
        if codes and codes[0] != "-":
            more = 3 * codes[0].isupper()
            if codes[0].lower() == role:
                yield from every_repair(codes[1:], most, role, cost + more, edits + "K")
            elif role != "s":
                yield from every_repair(codes[1:], most, role, cost + more + 3, edits + "R")
    if codes:
        yield from every_repair(codes[1:], most, last, cost + 4, edits + "D")


@pytest.mark.parametrize("block", [1, 2, 64])
def test_edits_equal_a_full_search(monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK", block)
    repair.cheapest_edits.cache_clear()
    for size in range(5):
        for codes in map("".join, itertools.product("suaxSU-", repeat=size)):
            assert repair.cheapest_edits(codes) == min(every_repair(codes, 4 * size))[1], codes
    repair.cheapest_edits.cache_clear()


def test_blocks_change_nothing(monkeypatch):
    rng = random.Random(4)
    codes = ["".join(rng.choice("suauauaxUA-") for _ in range(rng.choice([20, 90, 300]))) for _ in range(30)]
    whole = []
    for block in (1000, 7):
        monkeypatch.setattr(repair, "BLOCK", block)
        repair.cheapest_edits.cache_clear()
        whole.append([repair.cheapest_edits(c) for c in codes])
    assert whole[0] == whole[1]
    repair.cheapest_edits.cache_clear()


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "user", "Still there?"), (1, 5, "assistant", "Yes"),
        (2, 0, "user", "Hi."), (2, 1, "assistant", "Hi."), (2, 1, "assistant", "Hi."), (2, 2, "user", " \n"),
        (3, None, None, None), (None, 7, "user", "No id."), (None, None, "tool", "Nothing."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    df = df.withColumns({c: F.lit("other") for c in ("place", "edit", "content", "first", "copy")})
    edits = repair.repair(df)
    kept = edits.where("edit != 'D'").orderBy("conv_id", "place").collect()
    assert [(r.role, r.text) for r in kept if r.conv_id == 1] == [
        ("system", "Be kind."), ("user", "Hello?"), ("assistant", ""), ("user", "Still there?"), ("assistant", "Yes")
    ]
    got = {r.conv_id: r for r in repair.conversations(edits).collect()}
    assert set(got) == {1, 2, 3, None}
    r = got[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 0, 0, 1, 1, 6, "KKIKK")
    r = got[2]
    assert (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) == (0, 1, 1, 1, 8, "KKDD")
    assert r.transcript == "user:Hi.\nassistant:Hi."
    assert (got[3].blank, got[3].audit, got[3].transcript) == (1, "D", "")
    assert (got[None].audit, got[None].cost, got[None].transcript) == ("RR", 6, "user:Nothing.\nassistant:No id.")
    assert repair.conversations(repair.repair(df.where("false"))).count() == 0


def test_long_conversation_among_short_ones(spark):
    long = spark.range(30_000).selectExpr("-1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    short = spark.range(300).selectExpr("id % 100 conv_id", "id turn", "'user' role", "concat(id, '.') text")
    got = {r.conv_id: r.audit for r in repair.conversations(repair.repair(long.unionAll(short))).collect()}
    assert got[-1] == "K" * 30_000
    assert len(got) == 101 and {got[i] for i in range(100)} == {repair.cheapest_edits("uuu")}
