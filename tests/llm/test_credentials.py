"""The secret scan against a search of every text with every rule.

All passwords, keys and tokens in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import credentials, text
from wordloom.llm.credentials import RULES, Rule

HEX = "0123456789abcdef" * 3

MADE_UP = [
    'token = "24be64439e3e49cf"', "PassWord:hunter2hunter2", "api_key='abcd'", "secret: token: abcdefgh123",
    "password=token=abcdefgh", "apikey=" + HEX, "AKIA" + "Z9" * 6, "AKIA" + "Z9" * 5, "x" + HEX[:32], HEX[:31] + "G",
    "AKIAKIA" + "Q" * 12, "-----BEGIN RSA PRIVATE KEY-----", "-----BEGIN PUBLIC KEY-----", "ghp_" + "a1" * 18,
    "AIza" + "b" * 35, "xoxb-" + "1-2" * 8, "sk_live_" + "9" * 16, "eyJh.eyJi.c-d", "https://me:pass@host.example/",
    "secret", "TOKEN  :   'é12345678'", "toKen=abcdefghi",
]


def plain(value: str | None) -> list[tuple[str, int, int]]:
    """Secrets of a text by running every rule over it."""
    out = []
    for k, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, value or "", re.ASCII | (re.IGNORECASE if rule.any_case else 0)):
            if rule.kind != "assign" or len(m[2]) >= 8:
                out.append((m.start(), k, m.end()))
    return [(RULES[k].kind, a, b) for a, k, b in sorted(out)]


def test_scan_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(credentials, "BATCH_BYTES", 300)
    rng = random.Random(3)
    words = ["plain", "pass", "to", "ken", "漢字", "key", "=", "abcdef", "a b", "\n"]
    rows = [(i, " ".join(rng.choice(words + MADE_UP) for _ in range(rng.choice([1, 5, 40])))) for i in range(150)]
    rows += [(500 + i, s) for i, s in enumerate(MADE_UP)]
    rows += [(None, None), (None, MADE_UP[0]), (1, ""), (1, ""), (9, "漢" * 200_000 + MADE_UP[0]), (10, "to"), (11, "ken")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"spans": F.lit(1), "kind": F.lit("k")})
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in credentials.scan(df).collect()]
    assert sorted(got, key=repr) == sorted(((i, plain(t)) for i, t in rows), key=repr)
    found = {kind for _, spans in got for kind, _, _ in spans}
    assert found == {rule.kind for rule in RULES}
    assert credentials.scan(df.where("false")).count() == 0


@pytest.mark.parametrize(
    ("pattern", "want"),
    [
        ("abcd", [[{"abc", "bcd"}]]),
        ("(?:abc|xyzw)+", [[{"abc"}, {"xyz", "yzw"}]]),
        ("ab?c", []),
        ("ABC[0-9]*def", [[{"abc"}], [{"def"}]]),
        ("(abc)?", []),
        (r"\babc\b", [[{"abc"}]]),
        ("[a-z]+", []),
    ],
)
def test_trigrams_that_a_match_must_hold(pattern, want):
    clauses = [frozenset(frozenset(t.encode() for t in way) for way in clause) for clause in want]
    assert credentials.trigram_query(pattern) == clauses


def test_index_intersects_postings():
    found = ["abcd", "ab", "cd bcd", "xabcy", ""]
    listed = np.ones(1 << 24, bool)
    index = credentials.Index(listed, found)
    assert index.candidates(credentials.trigram_query("abcd")).tolist() == [0]
    assert index.candidates(credentials.trigram_query("abc")).tolist() == [0, 3]
    assert index.candidates([]).tolist() == [0, 1, 2, 3, 4]
    assert credentials.Index(listed, []).candidates(credentials.trigram_query("abc")).tolist() == []


def test_slices_by_size():
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"text": ["aa", None, "b" * 50, "", "c", "dd"]})
    got = [b["text"].to_pylist() for b in text.by_size([batch], "text", 4)]
    assert got == [["aa", None], ["b" * 50], ["", "c", "dd"]]
