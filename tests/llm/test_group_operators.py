"""Sharding, near-duplicate, top-k, decontamination and rendering operators against brute force."""

from __future__ import annotations

import collections
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.llm import decontamination, jaccard, rendering, sharding, topk
from wordloom.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ba", "de", "fi", "go", "hu", "ja", "ke")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    """doc_id and text, with other columns that clash with names used inside the operators."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({c: F.lit("other") for c in ("row", "key", "node", "shard", "arc", "n", "words", "id")})


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, i % 9)) for i in range(500)] + [(None, None), (None, None), (3, "again"), (3, "again"), (4, "é漢")]
    got = sharding.assign(table(spark, rows), shards=7, points=8).collect()
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    want = sorted((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in rows)
    assert sorted((r["size"], r.text_crc32) for r in got) == want
    assert sharding.assign(table(spark, []), shards=7).count() == 0


def test_only_overflow_leaves_its_home_shard(spark):
    rows = [(i, "x") for i in range(2000)]
    got = sharding.assign(table(spark, rows), shards=4, points=64).collect()
    assert 0 < sum(r.moved for r in got) < 500


def brute_force_groups(rows):
    """Class and link count by comparing every pair of rows."""
    sets = []
    for _, text in rows:
        words = jaccard.texts.ascii_words(text and text.lower())
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((rows[i][0], rows[find(i)][0], links[i]) for i in range(len(rows)))


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)  # several blocks per bucket
    rng = random.Random(2)
    rows = []
    for _ in range(12):
        words = prose(rng, 80).split()
        for _ in range(rng.choice([1, 2, 5, 30])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + i, t) for i, t in enumerate(["two words", "Two, words!", "", "", None, None, "x " * 30_000])]
    got = jaccard.near_duplicates(table(spark, rows)).collect()
    assert sorted(map(tuple, got)) == brute_force_groups(rows)


def test_near_duplicates_of_odd_rows(spark):
    got = jaccard.near_duplicates(table(spark, [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, None)])).collect()
    assert sorted((r.class_id or 0, r.n_links) for r in got) == [(0, 0), (7, 2), (7, 2), (7, 2)]
    assert jaccard.near_duplicates(table(spark, [])).count() == 0


def test_pruning_keeps_likely_pairs():
    assert jaccard.fewest_matches(63, 0.8, 1e-6) < 63 * 0.6
    assert jaccard.fewest_matches(63, 0.8, 1e-6) > 63 * 0.3


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "one long, two long")).collect()}
    assert {got[i] for i in range(41)} == {0} and got[102] == 100 and got[200] == 200


@pytest.mark.parametrize("size", [0, 3, 700])
def test_top_k_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(topk, "SHARD", 200)
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.3, (size, 6)), 1).astype(np.float32)  # rounded, for ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (1000, [float("nan")] * 6), (None, [1.0] * 6), (1050, [float("inf")] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("shard", F.lit("x"))
    whole = np.floor(vectors.astype(float) * 256).astype(int)
    want = []
    for q in range(0, size, 50):
        scores = whole @ whole[q]
        best = [j for j in sorted(range(size), key=lambda j: (-scores[j], j)) if j != q][:5]
        want += [(q, i + 1, j, int(scores[j])) for i, j in enumerate(best)]
    got = topk.top_k(df, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def plain_alignment(one, two):
    best, row = 0, [0] * (len(two) + 1)
    for a in one:
        new = [0]
        for j, b in enumerate(two):
            new.append(max(0, row[j] + (2 if a == b else -1), row[j + 1] - 1, new[j] - 1))
        best, row = max(best, *new), new
    return best


def test_alignment_scores():
    rng = np.random.default_rng(4)
    ones, twos = rng.integers(0, 4, (30, 12)), rng.integers(0, 4, (30, 25))
    want = [plain_alignment(a, b) for a, b in zip(ones.tolist(), twos.tolist(), strict=True)]
    assert decontamination.align(ones.astype(np.int32), twos.astype(np.int32)).tolist() == want


def test_copies_of_benchmark_items_are_found_and_clean_texts_left(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate([15, 30, 60])] + [(8, None), (9, ""), (None, "no id here at all")]
    edited = items[1][1].split()
    edited[4], edited[11] = "changed", "also"
    del edited[20]
    docs = [
        (1, f"{prose(rng, 50)} {items[0][1].upper()}! {prose(rng, 3000)}"), (2, " ".join(edited)),
        (3, prose(rng, 400)), (4, None), (5, ""), (6, f"{items[2][1]} " * 40), (6, "repeated id"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit(1))
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(table(spark, docs), benchmark).collect()}
    assert set(got) == {(1, 0), (2, 1), (6, 2)}
    assert got[1, 0] == got[6, 2] == 1 and 0.8 < got[2, 1] < 1
    assert decontamination.contaminated(table(spark, docs), benchmark.where("false")).count() == 0


# Made-up pages and the text that a browser shows for them.
PAGES = [
    ("<p>One<p>two <b>bold</b>\n  text<br>line", "One\n\ntwo bold text\nline"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul><div>x</div>y", "- a\n- b\n\n  1. c\n\nx\ny"),
    ("<table><tr><th>Name<th>Qty<tr><td>Apple<td>2<tr><td>Fig</table>", "Name   Qty\nApple  2\nFig"),
    ("<head><title>T</title><style>.ad{display:none}</style></head><div class='x ad'>no</div><p hidden>no<p>yes", "yes"),
    ("<script>var a='<p>no</p>';</script>a &lt; b &amp; c<!-- no -->", "a < b & c"),
    ("<div style='display: none'><p>no</p></div><span style=\"visibility:hidden\">no</span>1 < 2", "1 < 2"),
    ("<pre>a  b\n  c</pre>d", "a  b\n  c\n\nd"),
    ("</p></div>stray<td>cell", "straycell"),
    ("<table><form><tr><td>x</td></tr></form></table>", "x"),
    ("<table><td>x</td><td>y</table>z", "x  y\n\nz"),
    ("<table><tbody><td>x<tr><div><td>y</table>", "x\ny"),
    ("<table><tbody hidden><td>no</tbody><td>yes</table>", "yes"),
    ("<table><tr><td>a<table><td>b</table>c</body><td>d</table>", "a b c  d"),
    ("<div><tr><td>x</td></tr></div>y", "x\ny"),
    ("<div title='a hidden gem' data-style='display:none'>text</div><p HIDDEN>no", "text"),
    ("<style>@media print{.a{display:none}.b{display:none}}.c{display:none}</style><p class=a>a<p class=b>b<p class=c>c", "a\n\nb"),
    ("<style>@media (max-width: 600px){.a{display:none}}@media screen{.b{display:none}}</style><i class=a>a</i><i class=b>b</i>", "a"),
    ("<style media=print>.a{display:none}</style><style>.b{display:none}/*}*/.b{display:block}</style><i class=a>a</i><i class=b>b</i>", "ab"),
    ("<p style='display:none;display:block'>a<p hidden style='color:red'>no", "a"),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_rendering(page, text):
    assert rendering.render(page) == text


def test_rendering_bears_broken_and_deep_pages(spark):
    assert rendering.render("<div>" * 20_000 + "deep") == "deep"
    assert rendering.render("<a href='open quote>x") is not None
    df = spark.createDataFrame([(1, p) for p, _ in PAGES], "page_id long, html string").withColumn("text", F.lit(0))
    assert [r.text for r in rendering.extract_text(df).collect()][-2:] == ["", ""]
