"""Word centrality, trends, tone of documents and archive entries against plain computations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from wordloom.functions import html as H
from wordloom.operators import centrality, frequency, sentiment
from wordloom.sources import web


def _exact_ranks(links, damping=0.85):
    words = sorted({w for a, b, _ in links for w in (a, b)})
    at = {w: i for i, w in enumerate(words)}
    weights = np.zeros((len(words), len(words)))
    for a, b, n in links:
        weights[at[b], at[a]] += n
    out = weights.sum(axis=0)
    moves = np.where(out > 0, weights / np.where(out > 0, out, 1), 1 / len(words))
    ranks = np.linalg.solve(np.eye(len(words)) - damping * moves, np.full(len(words), (1 - damping) / len(words)))
    return dict(zip(words, ranks))


def test_centrality_solves_the_equations(spark):
    rng = random.Random(5)
    links = [(f"w{rng.randrange(30)}", f"w{int(rng.random() ** 3 * 60)}", rng.randrange(1, 9)) for _ in range(150)]
    links += [("a", "b", 1), ("b", "a", 2), ("self", "self", 1), ("self", "a", 4), ("b", "w1", 9), ("a", "b", 4), ("hub", "end", 1)]
    odd = [(None, "a", 1), ("x", None, 2), ("y", "z", None)]
    rows = centrality.word_centrality(spark.createDataFrame(links + odd, "word1 string, word2 string, n long")).collect()
    want = _exact_ranks(links)
    assert {r.word for r in rows} == set(want) and abs(sum(r.score for r in rows) - 1) < 1e-6
    assert all(abs(r.score / want[r.word] - 1) < 1e-5 for r in rows)


def test_centrality_of_no_links(spark):
    assert centrality.word_centrality(spark.createDataFrame([], "word1 string, word2 string, n long")).isEmpty()


def test_trends_equal_fitted_lines(spark):
    months = {dt.date(2023, 11, 30): "a a b", dt.date(2024, 1, 1): "a b b b", dt.date(2024, 1, 31): "b", dt.date(2024, 5, 9): "c a"}
    tokens = spark.createDataFrame([(d, w) for d, ws in months.items() for w in ws.split()] + [(None, "a")], "date date, word string")
    got = {r.word: (r.n, r.slope) for r in frequency.word_trends(tokens, min_count=2).collect()}
    shares = {"a": [2 / 3, 1 / 5, 1 / 2], "b": [1 / 3, 4 / 5, 0]}
    assert set(got) == {"a", "b"} and (got["a"][0], got["b"][0]) == (4, 5)
    for word, share in shares.items():
        assert abs(got[word][1] - np.polyfit([0, 2, 6], share, 1)[0]) < 1e-12
    single = frequency.word_trends(tokens.where("date < '2024-01-01'"), min_count=1)
    assert {(r.word, r.slope) for r in single.collect()} == {("a", None), ("b", None)}
    assert frequency.word_trends(tokens.limit(0)).isEmpty()


def test_document_sentiment_flips_negated_words(spark):
    docs = spark.createDataFrame(
        [("a", "Never good, not bad. Good"), ("b", None), ("c", "no no such luck"), ("d", "mixed; without mixed")], "url string, text string"
    )
    lexicon = [("good", 3), ("good", 3), ("bad", -3), ("no", -1), ("mixed", 1), ("mixed", -2), ("such luck", 5)]
    valence = spark.createDataFrame(lexicon, "word string, value int")
    got = {r.url: tuple(r)[1:] for r in sentiment.document_sentiment(docs, valence, "url").collect()}
    assert got == {"a": (3, 2, 3, 3), "b": (0, 0, 0, 0), "c": (2, 1, -2, 0), "d": (4, 2, -2, 0)}


PAGE = """<div class="x post"><h2><a href="/p/1"> One &amp; <b>two</b></a></h2><a href="/no">more</a><p>Teaser<p>rest</div>
<div class="post"><a>no link</a></div><div class="posts"><a href="/p/3">other</a></div><div class="post"></div>"""


def test_entries_of_an_archive_page():
    assert H.entries(H.parse(PAGE), "post") == [(" One & two", "/p/1", "Teaser"), ("no link", None, None), (None, None, None)]


def test_archive_listing_reads_the_latest_fetch(spark):
    at = lambda minute: dt.datetime(2024, 1, 1, 0, minute)
    url = "https://blog.test/archive/1"
    fetches = [
        (1, url, at(1), 200, "text/html", '<div class="post"><a href="/old">old</a></div>'),
        (2, url, at(2), 200, "text/html", PAGE), (2, url, at(2), 200, "text/html", PAGE),
        (3, url, at(3), 500, "text/html", "<p>error"), (4, "https://other.test/archive/1", at(1), 200, "text/html", PAGE),
        (5, "https://blog.test/archive/2", at(1), 200, "text/html", ""),
    ]
    sites = spark.createDataFrame([(1, "blog.test", "https://blog.test/", "post", "when", "en", at(0))], web.SITES_SCHEMA)
    rows = web.archive_listing(spark.createDataFrame(fetches, web.PAGE_FETCHES_SCHEMA), sites).orderBy("pos").collect()
    assert [tuple(r) for r in rows] == [
        (url, 1, " One & two", "/p/1", "Teaser"), (url, 2, "no link", None, None), (url, 3, None, None, None)
    ]
