"""Links, the crawl table and the article table of a small set of stored fetches."""

from __future__ import annotations

import datetime as dt

import pytest

from wordloom.sources import web

ROOT = "https://blog.test"
LISTING = """<div class="item post"><h2><span><a href="/p/1/a">A</a></span></h2></div>
<div class="post"><h2><span><a href="https://blog.test/p/2/b">B</a></span></h2></div>"""
FIRST = '<div class="when"><span>3rd Mar 2023</span></div><article><p>One<p>Two</article>'
LATER = '<div class="when"><span>soon</span></div><article><p>Three</p></article>'


def _time(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, minute)


FETCHES = [
    (1, f"{ROOT}/archive/1", _time(0), 200, "text/html", LISTING),
    (1, f"{ROOT}/archive/1", _time(0), 200, "text/html", LISTING),
    (2, f"{ROOT}/p/1/a", _time(1), 200, "text/html", FIRST),
    (3, f"{ROOT}/p/1/a", _time(2), 200, "text/html", LATER),
    (4, f"{ROOT}/p/1/a", _time(3), 500, None, None),
    (5, f"{ROOT}/p/3/c", _time(1), 404, "text/html", FIRST),
]


@pytest.fixture(scope="module")
def fetches(spark):
    return spark.createDataFrame(FETCHES, web.PAGE_FETCHES_SCHEMA)


@pytest.fixture(scope="module")
def sites(spark):
    return spark.createDataFrame([(1, "blog.test", f"{ROOT}/", "post", "when", "en", _time(0))], web.SITES_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_links_are_resolved_against_the_page_and_followed_to_successful_fetches(fetches, sites):
    resolved = web.resolve_links(web.extract_links(fetches, sites))
    assert _rows(resolved) == [
        (1, 1, "/p/1/a", f"{ROOT}/p/1/a"),
        (1, 2, f"{ROOT}/p/2/b", f"{ROOT}{ROOT}/p/2/b"),
    ]
    assert _rows(web.follow_links(resolved, fetches)) == [(1, 1, f"{ROOT}/p/1/a", 2), (1, 1, f"{ROOT}/p/1/a", 3)]


def test_crawl_table_names_the_latest_successful_fetch(fetches, sites):
    got = {r["href"]: (r["found"], r["target_fetch_id"]) for r in web.archive_link_crawl(fetches, sites).collect()}
    assert got == {"/p/1/a": (True, 3), f"{ROOT}/p/2/b": (False, None)}


def test_article_table_holds_the_latest_successful_fetch(fetches, sites):
    assert _rows(web.web_corpus_rows(fetches, sites)) == [(f"{ROOT}/p/1/a", None, "Three", 3, _time(2))]


def test_upsert_takes_newer_fetches_only(fetches, sites):
    stored = web.write_web_corpus(fetches.where("fetch_id = 2"), sites)
    before = [(f"{ROOT}/p/1/a", dt.date(2023, 3, 3), "One Two", 2, _time(1))]
    assert _rows(stored) == before
    assert _rows(web.web_corpus_upsert(stored, fetches.where("fetch_id = 4"), sites)) == before
    newer = web.web_corpus_upsert(stored, fetches, sites)
    assert [r["text"] for r in newer.collect()] == ["Three"]
    assert _rows(web.web_corpus_upsert(newer, fetches.where("fetch_id = 2"), sites)) == _rows(newer)
