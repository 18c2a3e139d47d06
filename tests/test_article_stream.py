"""Term weights kept current over deliveries equal those of a full run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wordloom.operators import frequency, tokens
from wordloom.sources import web
from wordloom.streaming import articles

ROOT = "https://blog.test"


def _fetch(fetch_id: int, page: str, minute: int, text: str | None, status: int = 200):
    html = None if text is None else f"<article><p>{text}</p></article>"
    return (fetch_id, f"{ROOT}/{page}", dt.datetime(2024, 1, 1, 0, minute), status, "text/html", html)


# Invented pages: edits, a late older version, failures, repeats, an article that loses all its words.
DELIVERIES = [
    [_fetch(1, "p/a", 5, "cat dog dog the"), _fetch(2, "p/b", 5, "cat bird"), _fetch(3, "archive/1", 5, "cat")],
    [_fetch(4, "p/a", 9, "cat fish"), _fetch(5, "p/a", 7, "cow"), _fetch(2, "p/b", 5, "cat bird")],
    [_fetch(6, "p/a", 8, "late"), _fetch(7, "p/b", 9, "gone", 404), _fetch(8, "p/b", 10, None), _fetch(9, "p/c", 1, "cat")],
    [_fetch(10, "p/b", 11, "the"), _fetch(11, "p/d", 9, "x"), _fetch(12, "p/d", 9, "y y z"), _fetch(12, "p/d", 9, "y y z")],
]


def _rows(df):
    return sorted((r.url, r.word, r.n, *(round(v, 9) for v in (r.tf, r.idf, r.tf_idf))) for r in df.collect())


def _full_run(fetches, sites, stop):
    docs = web.web_corpus_rows(fetches, sites)
    lists = tokens.tokenize_whitespace(tokens.clean_text(docs, stop), "url")
    return frequency.tf_idf(frequency.doc_term_counts(tokens.explode_tokens(lists, "url"), "url"), "url")


def test_weights_equal_a_full_run_after_every_delivery(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "weights")
    sites = spark.createDataFrame([(1, "blog.test", ROOT, "post", "when", "en", None)], web.SITES_SCHEMA)
    stop = spark.createDataFrame([("the",)], "word string")
    for turn, delivery in enumerate(DELIVERIES):
        spark.createDataFrame(delivery, web.PAGE_FETCHES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        # The third run has lost its checkpoint and reads everything again.
        articles.term_weights_stream(spark, source, sites, stop, table, str(tmp_path / f"checkpoint-{turn // 2}"))
        got = _rows(articles.read_term_weights(spark, table))
        assert got == _rows(_full_run(spark.read.parquet(source), sites, stop))
    assert {(r[0][-1], r[1]) for r in got} == {("a", "cat"), ("a", "fish"), ("c", "cat"), ("d", "y"), ("d", "z")}


def test_rows_of_an_unfinished_batch_are_not_read(spark, tmp_path):
    table = str(tmp_path / "weights")
    sites = spark.createDataFrame([], web.SITES_SCHEMA)
    stop = spark.createDataFrame([], "word string")
    first = spark.createDataFrame(DELIVERIES[0], web.PAGE_FETCHES_SCHEMA)
    articles.update_term_weights(first.limit(0), sites, stop, table)
    assert articles.read_term_weights(spark, table).isEmpty()
    articles.update_term_weights(first, sites, stop, table)
    before = _rows(articles.read_term_weights(spark, table))
    half = spark.read.parquet(f"{table}/articles").drop("batch").withColumn("fetch_id", F.lit(99))
    half.write.parquet(f"{table}/articles/batch=unfinished")
    assert before and _rows(articles.read_term_weights(spark, table)) == before
