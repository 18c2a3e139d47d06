"""Topic tables and topic-count metrics on a two-topic table with known values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from wordloom.operators import topics

BETA = [
    (1, "w1", 0.5), (1, "w2", 0.3), (1, "w3", 0.1995), (1, "w4", 0.0005),
    (2, "w1", 0.125), (2, "w2", 0.3), (2, "w3", 0.5745), (2, "w4", 0.0005),
]


@pytest.fixture(scope="module")
def beta(spark):
    return spark.createDataFrame(BETA, "topic int, term string, beta double")


def test_log_ratio_and_direction(beta):
    ratios = {r["term"]: r["log_ratio"] for r in topics.topic_log_ratio(topics.topic_pivot(beta, 2)).collect()}
    assert set(ratios) == {"w1", "w2", "w3"}
    assert ratios["w1"] == pytest.approx(-2)
    assert ratios["w3"] == pytest.approx(1.525918, abs=1e-6)
    top = {r["term"]: r["direction"] for r in topics.top_log_ratio(topics.topic_log_ratio(topics.topic_pivot(beta, 2))).collect()}
    assert top == {"w1": False, "w2": False, "w3": True}


def test_top_terms_keep_ties(beta):
    top = topics.top_topic_terms(beta, 2).collect()
    assert sorted((r["topic"], r["term"]) for r in top) == [(1, "w1"), (1, "w2"), (2, "w2"), (2, "w3")]


def test_metrics(spark, beta):
    b = beta.selectExpr("2 AS topics", "*")
    assert topics.topic_cao_juan(b).first()["score"] == pytest.approx(0.656653, abs=1e-6)
    assert topics.topic_deveaud(b).first()["score"] == pytest.approx(0.229123, abs=1e-6)
    gamma = spark.createDataFrame(
        [(2, 1, 1, 0.8, 10.0), (2, 1, 2, 0.2, 10.0), (2, 2, 1, 0.4, 5.0), (2, 2, 2, 0.6, 5.0)],
        "topics int, doc_id long, topic int, gamma double, length double",
    )
    assert topics.topic_arun(b, gamma).first()["score"] == pytest.approx(0.071916, abs=1e-6)


def test_normalize_metrics(spark):
    scores = spark.createDataFrame(
        [(2, "CaoJuan2009", 0.5), (3, "CaoJuan2009", 0.7), (4, "CaoJuan2009", 0.9), (2, "Deveaud2014", 1.0), (3, "Deveaud2014", 1.0)],
        "topics int, metric string, score double",
    )
    got = {(r["topics"], r["metric"]): (r["value"], r["goal"]) for r in topics.normalize_topic_metrics(scores).collect()}
    assert got[(3, "CaoJuan2009")][0] == pytest.approx(0.5)
    assert got[(2, "CaoJuan2009")][1] == "minimize"
    assert got[(2, "Deveaud2014")] == (None, "maximize")


def test_lda_betas_sum_to_one_and_planted_topics_separate(spark):
    docs = []
    for i in range(60):
        words = ["apple", "pear", "plum", "fig"] if i % 2 else ["car", "bus", "train", "tram"]
        for j, w in enumerate(words * 5):
            docs.append((i, j + 1, w))
    toks = spark.createDataFrame(docs, "doc_id long, pos int, word string")
    dtm = topics.document_term_matrix(toks, stem_terms=False, min_len=3)
    model = topics.fit_lda(dtm, k=2, seed=7, max_iter=30)
    beta = model.topic_terms().collect()
    assert len(beta) == 2 * 8
    for t in (1, 2):
        assert sum(r["beta"] for r in beta if r["topic"] == t) == pytest.approx(1, abs=1e-6)
    best = {t: max((r for r in beta if r["topic"] == t), key=lambda r: r["beta"])["term"] for t in (1, 2)}
    fruit = {"apple", "pear", "plum", "fig"}
    assert (best[1] in fruit) != (best[2] in fruit)


def planted(spark):
    """Documents about fruit or about vehicles, as a matrix."""
    about = (["apple", "pear", "plum", "fig"], ["car", "bus", "train", "tram"])
    rows = [(d, w, 1 + (d + i) % 4) for d in range(80) for i, w in enumerate(about[d % 2])]
    return spark.createDataFrame(rows, "doc_id long, term string, n long")


def test_matrix_and_stems_of_token_arrays_need_no_shuffle(spark):
    lists = spark.createDataFrame(
        [(1, ["running", "runs", "runs", "at", "sky"]), (2, []), (3, None), (4, ["skies", "sky", "running"])],
        "doc_id long, tokens array<string>",
    )
    rows = lambda df: sorted(map(tuple, df.collect()))
    matrix, stems = topics.document_term_matrix(lists), topics.stem_tokens(lists)
    for found in (matrix, stems):
        assert "Exchange" not in found._jdf.queryExecution().toString()
    assert rows(matrix) == [(1, "run", 3), (1, "sky", 1), (4, "run", 1), (4, "sky", 2)]
    single = lists.selectExpr("doc_id", "explode(tokens) AS word")
    assert rows(matrix) == rows(topics.document_term_matrix(single))
    assert rows(stems) == rows(topics.stem_tokens(single))
