"""Per-group reports on small tables with known results."""

from __future__ import annotations

import math

from wordloom.operators import frequency, sentiment


def test_sentiment_by_group(spark):
    docs = spark.createDataFrame(
        [("a", "Good good bad the"), ("a", None), (None, "bad"), ("b", ""), ("b", "the table")], "g string, text string"
    )
    stop = spark.createDataFrame([("the",)], "word string")
    polarity = spark.createDataFrame(
        [("good", "positive"), ("bad", "negative"), ("good", "negative")], "word string, sentiment string"
    )
    rows = sentiment.sentiment_by_group(docs, stop, polarity, "g").collect()
    assert {r["g"]: tuple(r)[1:] for r in rows} == {
        "a": (2, 3, 2, 3, -0.2), "b": (2, 1, 0, 0, None), None: (1, 1, 0, 1, -1.0)
    }


def test_key_terms_order_equal_weights_by_word(spark):
    # 2 ln(4 / 2) and ln(4 / 1) are equal weights.
    words = {"f1": "x x y all", "f2": "x all", "f3": "all", "f4": "all"}
    tokens = spark.createDataFrame([(f, w) for f, ws in words.items() for w in ws.split()], "f string, word string")
    rows = frequency.key_terms(tokens, "f", 10).where("f = 'f1'").orderBy("rank").collect()
    assert [(r["rank"], r["word"], r["n"]) for r in rows] == [(1, "x", 2), (2, "y", 1)]
    assert all(math.isclose(r["tf_idf"], math.log(4) / 4) for r in rows)
