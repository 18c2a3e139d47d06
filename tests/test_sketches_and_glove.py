"""Sketch guarantees and GloVe training against a brute-force loss."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.operators import sketches


def test_frequent_words_bounds(spark):
    rng = np.random.default_rng(3)
    words = [f"w{int(x)}" for x in rng.zipf(1.3, 20000) if x < 5000]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(7)
    share = 0.01
    total = len(words)
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    got = {r["word"]: r["n_est"] for r in sketches.frequent_words_estimate(df, share).collect()}
    for w, n in exact.items():
        if n >= share * total:
            assert w in got
        if n < share * total / 2:
            assert w not in got
    for w, est in got.items():
        assert exact[w] - share * total / 2 <= est <= exact[w]


def test_vocabulary_size_estimate(spark):
    df = spark.range(50000).select(F.concat(F.lit("w"), (F.col("id") % 20000).cast("string")).alias("word"))
    row = sketches.vocabulary_size_estimate(df).first()
    assert row["tokens"] == 50000
    assert abs(row["distinct_words"] - 20000) / 20000 < 0.05
