"""Bounded-memory summaries of a token table.

``vocabulary_size_estimate`` uses HyperLogLog++ (``approx_count_distinct``).
``frequent_words_estimate`` finds heavy hitters with Misra-Gries summaries
(Misra and Gries 1982; mergeability per Agarwal et al. 2012): each task keeps
at most ``m`` counters over its tokens, the summaries are summed per word
with one small aggregate, and a word's summed counter undercounts its true
count by at most T / (m + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import ship_package


def vocabulary_size_estimate(tokens: DataFrame, col: str = "word", rsd: float = 0.01) -> DataFrame:
    """One row: estimated ``distinct_words`` (relative error ``rsd``) and exact ``tokens``."""
    return tokens.agg(
        F.approx_count_distinct(col, rsd).cast("long").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["word"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                # Subtract the (m+1)-th largest counter from all and drop the
                # non-positive ones: the Misra-Gries decrement, applied once.
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(str), "n_est": summary.values.astype("int64")})

    return summarize


def frequent_words_estimate(tokens: DataFrame, share: float = 0.001, col: str = "word") -> DataFrame:
    """Words whose count may reach ``share`` of all tokens: ``word, n_est``.

    Every word with n >= share*T is returned and none with n < share*T/2;
    ``n_est`` is at most n and at least n - share*T/2. Each task holds at
    most ceil(2/share) counters, whatever the number of distinct words.
    """
    if not 0 < share < 1:
        raise ValueError("share must lie strictly between 0 and 1")
    counters = math.ceil(2 / share)
    ship_package(tokens.sparkSession)
    words = tokens.select(F.col(col).alias("word")).where(F.col("word").isNotNull())
    total = tokens.select(F.count(F.lit(1))).scalar()
    summaries = words.mapInPandas(_misra_gries(counters), "word string, n_est long")
    merged = summaries.groupBy("word").agg(F.sum("n_est").alias("n_est"))
    return merged.where(F.col("n_est") >= F.lit(share) * total / 2).select(F.col("word").alias(col), "n_est")
