"""Word scores from a weighted link table by PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import BROADCAST_MAX_ROWS, materialize

SETTLED = 1e-6  # largest relative change of a score in the last step


def word_centrality(pairs: DataFrame, damping: float = 0.85, settled: float = SETTLED, max_steps: int = 200) -> DataFrame:
    """PageRank of every word of a link table: ``word, score``.

    ``pairs`` has word1, word2 and n, the weight of the link from word1 to
    word2. A reader follows links in proportion to their weight, and goes on
    at any word with probability 1 - ``damping`` or after a word without links
    from it. Scores add up to 1. Repeated links add up; rows with a null word
    or without a positive weight don't count.

    Each step sends one row per link and adds them up per word before the
    shuffle, so a word that many others link to is spread over all tasks. The
    start takes each word's share of all link weight, which is close to the
    result where words have about as many links to them as from them.
    """
    pairs = pairs.where("word1 IS NOT NULL AND word2 IS NOT NULL AND n > 0")
    links = materialize(pairs.groupBy("word1", "word2").agg(F.sum("n").cast("double").alias("n")), "word-links")
    ends = links.select(F.inline(F.array(
        F.struct(F.col("word1").alias("word"), F.col("n").alias("out"), F.lit(0.0).alias("into")),
        F.struct(F.col("word2").alias("word"), F.lit(0.0).alias("out"), F.col("n").alias("into")),
    )))
    words = materialize(ends.groupBy("word").agg(F.sum("out").alias("out"), F.sum("into").alias("into")), "linked-words")
    count, total = words.agg(F.count("*"), F.sum("into")).first()
    if not count:
        return words.select("word", F.col("into").alias("score"))

    by_chance = (1 - damping) / count
    start = by_chance + damping * F.col("into") / total
    scores = materialize(words.select("word", "out", start.alias("score")), "word-scores")
    stuck = F.sum(F.when(F.col("out") == 0, F.col("score")).otherwise(0.0))  # of words without links from them
    held = scores.agg(stuck).first()[0]
    for _ in range(max_steps):
        # What a unit of link weight from a word passes on.
        passed = scores.where("out > 0").select(F.col("word").alias("word1"), (F.col("score") / F.col("out")).alias("unit"))
        passed = F.broadcast(passed) if count <= BROADCAST_MAX_ROWS else passed
        received = links.join(passed, "word1").groupBy(F.col("word2").alias("word")).agg(F.sum(F.col("n") * F.col("unit")).alias("received"))
        score = by_chance + damping * (held / count + F.coalesce("received", F.lit(0.0)))
        before = scores.select("word", "out", F.col("score").alias("before"))
        scores = materialize(before.join(received, "word", "left").select("word", "out", "before", score.alias("score")), "word-scores")
        held, change = scores.agg(stuck, F.max(F.abs(F.col("score") / F.col("before") - 1))).first()
        if change <= settled:
            break
    return scores.select("word", "score")
