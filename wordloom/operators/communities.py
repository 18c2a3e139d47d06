"""Communities of a weighted word graph by label propagation over its edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import bounded_broadcast, materialize

NEARLY = 1e-9  # relative difference within which summed weights are equal


def _both_ways(edges: DataFrame) -> DataFrame:
    """Summed weight of each pair of different words, once from either side: word, other, weight."""
    end = lambda a, b: F.struct(F.col(a).alias("word"), F.col(b).alias("other"))
    ends = F.explode(F.array(end("src", "dst"), end("dst", "src"))).alias("ends")
    pairs = edges.where("src != dst").select(ends, "weight")
    return pairs.groupBy("ends.word", "ends.other").agg(F.sum("weight").alias("weight"))


def _propagate(pairs: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """One round: half of the words take the label with most weight around them.

    Weights are added up per word and label before a word's labels meet, so a
    very common word is spread over all tasks. The halves differ each time, as
    neighbours that always change together could swap labels for ever.
    """
    heard = pairs.join(bounded_broadcast(labels.select(F.col("word").alias("other"), "label")), "other")
    heard = heard.groupBy("word", "label").agg(F.sum("weight").alias("weight"))
    best = heard.groupBy("word").agg(
        F.max_by(F.struct("label", "weight"), F.struct("weight", F.col("label"))).alias("best")
    )
    own = heard.withColumnRenamed("weight", "own")
    found = labels.join(best, "word", "left").join(own, ["word", "label"], "left")
    better = F.col("best.weight") > F.coalesce("own", F.lit(0.0)) * (1 + NEARLY)
    takes = better & (F.xxhash64("word", F.lit(turn)) > 0)
    return found.select("word", F.when(takes, F.col("best.label")).otherwise(F.col("label")).alias("label"), better.alias("unsettled"))


def _linked(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The smallest word that each word reaches within its label: word, community."""
    inside = pairs.join(labels, "word").join(labels.select(F.col("word").alias("other"), F.col("label").alias("there")), "other")
    inside = materialize(inside.where("label = there").select("word", "other"), "community-edges")
    found = labels.select("word", F.col("word").alias("community"))
    while True:
        heard = inside.join(found.select(F.col("word").alias("other"), "community"), "other")
        heard = heard.groupBy("word").agg(F.min("community").alias("heard"))
        near = found.join(heard, "word", "left").select("word", "community", F.least("community", "heard").alias("near"))
        # Following the smallest word's own one halves long chains.
        on = found.select(F.col("word").alias("near"), F.col("community").alias("on"))
        following = materialize(near.join(on, "near").select("word", "community", F.least("near", "on").alias("next")), "communities")
        found = following.select("word", F.col("next").alias("community"))
        if following.where("next < community").isEmpty():
            return found


def communities(edges: DataFrame, max_rounds: int = 40) -> DataFrame:
    """Divide the words of a graph so that they are mostly linked within their own community.

    ``edges`` has src, dst and a weight above 0; directions don't matter and
    repeated edges add up. Returns word, community (its smallest word) and
    size. The words of a community are linked inside it. Multiplying all
    weights by a power of two changes nothing. A word without links to others
    is a community of its own.
    """
    edges = edges.where("src IS NOT NULL AND dst IS NOT NULL")
    pairs = materialize(_both_ways(edges), "word-pairs")
    words = edges.select(F.explode(F.array("src", "dst")).alias("word")).distinct()
    labels = materialize(words.select("word", F.col("word").alias("label")), "labels")
    for turn in range(max_rounds):
        changed = materialize(_propagate(pairs, labels, turn), "labels")
        labels = changed.select("word", "label")
        if changed.where("unsettled").isEmpty():
            break
    found = _linked(pairs, labels)
    sizes = found.groupBy("community").agg(F.count("*").alias("size"))
    return found.join(sizes, "community").select("word", "community", "size")
