"""Lexicon sentiment over tokens and bigrams.

Counts are aggregated per word first and joined to the lexicon afterwards:
the join then sees one row per distinct word instead of one per occurrence,
and gives the same numbers because lexicon rows are distinct. Lexicons are
broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import word_array
from wordloom.operators.frequency import doc_term_counts, word_counts
from wordloom.operators.tokens import remove_stop_words, tokenize_words
from wordloom.session import bounded_broadcast

NEGATORS = ("not", "no", "never", "without")


def polarity_words(tokens: DataFrame, polarity: DataFrame, sentiment: str) -> DataFrame:
    """Occurrences of the lexicon words of one polarity: ``word, n``."""
    words = polarity.where(F.col("sentiment") == sentiment).select("word").distinct()
    return word_counts(tokens).join(bounded_broadcast(words), "word").select("word", "n")


def negative_words(tokens: DataFrame, polarity: DataFrame) -> DataFrame:
    """Occurrences of negative lexicon words: ``word, n``."""
    return polarity_words(tokens, polarity, "negative")


def positive_words(tokens: DataFrame, polarity: DataFrame) -> DataFrame:
    """Occurrences of positive lexicon words: ``word, n``."""
    return polarity_words(tokens, polarity, "positive")


def frequent_sentiment_words(counts: DataFrame, sentiment: str, min_count: int = 5) -> DataFrame:
    """Sentiment words seen at least ``min_count`` times: ``sentiment, word, n``."""
    return counts.where(F.col("n") >= min_count).select(F.lit(sentiment).alias("sentiment"), "word", "n")


def word_contributions(tokens: DataFrame, polarity: DataFrame) -> DataFrame:
    """Occurrences per lexicon word and polarity: ``word, sentiment, n``.

    A word listed under both polarities gives two rows with equal n.
    """
    lexicon = polarity.select("word", "sentiment").distinct()
    return word_counts(tokens).join(bounded_broadcast(lexicon), "word").select("word", "sentiment", "n")


def top_word_contributions(contributions: DataFrame, k: int = 15) -> DataFrame:
    """Top k words per polarity by n, ties kept: adds ``rank``."""
    rank = F.rank().over(Window.partitionBy("sentiment").orderBy(F.desc("n")))
    return (
        contributions.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("word", "sentiment", "n", "rank")
    )


def modifier_sentiment(pairs: DataFrame, valence: DataFrame, modifier: str = "more") -> DataFrame:
    """Valence-scored words right after one modifier: ``word2, value, n``."""
    follows = pairs.where(F.col("word1") == modifier).groupBy("word2").agg(F.count(F.lit(1)).alias("n"))
    lexicon = valence.select(F.col("word").alias("word2"), "value").distinct()
    return follows.join(bounded_broadcast(lexicon), "word2").select("word2", "value", "n")


def top_modifier_sentiment(scored: DataFrame, k: int = 15) -> DataFrame:
    """Exactly k rows with the largest absolute contribution ``n * value``.

    Ties are cut by n descending, word2 ascending, value ascending.
    """
    order = [F.desc(F.abs(F.col("contribution"))), F.desc("n"), "word2", "value"]
    top = (
        scored.withColumn("contribution", (F.col("n") * F.col("value")).cast("long"))
        .withColumn("is_positive", F.col("value") > 0)
        .orderBy(*order)
        .limit(k)
    )
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "word2", "value", "n", "contribution", "is_positive", "rank"
    )


def negation_sentiment(pairs: DataFrame, valence: DataFrame, negators: tuple[str, ...] | list[str] = NEGATORS) -> DataFrame:
    """Valence-scored words right after a negator: ``word1, word2, value, n``."""
    follows = (
        pairs.where(F.col("word1").isin(list(negators)))
        .groupBy("word1", "word2")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    lexicon = valence.select(F.col("word").alias("word2"), "value").distinct()
    return follows.join(bounded_broadcast(lexicon), "word2").select("word1", "word2", "value", "n")


def top_negation_sentiment(scored: DataFrame, k: int = 10) -> DataFrame:
    """Per negator, the top k words by absolute contribution, ties kept.

    The sign is not flipped: "never good" counts as positive, which shows how
    far a unigram score is misled by negation.
    """
    contribution = (F.col("n") * F.col("value")).cast("long")
    rank = F.rank().over(Window.partitionBy("word1").orderBy(F.desc(F.abs(F.col("contribution")))))
    return (
        scored.withColumn("contribution", contribution)
        .withColumn("is_positive", F.col("value") > 0)
        .withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("word1", "word2", "value", "n", "contribution", "is_positive", "rank")
    )


def sentiment_by_group(
    docs: DataFrame, stop: DataFrame, polarity: DataFrame, group: str, docs_column: str = "documents"
) -> DataFrame:
    """Tone of each group of documents: ``group, docs_column, words, positive, negative, balance``.

    ``docs`` has the group column and text. ``words`` counts occurrences that
    aren't stop words; a word listed under both polarities counts in both.
    ``balance`` is (positive - negative) / (positive + negative), NULL without
    either. Documents with a NULL group form one group, and those without
    words count as documents. Words are counted per group before they meet the
    lexicon, so a large group is spread over all tasks.
    """
    counts = doc_term_counts(remove_stop_words(tokenize_words(docs, group), stop), group)
    listed = lambda name: F.max(F.when(F.col("sentiment") == name, 1).otherwise(0)).alias(name)
    lexicon = polarity.groupBy("word").agg(listed("positive"), listed("negative"))
    scored = counts.join(bounded_broadcast(lexicon), "word", "left").select(
        group, "n", *((F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("positive", "negative")),
        F.lit(0).alias("_docs"),
    )
    none = F.lit(0).cast("long")
    articles = docs.groupBy(group).agg(F.count(F.lit(1)).alias("_docs")).select(
        group, none.alias("n"), none.alias("positive"), none.alias("negative"), "_docs"
    )
    total = articles.unionByName(scored).groupBy(group).agg(
        F.sum("_docs").alias(docs_column), F.sum("n").alias("words"),
        F.sum("positive").alias("positive"), F.sum("negative").alias("negative"),
    )
    both = F.col("positive") + F.col("negative")
    return total.withColumn("balance", F.try_divide(F.col("positive") - F.col("negative"), both))


def document_sentiment(
    docs: DataFrame, valence: DataFrame, key: str = "doc_id", negators: tuple[str, ...] | list[str] = NEGATORS
) -> DataFrame:
    """Tone of every document: ``key, matches, negated, score, corrected_score``.

    A match is an occurrence of a word with one of its values in the lexicon;
    it is negated right after a negator. ``score`` adds up the values of all
    matches, ``corrected_score`` takes those of negated ones with the opposite
    sign. Documents without a match have zeros.

    Only occurrences of listed words leave the tokenizing task; they are
    counted by document before the shuffle.
    """
    words = word_array(F.col("text"))
    before = F.concat(F.array(F.lit(None).cast("string")), words)
    said = docs.select(key, F.explode(F.arrays_zip(words.alias("word"), before.alias("before"))).alias("at"))
    said = said.select(key, "at.word", F.coalesce(F.col("at.before").isin(list(negators)), F.lit(False)).alias("after_negator"))
    values = valence.select("word", "value").distinct().groupBy("word").agg(
        F.count("*").alias("values"), F.sum("value").cast("long").alias("value")
    )
    number = lambda condition, column: F.when(condition, F.col(column)).otherwise(0).cast("long")
    negated = F.col("after_negator")
    matches = said.join(bounded_broadcast(values), "word").select(
        key, F.col("values").alias("matches"), number(negated, "values").alias("negated"),
        F.col("value").alias("score"), F.when(negated, -F.col("value")).otherwise(F.col("value")).alias("corrected_score"),
    )
    columns = ("matches", "negated", "score", "corrected_score")
    every = docs.select(key, *(F.lit(0).cast("long").alias(c) for c in columns))
    return every.unionByName(matches).groupBy(key).agg(*(F.sum(c).alias(c) for c in columns))
