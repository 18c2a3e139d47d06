"""Tokens, n-grams and stop-word removal over a document table.

Documents are ``(doc_key, text)`` rows; ``doc_key`` defaults to ``doc_id``
(the web corpus uses ``url``). Tokenizing is a per-row projection plus an
explode, so none of these operators shuffles except the stop-word anti join,
which broadcasts the (size-checked) stop list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import (
    is_phrase,
    ngram_array,
    remove_phrases_expr,
    remove_words_expr,
    single_spaces,
    space_tokens,
    without_punctuation,
    word_array,
    word_runs,
)
from wordloom.session import bounded_broadcast, collect_bounded, materialize

MAX_SET_WORDS = 5_000  # longest word list that becomes part of an expression; longer ones are joined
MAX_PHRASES = 50_000  # most list entries of several words, which are searched for by a pattern


def tokenize_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One lower-case word per row: ``key, pos, word`` with ``pos`` from 1."""
    return docs.select(key, F.posexplode(word_array(F.col(text))).alias("pos", "word")).select(
        key, (F.col("pos") + 1).alias("pos"), "word"
    )


def tokenize_ngrams(docs: DataFrame, n: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Overlapping word n-grams inside each document: ``key, pos, ngram``.

    Stop words are kept; n-grams cross sentence punctuation but never
    documents, and a document shorter than ``n`` words gives no row.
    """
    grams = ngram_array(word_array(F.col(text)), n)
    return docs.select(key, F.posexplode(grams).alias("pos", "ngram")).select(
        key, (F.col("pos") + 1).alias("pos"), "ngram"
    )


def split_bigrams(ngrams: DataFrame, col: str = "ngram") -> DataFrame:
    """Split a bigram column at its space into ``word1`` and ``word2``."""
    parts = F.split(F.col(col), " ", 2)
    others = [c for c in ngrams.columns if c != col]
    return ngrams.select(*others, F.get(parts, 0).alias("word1"), F.get(parts, 1).alias("word2"))


def bigram_pairs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adjacent word pairs of the raw text: ``key, pos, word1, word2``."""
    words = word_array(F.col(text))
    length = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice(words, 1, length).alias("word1"), F.slice(words, 2, length).alias("word2"))
    return docs.select(key, F.posexplode(pairs).alias("pos", "pair")).select(
        key, (F.col("pos") + 1).alias("pos"), F.col("pair.word1").alias("word1"), F.col("pair.word2").alias("word2")
    )


def remove_stop_words(tokens: DataFrame, stop: DataFrame, col: str = "word") -> DataFrame:
    """Drop token rows whose word is in the stop list; other columns unchanged."""
    stop_words = stop.select(F.col("word").alias(col)).distinct()
    return tokens.join(bounded_broadcast(stop_words), col, "left_anti").select(*tokens.columns)


def remove_words(docs: DataFrame, words: list[str] | DataFrame, text: str = "text") -> DataFrame:
    """Delete whole listed words (case-sensitive, literal) inside each text.

    A whole word is not preceded or followed by a letter, mark, digit or
    underscore. Entries of several words go first; where they overlap the
    longer one is deleted. The spaces around a deleted word stay.

    Each word of a text is looked up in the list, so a long list costs no more
    than a short one. One above ``MAX_SET_WORDS`` is joined with the words of
    the texts instead of being part of the query.
    """
    if not isinstance(words, DataFrame):
        words = docs.sparkSession.createDataFrame([(w,) for w in words], "word string")
    entries = words.select("word").where("word != ''").distinct()
    phrases = collect_bounded(entries.where(is_phrase(F.col("word"))), MAX_PHRASES, "list of phrases")
    docs = docs.withColumn(text, remove_phrases_expr(F.col(text), [r["word"] for r in phrases]))
    single = entries.where(~is_phrase(F.col("word")))
    listed = [r["word"] for r in single.limit(MAX_SET_WORDS + 1).collect()]
    if len(listed) <= MAX_SET_WORDS:
        return docs.withColumn(text, remove_words_expr(F.col(text), listed))
    return _without_joined(docs, single, text)


def _without_joined(docs: DataFrame, words: DataFrame, text: str) -> DataFrame:
    """``docs`` without the words of a long list. Texts are cut into words, joined and put together again."""
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "texts")
    runs = rows.select("_row", F.posexplode(word_runs(F.col(text))).alias("_pos", "word"))
    kept = runs.join(bounded_broadcast(words), "word", "left_anti").groupBy("_row")
    kept = kept.agg(F.array_sort(F.collect_list(F.struct("_pos", "word"))).alias("_kept"))
    left = F.when(F.col(text).isNotNull(), F.coalesce(F.array_join("_kept.word", ""), F.lit("")))
    return rows.join(kept, "_row", "left").withColumn(text, left).select(*docs.columns)


def clean_text(docs: DataFrame, stop: DataFrame | list[str], text: str = "text") -> DataFrame:
    """Normalize each text: line breaks to spaces, punctuation deleted,
    lower case, stop words deleted, white space collapsed (not trimmed)."""
    plain = docs.withColumn(text, without_punctuation(F.col(text)))
    return remove_words(plain, stop, text).withColumn(text, single_spaces(F.col(text)))


def tokenize_whitespace(cleaned: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Split cleaned text at spaces: ``key, tokens`` (one row per document)."""
    return cleaned.select(key, space_tokens(F.col(text)).alias("tokens"))


def explode_tokens(token_lists: DataFrame, key: str = "doc_id", col: str = "tokens", out: str = "word") -> DataFrame:
    """One row per token with its 1-based position: ``key, pos, out``."""
    return token_lists.select(key, F.posexplode(col).alias("pos", out)).select(
        key, (F.col("pos") + 1).alias("pos"), out
    )


def cleaned_tokens(docs: DataFrame, stop: DataFrame | list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cleaned tokens with positions, the input of the bag-of-words analyses."""
    return explode_tokens(tokenize_whitespace(clean_text(docs.select(key, text), stop, text), key, text), key)


def token_ngrams(token_lists: DataFrame, n: int = 2, key: str = "doc_id", col: str = "tokens") -> DataFrame:
    """Overlapping n-grams of token arrays: ``key, pos, ngram``."""
    return token_lists.select(key, F.posexplode(ngram_array(F.col(col), n)).alias("pos", "ngram")).select(
        key, (F.col("pos") + 1).alias("pos"), "ngram"
    )
