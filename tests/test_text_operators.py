"""Tokens, cleaning, counts, TF-IDF, sentiment and co-occurrence on a six-document corpus."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wordloom.operators import  frequency, sentiment, tokens, topics
from wordloom.sources import lines

DOCS = [
    (1, "The good cat is not bad."),
    (2, "A bad dog, a bad day; never good!"),
    (3, "More good food for the cat"),
    (4, "The dog's day: no joy, more pain."),
    (5, "The"),
    (6, ""),
]
STOP = ["the", "a", "is", "for", "not", "no", "never", "more"]
VALENCE = [("good", 3), ("joy", 3), ("bad", -3), ("pain", -2)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string")


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([(w,) for w in STOP], "word string")


@pytest.fixture(scope="module")
def valence(spark):
    return spark.createDataFrame(VALENCE, "word string, value int")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tokenize_words_keeps_apostrophes_numbers_and_splits_hyphens(spark):
    df = spark.createDataFrame(
        [(1, "Don't stop: 3.14, 1,000 well-known a_b don’t ÉTÉ"), (2, None), (3, "   ")], "doc_id long, text string"
    )
    got = [r["word"] for r in tokens.tokenize_words(df).orderBy("doc_id", "pos").collect()]
    assert got == ["don't", "stop", "3.14", "1,000", "well", "known", "a_b", "don’t", "été"]


def test_bigrams_never_cross_documents(docs):
    grams = tokens.tokenize_ngrams(docs, 2)
    assert grams.count() == 23
    assert rows(grams.where("doc_id = 4"), "pos", "ngram")[0] == (1, "the dog's")
    split = tokens.split_bigrams(grams)
    assert split.where("word1 = 'no'").select("word2").first()[0] == "joy"


def test_stop_words_then_counts(docs, stop):
    counts = frequency.word_counts(tokens.remove_stop_words(tokens.tokenize_words(docs), stop))
    assert dict(rows(counts, "word", "n")) == {
        "good": 3, "bad": 3, "cat": 2, "day": 2, "dog": 1, "dog's": 1, "food": 1, "joy": 1, "pain": 1,
    }
    top = frequency.top_words(counts, 1)
    assert rows(top, "word", "rank") == [("bad", 1), ("good", 1)]


def test_clean_text_deletes_punctuation_and_stop_words_without_trimming(docs, stop):
    cleaned = dict(rows(tokens.clean_text(docs, stop), "doc_id", "text"))
    assert cleaned == {1: " good cat bad", 2: " bad dog bad day good", 3: " good food cat", 4: " dogs day joy pain", 5: "", 6: ""}


def test_remove_words_keeps_spaces_and_matches_whole_words(spark):
    df = spark.createDataFrame([(1, "the theme of the\tday, the-end")], "doc_id long, text string")
    out = tokens.remove_words(df, ["the", "theme of"]).first()["text"]
    assert out == "  \tday, -end"


def test_tf_idf_matches_hand_values(docs, stop):
    toks = tokens.cleaned_tokens(docs, stop)
    weights = {(r["doc_id"], r["word"]): r["tf_idf"] for r in frequency.tf_idf(frequency.doc_term_counts(toks)).collect()}
    assert weights[(2, "bad")] == pytest.approx(0.277259, abs=1e-6)
    assert weights[(2, "good")] == pytest.approx(0.057536, abs=1e-6)
    assert weights[(3, "food")] == pytest.approx(0.462098, abs=1e-6)
    assert weights[(3, "cat")] == pytest.approx(0.231049, abs=1e-6)
    totals = frequency.doc_totals(frequency.doc_term_counts(toks)).groupBy("doc_id").agg(
        F.sum(F.col("n") / F.col("total")).alias("s")
    )
    assert all(abs(r["s"] - 1) < 1e-12 for r in totals.collect())


def test_totals_from_token_arrays_equal_window_totals(docs, stop):
    lists = tokens.tokenize_whitespace(tokens.clean_text(docs.select("doc_id", "text"), stop, "text"))
    from_lists = frequency.doc_term_counts_from_lists(lists)
    by_window = frequency.doc_totals(frequency.doc_term_counts(tokens.explode_tokens(lists)))
    assert rows(from_lists, "doc_id", "word", "n", "total") == rows(by_window, "doc_id", "word", "n", "total")
    assert rows(from_lists, "doc_id", "word", "n", "total")


def test_modifier_and_negation_sentiment(docs, valence):
    pairs = tokens.bigram_pairs(docs)
    top = sentiment.top_modifier_sentiment(sentiment.modifier_sentiment(pairs, valence, "more"), 15)
    assert rows(top, "word2", "contribution") == [("good", 3), ("pain", -2)]
    neg = sentiment.top_negation_sentiment(sentiment.negation_sentiment(pairs, valence), 10)
    assert rows(neg, "word1", "word2", "contribution") == [("never", "good", 3), ("no", "joy", 3), ("not", "bad", -3)]


def test_lexicon_word_under_both_polarities_counts_twice(spark, docs, stop):
    polarity = spark.createDataFrame(
        [("good", "positive"), ("good", "positive"), ("bad", "negative"), ("bad", "positive")], "word string, sentiment string"
    )
    toks = tokens.remove_stop_words(tokens.tokenize_words(docs), stop)
    got = rows(sentiment.word_contributions(toks, polarity), "word", "sentiment", "n")
    assert got == [("bad", "negative", 3), ("bad", "positive", 3), ("good", "positive", 3)]


def test_drop_empty_documents(docs, stop):
    toks = tokens.cleaned_tokens(docs, stop)
    dtm = topics.document_term_matrix(toks, stem_terms=False, min_len=3)
    kept = sorted(r["doc_id"] for r in topics.drop_empty_documents(docs, dtm).collect())
    assert kept == [1, 2, 3, 4]


def test_very_long_tokens_are_one_word(spark):
    token = "0a1b" * 25_000  # a made-up encoded blob
    docs = spark.createDataFrame([(1, f"start {token} end")], "doc_id long, text string")
    assert [r.word for r in tokens.tokenize_words(docs).collect()] == ["start", token, "end"]


def test_manifest_counts_lines_of_files_with_unusual_names(spark, tmp_path):
    for name in ("with space.txt", "100%.txt", "é+.txt"):
        (tmp_path / name).write_text("one\n\ntwo\n", encoding="utf-8")
    got = {r.file_path: r.lines for r in lines.corpus_manifest(spark, str(tmp_path)).collect()}
    assert got == {"/with space.txt": 3, "/100%.txt": 3, "/é+.txt": 3}


def test_a_long_word_list_is_joined(spark, monkeypatch):
    df = spark.createDataFrame(
        [(1, "the cat, the theme of it"), (2, None), (3, ""), (4, "the"), (4, "the"), (5, "don't the_x xthe")], "id long, text string"
    )
    listed = ["the", "it", "theme of", "don't", "", None]
    short = sorted(map(tuple, tokens.remove_words(df, listed).collect()), key=repr)
    assert short == sorted([(1, " cat,   "), (2, None), (3, ""), (4, ""), (4, ""), (5, " the_x xthe")], key=repr)
    monkeypatch.setattr(tokens, "MAX_SET_WORDS", 1)
    long = tokens.remove_words(df, listed)
    assert long.columns == df.columns and sorted(map(tuple, long.collect()), key=repr) == short
