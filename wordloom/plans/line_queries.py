"""Jobs over the line corpus, each a function of (spark, folder of tables).

Every job reads the line corpus built from ``text_lines`` (one document per
kept line, ``doc_id`` 1..N) and the lexicon tables of the same folder, then
returns its result DataFrame. Defaults: stop list
``short``, modifier ``more``, negators not/no/never/without.

The ``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views under their names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import logging

from wordloom.functions.text import ngram_array
from wordloom.operators import centrality, communities, correlation, embeddings, frequency, graphs, sentiment, sketches, tokens, topics
from wordloom.session import fresh_path, write_table
from wordloom.plans.tables import cached_table, line_inputs, table
from wordloom.sources import lines

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------
# Corpus and lexicons


def line_corpus_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered line corpus table (written once, keyed by doc_id)."""
    return line_inputs(spark, folder).corpus


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the line corpus: ``doc_id, text``."""
    return line_inputs(spark, folder).docs


def line_ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``text_lines`` that the corpus leaves out, written beside it."""
    return lines.write_line_rejects(line_inputs(spark, folder).text_lines)


def load_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ``short`` stop list."""
    return line_inputs(spark, folder).stop()


def load_polarity_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Both polarities of the polarity lexicon."""
    return line_inputs(spark, folder).polarity


def load_valence_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The valence lexicon."""
    return line_inputs(spark, folder).valence


# ---------------------------------------------------------------------------
# Raw-text tokens, bigrams and sentiment


def _raw_tokens(spark: SparkSession, folder: str) -> DataFrame:
    inp = line_inputs(spark, folder)
    return tokens.remove_stop_words(tokens.tokenize_words(inp.docs), inp.stop())


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.tokenize_words(line_inputs(spark, folder).docs)


def tokenize_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.tokenize_ngrams(line_inputs(spark, folder).docs, 2)


def split_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.split_bigrams(tokens.tokenize_ngrams(line_inputs(spark, folder).docs, 2))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return _raw_tokens(spark, folder)


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.word_counts(_raw_tokens(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.top_words(frequency.word_counts(_raw_tokens(spark, folder)), 15)


def negative_words(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.negative_words(_raw_tokens(spark, folder), line_inputs(spark, folder).polarity)


def positive_words(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.positive_words(_raw_tokens(spark, folder), line_inputs(spark, folder).polarity)


def frequent_sentiment_words(spark: SparkSession, folder: str) -> DataFrame:
    """Negative and positive words seen at least 5 times."""
    toks = _raw_tokens(spark, folder)
    pol = line_inputs(spark, folder).polarity
    neg = sentiment.frequent_sentiment_words(sentiment.negative_words(toks, pol), "negative", 5)
    pos = sentiment.frequent_sentiment_words(sentiment.positive_words(toks, pol), "positive", 5)
    return neg.unionByName(pos)


def word_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.word_contributions(_raw_tokens(spark, folder), line_inputs(spark, folder).polarity)


def top_word_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.top_word_contributions(word_contributions(spark, folder), 15)


def _raw_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.bigram_pairs(line_inputs(spark, folder).docs)


def modifier_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.modifier_sentiment(_raw_pairs(spark, folder), line_inputs(spark, folder).valence, "more")


def top_modifier_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.top_modifier_sentiment(modifier_sentiment(spark, folder), 15)


def negation_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.negation_sentiment(_raw_pairs(spark, folder), line_inputs(spark, folder).valence)


def top_negation_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.top_negation_sentiment(negation_sentiment(spark, folder), 10)


def bigram_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    inp = line_inputs(spark, folder)
    return frequency.bigram_pair_counts(inp.docs, inp.stop())


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Set phrases: pairs of non-stop words that follow each other more often than chance explains."""
    return frequency.collocations(bigram_pair_counts(spark, folder))


def word_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the words in the network of bigrams without stop words."""
    return centrality.word_centrality(bigram_pair_counts(spark, folder))


# ---------------------------------------------------------------------------
# Cleaned text and term weighting


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    inp = line_inputs(spark, folder)
    return tokens.clean_text(inp.docs, inp.stop())


def _token_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned token arrays per document, written once per session: every
    bag-of-words job reads them instead of re-running the cleaning patterns."""
    return cached_table(
        spark,
        f"token-lists:{folder}",
        lambda: write_table(tokens.tokenize_whitespace(_cleaned(spark, folder)), fresh_path(spark, "token-lists")),
    )


def _cleaned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.explode_tokens(_token_lists(spark, folder))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder)


def remove_words(spark: SparkSession, folder: str) -> DataFrame:
    inp = line_inputs(spark, folder)
    return tokens.remove_words(inp.docs, inp.stop())


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return _token_lists(spark, folder)


def bigram_counts(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.ngram_counts(tokens.token_ngrams(_token_lists(spark, folder), 2))


def doc_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.doc_term_counts(_cleaned_tokens(spark, folder))


def _counts_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per document with the document's token total, from the token arrays."""
    return frequency.doc_term_counts_from_lists(_token_lists(spark, folder))


def _bigram_counts_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    lists = _token_lists(spark, folder).select("doc_id", ngram_array(F.col("tokens"), 2).alias("ngrams"))
    return frequency.doc_term_counts_from_lists(lists, col="ngrams", out="ngram")


def doc_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _counts_with_totals(spark, folder)


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.tf_idf(_counts_with_totals(spark, folder)).select(
        "doc_id", "word", "n", "tf", "idf", "tf_idf"
    )


def ngram_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    return frequency.tf_idf(_bigram_counts_with_totals(spark, folder), col="ngram").select(
        "doc_id", "ngram", "n", "tf", "idf", "tf_idf"
    )


def compare_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    toks = _cleaned_tokens(spark, folder)
    weights = frequency.tf_idf(_counts_with_totals(spark, folder))
    grams = frequency.tf_idf(_bigram_counts_with_totals(spark, folder), col="ngram")
    return frequency.compare_top_terms(toks, weights, grams, 25)


def file_key_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best tell each uploaded file from the others."""
    inp = line_inputs(spark, folder)
    toks = tokens.cleaned_tokens(inp.corpus.select("file_path", "text"), inp.stop(), "file_path")
    return frequency.key_terms(toks, "file_path", 10)


# ---------------------------------------------------------------------------
# Correlations and graphs


def filter_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.filter_frequent_words(_cleaned_tokens(spark, folder), 10)


def _frequent(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of frequent words, written once per session for all correlation jobs."""
    return cached_table(
        spark,
        f"frequent:{folder}",
        lambda: write_table(filter_frequent_words(spark, folder), fresh_path(spark, "frequent-tokens")),
    )


def line_probe_words(spark: SparkSession, folder: str) -> list[str]:
    """The four most frequent frequent words, the partners spot-checked by the
    correlation jobs when no words are given."""
    return correlation.probe_words(_frequent(spark, folder), 4)


def pairwise_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.pairwise_correlation(_frequent(spark, folder))


def filter_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs with a correlation below 0.99: all but words that only occur together."""
    return correlation.filter_correlations(correlation.pairwise_correlation(_frequent(spark, folder)), below=0.99)


def correlations_for(spark: SparkSession, folder: str) -> DataFrame:
    """Every partner of the most frequent frequent word."""
    word = line_probe_words(spark, folder)[0]
    return correlation.correlations_for(_frequent(spark, folder), word)


def top_correlations(spark: SparkSession, folder: str) -> DataFrame:
    words = line_probe_words(spark, folder)
    corr = correlation.pairwise_correlation(_frequent(spark, folder), items=words)
    return correlation.top_correlations(corr, words, 5)


def bigram_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of the frequent-bigram graph; the vertex table is written beside them."""
    graph = graphs.bigram_graph(bigram_pair_counts(spark, folder), 5).write("bigram-graph")
    return graph.edges


def correlation_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of word pairs with correlation above 0.05; vertices written beside them."""
    corr = correlation.pairwise_correlation(_frequent(spark, folder), min_corr=0.05)
    return graphs.correlation_graph(corr, 0.05).write("correlation-graph").edges


def line_word_correlations(spark: SparkSession, folder: str, words: list[str] | None = None) -> DataFrame:
    """The line-corpus correlation job.

    Top 5 partners of the probe words over words seen at least 10 times, with
    documents as the feature; side output: the correlation graph of every
    non-NULL pair, written as edge and vertex tables.
    """
    frequent = _frequent(spark, folder)
    probes = words or correlation.probe_words(frequent, 4)
    corr = correlation.pairwise_correlation(frequent)
    graph = graphs.correlation_graph(corr, None).write("line-correlation-graph")
    # The written edges hold every non-NULL pair, which is all the top lists
    # rank, so the partners are read from them instead of recomputed.
    edges = graph.edges.select(
        F.col("src").alias("item1"), F.col("dst").alias("item2"), F.col("weight").alias("correlation")
    )
    return correlation.top_correlations(edges.where(F.col("item1").isin(probes)), probes, 5)


# ---------------------------------------------------------------------------
# Vocabulary, co-occurrence and embeddings


def build_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.build_vocabulary(_cleaned_tokens(spark, folder))


def prune_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Terms seen at least 5 times; their number is logged."""
    pruned = write_table(
        embeddings.prune_vocabulary(build_vocabulary(spark, folder), 5), fresh_path(spark, "vocabulary")
    )
    log.warning("vocabulary keeps %d terms", pruned.count())
    return pruned


def index_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.index_vocabulary(embeddings.prune_vocabulary(build_vocabulary(spark, folder), 5))


def term_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    vocab = embeddings.prune_vocabulary(build_vocabulary(spark, folder), 5)
    return embeddings.term_cooccurrence(_token_lists(spark, folder), vocab, 5)


def fit_glove(spark: SparkSession, folder: str) -> DataFrame:
    """GloVe vectors (rank 50, x_max 10, at most 10 rounds, tolerance 0.01)."""
    return embeddings.fit_glove(term_cooccurrence(spark, folder), rank=50, x_max=10.0, n_iter=10, tol=0.01).vectors


def glove_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest neighbours of every term of a stored co-occurrence table,
    by GloVe vectors trained on it."""
    pairs = table(spark, folder, "cooccurrences")
    tcm = pairs.groupBy(F.least("term1", "term2").alias("term1"), F.greatest("term1", "term2").alias("term2"))
    model = embeddings.fit_glove(tcm.agg(F.sum("weight").alias("weight")), rank=50, x_max=10.0, n_iter=10, tol=0.01)
    return embeddings.all_neighbours(embeddings.combine_vectors(model.vectors), 5)


def word_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Themes of a stored co-occurrence table: groups of terms that mostly occur near each other."""
    pairs = table(spark, folder, "cooccurrences").select(F.col("term1").alias("src"), F.col("term2").alias("dst"), "weight")
    return communities.communities(pairs).withColumnRenamed("word", "term")


def embedding_report(token_lists: DataFrame, key: str = "doc_id") -> DataFrame:
    """Vocabulary pruned at 5, co-occurrence in a 5-token window, GloVe
    vectors (rank 50, at most 10 rounds), combined vectors; returns the 5
    nearest words of the most frequent term and the analogy of the three most
    frequent terms as rows ``query, term, similarity, rank``. The combined
    vectors are written to the work folder."""
    spark = token_lists.sparkSession
    toks = tokens.explode_tokens(token_lists, key)
    vocab = embeddings.prune_vocabulary(embeddings.build_vocabulary(toks, key), 5)
    tcm = embeddings.term_cooccurrence(token_lists, vocab, 5)
    model = embeddings.fit_glove(tcm, rank=50, n_iter=10, tol=0.01)
    vectors = write_table(embeddings.combine_vectors(model.vectors), fresh_path(spark, "word-vectors"))
    top = [r["term"] for r in vocab.orderBy(F.desc("term_count"), "term").limit(3).collect()]
    if len(top) < 3:
        return spark.createDataFrame([], "query string, term string, similarity double, rank int")
    near = embeddings.nearest_words(vectors, top[0], 5).withColumn("query", F.lit(f"near {top[0]}"))
    analogy = embeddings.word_analogy(vectors, top[0], top[1], top[2], 5).withColumn(
        "query", F.lit(f"{top[0]} - {top[1]} + {top[2]}")
    )
    return near.unionByName(analogy).select("query", "term", "similarity", "rank")


def line_embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """The embedding job over the line corpus."""
    return embedding_report(_token_lists(spark, folder))


def line_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """The line-corpus sentiment job.

    Returns the top 15 contributions per polarity; writes the frequent
    negative and positive words (at least 5 occurrences), the top 15 words
    after 'more', the top 10 words after each negator and the contribution
    table to the work folder.
    """
    inp = line_inputs(spark, folder)
    toks = _raw_tokens(spark, folder)
    contributions = write_table(sentiment.word_contributions(toks, inp.polarity), fresh_path(spark, "contributions"))
    neg = sentiment.frequent_sentiment_words(
        contributions.where(F.col("sentiment") == "negative").select("word", "n"), "negative", 5
    )
    pos = sentiment.frequent_sentiment_words(
        contributions.where(F.col("sentiment") == "positive").select("word", "n"), "positive", 5
    )
    write_table(neg, fresh_path(spark, "frequent-negative"))
    write_table(pos, fresh_path(spark, "frequent-positive"))
    pairs = _raw_pairs(spark, folder)
    write_table(
        sentiment.top_modifier_sentiment(sentiment.modifier_sentiment(pairs, inp.valence, "more"), 15),
        fresh_path(spark, "modifier-sentiment"),
    )
    write_table(
        sentiment.top_negation_sentiment(sentiment.negation_sentiment(pairs, inp.valence), 10),
        fresh_path(spark, "negation-sentiment"),
    )
    return sentiment.top_word_contributions(contributions, 15)


# ---------------------------------------------------------------------------
# Stemming and topic models


def stem_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return topics.stem_tokens(_token_lists(spark, folder))


def document_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stemmed term counts per document, written once per session as the
    shared input of the topic jobs."""
    return cached_table(
        spark,
        f"dtm:{folder}",
        lambda: write_table(
            topics.document_term_matrix(_token_lists(spark, folder), stem_terms=True, min_len=3),
            fresh_path(spark, "document-term-matrix"),
        ),
    )


def drop_empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    return topics.drop_empty_documents(line_inputs(spark, folder).docs, document_term_matrix(spark, folder))


def _kept_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix rows of the documents kept by the empty-document drop."""
    dtm = document_term_matrix(spark, folder)
    kept = topics.drop_empty_documents(line_inputs(spark, folder).docs, dtm).select("doc_id")
    return dtm.join(kept, "doc_id", "left_semi")


def fit_lda(spark: SparkSession, folder: str, k: int = 2, seed: int = 1234) -> DataFrame:
    """Beta of a k-topic model; the fitted model is saved to the work folder."""
    model = topics.fit_lda(_kept_matrix(spark, folder), k=k, seed=seed)
    model.save(fresh_path(spark, f"lda-{k}"))
    return model.topic_terms().drop("topics")


def topic_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log likelihood and log perplexity of the two-topic model on its documents."""
    model = topics.fit_lda(_kept_matrix(spark, folder), k=2, seed=1234)
    return spark.createDataFrame(
        [(2, model.log_likelihood(), model.log_perplexity())],
        "topics int, log_likelihood double, log_perplexity double",
    )


def topic_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of models with 2 to 20 topics (seed 23): ``topics, metric, score``.

    The sweep fits 19 models, so its scores are written once per session and
    shared with the topic-count selection.
    """
    return cached_table(
        spark,
        f"sweep:{folder}",
        lambda: write_table(
            topics.topic_count_sweep(_kept_matrix(spark, folder), range(2, 21), seed=23),
            fresh_path(spark, "topic-count-sweep"),
        ),
    )


def line_topic_count_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Topic-count selection: the sweep's scores rescaled to 0..1 per metric."""
    return topics.normalize_topic_metrics(topic_count_sweep(spark, folder))


def line_topic_report(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """The line-corpus topic job: matrix, empty-document drop, k-topic model,
    top 10 terms per topic (returned), and the topic 1 / topic 2 log-ratio
    contrast with its top 10 terms per side (written beside it)."""
    model = topics.fit_lda(_kept_matrix(spark, folder), k=k, seed=1234)
    model.save(fresh_path(spark, f"line-lda-{k}"))
    beta = write_table(model.topic_terms().drop("topics"), fresh_path(spark, "line-topic-beta"))
    ratios = topics.topic_log_ratio(topics.topic_pivot(beta, k), 1, 2, 0.001)
    write_table(topics.top_log_ratio(ratios, 10), fresh_path(spark, "line-topic-log-ratio"))
    return topics.top_topic_terms(beta, 10)


def line_fourteen_topic_report(spark: SparkSession, folder: str) -> DataFrame:
    """The topic job with 14 topics, for themes finer than the two-topic split."""
    return line_topic_report(spark, folder, k=14)


# ---------------------------------------------------------------------------
# Sketches


def vocabulary_size_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.vocabulary_size_estimate(tokens.tokenize_words(line_inputs(spark, folder).docs))


def frequent_words_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.frequent_words_estimate(_raw_tokens(spark, folder), 0.001)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results

_WORD_SQL = r"(?:[\p{L}\p{M}]+(?:[''’.][\p{L}\p{M}]+)*|\p{N}+(?:[.,]\p{N}+)*|_+)+"
_SPACE_SQL = r"[\t\n\x0B\f\r\p{Z}\x{85}]"

LINE_CORPUS_CTE = rf"""
kept AS (
  SELECT line_key, any_value(file_path) AS file_path, any_value(line_no) AS line_no,
         any_value(text) AS text, any_value(uploaded_at) AS uploaded_at
  FROM text_lines
  WHERE text IS NOT NULL AND NOT regexp_full_match(text, '{_SPACE_SQL}*')
  GROUP BY line_key
),
corpus AS (
  SELECT row_number() OVER (ORDER BY file_path, line_no, line_key) AS doc_id, * FROM kept
),
docs AS (SELECT doc_id, text FROM corpus),
stop AS (SELECT DISTINCT lower(word) AS word FROM stop_lists WHERE list_name = 'short'),
word_lists AS (SELECT doc_id, regexp_extract_all(lower(text), '{_WORD_SQL}') AS ws FROM docs),
raw_tokens AS (
  SELECT doc_id, unnest(range(1, len(ws) + 1)) AS pos, unnest(ws) AS word FROM word_lists
),
stopped AS (SELECT * FROM raw_tokens WHERE word NOT IN (SELECT word FROM stop)),
raw_pairs AS (
  SELECT a.doc_id, a.pos, a.word AS word1, b.word AS word2
  FROM raw_tokens a JOIN raw_tokens b ON a.doc_id = b.doc_id AND b.pos = a.pos + 1
),
polarity AS (SELECT DISTINCT word, sentiment FROM polarity_lexicon),
valence AS (SELECT DISTINCT word, value FROM valence_lexicon),
stop_list AS (SELECT list(word) AS l FROM stop),
cleaned AS (
  SELECT doc_id, regexp_replace(array_to_string(list_filter(regexp_extract_all(
           lower(regexp_replace(regexp_replace(text, '[\r\n]', ' ', 'g'), '[\p{{P}}\p{{S}}]', '', 'g')),
           '[\p{{L}}\p{{M}}\p{{Nd}}_]+|[^\p{{L}}\p{{M}}\p{{Nd}}_]+'),
           lambda r: NOT list_contains(stop_list.l, r)), ''), '{_SPACE_SQL}+', ' ', 'g') AS text
  FROM docs, stop_list
),
token_lists AS (
  SELECT doc_id, list_filter(string_split(text, ' '), lambda x: x <> '') AS tokens FROM cleaned
),
ctokens AS (
  SELECT doc_id, unnest(range(1, len(tokens) + 1)) AS pos, unnest(tokens) AS word FROM token_lists
),
cbigrams AS (
  SELECT a.doc_id, a.pos, a.word || ' ' || b.word AS ngram
  FROM ctokens a JOIN ctokens b ON a.doc_id = b.doc_id AND b.pos = a.pos + 1
),
dtc AS (SELECT doc_id, word, count(*) AS n FROM ctokens GROUP BY ALL),
dtot AS (SELECT *, sum(n) OVER (PARTITION BY doc_id) AS total FROM dtc),
wdf AS (SELECT word, count(*) AS df FROM dtc GROUP BY word),
tfidf AS (
  SELECT d.doc_id, d.word, d.n, d.n / d.total AS tf,
         ln((SELECT count(DISTINCT doc_id) FROM dtc) / w.df) AS idf,
         (d.n / d.total) * ln((SELECT count(DISTINCT doc_id) FROM dtc) / w.df) AS tf_idf
  FROM dtot d JOIN wdf w USING (word)
),
gtc AS (SELECT doc_id, ngram, count(*) AS n FROM cbigrams GROUP BY ALL),
gtot AS (SELECT *, sum(n) OVER (PARTITION BY doc_id) AS total FROM gtc),
gdf AS (SELECT ngram, count(*) AS df FROM gtc GROUP BY ngram),
gtfidf AS (
  SELECT d.doc_id, d.ngram, d.n, d.n / d.total AS tf,
         ln((SELECT count(DISTINCT doc_id) FROM gtc) / g.df) AS idf,
         (d.n / d.total) * ln((SELECT count(DISTINCT doc_id) FROM gtc) / g.df) AS tf_idf
  FROM gtot d JOIN gdf g USING (ngram)
)
"""


def _line_sql(select: str) -> str:
    return f"WITH {LINE_CORPUS_CTE} {select}"


LINE_CORPUS_INGEST_SQL = _line_sql(
    "SELECT doc_id, line_key, file_path, line_no, text, uploaded_at FROM corpus"
)
INDEX_DOCUMENTS_SQL = _line_sql("SELECT doc_id, text FROM docs")
LINE_INGEST_REJECTS_SQL = """
WITH per_key AS (SELECT line_key, count(*) AS rows, max(text) AS text FROM text_lines GROUP BY line_key)
SELECT line_key, 'repeat_delivery' AS reason, rows - 1 AS copies FROM per_key WHERE rows > 1
UNION ALL
SELECT line_key, CASE WHEN text IS NULL THEN 'null_text' ELSE 'blank_text' END, 1
FROM per_key
WHERE text IS NULL OR regexp_full_match(text, '[\\t\\n\\x0B\\f\\r\\p{Z}\\x{85}]*')
"""
LOAD_STOP_WORDS_SQL = "SELECT DISTINCT lower(word) AS word FROM stop_lists WHERE list_name = 'short'"
LOAD_POLARITY_LEXICON_SQL = "SELECT DISTINCT word, sentiment FROM polarity_lexicon"
LOAD_VALENCE_LEXICON_SQL = "SELECT DISTINCT word, value FROM valence_lexicon"
TOKENIZE_WORDS_SQL = _line_sql("SELECT doc_id, pos, word FROM raw_tokens")
TOKENIZE_BIGRAMS_SQL = _line_sql("SELECT doc_id, pos, word1 || ' ' || word2 AS ngram FROM raw_pairs")
SPLIT_BIGRAMS_SQL = _line_sql("SELECT doc_id, pos, word1, word2 FROM raw_pairs")
REMOVE_STOP_WORDS_SQL = _line_sql("SELECT doc_id, pos, word FROM stopped")
WORD_COUNTS_SQL = _line_sql("SELECT word, count(*) AS n FROM stopped GROUP BY word")
TOP_WORDS_SQL = _line_sql(
    """SELECT * FROM (SELECT word, count(*) AS n, rank() OVER (ORDER BY count(*) DESC) AS rank
       FROM stopped GROUP BY word) WHERE rank <= 15"""
)
_POLARITY_COUNTS = """
SELECT s.word, count(*) AS n FROM stopped s
WHERE s.word IN (SELECT word FROM polarity WHERE sentiment = '{p}') GROUP BY s.word
"""
NEGATIVE_WORDS_SQL = _line_sql(_POLARITY_COUNTS.format(p="negative"))
POSITIVE_WORDS_SQL = _line_sql(_POLARITY_COUNTS.format(p="positive"))
FREQUENT_SENTIMENT_WORDS_SQL = _line_sql(
    """SELECT p.sentiment, s.word, count(*) AS n FROM stopped s JOIN polarity p USING (word)
       GROUP BY ALL HAVING count(*) >= 5"""
)
WORD_CONTRIBUTIONS_SQL = _line_sql(
    "SELECT s.word, p.sentiment, count(*) AS n FROM stopped s JOIN polarity p USING (word) GROUP BY ALL"
)
TOP_WORD_CONTRIBUTIONS_SQL = _line_sql(
    """SELECT * FROM (SELECT word, sentiment, n, rank() OVER (PARTITION BY sentiment ORDER BY n DESC) AS rank
       FROM (SELECT s.word, p.sentiment, count(*) AS n FROM stopped s JOIN polarity p USING (word) GROUP BY ALL))
       WHERE rank <= 15"""
)
MODIFIER_SENTIMENT_SQL = _line_sql(
    """SELECT r.word2, v.value, count(*) AS n FROM raw_pairs r JOIN valence v ON r.word2 = v.word
       WHERE r.word1 = 'more' GROUP BY ALL"""
)
TOP_MODIFIER_SENTIMENT_SQL = _line_sql(
    """SELECT word2, value, n, n * value AS contribution, value > 0 AS is_positive,
              row_number() OVER (ORDER BY abs(n * value) DESC, n DESC, word2, value) AS rank
       FROM (SELECT r.word2, v.value, count(*) AS n FROM raw_pairs r JOIN valence v ON r.word2 = v.word
             WHERE r.word1 = 'more' GROUP BY ALL)
       ORDER BY rank LIMIT 15"""
)
NEGATION_SENTIMENT_SQL = _line_sql(
    """SELECT r.word1, r.word2, v.value, count(*) AS n FROM raw_pairs r JOIN valence v ON r.word2 = v.word
       WHERE r.word1 IN ('not', 'no', 'never', 'without') GROUP BY ALL"""
)
TOP_NEGATION_SENTIMENT_SQL = _line_sql(
    """SELECT * FROM (
         SELECT word1, word2, value, n, n * value AS contribution, value > 0 AS is_positive,
                rank() OVER (PARTITION BY word1 ORDER BY abs(n * value) DESC) AS rank
         FROM (SELECT r.word1, r.word2, v.value, count(*) AS n FROM raw_pairs r
               JOIN valence v ON r.word2 = v.word
               WHERE r.word1 IN ('not', 'no', 'never', 'without') GROUP BY ALL))
       WHERE rank <= 10"""
)
BIGRAM_PAIR_COUNTS_SQL = _line_sql(
    """SELECT word1, word2, count(*) AS n FROM raw_pairs
       WHERE word1 NOT IN (SELECT word FROM stop) AND word2 NOT IN (SELECT word FROM stop) GROUP BY ALL"""
)
COLLOCATIONS_SQL = _line_sql(
    """SELECT word1, word2, n, r * c / t AS expected, score FROM (
         SELECT *, 2 * (n * ln(n * t / (r * c))
             + CASE WHEN r > n THEN (r - n) * ln((r - n) * t / (r * (t - c))) ELSE 0 END
             + CASE WHEN c > n THEN (c - n) * ln((c - n) * t / ((t - r) * c)) ELSE 0 END
             + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) * t / ((t - r) * (t - c))) ELSE 0 END
           ) AS score
         FROM (SELECT word1, word2, n, sum(n) OVER (PARTITION BY word1)::DOUBLE AS r,
                      sum(n) OVER (PARTITION BY word2)::DOUBLE AS c, sum(n) OVER ()::DOUBLE AS t
               FROM (SELECT word1, word2, count(*) AS n FROM raw_pairs
                     WHERE word1 NOT IN (SELECT word FROM stop) AND word2 NOT IN (SELECT word FROM stop) GROUP BY ALL))
         WHERE n > 5)
       WHERE n > r * c / t AND score >= 3.84"""
)
CLEAN_TEXT_SQL = _line_sql("SELECT doc_id, text FROM cleaned")
REMOVE_WORDS_SQL = _line_sql(
    """SELECT doc_id, array_to_string(list_filter(regexp_extract_all(text,
         '[\\p{L}\\p{M}\\p{Nd}_]+|[^\\p{L}\\p{M}\\p{Nd}_]+'), lambda r: NOT list_contains(stop_list.l, r)), '') AS text
       FROM docs, stop_list"""
)
TOKENIZE_WHITESPACE_SQL = _line_sql("SELECT doc_id, tokens FROM token_lists")
BIGRAM_COUNTS_SQL = _line_sql("SELECT ngram, count(*) AS n FROM cbigrams GROUP BY ngram")
DOC_TERM_COUNTS_SQL = _line_sql("SELECT doc_id, word, n FROM dtc")
DOC_TOTALS_SQL = _line_sql("SELECT doc_id, word, n, total FROM dtot")
TF_IDF_SQL = _line_sql("SELECT doc_id, word, n, tf, idf, tf_idf FROM tfidf")
NGRAM_TF_IDF_SQL = _line_sql("SELECT doc_id, ngram, n, tf, idf, tf_idf FROM gtfidf")
COMPARE_TOP_TERMS_SQL = _line_sql(
    """SELECT 'token' AS kind, row_number() OVER (ORDER BY doc_id, pos) AS rank, word AS term
       FROM (SELECT * FROM ctokens ORDER BY doc_id, pos LIMIT 25)
       UNION ALL
       SELECT 'word', min(rank), term FROM (
         SELECT row_number() OVER (ORDER BY tf_idf DESC, word, doc_id) AS rank, word AS term
         FROM (SELECT * FROM tfidf ORDER BY tf_idf DESC, word, doc_id LIMIT 25)) GROUP BY term
       UNION ALL
       SELECT 'bigram', row_number() OVER (ORDER BY tf_idf DESC, ngram, doc_id), ngram
       FROM (SELECT * FROM gtfidf ORDER BY tf_idf DESC, ngram, doc_id LIMIT 25)"""
)

_FREQUENT_CTE = """,
fwords AS (SELECT word FROM ctokens GROUP BY word HAVING count(*) >= 10),
frequent AS (SELECT * FROM ctokens WHERE word IN (SELECT word FROM fwords)),
presence AS (SELECT DISTINCT doc_id, word FROM frequent),
wcount AS (SELECT word, count(*) AS n FROM presence GROUP BY word),
nd AS (SELECT count(DISTINCT doc_id)::DOUBLE AS n FROM presence),
co AS (
  SELECT a.word AS item1, b.word AS item2, count(*) AS n_ab
  FROM presence a JOIN presence b ON a.doc_id = b.doc_id AND a.word <> b.word GROUP BY ALL
),
corr AS (
  SELECT x.word AS item1, y.word AS item2,
         CASE WHEN x.n * y.n * (nd.n - x.n) * (nd.n - y.n) > 0 THEN
           (nd.n * coalesce(co.n_ab, 0) - x.n * y.n) / sqrt(x.n * y.n * (nd.n - x.n) * (nd.n - y.n))
         END AS correlation
  FROM wcount x JOIN wcount y ON x.word <> y.word CROSS JOIN nd
  LEFT JOIN co ON co.item1 = x.word AND co.item2 = y.word
),
probes AS (SELECT word FROM (SELECT word, count(*) AS n FROM frequent GROUP BY word) ORDER BY n DESC, word LIMIT 4),
probe1 AS (SELECT word FROM (SELECT word, count(*) AS n FROM frequent GROUP BY word) ORDER BY n DESC, word LIMIT 1),
vocab AS (
  SELECT word AS term, sum(n) AS term_count, count(*) AS doc_count FROM dtc GROUP BY word
),
pruned AS (SELECT * FROM vocab WHERE term_count >= 5)
"""


def _corr_sql(select: str) -> str:
    return f"WITH {LINE_CORPUS_CTE}{_FREQUENT_CTE} {select}"


FILTER_FREQUENT_WORDS_SQL = _corr_sql("SELECT doc_id, pos, word FROM frequent")
PAIRWISE_CORRELATION_SQL = _corr_sql("SELECT item1, item2, correlation FROM corr")
FILTER_CORRELATIONS_SQL = _corr_sql(
    "SELECT item1, item2, correlation FROM corr WHERE correlation < 0.99"
)
CORRELATIONS_FOR_SQL = _corr_sql(
    "SELECT item1, item2, correlation FROM corr WHERE item1 IN (SELECT word FROM probe1)"
)
TOP_CORRELATIONS_SQL = _corr_sql(
    """SELECT * FROM (SELECT item1, item2, correlation,
              rank() OVER (PARTITION BY item1 ORDER BY correlation DESC) AS rank
       FROM corr WHERE item1 IN (SELECT word FROM probes) AND correlation IS NOT NULL) WHERE rank <= 5"""
)
LINE_WORD_CORRELATIONS_SQL = TOP_CORRELATIONS_SQL
BIGRAM_GRAPH_SQL = _line_sql(
    """SELECT word1 AS src, word2 AS dst, count(*) AS weight FROM raw_pairs
       WHERE word1 NOT IN (SELECT word FROM stop) AND word2 NOT IN (SELECT word FROM stop)
       GROUP BY ALL HAVING count(*) > 5"""
)
CORRELATION_GRAPH_SQL = _corr_sql(
    "SELECT item1 AS src, item2 AS dst, correlation AS weight FROM corr WHERE correlation > 0.05"
)
BUILD_VOCABULARY_SQL = _corr_sql("SELECT term, term_count, doc_count FROM vocab")
PRUNE_VOCABULARY_SQL = _corr_sql("SELECT term, term_count, doc_count FROM pruned")
INDEX_VOCABULARY_SQL = _corr_sql(
    """SELECT term, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS term_id, term_count
       FROM pruned"""
)
TERM_COOCCURRENCE_SQL = _corr_sql(
    """SELECT least(a.word, b.word) AS term1, greatest(a.word, b.word) AS term2, sum(1.0 / (b.pos - a.pos)) AS weight
       FROM ctokens a JOIN ctokens b ON a.doc_id = b.doc_id AND b.pos > a.pos AND b.pos - a.pos <= 5
       WHERE a.word IN (SELECT term FROM pruned) AND b.word IN (SELECT term FROM pruned)
       GROUP BY ALL"""
)

LINE_SENTIMENT_REPORT_SQL = TOP_WORD_CONTRIBUTIONS_SQL
