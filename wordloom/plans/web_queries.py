"""Jobs over stored blog pages, each a function of (spark, folder of tables).

The web corpus holds one row per article URL from its latest successful
fetch (paragraph text and post date); every web analysis reads it with the
URL as the document key. Parse-dependent results have no SQL statement; the
relational steps after parsing have ``*_SQL`` constants in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import correlation, frequency, graphs, sentiment, similarity, tokens, topics
from wordloom.plans.tables import cached_table, table
from wordloom.session import fresh_path, write_table
from wordloom.sources import lexicons, web

KEY = "url"


def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    return web.read_page_fetches(spark, f"{folder.rstrip('/')}/page_fetches.parquet")


def _sites(spark: SparkSession, folder: str) -> DataFrame:
    return web.read_sites(spark, f"{folder.rstrip('/')}/sites.parquet")


def _stop(spark: SparkSession, folder: str) -> DataFrame:
    return lexicons.load_stop_words(table(spark, folder, "stop_lists"), "short")


def web_corpus_table(spark: SparkSession, folder: str) -> DataFrame:
    """The web corpus table of a folder, written once per session."""
    return cached_table(
        spark, f"web:{folder}", lambda: web.write_web_corpus(_fetches(spark, folder), _sites(spark, folder))
    )


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return web_corpus_table(spark, folder).select(KEY, "text")


# ---------------------------------------------------------------------------
# Ingest


def extract_links(spark: SparkSession, folder: str) -> DataFrame:
    return web.extract_links(_fetches(spark, folder), _sites(spark, folder))


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    return web.resolve_links(extract_links(spark, folder))


def follow_links(spark: SparkSession, folder: str) -> DataFrame:
    return web.follow_links(resolve_links(spark, folder), _fetches(spark, folder))


def archive_link_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """The link table of the archive crawl, written to the work folder."""
    crawl = web.archive_link_crawl(_fetches(spark, folder), _sites(spark, folder))
    return write_table(crawl, fresh_path(spark, "archive-links"))


def archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Title, link and teaser of every entry on the stored archive pages."""
    return web.archive_listing(_fetches(spark, folder), _sites(spark, folder))


def extract_paragraph_text(spark: SparkSession, folder: str) -> DataFrame:
    return web.extract_paragraph_text(_fetches(spark, folder), _sites(spark, folder))


def extract_date_spans(spark: SparkSession, folder: str) -> DataFrame:
    return web.extract_date_spans(_fetches(spark, folder), _sites(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    return web.parse_dates(extract_date_spans(spark, folder))


def web_corpus_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return web_corpus_table(spark, folder).select("url", "date", "text")


def fetch_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return web.fetch_rejects(_fetches(spark, folder))


# ---------------------------------------------------------------------------
# Analyses of the web corpus


def _write(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, fresh_path(df.sparkSession, name))


def web_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top 15 words after stop-word removal; word counts before and after
    removal are written as side tables."""
    toks = tokens.tokenize_words(_docs(spark, folder), KEY)
    kept = tokens.remove_stop_words(toks, _stop(spark, folder))
    _write(frequency.word_counts(toks), "web-word-counts-all")
    counts = _write(frequency.word_counts(kept), "web-word-counts")
    return frequency.top_words(counts, 15)


def web_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Negative words seen at least 10 times and positive words at least 8
    times; the top 15 contributions per polarity are written beside them."""
    toks = tokens.remove_stop_words(tokens.tokenize_words(_docs(spark, folder), KEY), _stop(spark, folder))
    pol = lexicons.load_polarity_lexicon(table(spark, folder, "polarity_lexicon"))
    _write(sentiment.top_word_contributions(sentiment.word_contributions(toks, pol), 15), "web-contributions")
    neg = sentiment.frequent_sentiment_words(sentiment.negative_words(toks, pol), "negative", 10)
    pos = sentiment.frequent_sentiment_words(sentiment.positive_words(toks, pol), "positive", 8)
    return neg.unionByName(pos)


def web_bigram_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scored words right after a negator, the top 10 per negator; the top 15
    scored words after 'more' are written beside them."""
    pairs = tokens.bigram_pairs(_docs(spark, folder), KEY)
    valence = lexicons.load_valence_lexicon(table(spark, folder, "valence_lexicon"))
    modified = sentiment.modifier_sentiment(pairs, valence, "more")
    _write(sentiment.top_modifier_sentiment(modified, 15), "web-modifier-sentiment")
    return sentiment.top_negation_sentiment(sentiment.negation_sentiment(pairs, valence), 10)


def web_sentiment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative words of the articles per month of posting."""
    docs = web_corpus_table(spark, folder).select(F.trunc("date", "month").alias("month"), "text")
    polarity = lexicons.load_polarity_lexicon(table(spark, folder, "polarity_lexicon"))
    return sentiment.sentiment_by_group(docs, _stop(spark, folder), polarity, "month", "articles")


def article_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Tone of every article, as it is and with the sign of negated words flipped."""
    valence = lexicons.load_valence_lexicon(table(spark, folder, "valence_lexicon"))
    return sentiment.document_sentiment(_docs(spark, folder), valence, KEY)


def word_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Change per month of each word's share of the articles' words, stop words left out."""
    toks = tokens.tokenize_words(web_corpus_table(spark, folder).select("date", "text"), "date")
    return frequency.word_trends(tokens.remove_stop_words(toks, _stop(spark, folder)))


def web_term_report(spark: SparkSession, folder: str) -> DataFrame:
    """The three top-25 lists over articles; word and bigram TF-IDF tables
    keyed by (url, word) and (url, ngram) are written beside them."""
    lists = _web_token_lists(spark, folder)
    toks = tokens.explode_tokens(lists, KEY)
    weights = _write(frequency.tf_idf(frequency.doc_term_counts(toks, KEY), KEY), "web-tf-idf")
    grams = _write(frequency.ngram_tf_idf(tokens.token_ngrams(lists, 2, KEY), KEY), "web-bigram-tf-idf")
    return frequency.compare_top_terms(toks, weights, grams, 25, key=KEY)


def similar_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Related reading: the five other articles whose wording is most like an article's, ties kept."""
    counts = frequency.doc_term_counts_from_lists(_web_token_lists(spark, folder), KEY)
    return similarity.similar_documents(frequency.tf_idf(counts, KEY), 5, KEY)


def web_bigram_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of raw-text bigrams of non-stop words seen more than 5 times;
    edge and vertex tables are written."""
    pairs = frequency.bigram_pair_counts(_docs(spark, folder), _stop(spark, folder), KEY)
    return graphs.bigram_graph(pairs, 5).write("web-bigram-graph").edges


def _web_frequent(spark: SparkSession, folder: str) -> DataFrame:
    lists = _web_token_lists(spark, folder)
    return correlation.filter_frequent_words(tokens.explode_tokens(lists, KEY), 10)


def web_word_correlation_graph(spark: SparkSession, folder: str, words: list[str] | None = None) -> DataFrame:
    """Correlation edges above 0.05 with articles as the feature; the partner
    lists of the probe words are written beside the graph."""
    frequent = _web_frequent(spark, folder)
    probes = words or correlation.probe_words(frequent, 4)
    corr = correlation.pairwise_correlation(frequent, feature=KEY, min_corr=0.05)
    graph = graphs.correlation_graph(corr, 0.05).write("web-correlation-graph")
    partners = correlation.pairwise_correlation(frequent, feature=KEY, items=probes)
    _write(partners, "web-probe-partners")
    return graph.edges


def web_word_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 partners of four probe words, with articles as the feature.

    The probes are the most frequent words that at least one article lacks;
    a word in every article correlates with none.
    """
    counts = _write(frequency.doc_term_counts(_web_frequent(spark, folder), KEY), "web-frequent-words")
    probes = correlation.varying_words(counts, 4, feature=KEY)
    partners = correlation.pairwise_correlation(counts, feature=KEY, items=probes)
    return correlation.top_correlations(partners, probes, 5)


def _web_token_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned token arrays per article, written once per session."""
    return cached_table(
        spark,
        f"web-token-lists:{folder}",
        lambda: write_table(
            tokens.tokenize_whitespace(tokens.clean_text(_docs(spark, folder), _stop(spark, folder)), KEY),
            fresh_path(spark, "web-token-lists"),
        ),
    )


def _web_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stemmed term counts of the articles that have a term, written once per session."""

    def build() -> DataFrame:
        return _write(topics.document_term_matrix(_web_token_lists(spark, folder), True, 3, key=KEY), "web-dtm")

    dtm = cached_table(spark, f"web-dtm:{folder}", build)
    kept = topics.drop_empty_documents(_docs(spark, folder), dtm, KEY).select(KEY)
    return dtm.join(kept, KEY, "left_semi")


def web_topic_report(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Topic job over articles: stemmed matrix, empty-article drop, k-topic
    model (saved), top 10 terms per topic."""
    model = topics.fit_lda(_web_matrix(spark, folder), k=k, seed=1234, key=KEY)
    model.save(fresh_path(spark, f"web-lda-{k}"))
    return topics.top_topic_terms(model.topic_terms().drop("topics"), 10)


def web_topic_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that separate topics 1 and 2 of the articles, in a model of two
    topics and in one of 14: the 10 most skewed terms per model and direction.

    Both models' term probabilities and the top 10 terms of every topic are
    written beside it."""
    matrix = _web_matrix(spark, folder)
    found = []
    for k in (2, 14):
        beta = _write(topics.fit_lda(matrix, k=k, seed=1234, key=KEY).topic_terms().drop("topics"), f"web-topic-beta-{k}")
        _write(topics.top_topic_terms(beta, 10), f"web-topic-terms-{k}")
        ratios = topics.topic_log_ratio(topics.topic_pivot(beta, k), 1, 2, 0.001)
        top = topics.top_log_ratio(ratios, 10).join(ratios.drop("log_ratio"), "term")
        found.append(
            top.select(F.lit(k).alias("topics"), "term", "topic1", "topic2", "log_ratio", "direction", "rank")
        )
    return found[0].unionByName(found[1])


def article_topics(spark: SparkSession, folder: str, k: int = 14) -> DataFrame:
    """Share of each topic in every article with a term; the term probabilities are written beside it."""
    model = topics.fit_lda(_web_matrix(spark, folder), k=k, seed=1234, key=KEY)
    _write(model.topic_terms().drop("topics"), f"article-topic-beta-{k}")
    return model.document_topics().select(KEY, F.col("topic").cast("int").alias("topic"), F.col("gamma").alias("weight"))


def web_topic_count_selection(spark: SparkSession, folder: str) -> DataFrame:
    """How many topics the articles have: models with 2 to 20 topics, each
    metric rescaled to 0..1. The unscaled scores are written beside it."""
    scores = topics.topic_count_sweep(_web_matrix(spark, folder), range(2, 21), seed=23, key=KEY)
    return topics.normalize_topic_metrics(_write(scores, "web-topic-count-scores"))


def web_embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding job over articles: vocabulary, co-occurrence, GloVe vectors,
    nearest words and an analogy."""
    from wordloom.plans.line_queries import embedding_report

    return embedding_report(_web_token_lists(spark, folder), KEY)


# ---------------------------------------------------------------------------
# DuckDB statements

FETCH_REJECTS_SQL = """
WITH per_id AS (
  SELECT fetch_id, count(*) AS rows, max(url) AS url, max(status) AS status,
         bool_or(html IS NOT NULL) AS has_html, max(fetched_at) AS fetched_at
  FROM page_fetches GROUP BY fetch_id
),
latest AS (
  SELECT url, arg_max(fetch_id, (fetched_at, fetch_id)) AS latest FROM per_id
  WHERE status = 200 AND has_html AND contains(url, '/p/') GROUP BY url
),
kept AS (
  SELECT p.fetch_id,
         CASE WHEN NOT (p.status = 200 AND p.has_html) THEN 'failed'
              WHEN NOT contains(p.url, '/p/') THEN 'not_article'
              WHEN p.fetch_id <> l.latest THEN 'superseded' END AS reason
  FROM per_id p LEFT JOIN latest l USING (url)
)
SELECT fetch_id, 'repeat_row' AS reason, rows - 1 AS copies FROM per_id WHERE rows > 1
UNION ALL
SELECT fetch_id, reason, 1 FROM kept WHERE reason IS NOT NULL
"""
