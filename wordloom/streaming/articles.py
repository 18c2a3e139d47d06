"""Term weights of web articles, kept current while page fetches stream in.

``update_term_weights`` takes a batch of fetches into a folder of three tables:

- ``articles``: the word counts of each article version that was the latest
  when it arrived. An article's current version is the one fetched last.
- ``frequencies``: how each batch changed the number of articles with a word:
  a new version adds its words and takes away those of the version it
  replaces. The row without a word counts the articles that have words.
- ``batches``: the batches whose rows are complete. Rows of a batch that failed
  half-way are never read.

What a fetch changes depends only on what the tables hold already, so fetches
that come late, twice or again after a restart change nothing, with or without
the stream's checkpoint. A batch reads the word counts only of the articles it
replaces, and parses only the pages that it adds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.tokens import clean_text, tokenize_whitespace
from wordloom.session import bounded_broadcast, materialize, written_broadcast
from wordloom.sources import web
from wordloom.streaming.lines import run_stream

ARTICLES = "url string, fetched_at timestamp, fetch_id long, total long, words array<struct<word string, n long>>"
FREQUENCIES = "word string, change long"
VERSION = ("fetched_at", "fetch_id")  # the larger pair is the later fetch


def _complete(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    """The rows of complete batches of one of the tables."""
    rows = spark.read.schema(f"{schema}, batch string").parquet(f"{table}/{name}")
    return rows.join(F.broadcast(spark.read.schema("batch string").parquet(f"{table}/batches")), "batch", "left_semi")


def _counted_words(articles: DataFrame, stop: DataFrame) -> DataFrame:
    """Each article with its distinct words and their counts."""
    lists = tokenize_whitespace(clean_text(articles, stop), "fetch_id")
    words = lists.select("fetch_id", F.explode("tokens").alias("word")).groupBy("fetch_id", "word").agg(F.count("*").alias("n"))
    words = words.groupBy("fetch_id").agg(F.sum("n").alias("total"), F.collect_list(F.struct("word", "n")).alias("words"))
    return articles.join(words, "fetch_id", "left").select(
        "url", "fetched_at", "fetch_id", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("words", F.array()).alias("words")
    )


def _changes(articles: DataFrame, sign: int) -> DataFrame:
    """One row for each word of an article, and one without a word for the article itself."""
    words = F.concat(F.array(F.lit(None).cast("string")), F.col("words.word"))
    return articles.where("total > 0").select(F.explode(words).alias("word"), F.lit(sign).alias("change"))


def update_term_weights(batch: DataFrame, sites: DataFrame, stop: DataFrame, table: str) -> None:
    """Take a batch of page fetches into the tables at ``table``. One batch at a time may do so."""
    spark = batch.sparkSession
    for name, schema in (("articles", ARTICLES), ("frequencies", FREQUENCIES)):
        spark.createDataFrame([], f"{schema}, batch string").write.mode("ignore").partitionBy("batch").parquet(f"{table}/{name}")
    spark.createDataFrame([], "batch string").write.mode("ignore").parquet(f"{table}/batches")
    held = _complete(spark, table, "articles", ARTICLES)

    pages = web.articles(batch).select("url", "fetched_at", "fetch_id")
    latest = materialize(pages.groupBy("url").agg(F.max(F.struct(*VERSION)).alias("new")), "latest-fetches")
    known = held.join(bounded_broadcast(latest.select("url")), "url", "left_semi").groupBy("url").agg(F.max(F.struct(*VERSION)).alias("old"))
    newer = latest.join(known, "url", "left").where("old IS NULL OR new > old")
    newer = materialize(newer.select("url", "new.fetch_id", F.col("old.fetch_id").alias("replaced")), "newer-fetches")
    if newer.isEmpty():
        return

    name = uuid.uuid4().hex
    chosen = batch.join(bounded_broadcast(newer.select("url", "fetch_id")), ["url", "fetch_id"], "left_semi")
    added = _counted_words(materialize(web.web_corpus_rows(chosen, sites), "new-articles"), stop)
    added.write.parquet(f"{table}/articles/batch={name}")
    added = spark.read.schema(ARTICLES).parquet(f"{table}/articles/batch={name}")
    replaced = bounded_broadcast(newer.where("replaced IS NOT NULL").select("url", F.col("replaced").alias("fetch_id")))
    changes = _changes(added, 1).unionByName(_changes(held.join(replaced, ["url", "fetch_id"], "left_semi"), -1))
    changes = changes.groupBy("word").agg(F.sum("change").alias("change")).where("change != 0")
    changes.write.parquet(f"{table}/frequencies/batch={name}")
    spark.createDataFrame([(name,)], "batch string").coalesce(1).write.mode("append").parquet(f"{table}/batches")


def read_term_weights(spark: SparkSession, table: str) -> DataFrame:
    """Current TF-IDF of each article's words: ``url, word, n, tf, idf, tf_idf``."""
    held = _complete(spark, table, "articles", ARTICLES)
    current = held.groupBy("url").agg(F.max(F.struct(*VERSION)).alias("latest")).select("url", "latest.*")
    words = held.join(current, ["url", "fetched_at", "fetch_id"], "left_semi").select("url", "total", F.inline("words"))
    changes = _complete(spark, table, "frequencies", FREQUENCIES)
    frequencies = changes.groupBy("word").agg(F.sum("change").alias("articles")).where("articles > 0")
    articles = changes.where("word IS NULL").select(F.sum("change")).scalar()
    tf, idf = F.col("n") / F.col("total"), F.ln(articles / F.col("articles"))
    weighed = words.join(written_broadcast(frequencies, "article-frequencies"), "word")
    return weighed.select("url", "word", "n", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tf_idf"))


def term_weights_stream(
    spark: SparkSession,
    source: str,
    sites: DataFrame,
    stop: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the term weights at ``table`` current with the page fetches delivered to the folder ``source``."""
    reader = spark.readStream.schema(web.PAGE_FETCHES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: update_term_weights(batch, sites, stop, table))
    )
    return run_stream(writer, available_now)
