"""Word and n-gram frequencies, per-document counts and TF-IDF.

All counts are ``groupBy`` aggregates, planned as partial (map-side) plus
final hash aggregates, so a very common word costs one partial row per task,
not one shuffled row per occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.operators.tokens import bigram_pairs, remove_stop_words
from wordloom.session import bounded_broadcast, materialize, ship_package, written_broadcast


def word_counts(tokens: DataFrame, col: str = "word") -> DataFrame:
    """Occurrences of each word over the corpus: ``word, n``."""
    return tokens.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 15, col: str = "word") -> DataFrame:
    """Words ranked by count (rank = 1 + words with larger n), ties kept."""
    rank = F.rank().over(Window.orderBy(F.desc("n")))
    return counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(col, "n", "rank")


def ngram_counts(ngrams: DataFrame, col: str = "ngram") -> DataFrame:
    """Occurrences of each n-gram over the corpus: ``ngram, n``."""
    return ngrams.groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def bigram_pair_counts(docs: DataFrame, stop: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Raw-text bigrams in which neither word is a stop word: ``word1, word2, n``.

    Order matters: (a, b) and (b, a) are different rows. Both anti joins use
    the broadcast stop list and run before the aggregate.
    """
    pairs = bigram_pairs(docs, key, text)
    pairs = remove_stop_words(pairs, stop, "word1")
    pairs = remove_stop_words(pairs, stop, "word2")
    return pairs.groupBy("word1", "word2").agg(F.count(F.lit(1)).alias("n"))


def collocations(pairs: DataFrame, min_count: int = 5, min_score: float = 3.84) -> DataFrame:
    """Word pairs that follow each other more often than chance explains.

    ``pairs`` has word1, word2 and n. Adds ``expected``, the count of a pair
    whose words were independent, and ``score``, the log-likelihood ratio
    (Dunning 1993). Keeps pairs seen more than ``min_count`` times and more
    often than expected whose score is at least ``min_score`` (3.84 is the 5%
    level). Totals count all pairs, rare ones too.
    """
    pairs = materialize(pairs, "pair-counts")
    total = pairs.select(F.sum("n").cast("double")).scalar()
    firsts = pairs.groupBy("word1").agg(F.sum("n").cast("double").alias("r"))
    seconds = pairs.groupBy("word2").agg(F.sum("n").cast("double").alias("c"))
    kept = pairs.where(F.col("n") > min_count)
    kept = kept.join(written_broadcast(firsts, "first-words"), "word1").join(written_broadcast(seconds, "second-words"), "word2")
    n, r, c, rest = F.col("n"), F.col("r"), F.col("c"), F.col("total")
    cells = (
        (n, r * c),
        (r - n, r * (rest - c)),
        (c - n, (rest - r) * c),
        (rest - r - c + n, (rest - r) * (rest - c)),
    )
    parts = [F.when(seen > 0, seen * F.ln(seen * rest / by_chance)).otherwise(0.0) for seen, by_chance in cells]
    scored = kept.withColumn("total", total).select("word1", "word2", "n", (r * c / rest).alias("expected"), (2 * sum(parts)).alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= min_score))


def doc_term_counts(tokens: DataFrame, key: str = "doc_id", col: str = "word") -> DataFrame:
    """Occurrences of each term in each document: ``key, word, n``."""
    return tokens.groupBy(key, col).agg(F.count(F.lit(1)).alias("n"))


def _count_lists(batches: Iterator[pa.RecordBatch], out: str, rename: Callable[[pa.Array], pa.Array] | None) -> Iterator[pa.RecordBatch]:
    """Counts of the distinct terms of each row's array; ``rename`` gives other terms for distinct ones, null to drop one."""
    for batch in batches:
        keys, lists = batch.columns
        terms = lists.flatten()
        if rename:
            coded = terms.dictionary_encode()
            terms = rename(coded.dictionary).take(coded.indices)
        found = pa.table({"row": pc.list_parent_indices(lists), "term": terms})
        if rename:
            found = found.filter(pc.is_valid(found["term"]))
        found = found.group_by(["row", "term"], use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        for part in found.to_batches():
            totals = pc.list_value_length(lists).take(part["row"]).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [keys.take(part["row"]), part["term"], part["count_all"].cast(pa.int64()), totals], [batch.schema.names[0], out, "n", "total"]
            )


def doc_term_counts_from_lists(
    lists: DataFrame,
    key: str = "doc_id",
    col: str = "tokens",
    out: str = "word",
    rename: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Per-document term counts with totals from one array row per document:
    ``key, out, n, total``.

    A document's terms are together in its row, so they are counted there and
    nothing is shuffled. The total is the array's length. ``rename`` maps an
    array of distinct terms to the terms that are counted; those it makes null
    are left out.
    """
    rows = lists.select(key, col)
    schema = T.StructType([rows.schema[key], *(T.StructField(n, t()) for n, t in ((out, T.StringType), ("n", T.LongType), ("total", T.LongType)))])
    ship_package(lists.sparkSession)
    return rows.mapInArrow(lambda batches: _count_lists(batches, out, rename), schema)


def doc_totals(counts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Attach each document's total count: adds ``total``."""
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy(key)).cast("long"))


def tf_idf(counts: DataFrame, key: str = "doc_id", col: str = "word") -> DataFrame:
    """Unsmoothed TF-IDF of each term in each document.

    ``tf = n / total``, ``idf = ln(N / df)`` with N the number of documents
    with at least one term and df the documents containing the term. N is a
    scalar subquery; document frequencies are one aggregate with a row per
    term, broadcast behind a row-count check, so the document-term table is
    never shuffled by term and a term found in most documents stays spread
    over all tasks. Past the bound the join shuffles and AQE splits the
    partition of such a term. The counts are written once for these three uses.
    """
    counts = materialize(counts, "term-counts")
    with_totals = counts if "total" in counts.columns else doc_totals(counts, key)
    n_docs = counts.select(F.count_distinct(key)).scalar()
    dfs = counts.groupBy(col).agg(F.count(F.lit(1)).alias("_df"))
    return (
        with_totals.join(written_broadcast(dfs, "document-frequencies"), col)
        .withColumn("tf", F.col("n") / F.col("total"))
        .withColumn("idf", F.ln(n_docs / F.col("_df")))
        .withColumn("tf_idf", F.col("tf") * F.col("idf"))
        .select(key, col, "n", *(["total"] if "total" in counts.columns else []), "tf", "idf", "tf_idf")
    )


def ngram_tf_idf(ngrams: DataFrame, key: str = "doc_id") -> DataFrame:
    """TF-IDF of n-grams per document: ``key, ngram, n, tf, idf, tf_idf``."""
    counts = doc_term_counts(ngrams, key, "ngram")
    return tf_idf(counts, key, "ngram").select(key, "ngram", "n", "tf", "idf", "tf_idf")


def key_terms(tokens: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` words most characteristic of each group: ``key, rank, word, n, tf_idf``.

    All tokens of one ``key`` count as one text. Words found in every group
    weigh nothing and drop out. Weights that agree to a relative 1e-9 are
    ordered by word. The per-group counts are written once; totals are one row
    per group.
    """
    counts = materialize(doc_term_counts(tokens, key), "group-words")
    totals = counts.groupBy(key).agg(F.sum("n").alias("total"))
    weights = tf_idf(counts.join(written_broadcast(totals, "group-totals"), key), key).where(F.col("tf_idf") > 0)
    order = Window.partitionBy(key).orderBy(F.desc(F.round(F.ln("tf_idf"), 9)), "word")
    return (
        weights.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(key, "rank", "word", "n", "tf_idf")
    )


def word_trends(tokens: DataFrame, date: str = "date", min_count: int = 10, col: str = "word") -> DataFrame:
    """Words that are used more and more, or less and less: ``word, n, slope``.

    ``slope`` is that of the least-squares line through a word's share of all
    tokens of a month, over the months with tokens; it is the change of share
    per calendar month, NULL if there is only one month. Tokens without a date
    don't count. Words seen fewer than ``min_count`` times are left out.

    Tokens are added up per month and word first. Months in which a word is
    missing add nothing to its slope, so no row is made for them.
    """
    month = (F.year(date) * 12 + F.month(date)).alias("month")
    counts = tokens.where(F.col(date).isNotNull()).groupBy(month, col).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "month-words")
    totals = materialize(counts.groupBy("month").agg(F.sum("n").alias("total")), "months")
    middle, spread = totals.agg(F.avg("month"), F.count("*") * F.var_pop("month")).first()
    away = (F.col("month") - F.lit(middle)) / F.lit(spread or None)
    rows = counts.join(bounded_broadcast(totals), "month")
    found = rows.groupBy(col).agg(F.sum("n").alias("n"), F.sum(away * F.col("n") / F.col("total")).alias("slope"))
    return found.where(F.col("n") >= min_count)


def compare_top_terms(
    tokens: DataFrame,
    weights: DataFrame,
    ngram_weights: DataFrame,
    k: int = 25,
    key: str = "doc_id",
) -> DataFrame:
    """Three top-k lists side by side: ``kind, rank, term``.

    ``token``: the first k cleaned tokens in (key, pos) order. ``word``: the
    distinct words among the k highest TF-IDF rows (ties by word, then key),
    each at its best position, so fewer than k rows may remain. ``bigram``:
    the k highest bigram TF-IDF rows (ties by bigram, then key). Each cut is a
    top-k (TakeOrderedAndProject), never a full sort.
    """
    def numbered(df: DataFrame, order: list, term: str) -> DataFrame:
        top = df.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
            "rank", F.col(term).alias("term")
        )

    first_tokens = numbered(tokens, [key, "pos"], "word").withColumn("kind", F.lit("token"))
    top_rows = numbered(weights, [F.desc("tf_idf"), "word", key], "word")
    words = top_rows.groupBy("term").agg(F.min("rank").alias("rank")).withColumn("kind", F.lit("word"))
    bigrams = numbered(ngram_weights, [F.desc("tf_idf"), "ngram", key], "ngram").withColumn(
        "kind", F.lit("bigram")
    )
    return (
        first_tokens.unionByName(words).unionByName(bigrams).select("kind", F.col("rank").cast("int"), "term")
    )
