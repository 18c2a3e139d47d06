"""Stemming, document-term matrices, topic tables and topic-count metrics.

Metric definitions: Cao et al. (2009) mean cosine between topics; Arun et al.
(2010) divergence between the singular values of the topic-term matrix and
the topic mass over documents; Deveaud et al. (2014) mean symmetric
divergence between topics. Only k x k summaries of a model reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from wordloom.functions.stemmer import stem
from wordloom.operators.frequency import doc_term_counts_from_lists
from wordloom.operators.topic_models import TopicModels, fit_topic_models
from wordloom.session import collect_bounded, ship_package, written_broadcast

METRIC_GOALS = {
    "CaoJuan2009": "minimize",
    "Arun2010": "minimize",
    "Deveaud2014": "maximize",
    "log_likelihood": "maximize",
}


@lru_cache(maxsize=1 << 20)
def _cached_stem(word: str) -> str:
    return stem(word)


@pandas_udf(T.StringType())
def _stem_words(words: pd.Series) -> pd.Series:
    return words.map(_cached_stem)


def stem_tokens(tokens: DataFrame, key: str = "doc_id", col: str = "word") -> DataFrame:
    """Distinct (key, word) pairs with the word's Porter2 stem: ``key, word, stem``.

    ``tokens`` has a row for each token, or one for each document with an
    array ``tokens``; arrays need no shuffle. Tasks remember stems.
    """
    ship_package(tokens.sparkSession)
    if "tokens" in tokens.columns:
        pairs = doc_term_counts_from_lists(tokens, key, out=col)
    else:
        pairs = tokens.select(key, col).distinct()
    return pairs.select(key, col, _stem_words(F.col(col)).alias("stem"))


def document_term_matrix(tokens: DataFrame, stem_terms: bool = True, min_len: int = 3, key: str = "doc_id") -> DataFrame:
    """Per-document counts of (stemmed) terms of at least ``min_len`` code
    points: ``key, term, n``.

    ``tokens`` has a row for each token (``word``), or one for each document
    with an array ``tokens``; arrays need no shuffle.
    """
    if "tokens" in tokens.columns:
        def terms_of(words: pa.Array) -> pa.Array:
            terms = pa.array([w and _cached_stem(w) for w in words.to_pylist()], pa.string()) if stem_terms else words
            return pc.if_else(pc.greater_equal(pc.utf8_length(terms), min_len), terms, None)

        return doc_term_counts_from_lists(tokens, key, out="term", rename=terms_of).select(key, "term", "n")
    counts = tokens.groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))
    if stem_terms:
        ship_package(tokens.sparkSession)
        words = counts.select("word").distinct()
        stems = words.select("word", _stem_words(F.col("word")).alias("term"))
        counts = counts.join(written_broadcast(stems, "stems"), "word")
    else:
        counts = counts.withColumn("term", F.col("word"))
    kept = counts.where(F.char_length("term") >= min_len)
    return kept.groupBy(key, "term").agg(F.sum("n").cast("long").alias("n"))


def drop_empty_documents(docs: DataFrame, dtm: DataFrame, key: str = "doc_id") -> DataFrame:
    """Documents with at least one row in the matrix, unchanged."""
    return docs.join(dtm.select(key).distinct(), key, "left_semi")


def fit_lda(dtm: DataFrame, k: int = 2, seed: int = 1234, max_iter: int = 10, key: str = "doc_id") -> TopicModels:
    """Fit a k-topic LDA model to all documents of a document-term matrix."""
    return fit_topic_models(dtm, [k], seed, max_iter, key)


def top_topic_terms(beta: DataFrame, top: int = 10) -> DataFrame:
    """The top terms of each topic by beta, ties kept: adds ``rank``."""
    rank = F.rank().over(Window.partitionBy("topic").orderBy(F.desc("beta")))
    return beta.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).select("topic", "term", "beta", "rank")


def topic_pivot(beta: DataFrame, k: int) -> DataFrame:
    """One row per term with columns ``topic1 .. topicK`` (NULL when absent)."""
    wide = beta.groupBy("term").pivot("topic", list(range(1, k + 1))).agg(F.first("beta"))
    return wide.select("term", *[F.col(str(t)).alias(f"topic{t}") for t in range(1, k + 1)])


def topic_log_ratio(wide: DataFrame, a: int = 1, b: int = 2, min_beta: float = 0.001) -> DataFrame:
    """log2(beta_b / beta_a) for terms with beta above ``min_beta`` in either topic."""
    ca, cb = F.col(f"topic{a}"), F.col(f"topic{b}")
    ratio = F.when((ca > 0) & cb.isNotNull(), F.log2(F.try_divide(cb, ca)))
    return wide.where((ca > min_beta) | (cb > min_beta)).select(
        "term", ca.alias(f"topic{a}"), cb.alias(f"topic{b}"), ratio.alias("log_ratio")
    )


def top_log_ratio(ratios: DataFrame, k: int = 10) -> DataFrame:
    """Top k terms by |log_ratio| on each side of zero, ties kept."""
    direction = F.col("log_ratio") > 0
    rank = F.rank().over(Window.partitionBy("direction").orderBy(F.desc(F.abs(F.col("log_ratio")))))
    return (
        ratios.where(F.col("log_ratio").isNotNull())
        .withColumn("direction", direction)
        .withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= k)
        .select("term", "log_ratio", "direction", "rank")
    )


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matrices of ``topic_matrices`` over the terms of a task, one row per topic count."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        topics = batch["topics"].to_numpy()
        for k in np.unique(topics).tolist():
            b = batch["betas"].filter(pa.array(topics == k)).flatten().to_numpy().reshape(-1, k)
            logs = np.log(np.where(b > 0, b, 1))
            own = (b * logs).T @ (b > 0).astype(float)
            cross = b.T @ logs
            sums[k] = sums.get(k, 0) + np.stack([b.T @ b, own + own.T - cross - cross.T])
    for k, (g, d) in sums.items():
        columns = [pa.array([k], pa.int32()), pa.array([g.ravel().tolist()]), pa.array([d.ravel().tolist()])]
        yield pa.RecordBatch.from_arrays(columns, ["topics", "g", "d"])


Matrices = dict[int, tuple[np.ndarray, np.ndarray]]


def term_vectors(beta: DataFrame) -> DataFrame:
    """Each term's betas of a model in one array, in topic order: ``topics, term, betas``."""
    every = F.array_sort(F.collect_list(F.struct("topic", "beta")))
    return beta.groupBy("topics", "term").agg(F.transform(every, lambda t: t["beta"]).alias("betas"))


def topic_matrices(beta: DataFrame) -> Matrices:
    """Per topic count k, the k x k matrices G = B B^T and
    D[i, j] = sum_w (B_iw - B_jw) ln(B_iw / B_jw) (terms with a zero beta in
    either topic add nothing).

    ``beta`` has a row for each topic and term, or the arrays of
    ``term_vectors``, which need no shuffle. Every task adds up matrix products
    over its terms, and only k x k sums reach the driver.
    """
    per_term = beta if "betas" in beta.columns else term_vectors(beta)
    parts = per_term.select(F.col("topics").cast("int"), "betas").mapInArrow(_products, "topics int, g array<double>, d array<double>")
    sums = parts.groupBy("topics").agg(
        Summarizer.sum(array_to_vector("g")).alias("g"), Summarizer.sum(array_to_vector("d")).alias("d")
    )
    out = {}
    for r in collect_bounded(sums, 10_000, "topic counts"):
        k = int(r["topics"])
        out[k] = (r["g"].toArray().reshape(k, k), r["d"].toArray().reshape(k, k))
    return out


def _scores(values: dict[int, float | None], spark) -> DataFrame:
    return spark.createDataFrame(sorted(values.items()), "topics int, score double")


def topic_cao_juan(beta: DataFrame, matrices: Matrices | None = None) -> DataFrame:
    """Mean cosine between topic term distributions per topic count: ``topics, score``.

    ``beta`` has columns ``topics`` (the model's k), ``topic``, ``term``, ``beta``.
    Metrics of the same models can share their ``topic_matrices``.
    """
    scores = {}
    for k, (g, _) in (matrices or topic_matrices(beta)).items():
        norms = np.sqrt(np.diag(g))
        pairs = [g[i, j] / (norms[i] * norms[j]) for i in range(k) for j in range(i + 1, k) if norms[i] * norms[j] > 0]
        scores[k] = float(np.mean(pairs)) if pairs else None
    return _scores(scores, beta.sparkSession)


def topic_deveaud(beta: DataFrame, matrices: Matrices | None = None) -> DataFrame:
    """Mean symmetric divergence between topics per topic count: ``topics, score``."""
    scores = {}
    for k, (_, d) in (matrices or topic_matrices(beta)).items():
        total = sum(0.5 * d[i, j] for i in range(k) for j in range(i + 1, k))
        scores[k] = float(total / (k * (k - 1))) if k > 1 else None
    return _scores(scores, beta.sparkSession)


def _arun(g: np.ndarray, c2: np.ndarray) -> float | None:
    c1 = np.sqrt(np.clip(np.sort(np.linalg.eigvalsh(g))[::-1], 0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = (c1 - c2) * np.log(c1 / c2)
    return float(np.sum(terms)) if np.all(np.isfinite(terms)) else None


def topic_mass(doc_topics: DataFrame) -> dict[int, np.ndarray]:
    """Per topic count, c2 = (sum_d L_d gamma_d) / max_d L_d in topic order."""
    kept = doc_topics.where(F.col("length") > 0)
    max_len = kept.groupBy("topics").agg(F.max("length").alias("max_len"))
    mass = kept.groupBy("topics", "topic").agg(F.sum(F.col("length") * F.col("gamma")).alias("m"))
    mass = mass.join(max_len, "topics").select("topics", "topic", (F.col("m") / F.col("max_len")).alias("c2"))
    out: dict[int, np.ndarray] = {}
    for r in collect_bounded(mass, 100_000, "topic mass entries"):
        k = int(r["topics"])
        out.setdefault(k, np.zeros(k))[r["topic"] - 1] = r["c2"]
    return out


def topic_arun(beta: DataFrame, doc_topics: DataFrame, matrices: Matrices | None = None) -> DataFrame:
    """Arun et al. divergence per topic count: ``topics, score``.

    ``doc_topics`` has ``topics``, a document key, ``topic``, ``gamma`` and
    ``length``. c1: singular values of the k x V matrix (square roots of the
    eigenvalues of its k x k Gram matrix), descending; c2: length-weighted
    topic mass divided by the largest length, in topic order.
    """
    mats = matrices or topic_matrices(beta)
    mass = topic_mass(doc_topics)
    scores = {k: _arun(g, mass.get(k, np.zeros(k))) for k, (g, _) in mats.items()}
    return _scores(scores, beta.sparkSession)


def normalize_topic_metrics(scores: DataFrame) -> DataFrame:
    """Rescale each metric to 0..1 over topic counts: ``topics, metric, value, goal``.

    ``scores`` has ``topics``, ``metric`` and ``score``; a metric whose scores
    are all equal gives NULL.
    """
    w = Window.partitionBy("metric")
    lo, hi = F.min("score").over(w), F.max("score").over(w)
    goal = F.create_map(*[F.lit(x) for kv in METRIC_GOALS.items() for x in kv])
    return scores.select(
        F.col("topics").cast("int"),
        "metric",
        F.try_divide(F.col("score") - lo, F.when(hi > lo, hi - lo)).alias("value"),
        F.element_at(goal, F.col("metric")).alias("goal"),
    )


def score_models(beta: DataFrame, gamma: DataFrame, likelihoods: DataFrame) -> DataFrame:
    """All selection metrics of some models: ``topics, log_likelihood, cao_juan, arun, deveaud``.

    ``beta`` is as for ``topic_matrices``, ``gamma`` as for ``topic_arun``, and
    ``likelihoods`` has topics and log_likelihood. The metrics share one pass over the betas.
    """
    matrices = topic_matrices(beta)
    scores = likelihoods
    for name, found in (
        ("cao_juan", topic_cao_juan(beta, matrices)),
        ("arun", topic_arun(beta, gamma, matrices)),
        ("deveaud", topic_deveaud(beta, matrices)),
    ):
        scores = scores.join(found.withColumnRenamed("score", name), "topics")
    return scores.select("topics", "log_likelihood", "cao_juan", "arun", "deveaud")


def topic_count_sweep(dtm: DataFrame, ks=range(2, 21), seed: int = 23, key: str = "doc_id", max_iter: int = 10) -> DataFrame:
    """Fit one LDA model per topic count and score it: ``topics, metric, score``.

    Metrics: ``log_likelihood``, CaoJuan2009, Arun2010 and Deveaud2014. All
    models are trained in the same passes over the matrix.
    """
    models = fit_topic_models(dtm, list(ks), seed, max_iter, key)
    fits = dtm.sparkSession.createDataFrame(list(models.fits.items()), "topics int, log_likelihood double")
    scores = score_models(models.term_vectors(), models.document_topics(), fits)
    names = {"cao_juan": "CaoJuan2009", "arun": "Arun2010", "deveaud": "Deveaud2014"}
    return scores.withColumnsRenamed(names).unpivot("topics", ["log_likelihood", *names.values()], "metric", "score")
