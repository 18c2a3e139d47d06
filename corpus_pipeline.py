"""From raw documents to token sequences: the stages of a training corpus.

Each stage takes the session, the documents that the one before it kept and the
folder of tables. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import bpe, decontamination, jaccard, language, quality, queries
from wordloom.llm import text as texts
from wordloom.plans.tables import table

LEAST_SCORE = 0.3  # texts whose best language has a smaller share than this could be in any
LEAST_FIT = 0.005  # part of a language's labelled texts that fit it worse than a text must


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in one of the corpus's languages.

    A text must fit its language about as well as the texts labelled with it,
    so that those in a language without labels go.
    """
    pieces = language.short_pieces(texts.read_ranks(queries.tokenizer_file()))
    model = language.train(docs, pieces)
    row = texts.free_name(docs, "row")
    numbered = texts.numbered(docs, row)
    scored = language.predict(numbered.select(row, "lang", "text"), model, "found", "score", "fit").drop("text")
    scored = session.materialize(scored, "language-scores")
    limits = scored.where("lang = found").groupBy("found").agg(F.percentile_approx("fit", LEAST_FIT, 10_000).alias("least"))
    fits = F.coalesce(F.col("fit") >= F.col("least"), F.lit(True))
    known = (F.col("found") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE) & fits
    judged = scored.join(F.broadcast(limits), "found", "left")
    return _without(numbered, row, judged.where(~known)).select(docs.columns)


def _without(numbered: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """Rows of ``numbered`` whose number isn't in ``dropped``, less the number."""
    gone = session.materialize(dropped.select(row).distinct(), "dropped-rows")
    return numbered.join(session.bounded_broadcast(gone), row, "left_anti").drop(row)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that read like the trusted ones of their language."""
    row = texts.free_name(docs, "row")
    numbered = texts.numbered(docs, row)
    trusted = queries.with_trust(spark, numbered.select(row, "doc_id", "text", "lang"), folder)
    scored = quality.classify(trusted, F.col("trusted"), id_column=row)
    return _without(numbered, row, scored.where("NOT keep")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    row = texts.free_name(docs, "row")
    numbered = texts.numbered(docs, row)
    groups = jaccard.near_duplicates(numbered, id_column=row)
    return _without(numbered, row, groups.where(F.col(row) != F.col("class_id"))).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    row = texts.free_name(docs, "row")
    numbered = texts.numbered(docs, row)
    copies = decontamination.contaminated(numbered, table(spark, folder, "benchmark"), id_column=row)
    return _without(numbered, row, copies).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with its identifier, language and source."""
    vocabulary = bpe.Vocabulary(texts.read_ranks(queries.tokenizer_file()))
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = session.materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
