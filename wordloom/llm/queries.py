"""Complete jobs of the training-data operators over a folder of Parquet tables.

Each function takes the session and the folder, applies its operator to the
whole table and returns one row per document, pair or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import (
    bpe,
    credentials,
    decontamination,
    jaccard,
    language,
    licenses,
    markov,
    quality,
    rendering,
    sharding,
    topk,
)
from wordloom.llm.text import hash_remainder, read_ranks
from wordloom.plans.tables import table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str = MULTILINGUAL_RANKS) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", hash_remainder("doc_id", 5) == 0)
    model = language.train(docs.where("NOT held_out"), language.short_pieces(read_ranks(tokenizer_file())))
    return language.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    vocabulary = bpe.Vocabulary(read_ranks(tokenizer_file()))
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return digests(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))


def digests(tokens: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of rows of doc_id, token_ids and decoded."""
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document; shard sizes differ by one row at most."""
    placed = sharding.assign(table(spark, folder, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "moved",
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(table(spark, folder, "documents")).drop("spans")


def with_trust(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with a column ``trusted``: labelled as good and not toxic.

    The labelled identifiers go to every task while their number allows it, so
    that the texts stay where they are.
    """
    good = table(spark, folder, "labels").where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL")
    good = session.bounded_broadcast(good.select("doc_id", F.lit(True).alias("trusted")).distinct())
    return docs.join(good, "doc_id", "left")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document and whether it is within its language's threshold."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.classify(with_trust(spark, docs, folder), F.col("trusted"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and its number of links."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows of highest inner product for every fiftieth vector."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    return markov.score(table(spark, folder, "documents"), hash_remainder("doc_id", 7) == 2)


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also in an edited form."""
    return decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return rendering.extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))


BASE_SECRETS = ("assign", "access", "hex")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in every document: counts, places and a digest of the places of basic kinds."""
    found = credentials.scan(table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, BASE_SECRETS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
