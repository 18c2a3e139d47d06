"""Stop lists and sentiment lexicons.

Lexicons come as tables (``stop_lists``, ``polarity_lexicon``,
``valence_lexicon``) or as user files. Every loader returns distinct rows, so a
repeated entry never doubles a count in a later join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STOP_LISTS_SCHEMA = T.StructType(
    [T.StructField("list_name", T.StringType()), T.StructField("word", T.StringType())]
)
POLARITY_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("sentiment", T.StringType())]
)
VALENCE_SCHEMA = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("value", T.IntegerType())]
)

POLARITIES = ("positive", "negative")


def load_stop_words(stop_lists: DataFrame, list_name: str = "short") -> DataFrame:
    """One named stop list as distinct lower-case words (column ``word``)."""
    return (
        stop_lists.where(F.col("list_name") == list_name)
        .select(F.lower("word").alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
    )


def load_polarity_lexicon(polarity: DataFrame, sentiment: str | None = None) -> DataFrame:
    """Distinct (word, sentiment) pairs, optionally of one polarity."""
    if sentiment is not None and sentiment not in POLARITIES:
        raise ValueError(f"sentiment must be one of {POLARITIES} or None")
    df = polarity.select("word", "sentiment").where(
        F.col("word").isNotNull() & F.col("sentiment").isNotNull()
    )
    if sentiment is not None:
        df = df.where(F.col("sentiment") == sentiment)
    return df.distinct()


def load_valence_lexicon(valence: DataFrame) -> DataFrame:
    """Distinct (word, value) pairs; values run from -5 to 5."""
    return (
        valence.select("word", F.col("value").cast("int").alias("value"))
        .where(F.col("word").isNotNull() & F.col("value").isNotNull())
        .distinct()
    )


def read_stop_words_file(spark: SparkSession, path: str) -> DataFrame:
    """A stop list from a text file of one word per line, lower-cased and distinct."""
    words = spark.read.schema("word string").option("lineSep", "\n").text(path)
    return words.select(F.lower(F.trim("word")).alias("word")).where(F.col("word") != "").distinct()


def read_lexicon_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A polarity (``kind='polarity'``) or valence (``kind='valence'``) lexicon
    from a headered CSV file with the columns of the matching table."""
    schema = {"polarity": POLARITY_SCHEMA, "valence": VALENCE_SCHEMA}.get(kind)
    if schema is None:
        raise ValueError("kind must be 'polarity' or 'valence'")
    df = spark.read.schema(schema).option("header", True).csv(path)
    return load_polarity_lexicon(df) if kind == "polarity" else load_valence_lexicon(df)
