"""Input tables of a folder of Parquet tables, and the shared corpus tables.

A data team builds the line corpus and the web corpus once and every analysis
reads them. ``line_inputs`` and ``web_inputs`` do that per session and
folder: the first call writes the corpus table to the shared work folder, and
later calls read the written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordloom.sources import lexicons, lines

# Partitions for the per-document work. The corpus tables are written with
# enough files that tokenizing spreads over the cluster.
_corpus_tables: dict[tuple[str, str], DataFrame] = {}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class LineInputs:
    """The line corpus and the lexicons of one folder of tables."""

    spark: SparkSession
    folder: str

    @property
    def text_lines(self) -> DataFrame:
        return lines.read_text_lines(self.spark, f"{self.folder.rstrip('/')}/text_lines.parquet")

    @property
    def corpus(self) -> DataFrame:
        key = (self.spark.sparkContext.applicationId, f"lines:{self.folder}")
        if key not in _corpus_tables:
            _corpus_tables[key] = lines.write_line_corpus(self.text_lines)
        return _corpus_tables[key]

    @property
    def docs(self) -> DataFrame:
        return lines.documents(self.corpus)

    def stop(self, list_name: str = "short") -> DataFrame:
        return lexicons.load_stop_words(table(self.spark, self.folder, "stop_lists"), list_name)

    @property
    def polarity(self) -> DataFrame:
        return lexicons.load_polarity_lexicon(table(self.spark, self.folder, "polarity_lexicon"))

    @property
    def valence(self) -> DataFrame:
        return lexicons.load_valence_lexicon(table(self.spark, self.folder, "valence_lexicon"))


def line_inputs(spark: SparkSession, folder: str) -> LineInputs:
    """Line corpus inputs of a folder of tables."""
    return LineInputs(spark, folder)


def cached_table(spark: SparkSession, key: str, build) -> DataFrame:
    """Build a written table once per session and key."""
    full_key = (spark.sparkContext.applicationId, key)
    if full_key not in _corpus_tables:
        _corpus_tables[full_key] = build()
    return _corpus_tables[full_key]
