"""Streaming ingest and running counts over delivered text lines.

Deliveries of ``text_lines`` arrive as Parquet files in a folder, in any
order, with late rows and repeated deliveries. Each job reads the folder as a
Structured Streaming source with the explicit ``text_lines`` schema and drops
null and blank lines. Progress is checkpointed, so a stopped job resumes where
it left off. There is no watermark, so no row is ever dropped for being late.

Sinks:

- the corpus table takes the lines whose key it doesn't hold yet. The table
  itself says what has arrived, so a replay, even with a new checkpoint or after
  a half-written batch, adds only what is missing,
- running counts drop repeated line keys with streaming de-duplication, whose
  state lives in the checkpoint (for many keys, set
  ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider).
  They are written per micro-batch in update mode to
  ``<sink>/batch_id=<n>``; a word's current count is its row of the latest
  batch, which ``read_running_counts`` selects. A replayed batch writes the
  same rows again, so replays never change the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import is_blank
from wordloom.operators.frequency import word_counts
from wordloom.operators.tokens import remove_stop_words, tokenize_words
from wordloom.session import bounded_broadcast
from wordloom.sources.lines import TEXT_LINES_SCHEMA


def delivered_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines with non-blank text as a stream; a line key may repeat."""
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).where(~is_blank(F.col("text")))


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines as a stream: distinct line keys with non-blank text."""
    return delivered_lines(spark, source, max_files_per_trigger).dropDuplicates(["line_key"])


def run_stream(writer, available_now: bool):
    """Start a stream; with ``available_now``, process what has been delivered and stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def add_missing_lines(batch: DataFrame, table: str) -> None:
    """Append the lines of ``batch`` whose line_key the table at ``table`` lacks.

    Only the table's key column is read, and only keys that the batch holds
    too are matched with it. A null key counts as one key.
    """
    batch = batch.dropDuplicates(["line_key"]).persist()
    try:
        keys = bounded_broadcast(batch.select(F.col("line_key").alias("_new")))
        stored = batch.sparkSession.read.schema(TEXT_LINES_SCHEMA).parquet(table).select(F.col("line_key").alias("_stored"))
        stored = stored.join(keys, F.col("_stored").eqNullSafe(F.col("_new")), "left_semi")
        missing = batch.join(stored, F.col("line_key").eqNullSafe(F.col("_stored")), "left_anti")
        missing.write.mode("append").parquet(table)
    finally:
        batch.unpersist()


def ingest_line_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Add each new distinct, non-blank line to the corpus table at ``table``.

    With ``available_now`` the query processes everything delivered so far
    and stops; otherwise it keeps running and the caller manages it. One query
    at a time may write to a table.
    """
    spark.createDataFrame([], TEXT_LINES_SCHEMA).write.mode("ignore").parquet(table)
    writer = (
        delivered_lines(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: add_missing_lines(batch, table))
    )
    return run_stream(writer, available_now)


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(target)

    return write


def _counts_query(counts: DataFrame, sink: str, checkpoint: str, available_now: bool):
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
    )
    return run_stream(writer, available_now)


def word_counts_stream(
    spark: SparkSession,
    source: str,
    stop: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Running word counts (stop words removed), each line key counted once."""
    toks = remove_stop_words(tokenize_words(line_stream(spark, source, max_files_per_trigger), key="line_key"), stop)
    return _counts_query(word_counts(toks), sink, checkpoint, available_now)


def sentiment_stream(
    spark: SparkSession,
    source: str,
    stop: DataFrame,
    polarity: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Running per-polarity word contributions, each line key counted once.

    Tokens are joined to the static lexicon (broadcast within a size check)
    before the streaming aggregate, so the state holds one count per (word,
    sentiment).
    """
    toks = remove_stop_words(tokenize_words(line_stream(spark, source, max_files_per_trigger), key="line_key"), stop)
    lexicon = bounded_broadcast(polarity.select("word", "sentiment").distinct())
    counts = toks.join(lexicon, "word").groupBy("word", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    return _counts_query(counts, sink, checkpoint, available_now)


def read_running_counts(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """Current counts from a running-count sink: each key's row of its latest batch."""
    batches = spark.read.schema(f"{schema}, batch_id long").option("basePath", sink).parquet(f"{sink}/batch_id=*/attempt=*")
    value_cols = [c.strip().split(" ")[0] for c in schema.split(",") if c.strip().split(" ")[0] not in keys]
    latest = batches.groupBy(*keys).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in value_cols]
    )
    return latest
