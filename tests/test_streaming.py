"""Streaming jobs survive a stop, a restart and repeated deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from wordloom.sources.lines import TEXT_LINES_SCHEMA
from wordloom.streaming import lines as stream


def _rows(keys, text_of):
    base = dt.datetime(2024, 1, 1)
    return [(k, "/f.txt", k, text_of(k), base + dt.timedelta(minutes=k)) for k in keys]


def test_word_counts_after_restart_and_redelivery(spark):
    work = tempfile.mkdtemp(prefix="stream-test-", dir=os.environ.get("TMPDIR", "/tmp"))
    source, sink, ck = (os.path.join(work, n) for n in ("in", "sink", "ck"))

    def text(k):
        return None if k == 3 else ("   " if k == 4 else f"Good cat {k % 2} the")

    stop = spark.createDataFrame([("the",)], "word string")
    spark.createDataFrame(_rows([1, 2, 3, 4], text), TEXT_LINES_SCHEMA).write.parquet(source)
    stream.word_counts_stream(spark, source, stop, sink, ck)
    # Second round: late rows (older times), new rows, and a second delivery of 1 and 2.
    late = _rows([5, 6], text)
    late = [(k, p, n, t, ts - dt.timedelta(days=3)) for k, p, n, t, ts in late]
    again = _rows([1, 2, 7], text) + late
    spark.createDataFrame(again, TEXT_LINES_SCHEMA).write.mode("append").parquet(source)
    stream.word_counts_stream(spark, source, stop, sink, ck)
    stream.word_counts_stream(spark, source, stop, sink, ck)
    got = {r["word"]: r["n"] for r in stream.read_running_counts(spark, sink, ["word"], "word string, n long").collect()}
    assert got == {"good": 5, "cat": 5, "0": 2, "1": 3}


def test_ingest_keeps_each_key_once(spark):
    work = tempfile.mkdtemp(prefix="stream-test-", dir=os.environ.get("TMPDIR", "/tmp"))
    source, table, ck = (os.path.join(work, n) for n in ("in", "table", "ck"))
    spark.createDataFrame(_rows([1, 2], lambda k: f"line {k}"), TEXT_LINES_SCHEMA).write.parquet(source)
    stream.ingest_line_stream(spark, source, table, ck)
    spark.createDataFrame(_rows([2, 3], lambda k: f"line {k}"), TEXT_LINES_SCHEMA).write.mode("append").parquet(source)
    stream.ingest_line_stream(spark, source, table, ck)
    assert sorted(r["line_key"] for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_a_replay_without_its_checkpoint_adds_only_missing_lines(spark, tmp_path):
    source, table = str(tmp_path / "in"), str(tmp_path / "table")
    first = [*_rows([1, 2], lambda k: f"line {k}"), (None, "/f.txt", 9, "no key", None)]
    spark.createDataFrame(first, TEXT_LINES_SCHEMA).write.parquet(source)
    stream.ingest_line_stream(spark, source, table, str(tmp_path / "checkpoint"))
    spark.createDataFrame(_rows([2, 3, 3, 4], lambda k: f"line {k}" if k < 4 else " "), TEXT_LINES_SCHEMA).write.mode(
        "append"
    ).parquet(source)
    stream.ingest_line_stream(spark, source, table, str(tmp_path / "new-checkpoint"))
    got = spark.read.parquet(table).orderBy("line_key").collect()
    assert [(r["line_key"], r["text"]) for r in got] == [(None, "no key"), (1, "line 1"), (2, "line 2"), (3, "line 3")]
