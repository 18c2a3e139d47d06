"""The line corpus shuffles its texts once; terms of a document are counted in its row."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq

from wordloom.operators import frequency
from wordloom.session import write_table
from wordloom.sources import lines


def test_lines_are_shuffled_once_and_copies_dropped(spark):
    at = datetime(2024, 1, 1)
    rows = [(k, f"/f{k % 3}.txt", k // 3, f"text {k}", at) for k in range(30)]
    rows += rows[:12] + [(40, "/f0.txt", 99, " ", at), (41, "/f0.txt", 98, None, at)]
    delivered = spark.createDataFrame(rows, lines.TEXT_LINES_SCHEMA)
    kept = lines.kept_lines(delivered)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    corpus = lines.line_corpus(delivered).collect()
    order = sorted(range(30), key=lambda k: (k % 3, k // 3))
    assert [r.line_key for r in sorted(corpus, key=lambda r: r.doc_id)] == order
    assert sorted(r.doc_id for r in corpus) == list(range(1, 31))


def test_counts_of_lists_need_no_shuffle(spark):
    lists = spark.createDataFrame([(1, ["a b", "b a", "a b"]), (2, []), (3, None), (4, ["b a"])], "doc_id long, tokens array<string>")
    counts = frequency.doc_term_counts_from_lists(lists, out="ngram")
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == [(1, "a b", 2, 3), (1, "b a", 1, 3), (4, "b a", 1, 1)]


def test_written_tables_are_compressed_with_zstd(spark, tmp_path):
    write_table(spark.range(10).selectExpr("id", "repeat('word ', 20) AS text"), str(tmp_path / "texts"))
    files = list((tmp_path / "texts").glob("*.parquet"))
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(1).compression for f in files} == {"ZSTD"}
