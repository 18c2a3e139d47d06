"""The corpus pipeline over the smallest tables and over odd rows."""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_take_effect_and_keep_columns(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    # Made-up rows: no text, no identifier, no letter, and a row that is there twice.
    odd = [(None, None, None, None, None), (9_001, "12 %%", "en", None, 5), (None, "", "en", "s", 0)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).unionByName(docs.limit(1)).withColumn("row", F.lit(1))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.session.materialize(stage(spark, docs, tables_small), f"test-{name}")
        assert docs.columns == columns
        assert before * 0.6 < docs.count() < before, name
        before = docs.count()
    assert docs.where("doc_id IS NULL OR doc_id = 9001").count() == 0
    assert docs.groupBy("text").count().where("count > 1").count() == 0
    tokens = corpus_pipeline.token_ids(spark, docs, tables_small)
    assert tokens.where(F.size("token_ids") > 0).count() == before


def test_texts_in_a_language_without_labels_go(spark, tables_mid):
    docs = spark.read.parquet(f"{tables_mid}/documents.parquet").where("lang IS NOT NULL AND length(text) > 200")
    hidden = docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    kept = corpus_pipeline.known_language(spark, hidden, tables_mid)
    share = {r.known: r.n for r in kept.groupBy(F.col("lang").isNotNull().alias("known")).agg(F.count("*").alias("n")).collect()}
    foreign = docs.where("lang = 'de'").count()
    assert foreign > 50 and share.get(False, 0) < 0.1 * foreign
    assert share[True] > 0.98 * (docs.count() - foreign)


def test_empty_tables(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables_small).count() == 0


def test_copies_of_benchmark_items_go_and_others_stay(spark, tables_small):
    items = [r.text for r in spark.read.parquet(f"{tables_small}/benchmark.parquet").where("length(text) > 80").limit(2).collect()]
    # Made-up rows: two hold a benchmark item, the others words of their own.
    rows = [(100 + i, f"plain{i} words{i} of row{i}", "en", "s", 0) for i in range(40)]
    for place, item in zip((5, 17), items, strict=True):
        rows[place] = (100 + place, f"Before it. {item} After it.", "en", "s", 0)
    documents = spark.createDataFrame(rows, spark.read.parquet(f"{tables_small}/documents.parquet").schema)
    written = corpus_pipeline.session.materialize(documents, "test-copies")
    for docs in (documents, written):
        kept = corpus_pipeline.without_benchmarks(spark, docs, tables_small)
        assert sorted(r.doc_id for r in kept.collect()) == [100 + i for i in range(40) if i not in (5, 17)]
