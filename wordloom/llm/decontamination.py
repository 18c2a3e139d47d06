"""Benchmark passages in training documents, also edited ones.

Word n-grams of the benchmark items that are rare among the documents are the
seeds: a document region that holds one is compared with the item by
Smith-Waterman local alignment of their words, which bears replaced, dropped
and added words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import spans
from wordloom.llm import text as texts

GRAM = 3  # words per seed
SEED_SHARE = 0.75  # part of an item's n-grams, rarest first, that are seeds
SIMILARITY = 0.5  # alignment score, as a part of the item's own, that counts as a copy
LONGEST = 512  # words of a region that are aligned at once, at least
MATCH, OTHER = 2, -1  # scores of an equal word, and of a replaced, dropped or added one


def align(items: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Best local alignment score of each row of ``items`` with the same row of ``regions``.

    Rows are numbered words, padded with -1 and -2; a gap costs as much per
    word as a replaced word.
    """
    steps = np.arange(regions.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(items), len(steps)), np.int32)
    best = np.zeros(len(items), np.int32)
    for i in range(items.shape[1]):
        new = np.maximum(row + OTHER, 0)
        same = np.where(items[:, i : i + 1] == regions, MATCH, OTHER).astype(np.int32)
        np.maximum(new[:, 1:], row[:, :-1] + same, out=new[:, 1:])
        # Gaps along the row: the best earlier cell less its distance.
        row = np.maximum.accumulate(new - OTHER * steps, axis=1) + OTHER * steps
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    out = np.full((len(rows), max(map(len, rows))), fill, np.int32)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id"
) -> DataFrame:
    """Pairs of documents and the benchmark items they hold a copy of.

    ``docs`` has an integer ``id_column`` and text, ``benchmark`` item_id and
    text; other columns are not read. Returns the id, item_id and similarity: 1
    for an exact copy, less for each changed word. Null and empty texts and
    items have no pairs, and an item of fewer words than a seed is not looked
    for. Rows with repeated identifiers are one document here.

    The benchmark is compared from every task, so it is read whole: a
    benchmark above ``session.BROADCAST_MAX_ROWS`` rows is refused.
    """
    spark = docs.sparkSession
    texts.prepare(spark)
    listed = benchmark.select("item_id", "text").dropna().distinct()
    items = session.collect_bounded(listed, session.BROADCAST_MAX_ROWS, "The benchmark")
    items.sort()
    passages = spans.Passages.of((item.text for item in items), GRAM)
    known = passages.known()
    longest = max(map(len, passages.words), default=0)
    shared = spark.sparkContext.broadcast((passages, known))
    row = texts.free_name(docs.select(id_column), "row")
    schema = f"{id_column} long, region long, words array<int>, seeds array<long>"
    types = texts.arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, known = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[id_column].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = passages.number(texts.ascii_words(text and text.lower()))
                grams = passages.grams(words)
                hits = np.flatnonzero(spans.is_in(grams, known))
                for start, stop in spans.regions(hits, len(words), longest, max(LONGEST, 4 * longest)):
                    inside = hits[(hits >= start) & (hits <= stop - GRAM)]
                    rows.append((doc_id, start, words[start:stop], np.unique(grams[inside])))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types.types, strict=True)], schema=types
            )

    found = session.materialize(
        docs.select(id_column, "text").mapInArrow(search, schema).withColumn(row, F.monotonically_increasing_id()),
        "benchmark-regions",
    )
    hits = found.select(row, F.explode("seeds").alias("seed"))
    uses = hits.groupBy("seed").agg(F.count("*").alias("uses"))
    grams = [(k, int(g)) for k, words in enumerate(passages.words) for g in np.unique(passages.grams(words))]
    order = Window.partitionBy("item").orderBy(F.coalesce("uses", F.lit(0)), "seed")
    ranked = spark.createDataFrame(grams, "item int, seed long").join(uses, "seed", "left")
    ranked = ranked.withColumn("part", F.percent_rank().over(order))
    # At most one row per word of the benchmark, whose size was checked above.
    seeds = F.broadcast(ranked.where(F.col("part") <= SEED_SHARE).select("item", "seed"))
    pairs = hits.join(seeds, "seed").groupBy(row).agg(F.collect_set("item").alias("items"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages, _ = shared.value
        for batch in batches:
            ids, regions = batch[id_column].to_pylist(), batch["words"]
            todo = [
                (len(regions[i]), i, item) for i, items in enumerate(batch["items"].to_pylist()) for item in items
            ]
            todo.sort()
            out = []
            for start in range(0, len(todo), 256):
                part = todo[start : start + 256]
                wanted = [passages.words[item] for _, _, item in part]
                texts_ = [regions[i].values.to_numpy() for _, i, _ in part]
                scores = align(_padded(wanted, -1), _padded(texts_, -2))
                for (_, i, item), score, words in zip(part, scores.tolist(), wanted, strict=True):
                    if score >= similarity * MATCH * len(words):
                        out.append((ids[i], item, score / (MATCH * len(words))))
            columns = list(zip(*out, strict=True)) or [[]] * 3
            kinds = [pa.int64(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [id_column, "item", "similarity"]
            )

    near = found.join(pairs, row).select(id_column, "words", "items")
    copies = near.mapInArrow(compare, f"{id_column} long, item int, similarity double")
    copies = copies.groupBy(id_column, "item").agg(F.max("similarity").alias("similarity"))
    names = spark.createDataFrame([(k, item.item_id) for k, item in enumerate(items)], "item int, item_id long")
    return copies.join(F.broadcast(names), "item").select(id_column, "item_id", "similarity")
