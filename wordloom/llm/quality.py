"""Text quality by the perplexity of a Kneser-Ney model trained on trusted text.

The model is an interpolated modified Kneser-Ney model of the characters of any
script, four at a time. Its tables are keyed by n-gram and grow with the text.
Tasks hold the costs of the most common n-grams and join the others. Texts above
a high quantile of the trusted texts of their language are poor, and so are
those that repeat themselves more than such a quantile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import text as texts

ORDER = 4  # UTF-16 units in an n-gram, which fit one 64-bit number
BITS = 16
QUANTILE = 0.995  # part of a language's trusted texts that lies within the threshold
HELD = 500_000  # most common n-grams, whose costs every task holds
CHUNK = 2_000_000  # n-grams counted at once

# Odd numbers that mix four neighbouring n-grams into one number.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def ngrams(text: str | None) -> np.ndarray:
    """The n-grams of a text as numbers; three line breaks stand before it and one after."""
    units = np.frombuffer(f"\n\n\n{text or ''}\n".encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.uint64)
    two = units[:-1] << np.uint64(BITS) | units[1:]
    return (two[:-2] << np.uint64(2 * BITS) | two[2:]).view(np.int64)


def repeated(grams: np.ndarray) -> float:
    """Part of a text's runs of 16 characters that it has had before."""
    count = len(grams) - 3 * ORDER
    if count < 1:
        return 0.0
    runs = sum(grams[i * ORDER : i * ORDER + count].view(np.uint64) * _MIX[i] for i in range(4))
    return 1 - len(np.unique(runs)) / count


def count_ngrams(docs: DataFrame) -> DataFrame:
    """The n-grams of all texts of ``docs`` (text, trusted): gram, n in trusted texts, and seen in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bool, list[np.ndarray]] = {True: [], False: []}
        sizes = {True: 0, False: 0}

        def flush(trusted: bool) -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(found[trusted]), return_counts=True)
            found[trusted], sizes[trusted] = [], 0
            return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n * trusted), pa.array(n)], ["gram", "n", "seen"])

        for batch in batches:
            for text, trusted in zip(batch["text"].to_pylist(), batch["trusted"].to_pylist(), strict=True):
                if text or not trusted:
                    found[trusted].append(ngrams(text))
                    sizes[trusted] += len(found[trusted][-1])
                    if sizes[trusted] > CHUNK:
                        yield flush(trusted)
        for trusted in found:
            if found[trusted]:
                yield flush(trusted)

    counts = docs.select("text", "trusted").mapInArrow(count, "gram long, n long, seen long")
    return counts.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts for n-grams seen once, twice and more often, from how many there are of each."""
    ones = [F.coalesce(F.sum((F.col("n") == i).cast("long")), F.lit(0)) for i in range(1, 5)]
    n1, n2, n3, n4 = counts.agg(*(c.alias(f"n{i}") for i, c in enumerate(ones))).first()
    if not (n1 and n2 and n3 and n4):
        return [0.5, 0.5, 0.5]  # too few n-grams to estimate them
    y = n1 / (n1 + 2 * n2)
    return [min(i, max(0.05, i - (i + 1) * y * b / a)) for i, (a, b) in enumerate(((n1, n2), (n2, n3), (n3, n4)), 1)]


def _ending(size: int) -> Column:
    """An n-gram's last ``size`` characters."""
    return F.col("gram").bitwiseAND(F.lit((1 << BITS * size) - 1))


def _interpolate(wanted: DataFrame, counts: DataFrame, lower: DataFrame, size: int) -> DataFrame:
    """Probabilities of the ``wanted`` n-grams of one order: gram, p.

    ``counts`` has those in trusted text; ``lower`` the probability of every
    wanted n-gram without its first character. What the discounts take from a
    context goes to the lower order.
    """
    one, two, more = _discounts(counts)
    context = F.shiftrightunsigned("gram", BITS)
    discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    seen = counts.select("gram", "n", discount.alias("discount"))
    contexts = seen.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum("discount").alias("freed"))
    own = F.coalesce(F.greatest(F.col("n") - F.col("discount"), F.lit(0)) / F.col("total"), F.lit(0.0))
    return (
        wanted.select("gram", context.alias("context"), _ending(size - 1).alias("rest"))
        .join(seen, "gram", "left")
        .join(contexts, "context", "left")
        .join(lower.select(F.col("gram").alias("rest"), F.col("p").alias("below")), "rest")
        .select("gram", (own + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("below")).alias("p"))
    )


def train(counted: DataFrame) -> DataFrame:
    """Negative log2 probability of every n-gram of ``counted``, learned from those in trusted text.

    Takes the table of ``count_ngrams`` and returns gram, cost and seen. Lower
    orders count the different characters before an n-gram, not its
    occurrences. Without trusted text all characters are equally likely.
    """
    counts = [counted.where("n > 0").select("gram", "n")]
    wanted = [counted.select("gram")]
    for size in range(ORDER - 1, 0, -1):
        shorter = counts[-1].groupBy(_ending(size).alias("gram")).agg(F.count("*").alias("n"))
        counts.append(session.materialize(shorter, f"{size}-gram-counts"))
        wanted.append(wanted[-1].select(_ending(size).alias("gram")).distinct())
    model = counted.sparkSession.createDataFrame([(0, 2.0**-BITS)], "gram long, p double")
    for size in range(1, ORDER + 1):
        model = _interpolate(wanted[-size], counts[-size], model, size)
    costs = model.join(counted.select("gram", "seen"), "gram")
    return session.materialize(costs.select("gram", (-F.log2("p")).alias("cost"), "seen"), "ngram-costs")


def perplexity(docs: DataFrame, model: DataFrame, held: int = HELD) -> DataFrame:
    """Perplexity per character of every row of ``docs``: all columns but text, perplexity and repeated.

    ``model`` has every n-gram of the texts; its ``held`` most common ones go to
    every task, and the others are joined.
    """
    spark = docs.sparkSession
    texts.prepare(spark)
    rest = [c for c in docs.columns if c != "text"]
    common = model.orderBy(F.desc("seen"), "gram").limit(held).select("gram", "cost").toPandas().sort_values("gram")
    shared = spark.sparkContext.broadcast((common["gram"].to_numpy(np.int64), common["cost"].to_numpy(np.float64)))
    added = {"bits": "double", "size": "long", "repeated": "double", "rare": "array<struct<gram:long,n:long>>"}
    schema = docs.select(*rest, *(F.lit(None).cast(kind).alias(name) for name, kind in added.items())).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, costs = shared.value
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, found, ends = batch.slice(start, 1000), [], [0]
                rare, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for text in part["text"].to_pylist():
                    every = ngrams(text)
                    grams, n = np.unique(every, return_counts=True)
                    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                    known = keys[at] == grams
                    found.append((float(n[known] @ costs[at[known]]), len(every), repeated(every)))
                    rare.append(grams[~known])
                    times.append(n[~known])
                    ends.append(ends[-1] + len(rare[-1]))
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(rare)), pa.array(np.concatenate(times))], ["gram", "n"])
                bits, size, again = (pa.array(c) for c in zip(*found, strict=True))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in rest), bits, size, again, lists], [*rest, *added])

    counted = docs.mapInArrow(count, schema)
    bits = F.col("bits")
    if model.count() > held:
        row = texts.free_name(docs, "row")
        counted = session.materialize(counted.withColumn(row, F.monotonically_increasing_id()), "common-costs")
        others = counted.select(row, F.explode("rare").alias("pair")).select(row, "pair.*").join(model, "gram")
        others = others.groupBy(row).agg(F.sum(F.col("n") * F.col("cost")).alias("others"))
        counted, bits = counted.join(others, row, "left"), bits + F.coalesce("others", F.lit(0.0))
    return counted.select(*rest, F.pow(F.lit(2.0), bits / F.col("size")).alias("perplexity"), "repeated")


def classify(docs: DataFrame, trusted: Column, quantile: float = QUANTILE, id_column: str = "doc_id") -> DataFrame:
    """Whether each row of ``docs`` (``id_column``, text, lang) reads like trusted text.

    ``trusted`` is a condition on the rows; the model learns from all of them.
    Returns the id, lang, perplexity, threshold and keep; texts that repeat
    themselves more than trusted ones aren't kept either. A language without
    trusted texts, and rows without a language, use the quantile of all
    trusted texts; without any of those every row is kept. Null and empty
    texts are not kept. Rows with null or repeated ids have their own results;
    only the named columns and those of the condition are read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), "text", "lang", F.coalesce(trusted, F.lit(False)).alias("trusted"))
    texts.prepare(docs.sparkSession)
    model = train(session.materialize(count_ngrams(rows), "ngram-counts"))
    filled = F.length(F.trim(F.coalesce("text", F.lit("")))) > 0
    scored = session.materialize(perplexity(rows.withColumn("filled", filled), model), "perplexities")
    known = scored.where("trusted AND filled")
    limits = [F.percentile_approx(c, quantile, 10_000).alias(name) for c, name in (("perplexity", "threshold"), ("repeated", "most"))]
    overall = known.agg(*limits).first()
    by_language = known.where("lang IS NOT NULL").groupBy("lang").agg(*limits)
    threshold, most = (F.coalesce(name, F.lit(overall[name]), F.lit(float("inf"))) for name in ("threshold", "most"))
    return scored.join(session.bounded_broadcast(by_language), "lang", "left").select(
        F.col("id").alias(id_column), "lang", "perplexity", threshold.alias("threshold"),
        (F.col("filled") & (F.col("perplexity") <= threshold) & (F.col("repeated") <= most)).alias("keep"),
    )
