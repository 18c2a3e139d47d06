"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Texts get MinHash signatures, and those that agree in a band of values become
candidates. Their remaining values are compared a few at a time; a pair is
dropped once the posterior probability that it reaches the threshold falls
below a tolerance. The n-gram sets of the pairs left are compared exactly.

Equal texts are one class from the start. A bucket of many different texts is
cut into blocks, and every pair of blocks is a task of its own. What leaves a
task is a row per text, not per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import text as texts
from wordloom.llm.components import connected_components

GRAM = 5  # words
THRESHOLD = 0.8
BANDS, ROWS = 21, 3  # a pair at the threshold shares no band with probability 3e-7
STEP = 9  # signature values compared at once
TOLERANCE = 1e-6  # posterior probability below which a pair is dropped
BLOCK = 512  # texts of a bucket that one side of a task holds
CACHED_WORDS = 300_000  # words a Python worker remembers

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def gram_hashes(text: str | None) -> np.ndarray:
    """Distinct word n-grams of a text as sorted 64-bit hashes; a shorter text is one n-gram."""
    words = texts.ascii_words(text and text.lower())
    if not words:
        return np.zeros(0, np.uint64)
    hashes = texts.kept("word-hashes", _WordHashes)
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(GRAM, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + values[i : i + len(out)]
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(grams: np.ndarray) -> bytes:
    """MinHash values of an n-gram set, 16 bits each."""
    lowest = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(grams), 2048):
        mixed = grams[start : start + 2048, None] * _SEEDS
        np.minimum(lowest, mixed.min(axis=0), out=lowest)
    # The least products are small numbers, so they are mixed again before 16 bits are taken.
    return (lowest * np.uint64(0xFF51AFD7ED558CCD) >> np.uint64(48)).astype(np.uint16).tobytes()


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Matches among ``compared`` values below which a pair is dropped.

    With all similarities equally likely beforehand, the chance that the true
    one reaches t after m matches in n is P(Binomial(n + 1, t) <= m).
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def candidates(signatures: np.ndarray, left: np.ndarray, band: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that may reach the threshold.

    ``left`` marks the first block when the rows are of two; pairs then cross
    over. Pairs that agree in an earlier band were found there.
    """
    if left.all():
        one, two = np.triu_indices(len(left), 1)
    else:
        ones, twos = np.flatnonzero(left), np.flatnonzero(~left)
        one, two = np.repeat(ones, len(twos)), np.tile(twos, len(ones))
    bands = signatures.reshape(len(left), BANDS, ROWS)
    for earlier in range(band):
        seen = (bands[one, earlier] == bands[two, earlier]).all(axis=1)
        one, two = one[~seen], two[~seen]
    matches = np.zeros(len(one), np.int64)
    for start in range(0, BANDS * ROWS, STEP):
        part = slice(start, start + STEP)
        matches += (signatures[one, part] == signatures[two, part]).sum(axis=1)
        stays = matches >= fewest_matches(min(start + STEP, BANDS * ROWS), threshold, TOLERANCE)
        one, two, matches = one[stays], two[stays], matches[stays]
    return one, two


def _verified(one: np.ndarray, two: np.ndarray, grams: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs reach the threshold, by their whole n-gram sets."""
    sizes = np.fromiter(map(len, grams), np.int64, len(grams))
    _, numbers = np.unique(np.concatenate(grams), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(numbers.max() + 1, bool)
    good = np.zeros(len(one), bool)
    for first in np.unique(one):
        pairs = np.flatnonzero(one == first)
        own = numbers[ends[first] - sizes[first] : ends[first]]
        marked[own] = True
        for p in pairs:
            other = two[p]
            common = np.count_nonzero(marked[numbers[ends[other] - sizes[other] : ends[other]]])
            good[p] = common >= threshold * (sizes[first] + sizes[other] - common)
        marked[own] = False
    return good


def _roots(one: np.ndarray, two: np.ndarray, count: int) -> list[int]:
    """Smallest linked row of each row."""
    root = list(range(count))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in zip(one.tolist(), two.tolist(), strict=True):
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [gram_hashes(t) for t in batch["text"].to_pylist()]
        signs = [signature(g) if len(g) else None for g in found]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["key"], pa.array(signs, pa.binary())], ["id", "key", "signs"])


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_column: str = "doc_id") -> DataFrame:
    """Groups of near-duplicate rows of ``docs`` (an integer ``id_column``, text).

    Returns for every row its id, class_id (the smallest id of all documents
    linked to it, directly or through others) and n_links (the other rows
    whose similarity reaches the threshold, equal texts among them). Texts of
    fewer than five words are one n-gram. Null texts and those without a word
    have no links and form a class of their own. Rows with null or repeated
    ids are rows like others. Other columns are not read.
    """
    spark = docs.sparkSession
    texts.prepare(spark)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), "text", F.unhex(F.md5("text")).alias("key"))
    signed = session.materialize(rows.mapInArrow(_signed, "id long, key binary, signs binary"), "signatures")
    classes = signed.where("signs IS NOT NULL").groupBy("key").agg(
        F.first("signs").alias("signs"), F.count("*").alias("copies"), F.min("id").alias("id")
    )
    classes = session.materialize(classes.withColumn("node", F.monotonically_increasing_id()), "text-classes")

    width = 2 * ROWS
    band = F.posexplode(
        F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("signs", b * width + 1, F.lit(width))))
    )
    keys = classes.select("node", band.alias("band", "bucket"))
    busy = keys.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(busy, ["band", "bucket"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "band", "bucket", "node", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
        (F.col("block") <= F.col("other")).alias("left"),
    )
    # A task's rows are two blocks at most.
    tasks = members.join(classes.select("node", "signs"), "node").groupBy("band", "bucket", "a", "b")
    tasks = tasks.agg(F.collect_list(F.struct("node", "left", "signs")).alias("rows")).where("size(rows) > 1")

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["rows"].offsets.to_numpy()
            flat = batch["rows"].values
            nodes, left = flat.field("node").to_numpy(), flat.field("left").to_numpy(zero_copy_only=False)
            signs = np.frombuffer(b"".join(flat.field("signs").to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
            out = []
            for i, number in enumerate(batch["band"].to_pylist()):
                part = slice(ends[i], ends[i + 1])
                one, two = candidates(signs[part], left[part], number, threshold)
                if len(one):
                    used, at = np.unique(np.concatenate([one, two]), return_inverse=True)
                    out.append((nodes[part][used], at[: len(one)], at[len(one) :]))
            columns = list(zip(*out, strict=True)) or [[]] * 3
            kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["nodes", "one", "two"]
            )

    pairs = tasks.select("band", "rows").mapInArrow(prune, "nodes array<long>, one array<int>, two array<int>")
    pairs = session.materialize(pairs.withColumn("task", F.monotonically_increasing_id()), "candidates")
    inside = session.materialize(pairs.select("task", F.posexplode("nodes").alias("at", "node")), "candidate-texts")
    asked = inside.select("node").distinct().join(classes, "node").select("node", "copies", "key", "id")
    asked = session.bounded_broadcast(session.materialize(asked, "candidate-classes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_hashes(t).view(np.int64) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["node"], batch["copies"], pa.array(grams, pa.list_(pa.int64()))], ["node", "copies", "grams"]
            )

    same = F.col("d.key").eqNullSafe(F.col("c.key")) & F.col("d.id").eqNullSafe(F.col("c.id"))
    read = rows.alias("d").join(asked.alias("c"), same).select("c.node", "c.copies", "d.text")
    grams = read.mapInArrow(cut, "node long, copies long, grams array<long>").dropDuplicates(["node"])
    gathered = inside.join(grams, "node").groupBy("task").agg(
        F.array_sort(F.collect_list(F.struct("at", "node", "copies", "grams"))).alias("rows")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(len(batch)):
                rows = batch["rows"][i].values
                one, two = (batch[c][i].values.to_numpy() for c in ("one", "two"))
                lists = rows.field("grams")
                sets = [lists[k].values.to_numpy() for k in range(len(lists))]
                good = _verified(one, two, sets, threshold)
                one, two = one[good], two[good]
                nodes, copies = rows.field("node").to_numpy(), rows.field("copies").to_numpy()
                links = np.bincount(one, copies[two], len(nodes)) + np.bincount(two, copies[one], len(nodes))
                roots = nodes[_roots(one, two, len(nodes))]
                out += [x for x in zip(nodes.tolist(), roots.tolist(), links.astype(int).tolist(), strict=True) if x[2]]
            columns = list(zip(*out, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["one", "two", "links"])

    linked = gathered.join(pairs.drop("nodes"), "task").select("rows", "one", "two")
    linked = session.materialize(linked.mapInArrow(verify, "one long, two long, links long"), "links")
    links = linked.groupBy(F.col("one").alias("node")).agg(F.sum("links").alias("links"))
    grouped = connected_components(linked.select("one", "two"))
    lowest = classes.select("node", "id").join(grouped, "node").groupBy("component").agg(F.min("id").alias("lowest"))
    found = classes.select("key", "node", "id", "copies").join(links, "node", "left").join(
        grouped.join(lowest, "component").select("node", "lowest"), "node", "left"
    )
    found = found.select(
        "key", F.coalesce("lowest", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return signed.select("id", F.when(F.col("signs").isNotNull(), F.col("key")).alias("key")).join(found, "key", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
