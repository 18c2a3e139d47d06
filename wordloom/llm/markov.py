"""A hidden Markov language model over words.

Hidden states emit symbols: each frequent word is a symbol, rarer words share
one by their ending and get their part of it from exact corpus counts. The
Baum-Welch sums of expected counts are computed per partition and added up by
Spark; a scaled forward recursion then gives the exact likelihood of a text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import text as texts

STATES = 8
OWN_SYMBOLS = 2048  # most frequent words, with a symbol each
GROUPS = 512  # symbols of the other words
KNOWN = 250_000  # most frequent words, whose counts every task holds
ROUNDS = 4  # of Baum-Welch
TOKENS = 300_000  # tokens in one lockstep recursion
HELD = 400_000  # distinct words counted in memory at once
END = b""  # the token after a text's last word

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(text: str | None) -> list[bytes]:
    """Words between white space, with A-Z in lower case, and the end token."""
    return [*(text.encode("utf-8").translate(_LOWER).split() if text else ()), END]


def group(word: bytes) -> int:
    """Symbol that a rare word shares with words of the same ending."""
    return OWN_SYMBOLS + zlib.crc32(word[-3:]) % GROUPS


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each token occurs in the texts of ``docs``: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"]
            )
            seen.clear()
            return out

        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(tokens(text))
                if len(seen) > HELD:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """The frequent words' counts and what every other word's count is set against."""

    numbers: dict[bytes, int]
    counts: np.ndarray
    symbols: np.ndarray
    group_totals: np.ndarray
    total: int
    distinct: int


def read_lexicon(counts: DataFrame) -> Lexicon:
    """Collect the parts of a count table that are bounded: frequent words and group totals."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).limit(KNOWN).collect()
    least, held = 1 << 62, 0
    for row in by_count:
        if (held := held + row.words) > KNOWN:
            break
        least = row.n
    frequent = counts.where(F.col("n") >= least).toArrow()
    order = sorted(zip(frequent["n"].to_pylist(), frequent["word"].to_pylist(), strict=True), key=lambda x: (-x[0], x[1]))
    symbols = [i if i < OWN_SYMBOLS else group(word) for i, (_, word) in enumerate(order)]
    own = {word for _, word in order[:OWN_SYMBOLS]}
    shared = counts.sparkSession.sparkContext.broadcast(own)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GROUPS, np.int64)
        for batch in batches:
            rest = [(group(w) - OWN_SYMBOLS, n + 1) for w, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True) if w not in shared.value]
            if rest:
                at, n = zip(*rest, strict=True)
                total += np.bincount(at, n, GROUPS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GROUPS)), pa.array(total)], ["at", "n"])

    rows = counts.mapInArrow(sums, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    group_totals = np.ones(GROUPS, np.int64)
    for row in rows:
        group_totals[row["at"]] += row.n
    return Lexicon(
        {word: i for i, (_, word) in enumerate(order)}, np.array([n for n, _ in order], np.int64),
        np.array(symbols, np.int64), group_totals, int(total), int(distinct),
    )


_ENCODED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, logs double, group_logs double, "
    "symbols binary, rare array<binary>"
)


def encode(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Texts as symbol sequences, with the words whose counts are in the count table only.

    ``logs`` sums log10(count + 1) over known tokens, ``shared_logs`` over
    those with a shared symbol, less the log of that symbol's total.
    """
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    types = texts.arrow_schema(_ENCODED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon: Lexicon = shared.value
        logs, totals = np.log10(lexicon.counts + 1.0), np.log10(lexicon.group_totals)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part, rows = batch.slice(start, 1000), []
                for text in part["text"].to_pylist():
                    words = tokens(text)
                    at = np.fromiter(map(lexicon.numbers.get, words, repeat(-1)), np.int64, len(words))
                    rare = [words[i] for i in np.flatnonzero(at < 0)]
                    symbols = np.where(at >= 0, lexicon.symbols[at] if len(lexicon.symbols) else 0, 0)
                    symbols[at < 0] = [group(w) for w in rare]
                    grouped = symbols >= OWN_SYMBOLS
                    known = logs[at[at >= 0]]
                    rows.append(
                        (
                            len(words), len(known), known.sum(),
                            logs[at[grouped & (at >= 0)]].sum() - totals[symbols[grouped] - OWN_SYMBOLS].sum(),
                            symbols.astype(np.uint16).tobytes(), rare,
                        )
                    )
                columns = list(zip(*rows, strict=True)) or [[]] * 6
                arrays = [pa.array(c, t) for c, t in zip(columns, types.types[3:], strict=True)]
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], part["held_out"], *arrays], schema=types)

    return rows.mapInArrow(run, _ENCODED)


@dataclass
class Model:
    """Start, transition and emission probabilities; the last is by symbol and state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def _lockstep(symbols: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of similar length side by side: their places, a matrix by step, and how many last."""
    sizes = np.fromiter((len(s) // 2 for s in symbols), np.int64, len(symbols))
    order = np.argsort(-sizes, kind="stable")
    ends = np.cumsum(sizes[order])
    for some in np.split(order, np.searchsorted(ends, np.arange(TOKENS, ends[-1], TOKENS)) if len(ends) else []):
        if len(some):
            steps = np.zeros((sizes[some[0]], len(some)), np.int64)
            for k, i in enumerate(some):
                steps[: sizes[i], k] = np.frombuffer(symbols[i], np.uint16)
            yield some, steps, (sizes[some][None, :] > np.arange(len(steps))[:, None]).sum(axis=1)


def forward(model: Model, steps: np.ndarray, active: np.ndarray, keep: bool) -> tuple[np.ndarray, list, list]:
    """Log10 likelihood of each sequence; with ``keep`` also the state shares and scaled emissions of each step.

    Shares have a row for each state: numpy is fast along rows, and states are few.
    """
    total, shares, scaled = np.zeros(steps.shape[1]), [], []
    emits, moves = np.ascontiguousarray(model.emits.T), np.ascontiguousarray(model.moves.T)
    state = np.zeros((len(model.start), steps.shape[1]))
    for t, n in enumerate(active):
        before = model.start[:, None] if t == 0 else moves @ state[:, :n]
        seen = emits.take(steps[t, :n], axis=1)
        state = before * seen
        scale = state.sum(axis=0)
        state /= scale
        total[:n] += np.log10(scale)
        if keep:
            shares.append(state)
            seen /= scale
            scaled.append(seen)
    return total, shares, scaled


def expected_counts(model: Model, steps: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch sums over sequences: starts, moves and emissions."""
    _, shares, scaled = forward(model, steps, active, True)
    moves = np.zeros_like(model.moves)
    behind = np.ones_like(shares[-1])
    used, weights = [steps[-1, : active[-1]]], [shares[-1]]
    for t in range(len(active) - 1, 0, -1):
        n = active[t]
        ahead = behind * scaled[t]
        moves += shares[t - 1][:, :n] @ ahead.T
        behind = np.ones_like(shares[t - 1])
        behind[:, :n] = model.moves @ ahead
        used.append(steps[t - 1, : active[t - 1]])
        weights.append(shares[t - 1] * behind)
    at, weight = np.concatenate(used), np.concatenate(weights, axis=1)
    sums = np.stack([np.bincount(at, row, len(model.emits)) for row in weight], axis=1)
    return weights[-1].sum(axis=1), moves * model.moves, sums


def train(sequences: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Fit a model to all rows of ``sequences`` (symbols) by Baum-Welch.

    Every round reads every sequence. States start as the corpus distribution
    with fixed random changes, and tend to stay.
    """
    spark, size = sequences.sparkSession, OWN_SYMBOLS + GROUPS
    noise = np.exp(np.random.default_rng(11).normal(0, 0.5, (size, states)))
    model = Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), noise / noise.sum(axis=0))
    for number in range(rounds + 1):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared, first=number == 0) -> Iterator[pa.RecordBatch]:
            model = shared.value
            total = [np.zeros_like(model.start), np.zeros_like(model.moves), np.zeros_like(model.emits)]
            for batch in batches:
                symbols = batch["symbols"].to_pylist()
                if first:  # only how often each symbol occurs
                    seen = np.bincount(np.frombuffer(b"".join(symbols), np.uint16), minlength=len(model.emits))
                    total[2] += seen[:, None]
                    continue
                for _, steps, active in _lockstep(symbols):
                    for whole, part in zip(total, expected_counts(model, steps, active), strict=True):
                        whole += part
            flat = np.concatenate([x.ravel() for x in total])
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "n"])

        sums = sequences.select("symbols").mapInArrow(expect, "at long, n double")
        rows = sums.groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        flat = np.zeros(states + states * states + size * states)
        flat[rows["at"]] = rows["n"]
        start, moves, emits = np.split(flat, [states, states + states * states])
        emits = emits.reshape(size, states) + 0.01
        if number == 0:
            emits *= noise
            model = Model(model.start, model.moves, emits / emits.sum(axis=0))
        else:
            moves = moves.reshape(states, states) + 0.01
            model = Model((start + 0.01) / (start + 0.01).sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
        shared.destroy()
    return model


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, text), by a model of the others.

    Rows for which ``held_out`` is true teach nothing; a null counts as false.
    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (an add-one unigram model) and
    score (the hidden Markov model). A null text is one end token. Rows with
    null or repeated identifiers have their own results; other columns are not
    read. With nothing to learn from, every symbol is equally likely.
    """
    texts.prepare(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = session.materialize(count_tokens(rows.where("NOT held_out")), "token-counts")
    lexicon = read_lexicon(counts)
    encoded = encode(rows.withColumn("row", F.monotonically_increasing_id()), lexicon)
    encoded = session.materialize(encoded, "token-symbols")
    model = train(encoded.where("NOT held_out"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.zeros(len(batch))
            for some, steps, active in _lockstep(batch["symbols"].to_pylist()):
                total[some] = forward(shared.value, steps, active, False)[0]
            rest = [c for c in batch.schema.names if c != "symbols"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(total)], [*rest, "likelihood"])

    kept = encoded.drop("rare")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.drop("symbols").schema)
    scored = kept.mapInArrow(likelihood, f"{schema}, likelihood double")
    rare = encoded.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("uses"))
    found = rare.join(counts, "word").groupBy("row").agg(
        F.sum("uses").alias("rare_known"), F.sum(F.col("uses") * F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    none = F.lit(0)
    every = F.lit(float(np.log10(lexicon.total + lexicon.distinct + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", none) - F.col("n_tokens") * every).alias("base_score"),
        (F.col("likelihood") + F.col("group_logs") + F.coalesce("rare_logs", none)).alias("score"),
    )
