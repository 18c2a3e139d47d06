"""Language identification by unigram piece models summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which the
forward algorithm finds in one pass; training repeats that with the backward
pass (expectation maximisation). Words are independent, so each worker scores a
distinct word once and a text is the sum of its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import text as texts

UNDETERMINED = "und"
MAX_PIECE = 7  # bytes; a piece and its length fit one 64-bit key
RUN = 48  # bytes; longer words are scored in runs of this length
CACHED_WORDS = 300_000  # words a Python worker remembers
SLICES = 50  # parts of a language from which training texts are taken evenly


def short_pieces(ranks: dict[bytes, int]) -> list[bytes]:
    """The pieces of a vocabulary that have at most ``MAX_PIECE`` bytes."""
    return [p for p in ranks if len(p) <= MAX_PIECE and b"\0" not in p]


def _piece_keys(pieces: list[bytes]) -> np.ndarray:
    return np.array([int.from_bytes(p, "little") | len(p) << 56 for p in pieces], np.uint64)


@dataclass
class PieceModel:
    """Piece probabilities per language; ``keys`` are sorted and match the rows of ``probs``."""

    keys: np.ndarray
    probs: np.ndarray
    languages: list[str]
    uid: str = field(default_factory=lambda: uuid.uuid4().hex)


# Every byte of a piece counts 2**8-fold, which keeps products of long words in range.
_SCALE = 8.0


def _lattice(keys: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word lengths, and for each piece length the vocabulary row at every start (or -1)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max())
    cells = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
    cells = cells.reshape(len(words), width).T.astype(np.uint64)
    run, rows = np.zeros_like(cells), []
    for size in range(1, min(MAX_PIECE, width) + 1):
        run = run[: width - size + 1] | cells[size - 1 :] << np.uint64(8 * (size - 1))
        wanted = run | np.uint64(size << 56)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        rows.append(np.where((keys[at] == wanted) & (cells[size - 1 :] > 0), at, -1))
    return lengths, rows


def _forward(rows: list[np.ndarray], scaled: np.ndarray, width: int) -> np.ndarray:
    """Probability of each word's first j bytes, by language."""
    ahead = np.zeros((width + 1, rows[0].shape[1], scaled.shape[1]))
    ahead[0] = 1
    for end in range(1, width + 1):
        for size in range(1, min(len(rows), end) + 1):
            ahead[end] += ahead[end - size] * scaled[rows[size - 1][end - size]]
    return ahead


def _scaled(probs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Probabilities with the byte scale, and a last row of zeros for absent pieces."""
    sizes = (keys >> np.uint64(56)).astype(float)
    return np.vstack([probs * np.exp2(_SCALE * sizes)[:, None], np.zeros(probs.shape[1])])


def _runs(word: bytes) -> list[bytes]:
    word = b" " + word
    return [word[i : i + RUN] for i in range(0, len(word), RUN)]


def word_scores(model: PieceModel, words: list[bytes]) -> np.ndarray:
    """Natural log probability of each word in each language."""
    scaled = _scaled(model.probs, model.keys)
    runs = [(r, i) for i, w in enumerate(words) for r in _runs(w)]
    runs.sort(key=lambda x: len(x[0]))
    out = np.zeros((len(words), len(model.languages)))
    for start in range(0, len(runs), 8192):
        part = runs[start : start + 8192]
        lengths, rows = _lattice(model.keys, [r for r, _ in part])
        ahead = _forward(rows, scaled, int(lengths.max()))
        found = np.log(ahead[lengths, np.arange(len(part))]) - (_SCALE * np.log(2) * lengths)[:, None]
        np.add.at(out, [i for _, i in part], found)
    return out


def _expected(keys: np.ndarray, probs: np.ndarray, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """Expected uses of each piece over ``counts`` occurrences of the words, for one language."""
    scaled, total = _scaled(probs, keys), np.zeros(len(keys) + 1)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for start in range(0, len(order), 8192):
        part = order[start : start + 8192]
        lengths, rows = _lattice(keys, [words[i] for i in part])
        width = int(lengths.max())
        ahead = _forward(rows, scaled, width)[:, :, 0]
        behind = (np.arange(width + 1)[:, None] == lengths).astype(float)
        for begin in range(width - 1, -1, -1):
            for size in range(1, min(len(rows), width - begin) + 1):
                behind[begin] += scaled[rows[size - 1][begin], 0] * behind[begin + size]
        weight = counts[part] / ahead[lengths, np.arange(len(part))]
        for size, row in enumerate(rows, 1):
            used = ahead[: width - size + 1] * scaled[row, 0] * behind[size:] * weight
            total += np.bincount(row.ravel() % len(total), used.ravel(), len(total))
    return total[:-1]


def _sample(docs: DataFrame, per_language: int) -> DataFrame:
    """At most ``per_language`` rows of each language, chosen by a hash of the identifier.

    Ranks are taken in slices of a language, so that a common one is not one task's work.
    """
    digest = F.xxhash64("doc_id")
    ids = docs.select("doc_id", "lang").distinct().withColumn("slice", F.pmod(digest, F.lit(SLICES)))
    order = Window.partitionBy("lang", "slice").orderBy(digest, "doc_id")
    ids = ids.withColumn("place", F.row_number().over(order)).where(F.col("place") <= -(-per_language // SLICES))
    return docs.join(F.broadcast(ids.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")


def train(
    docs: DataFrame, pieces: list[bytes], per_language: int = 2000, rounds: int = 3, smoothing: float = 0.05
) -> PieceModel | None:
    """Fit piece probabilities for every language named in ``docs``.

    ``docs`` has doc_id, text and lang. Rows without text, language or
    identifier teach nothing; at most ``per_language`` texts of each language
    are read. Without any such row the result is None.
    """
    spark = docs.sparkSession
    texts.prepare(spark)
    docs = docs.select("doc_id", "text", "lang").dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple[str, bytes], int] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                for word in texts.ascii_words(text):
                    seen[lang, word] = seen.get((lang, word), 0) + 1
            runs = [(lang, r, n) for (lang, word), n in seen.items() for r in _runs(word)]
            columns = list(zip(*runs, strict=True)) or [[], [], []]
            kinds = [pa.string(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "run", "n"]
            )

    counted = _sample(docs, per_language).mapInArrow(count, "lang string, run binary, n long")
    runs = session.materialize(counted.groupBy("lang", "run").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(r.lang for r in runs.select("lang").distinct().collect())
    if not languages:
        return None
    keys = np.sort(_piece_keys(pieces))
    probs = np.full((len(keys), len(languages)), 1 / len(keys))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((keys, probs, languages))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            keys, probs, languages = shared.value
            total = np.zeros(probs.shape)
            for batch in batches:
                langs, words = np.array(batch["lang"].to_pylist()), batch["run"].to_pylist()
                counts = batch["n"].to_numpy().astype(float)
                for k, lang in enumerate(languages):
                    if len(own := np.flatnonzero(langs == lang)):
                        total[:, k] += _expected(keys, probs[:, k : k + 1], [words[i] for i in own], counts[own])
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(lang), pa.array(total[piece, lang])], ["piece", "lang", "uses"]
            )

        sums = runs.repartition("run").mapInArrow(expect, "piece long, lang long, uses double")
        rows = sums.groupBy("piece", "lang").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full(probs.shape, smoothing)
        uses[rows["piece"], rows["lang"]] += rows["uses"]
        probs = uses / uses.sum(axis=0)
        shared.destroy()
    return PieceModel(keys, probs, languages)


class _Scorer:
    """Scores texts by the words it has met, computing only new ones."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.words = texts.Numbering()
        self.scores = np.zeros((0, len(self.model.languages)))

    def __call__(self, batch: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        if len(self.words) > CACHED_WORDS:
            self.reset()
        found, sizes, lengths = [], [], []
        for text in batch:
            words = texts.ascii_words(text)
            found.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
            sizes.append(len(words))
            lengths.append(sum(map(len, words)) + len(words))
        if self.words.fresh:
            self.scores = np.vstack([self.scores, word_scores(self.model, self.words.fresh)])
            self.words.fresh = []
        langs, sure, fits = [], np.zeros(len(batch)), np.zeros(len(batch))
        for i, text in enumerate(batch):
            if not text or not any(map(str.isalpha, text)):
                langs.append(UNDETERMINED)
                continue
            mean = self.scores[found[i]].sum(axis=0) / max(1, sizes[i])
            best = int(mean.argmax())
            langs.append(self.model.languages[best])
            sure[i] = 1 / np.exp(mean - mean[best]).sum()
            fits[i] = mean[best] * sizes[i] / max(1, lengths[i])
        return langs, sure, fits


def predict(
    docs: DataFrame, model: PieceModel | None, language: str = "lang_pred", score: str = "score", fit: str | None = None
) -> DataFrame:
    """``docs`` with the most likely language of each whole text and how sure that is.

    The score is the language's share of the per-word geometric mean
    likelihoods, from 0 to 1. A text that is null or has no letter gets
    ``und`` and 0, as every text does when ``model`` is None. Equal scores go
    to the first language by name. With ``fit``, a column of that name has the
    text's log probability per byte in that language, which is low for a
    language that the model hasn't learned. New columns replace those of the
    same name.
    """
    if model is None:
        return docs.withColumns({language: F.lit(UNDETERMINED), score: F.lit(0.0)} | ({fit: F.lit(0.0)} if fit else {}))
    texts.prepare(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, fit double")
    def guess(column):
        import pandas as pd

        scorer = texts.kept(f"language-{shared.value.uid}", lambda: _Scorer(shared.value))
        values = [x if isinstance(x, str) else None for x in column]
        langs, sure, fits = [], [], []
        for start in range(0, len(values), 512):
            some, scores, near = scorer(values[start : start + 512])
            langs += some
            sure += scores.tolist()
            fits += near.tolist()
        return pd.DataFrame({"lang": langs, "score": sure, "fit": fits})

    found = texts.free_name(docs, "_language")
    out = docs.withColumn(found, guess("text"))
    new = {language: F.col(found)["lang"], score: F.col(found)["score"]} | ({fit: F.col(found)["fit"]} if fit else {})
    return out.withColumns(new).drop(found)
