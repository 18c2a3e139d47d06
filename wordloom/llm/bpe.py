"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the tokenizer's split pattern. A pre-token that is itself in
the vocabulary is resolved by a minimal perfect hash; any other is merged with
a heap of adjacent pairs over a linked list of its bytes, in O(n log n) also for
very long runs. Each Python worker remembers the ids of the words it has met.
"""

from __future__ import annotations

import heapq
import re
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import text as texts

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 300_000  # words a Python worker remembers
CACHED_LENGTH = 64  # longer ones are encoded each time

_PLACE = 40  # bits of a byte's place in a heap entry
_LAST_PLACE = (1 << _PLACE) - 1

# A space before a visible character always starts a pre-token, so texts can be cut there.
_LOOSE_SPACE = re.compile(r" (?!\S)")
_CUT = re.compile(r" (?=\S)")


class PerfectHash:
    """Minimal perfect hash of a fixed key set: n keys take the slots 0 to n - 1.

    Keys fall into small buckets; each bucket stores the displacement that
    sends its keys to free slots, a bucket of one key the slot itself.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = len(keys)
        self.buckets = self.size // 3 + 1
        members: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            members[h % self.buckets].append((h, i))
        self.shift = [0] * self.buckets
        self.index = [-1] * self.size
        free = self.size - 1
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            own = members[bucket]
            if len(own) == 1:
                while self.index[free] >= 0:
                    free -= 1
                self.shift[bucket] = -free - 1
                self.index[free] = own[0][1]
            elif own:
                shift = 0
                while True:
                    slots = {self._slot(h, shift) for h, _ in own}
                    if len(slots) == len(own) and all(self.index[s] < 0 for s in slots):
                        break
                    shift += 1
                self.shift[bucket] = shift
                for h, i in own:
                    self.index[self._slot(h, shift)] = i

    def _slot(self, h: int, shift: int) -> int:
        return ((h >> 20) + shift * (h >> 41 | 1)) % self.size

    def lookup(self, key: bytes) -> int:
        """Position in ``keys`` if the key is one of them; otherwise that of some other key."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        return self.index[-shift - 1 if shift < 0 else self._slot(h, shift)]


class Vocabulary:
    """Tokens and their ids, of which lower ones merge first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern
        self.tokens, self.ids = list(ranks), list(ranks.values())
        self.hash = PerfectHash(self.tokens)
        self.uid = uuid.uuid4().hex

    def whole(self, piece: bytes) -> int | None:
        """Id of a piece that is a token."""
        at = self.hash.lookup(piece)
        return self.ids[at] if self.tokens[at] == piece else None

    def merge(self, piece: bytes) -> list[int]:
        """Ids after merging the adjacent pair of lowest rank, leftmost first, until none is left."""
        rank, end = self.ranks.get, len(piece)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        pair = [*(rank(piece[i : i + 2], -1) for i in range(end - 1)), -1]
        # The rank above the place: the leftmost pair of the lowest rank comes first.
        heap = [r << _PLACE | i for i, r in enumerate(pair) if r >= 0]
        heapq.heapify(heap)
        while heap:
            least = heapq.heappop(heap)
            i = least & _LAST_PLACE
            if pair[i] != least >> _PLACE:
                continue  # a neighbour has merged meanwhile
            gone = after[i]
            after[i] = stop = after[gone]
            pair[gone] = pair[i] = -1
            if stop < end:
                before[stop] = i
                if (r := rank(piece[i : after[stop]], -1)) >= 0:
                    pair[i] = r
                    heapq.heappush(heap, r << _PLACE | i)
            if i:
                j = before[i]
                pair[j] = r = rank(piece[j:stop], -1)
                if r >= 0:
                    heapq.heappush(heap, r << _PLACE | j)
        out, i = [], 0
        while i < end:
            out.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return out


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split = regex.compile(vocabulary.pattern).findall
        self.pieces = _Remembered(self._piece)
        self.words = _Remembered(lambda word: self.fresh(f" {word}"))

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        found = self.vocabulary.whole(raw)
        ids = self.vocabulary.merge(raw) if found is None else (found,)
        return struct.pack(f"={len(ids)}i", *ids)

    def fresh(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        for held in (self.words, self.pieces):
            if len(held) > CACHED_WORDS:
                held.clear()
        first, *rest = _CUT.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        return self.fresh(first) + b"".join(map(self.words.__getitem__, rest))


class _Remembered(dict):
    """Ids by text, found when first asked for; those of long texts aren't kept."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> bytes:
        ids = self.find(text)
        if len(text) <= CACHED_LENGTH:
            self[text] = ids
        return ids


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in place of the text column.

    Null and empty texts have no ids. Other columns stay; one named like
    ``ids`` is replaced.
    """
    spark = docs.sparkSession
    texts.prepare(spark)
    shared = spark.sparkContext.broadcast(vocabulary)
    rest = [c for c in docs.columns if c not in (text, ids)]
    schema = docs.select(*rest).withColumn(ids, F.array(F.lit(0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = texts.kept(f"bpe-{shared.value.uid}", lambda: _Encoder(shared.value))
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = [encoder(x) for x in part[text].to_pylist()]
                offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(found), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(offsets), values)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in rest), lists], [*rest, ids])

    return docs.select(*rest, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that each row's ids stand for; null ids give no bytes.

    An id outside the vocabulary raises an error.
    """
    spark = encoded.sparkSession
    texts.prepare(spark)
    order = np.argsort(vocabulary.ids)
    tokens = [vocabulary.tokens[i] for i in order]
    shared = spark.sparkContext.broadcast((np.array(vocabulary.ids)[order], tokens))
    rest = [c for c in encoded.columns if c != out]
    schema = encoded.select(*rest).withColumn(out, F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens = shared.value
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts, joined = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                lists = part[ids]
                values = lists.flatten().to_numpy(zero_copy_only=False)
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                if not (known[at] == values).all():
                    raise ValueError("an id is not in the vocabulary")
                size = sizes[at]
                ends = np.cumsum(size)
                total = int(ends[-1]) if len(ends) else 0
                source = np.repeat(starts[at] - ends + size, size) + np.arange(total)
                counts = np.cumsum([0, *(n or 0 for n in lists.value_lengths().to_pylist())])
                offsets = np.concatenate([[0], ends])[counts].astype(np.int32)
                decoded = pa.Array.from_buffers(
                    pa.binary(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(joined[source])]
                )
                yield pa.RecordBatch.from_arrays([*(part[c] for c in rest), decoded], [*rest, out])

    return encoded.select(*rest).mapInArrow(run, schema)
