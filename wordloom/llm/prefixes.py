"""Common beginnings of conversations: a prefix trie over their turns.

Equal conversations are first counted as one sequence. The distinct sequences
are sorted over the cluster, and each task builds ternary search trees over
its range of them, with the turns as numbers. Only the nodes on the first and
the last path of a tree can have a part in a neighbouring one; their figures
are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import text as texts

WIDTH = 16  # bytes of a turn's digest; a path is the digests of its turns
TREE_TURNS = 200_000  # turns of the sequences of one tree, unless a single one is longer

_COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODES = (
    f"key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, {_COUNTS}, ends array<long>, "
    "first binary, first_words array<int>, last binary"
)


def _keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a path, from the empty one on."""
    state, out = blake2b(digest_size=16), []
    for start in range(0, len(path) + 1, WIDTH):
        out.append(state.digest())
        state.update(path[start : start + WIDTH])
    return out


class Tree:
    """A ternary search tree of sequences of numbers; its nodes are those of the trie.

    A node's children form a binary search tree (``low``, ``high``) that starts
    at ``down``. Nodes are numbered as they are made, so parents come first.
    """

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.down = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.words, self.row = [-1], [0], [0], [-1]

    def _make(self, turn: int, parent: int, words: int) -> int:
        for column, value in (
            (self.turn, turn), (self.low, -1), (self.high, -1), (self.down, -1),
            (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.words, words), (self.row, -1),
        ):
            column.append(value)
        return len(self.turn) - 1

    def path(self, turns: list[int], words: list[int]) -> list[int]:
        """The nodes of a sequence from the root on; missing ones are made."""
        nodes = [0]
        for turn, size in zip(turns, words, strict=True):
            links, at = self.down, nodes[-1]
            while links[at] >= 0 and self.turn[links[at]] != turn:
                at = links[at]
                links = self.low if turn < self.turn[at] else self.high
            if links[at] < 0:
                links[at] = self._make(turn, nodes[-1], size)
            nodes.append(links[at])
        return nodes

    def insert_all(self, sequences: list[list[int]], words: list[list[int]]) -> None:
        """Insert sorted sequences, the middle one first, so that siblings are balanced."""
        todo = [(0, len(sequences))]
        while todo:
            start, stop = todo.pop()
            if start < stop:
                middle = (start + stop) // 2
                self.row[self.path(sequences[middle], words[middle])[-1]] = middle
                todo += [(start, middle), (middle + 1, stop)]


def _nodes(rows: pa.RecordBatch, types: pa.Schema) -> pa.RecordBatch:
    """The nodes of one tree. Those that a neighbouring tree may share have a key."""
    paths, words = rows["path"].to_pylist(), rows["words"].to_pylist()
    pieces = np.frombuffer(b"".join(paths), f"S{WIDTH}")
    numbers = np.unique(pieces, return_inverse=True)[1].tolist()
    ends = np.cumsum([len(p) // WIDTH for p in paths]).tolist()
    sequences = [numbers[a:b] for a, b in zip([0, *ends], ends)]
    tree = Tree()
    tree.insert_all(sequences, words)

    here = np.array(tree.row)
    stops = np.flatnonzero(here >= 0)
    members, lowest = np.zeros(len(here), np.int64), np.full(len(here), np.iinfo(np.int64).max)
    members[stops] = rows["n"].to_numpy()[here[stops]]
    lowest[stops] = rows["conv_id"].to_numpy()[here[stops]]
    members, lowest = members.tolist(), lowest.tolist()
    children, leaves, saved = ([0] * len(here) for _ in range(3))
    for node in range(len(here) - 1, -1, -1):
        leaves[node] += not children[node]
        saved[node] += (members[node] - 1) * tree.words[node]
        if node:
            parent = tree.parent[node]
            members[parent] += members[node]
            lowest[parent] = min(lowest[parent], lowest[node])
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    keys: dict[int, bytes] = {}
    for edge in (0, -1):
        keys.update(zip(tree.path(sequences[edge], words[edge]), _keys(paths[edge]), strict=True))
    inside = [p >= 0 and p not in keys for p in tree.parent]
    made = {
        "key": [keys.get(node) for node in range(len(here))],
        "parent_key": [keys.get(p) for p in tree.parent],
        "parent_conv_id": [lowest[p] if own else None for p, own in zip(tree.parent, inside, strict=True)],
        "conv_id": lowest, "depth": tree.depth, "n_convs": members,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends": rows["ends"].take(pa.array(here, mask=here < 0)),
    }
    return _batch(made, len(here), types)


def _batch(made: dict, size: int, types: pa.Schema) -> pa.RecordBatch:
    """A batch of the given columns; others are null."""
    columns = [
        made[f.name] if isinstance(made.get(f.name), pa.Array) else pa.array(made.get(f.name, [None] * size), f.type)
        for f in types
    ]
    return pa.RecordBatch.from_arrays(columns, schema=types)


def _twice_counted(last: bytes, first: bytes, words: list[int], types: pa.Schema) -> pa.RecordBatch:
    """What to take off nodes that two trees share: ``last`` ends the one, ``first`` begins the next."""
    size = min(len(last), len(first)) // WIDTH
    common = next((i for i in range(size) if last[i * WIDTH : (i + 1) * WIDTH] != first[i * WIDTH : (i + 1) * WIDTH]), size)
    # Each shared node lost its words once in both trees, for itself and all nodes above it.
    lost = np.cumsum([*words[:common][::-1], 0])[::-1].tolist()
    made = {
        "key": _keys(first[: common * WIDTH]),
        "n_convs": [0] * (common + 1),
        "n_children": [-1] * common + [0],
        "n_leaves": [-(len(last) == common * WIDTH)] * (common + 1),
        "saved_tokens": lost,
    }
    return _batch(made, common + 1, types)


def _trees(batches: Iterator[pa.RecordBatch], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Nodes of a sorted range of sequences, and a row with its first and last path."""
    begin, end = None, None
    for batch in batches:
        turns = np.cumsum([len(p) // WIDTH for p in batch["path"].to_pylist()])
        start = 0
        while start < len(batch):
            before = turns[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(turns, before + TREE_TURNS, side="right")))
            rows = batch.slice(start, stop - start)
            first, words = rows["path"][0].as_py(), rows["words"][0].as_py()
            if end is None:
                begin = (first, words)
            else:
                yield _twice_counted(end, first, words, types)
            yield _nodes(rows, types)
            end, start = rows["path"][len(rows) - 1].as_py(), stop
    if begin:
        yield _batch({"first": [begin[0]], "first_words": [begin[1]], "last": [end]}, 1, types)


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The distinct sequences of turns: path, words of each turn, and the conversations (n, the smallest, all)."""
    digest = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    turn = F.struct(
        "turn", F.struct("role", F.left("text", F.lit(32))).alias("begin"), F.left(digest, F.lit(2 * WIDTH)).alias("digest"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
    )
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *filled).select("conv_id", turn.alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        rows = rows.unionByName(ids, allowMissingColumns=True)
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = paths.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))
    found = paths.groupBy("path").agg(F.first("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ends"))
    return found.select("path", "words", F.size("ends").cast("long").alias("n"), F.col("ends")[0].alias("conv_id"), "ends")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, one for each distinct beginning.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns are taken by number, nulls first, then by role and text; null roles
    and texts count as empty, and turns without a conv_id are left out.
    ``conversations`` may name conversations that have no turns.

    Returns for each node conv_id (the smallest of its conversations), depth
    (turns of the beginning; 0 is the root), parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children in its
    subtree), saved_tokens (words that needn't be processed again, in its
    subtree, if common turns are processed once) and ends (the conversations
    that have no further turns, in order; null if there are none).
    """
    spark = turns.sparkSession
    texts.prepare(spark)
    types = texts.arrow_schema(_NODES)
    ranges = sequences(turns, conversations).repartitionByRange("path").sortWithinPartitions("path")
    made = session.materialize(ranges.mapInArrow(lambda batches: _trees(batches, types), _NODES), "prefix-trees")

    # One row for each task that built trees.
    edges = made.where("last IS NOT NULL").select(
        F.lag("last").over(Window.orderBy("first")).alias("last"), "first", "first_words"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                yield _twice_counted(r["last"], r["first"], r["first_words"], types)

    shared = made.where("key IS NOT NULL").unionByName(edges.where("last IS NOT NULL").mapInArrow(compare, _NODES))
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    shared = shared.groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("parent_key", "depth")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in counts), F.first("ends", ignorenulls=True).alias("ends"),
    )
    shared = session.materialize(shared, "shared-nodes")
    own = made.where("key IS NULL AND last IS NULL").select(*shared.columns, "parent_conv_id")
    nodes = own.unionByName(shared, allowMissingColumns=True).drop("key")
    parents = session.bounded_broadcast(shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_id")))
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "merged_id").alias("parent_conv_id"), *counts, "ends"
    )
