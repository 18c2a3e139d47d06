"""Exact top-k inner-product search with ball trees.

The vectors are dealt into shards, each holding a ball tree. A query visits
nodes by their upper bound for the inner product, query . centre + |query| *
radius, and leaves out those that can't beat its current kth score. That score
travels: a first pass searches one shard per query, and every other shard
starts from the kth score found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom import session
from wordloom.llm import text as texts

SHARD = 16_384  # vectors per tree
LEAF = 64  # vectors per leaf
BLOCK = 1024  # queries that go down a tree together
TASK_QUERIES = 200_000  # queries that one task holds


class BallTree:
    """Nodes over reordered vectors: centre, radius, range and children."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.arange(len(vectors))
        self.nodes: list[tuple[int, int, int, int]] = []
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self._build(vectors, 0, len(vectors))

    def _build(self, vectors: np.ndarray, start: int, stop: int) -> int:
        own = vectors[self.order[start:stop]]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        node = len(self.nodes)
        self.nodes.append((start, stop, -1, -1))
        self.centres.append(centre)
        self.radii.append(float(away.max()))
        if stop - start > LEAF and away.max() > 0:
            # Split between two far points at the median.
            one = own[away.argmax()]
            two = own[((own - one) ** 2).sum(axis=1).argmax()]
            half = (stop - start) // 2
            self.order[start:stop] = self.order[start:stop][np.argpartition(own @ (two - one), half)]
            left = self._build(vectors, start, start + half)
            right = self._build(vectors, start + half, stop)
            self.nodes[node] = (start, stop, left, right)
        return node


def search(
    tree: BallTree, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The k best (scores, ids) for each query among rows other than its own.

    ``floor`` is a score that k other rows are known to reach; nodes bounded
    below it are left out. All queries go down the tree together, each node
    only with those that may still gain from it, the more promising child of
    most queries first.
    """
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    floor, norms = floor.copy(), np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    centres, radii = np.array(tree.centres), np.array(tree.radii)
    stack = [(0, np.arange(len(queries)))]
    while stack:
        node, some = stack.pop()
        bound = queries[some] @ centres[node] + norms[some] * radii[node]
        # Scores are whole numbers; the margin covers rounding. Equal bounds stay, for ties.
        some = some[bound >= floor[some] - 1e-3]
        if not len(some):
            continue
        start, stop, left, right = tree.nodes[node]
        if left >= 0:
            gain = (queries[some] @ (centres[left] - centres[right])).sum()
            stack += [(right, some), (left, some)] if gain >= 0 else [(left, some), (right, some)]
            continue
        rows = tree.order[start:stop]
        scores = np.rint(queries[some].astype(float) @ vectors[rows].T.astype(float)).astype(np.int64)
        for q, line in zip(some.tolist(), scores, strict=True):
            good = (line >= floor[q]) & (ids[rows] != own[q])
            if good.any():
                both = np.concatenate([best[q][0], line[good]]), np.concatenate([best[q][1], ids[rows][good]])
                top = np.lexsort((both[1], -both[0]))[:k]
                best[q] = both[0][top], both[1][top]
                if len(top) == k:
                    floor[q] = max(floor[q], best[q][0][-1])
    return best


def _tasks(queries: DataFrame, shards: int, first: bool) -> DataFrame:
    """Queries for the shards that they search: one in the first pass, the others in the second."""
    seed = F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int")
    if first:
        return queries.withColumn("shard", seed)
    every = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    return every.where(F.col("shard") != seed)


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest integer inner products of every query with the other rows.

    ``vectors`` has vec_id and embedding; components become floor(scale * x).
    ``is_query`` is a condition on the rows. Returns query_id, rank from 1,
    vec_id and score; ties go to the smaller vec_id. Vectors that are null,
    hold a null or non-finite component or have no identifier take no part,
    and a vector only meets those of its own length. Rows that repeat a
    vec_id count as one row of that id: the first by its components.
    """
    spark = vectors.sparkSession
    texts.prepare(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    usable = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    rows = rows.withColumn("asked", F.coalesce(is_query, F.lit(False))).select("vec_id", whole.alias("vector"), "asked")
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("vector", "asked")).alias("r")).select("vec_id", "r.*")
    rows = session.materialize(rows.where(F.size("vector") > 0), "search-vectors")
    shards = max(1, -(-rows.count() // SHARD))
    queries = rows.where("asked").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("point"))
    blocks = max(1, -(-queries.count() // TASK_QUERIES))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id", F.lit("block")), F.lit(blocks)).cast("int"))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit("shard")), F.lit(shards)).cast("int"))
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    out = "query_id long, vec_id long, score long"

    def one_shard(shard: pd.DataFrame, asked: pd.DataFrame) -> Iterator[pd.DataFrame]:
        found = []
        for size, own in shard.groupby(shard["vector"].map(len)):
            same = asked[asked["point"].map(len) == size]
            if not len(same):
                continue
            matrix = np.stack(own["vector"].to_numpy())
            tree, ids = BallTree(matrix.astype(float)), own["vec_id"].to_numpy()
            for start in range(0, len(same), BLOCK):
                part = same.iloc[start : start + BLOCK]
                names = part["query_id"].to_numpy()
                best = search(
                    tree, matrix, ids, np.stack(part["point"].to_numpy()), names, part["floor"].to_numpy(), k
                )
                found += [(q, int(v), int(s)) for q, (ss, vs) in zip(names.tolist(), best, strict=True) for s, v in zip(ss, vs, strict=True)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    def run(tasks: DataFrame) -> DataFrame:
        return dealt.groupBy("shard", "block").cogroup(tasks.groupBy("shard", "block")).applyInPandas(one_shard, out)

    lowest = -(1 << 62)
    near = session.materialize(
        run(_tasks(queries, shards, True).withColumn("floor", F.lit(lowest))), "search-first"
    )
    floors = near.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(lowest)).alias("floor")
    )
    rest = _tasks(queries, shards, False).join(floors, "query_id", "left").fillna({"floor": lowest})
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.unionByName(run(rest)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
