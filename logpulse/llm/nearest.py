"""Nearest vectors by counting collisions on sorted random projections.

Near vectors have near projections. For each projection a block of vectors is
sorted once. A query's window around its own projection widens step by step
(virtual rehashing), and vectors that lie in many of the windows are compared
exactly. The windows stop widening when they are so wide that a vector nearer
than the k-th best would have been counted with high probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import table
from logpulse.llm.vectors import matrix, usable

PROJECTIONS = 96
#: A vector is compared once it lies in this share of the windows.
COLLISIONS = 0.5
#: Half a window's width, as a multiple of the k-th best distance, at which a query ends.
ENOUGH = 0.85
FIRST_WIDTH, WIDER = 0.1, 1.35
#: Vectors per indexed block, and queries per block of queries.
BLOCK = 8192


class CollisionIndex:
    """Sorted projections of a block of unit vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.lines = np.random.default_rng(11).standard_normal((vectors.shape[1], PROJECTIONS))
        places = self.vectors @ self.lines
        # The sorted projections lie end to end, each shifted past the one before, so one search serves all.
        self.shift = np.arange(PROJECTIONS) * (2 * np.abs(places).max() + 1)
        self.order = np.argsort(places, axis=0).T.ravel()
        self.sorted = (np.sort(places, axis=0) + self.shift).T.ravel()
        self.starts = np.arange(PROJECTIONS) * len(self.ids)

    def _at(self, places: np.ndarray) -> np.ndarray:
        """Where these places, one per projection, fall in the sorted projections."""
        return np.clip(np.searchsorted(self.sorted, places), self.starts, self.starts + len(self.ids))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the k nearest other vectors, ties to the smaller id."""
        center = query @ self.lines + self.shift
        counts = np.zeros(len(self.ids), np.int64)
        scores = np.full(len(self.ids), -np.inf)
        done = self.ids == query_id
        low = high = self._at(center)
        width = FIRST_WIDTH
        while True:
            a, b = self._at(center - width), self._at(center + width)
            entered = [self.order[i:j] for i, j in zip([*a, *high], [*low, *b], strict=True)]
            counts += np.bincount(np.concatenate(entered), minlength=len(counts))
            low, high = a, b
            new = np.flatnonzero((counts >= COLLISIONS * PROJECTIONS) & ~done)
            scores[new] = np.einsum("ij,j->i", self.vectors[new], query)
            done[new] = True
            found = np.flatnonzero(scores > -np.inf)
            if len(found) >= k:
                kth = np.partition(scores[found], -k)[-k]
                if width >= ENOUGH * np.sqrt(max(0.0, 2 - 2 * kth)):
                    break
            if done.all():
                break
            width *= WIDER
        best = found[np.lexsort((self.ids[found], -scores[found]))[:k]]
        return self.ids[best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest vectors of each query by cosine, itself left out.

    Output: query_id, rank (from 1), the key, score. Vectors are dealt into
    blocks by a hash of their id and so are the queries; every pair of blocks is a
    task of bounded size, and only each block's k best are ranked. Vectors are
    compared with those of their own length.
    """
    base, asked = usable(vectors, key, vector), usable(queries, key, vector)
    shards, parts = (max(1, -(-df.count() // BLOCK)) for df in (base, asked))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    indexed = base.withColumn("shard", place(shards)).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asking = asked.withColumn("part", place(parts)).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    group = ["width", "shard", "part"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = [(0, 0, 0.0)][:0]
        if len(left) and len(right):
            index = CollisionIndex(left["id"].to_numpy(), matrix(left["v"]))
            for query_id, query in zip(right["id"].to_pylist(), matrix(right["v"]), strict=True):
                rows += [(query_id, int(i), float(s)) for i, s in zip(*index.search(query_id, query, k), strict=True)]
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", key, "score"])

    found = indexed.groupBy(*group).cogroup(asking.groupBy(*group)).applyInArrow(search, f"query_id long, `{key}` long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key)).cast("int")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every embedding whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
