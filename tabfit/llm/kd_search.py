"""Exact top-k search by inner product with a k-d tree per shard.

Vectors are dealt to shards by a hash of their id, so copies of one vector spread out. Each shard
builds a tree by median splits with tight bounding boxes. A query visits boxes in order of the best
score any point inside could have, and stops when that is below its k-th best score so far. That
score is first found in the query's home shard and then travels with it to all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.staging import stored

#: Vectors in a shard, queries answered together, and vectors in a leaf.
SHARD, BLOCK, LEAF = 16_384, 2048, 128
_FOUND = "query_id bigint, vec_id bigint, score bigint"
#: Stands for a k-th score that isn't known yet.
_NONE = -(2**63)


def _fitting(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers can hold them."""
    return np.clip(scores, -(2**63), 2**63 - 1) if scores.dtype == object else scores


class Tree:
    """Median splits of ``points`` along the widest side of their box, down to LEAF points."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.ids, self.points, self.rows, self.below = ids, points, [], []
        self._grow(np.arange(len(ids)))
        self.low = np.stack([points[r].min(axis=0) for r in self.rows])
        self.high = np.stack([points[r].max(axis=0) for r in self.rows])

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.rows)
        self.rows.append(rows)
        self.below.append(())
        if len(rows) > LEAF:
            side = np.ptp(self.points[rows], axis=0).argmax()
            parts = np.argpartition(self.points[rows, side], len(rows) // 2)
            self.below[node] = tuple(self._grow(rows[half]) for half in (parts[: len(rows) // 2], parts[len(rows) // 2 :]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each query could have in each box."""
        return _fitting(np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T)

    def best(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """Up to k (-score, id) of ids other than ``own``, best first, none scoring under ``least``."""
        found: list[tuple[int, int]] = []
        todo = [(-bounds[0], 0)]
        while todo and -todo[0][0] >= least:
            node = heappop(todo)[1]
            for child in self.below[node]:
                if bounds[child] >= least:
                    heappush(todo, (-bounds[child], child))
            if not self.below[node]:
                rows = self.rows[node]
                scores = _fitting(self.points[rows] @ query)
                good = np.flatnonzero((scores >= least) & (self.ids[rows] != own))
                if len(good):
                    found = sorted([*found, *((-int(scores[i]), int(self.ids[rows[i]])) for i in good)])[:k]
                    least = max(least, -found[-1][0]) if len(found) == k else least
        return found


def _exact(points: np.ndarray, queries: np.ndarray) -> type:
    """Floating point if every sum of products is exact in it (then it is much faster), else Python integers."""
    most = max(1, np.abs(points).max()) * max(1, np.abs(queries).max()) * points.shape[1]
    return np.float64 if most < 2**53 else object


def _search(k: int):
    """Answers the queries of each shard; its vectors come first, so they are held while queries stream by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, trees = None, [], {}
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("n", "shard", "asks")])
            cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
            for rows in np.split(np.arange(len(batch)), cuts):
                for at in range(0, len(rows), BLOCK):
                    few = batch.slice(rows[at], len(rows[at : at + BLOCK]))
                    n, shard, asks = keys[:, rows[at]].tolist()
                    ids, points = few.column("id").to_numpy(), few.column("v").flatten().to_numpy().reshape(-1, n)
                    if place != (n, shard):
                        place, held, trees = (n, shard), [], {}
                    if not asks:
                        held.append((ids, points))
                    elif held:
                        held = [tuple(map(np.concatenate, zip(*held, strict=True)))] if len(held) > 1 else held
                        yield _answers(held[0], trees, ids, points, few.column("least").to_pylist(), k)

    return run


def _answers(vectors: tuple[np.ndarray, np.ndarray], trees: dict[type, Tree], ids: np.ndarray, asked: np.ndarray, least: list[int], k: int) -> pa.RecordBatch:
    """Up to k rows for each query; ``trees`` keeps the shard's tree for each kind of number."""
    kind = _exact(vectors[1].astype(float), asked.astype(float))
    if kind not in trees:
        trees[kind] = Tree(vectors[0], vectors[1].astype(kind))
    tree, asked = trees[kind], asked.astype(kind)
    found = [
        (own, other, -score)
        for query, own, bounds, low in zip(asked, ids.tolist(), tree.bounds(asked), least, strict=True)
        for score, other in tree.best(query, own, bounds, k, low)
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * 3, names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The k best rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Components count as floor(scale * x). The score is the inner product; ties go to the smaller
    id. Rows with the query's own id are no candidates. Vectors that are null or empty or hold null
    or non-finite components take no part, nor do rows without id, and only vectors of equal length are compared. A
    repeated candidate row takes as many ranks as it has copies; a repeated query is answered once.
    A score that 64 bits can't hold counts as the nearest one that they can.
    """

    def prepared(rows: DataFrame) -> DataFrame:
        x = F.transform(vector_col, lambda c: c.cast("double"))
        usable = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
        own = rows.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(usable)
        return own.select(F.col(id_col).cast("bigint").alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"), F.size(vector_col).alias("n"))

    points, asked = stored(prepared(vectors), "search-vectors"), stored(prepared(queries).dropDuplicates(["id"]), "search-queries")
    shards = max(1, -(-points.count() // SHARD))
    home, unknown = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(_NONE).cast("bigint")
    placed = points.select("id", "v", "n", home, F.lit(False).alias("asks"), unknown.alias("least"))

    def search(to: DataFrame) -> DataFrame:
        each = placed.unionByName(to.withColumn("asks", F.lit(True)))
        return each.repartitionById(shards, "shard").sortWithinPartitions("shard", "n", "asks").mapInArrow(_search(k), _FOUND)

    at_home = asked.select("id", "v", "n", home)
    first = stored(search(at_home.withColumn("least", unknown)), "search-home")
    found = first
    if shards > 1:
        known = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).alias("known"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
        away = at_home.join(known, "id", "left").select("id", "v", "n", F.coalesce("known", unknown).alias("least"), F.explode(others).alias("shard"))
        found = first.union(search(away))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
