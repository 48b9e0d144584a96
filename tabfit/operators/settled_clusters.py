"""Lloyd rounds over points in 3-D, as many as it takes until no point changes cluster.

A clustering may need hundreds of rounds, so the points are packed into blocks of doubles once. A round then
compares whole blocks with the centres and brings back only the sums of each cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.session import ship_package

Centers = list[tuple[float, float, float]]

#: A centre that moves less than this has only been summed in another order; it stays where it was.
ROUNDING = 1e-13
SUMS = "cluster int, x double, y double, z double, points bigint, moved bigint"


def nearest_center(centers: Centers) -> Column:
    """(squared distance d, cluster) of the centre nearest to x, y, z; of equally near ones the first."""
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    return F.array_min(F.array(*[
        F.struct(((x - a) * (x - a) + (y - b) * (y - b) + (z - c) * (z - c)).alias("d"), F.lit(i).alias("cluster"))
        for i, (a, b, c) in enumerate(centers)
    ]))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        yield pa.RecordBatch.from_arrays([pa.array([points.tobytes()], pa.binary())], ["points"])


def _nearest(points: np.ndarray, centers: Centers) -> np.ndarray:
    x, y, z = points
    return np.argmin([(x - a) * (x - a) + (y - b) * (y - b) + (z - c) * (z - c) for a, b, c in centers], axis=0)


def _add_up(centers: Centers, before: Centers) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(centers)
        sums, counts = np.zeros((3, k)), np.zeros((2, k), np.int64)
        for batch in batches:
            for block in batch.column(0):
                points = np.frombuffer(block.as_buffer()).reshape(3, -1)
                cluster = _nearest(points, centers)
                sums += [np.bincount(cluster, axis, k) for axis in points]
                moved = cluster[cluster != _nearest(points, before)]
                counts += [np.bincount(cluster, minlength=k), np.bincount(moved, minlength=k)]
        columns = [pa.array(np.arange(k, dtype=np.int32)), *map(pa.array, sums), *map(pa.array, counts)]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "x", "y", "z", "points", "moved"])

    return add_up


def settled_centers(points: DataFrame, centers: Centers) -> Centers:
    """The centres, from ``centers`` on, at which each is the mean of the points x, y, z nearest to it."""
    ship_package(points.sparkSession)
    blocks = points.select("x", "y", "z").mapInArrow(_pack, "points binary").persist()
    before = None
    while True:
        sums = blocks.mapInArrow(_add_up(centers, before or centers), SUMS).groupBy("cluster").agg(*(F.sum(c).alias(c) for c in ("x", "y", "z", "points", "moved")))
        found = {r["cluster"]: r for r in sums.collect() if r["points"]}
        if before and len(found) == len(centers) and not any(r["moved"] for r in found.values()):
            break
        means = [tuple(found[i][a] / found[i]["points"] for a in "xyz") if i in found else c for i, c in enumerate(centers)]
        means = [c if math.dist(c, m) <= ROUNDING else m for c, m in zip(centers, means)]
        if len(found) < len(centers):
            # An empty cluster takes over the point farthest from its centre.
            far = points.agg(F.max_by(F.struct("x", "y", "z"), nearest_center(centers)["d"]).alias("p")).first()["p"]
            means[min(set(range(len(centers))) - set(found))] = (far["x"], far["y"], far["z"])
        before, centers = centers, means
    blocks.unpersist()
    return centers
