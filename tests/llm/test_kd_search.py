"""Top-k search against scoring every pair."""

import math

import numpy as np
import pytest

from tabfit.llm import kd_search
from tabfit.llm.kd_search import top_k


@pytest.mark.parametrize("shard, block", [(16_384, 2048), (300, 7)])
def test_equals_scoring_all_pairs(spark, monkeypatch, shard, block):
    monkeypatch.setattr(kd_search, "SHARD", shard)
    monkeypatch.setattr(kd_search, "BLOCK", block)
    monkeypatch.setattr(kd_search, "LEAF", 16)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8).round(1 if i % 2 else 3)]) for i in range(900)]
    rows += [(1000 + i, rows[5][1]) for i in range(300)]
    rows += [(2000, None), (2050, []), (2100, [1.0, None] * 4), (2150, [math.nan] * 8), (2200, [math.inf] * 8), (2250, [1.0, 2.0]), (2251, [3.0, 4.0]), (2300, [1e15] * 3), (2301, [1e15, 1.0, 1.0]), (50, rows[50][1])]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(5)
    got = sorted(tuple(r) for r in top_k(frame, frame.where("vec_id % 50 = 0 and vec_id <> 2300")).collect())
    points = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for query, q in {i: v for i, v in points if i % 50 == 0 and i != 2300}.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v in points if i != query and len(v) == len(q))
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert got == sorted(want)
    assert top_k(frame.limit(0), frame).count() == 0


def test_ties_of_scores_beyond_floating_point(spark, monkeypatch):
    """Forty equal vectors over several shards: the smallest ids win, though a double can't hold their score."""
    monkeypatch.setattr(kd_search, "SHARD", 8)
    rows = [(i, [float(2**22 + 1), float(2**22 + 3)]) for i in range(40)] + [(None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r["rank"], r.vec_id, r.score) for r in kd_search.top_k(vectors, vectors.where("vec_id = 39"), k=5).orderBy("rank").collect()]
    score = (256 * (2**22 + 1)) ** 2 + (256 * (2**22 + 3)) ** 2
    assert got == [(i + 1, i, score) for i in range(5)]


def test_scores_beyond_64_bits_count_as_the_largest(spark, monkeypatch):
    monkeypatch.setattr(kd_search, "SHARD", 2)
    rows = [(i, [1e12 + i, 1e12]) for i in range(6)] + [(6, [-1e12, -1e12]), (7, [1e-2, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id = 5"), k=7).orderBy("rank").collect()]
    assert got == [*((i, 2**63 - 1) for i in range(5)), (7, 2 * 256 * (10**12 + 5)), (6, -(2**63))]
