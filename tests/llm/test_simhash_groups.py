"""SimHash fingerprints from their definition, and groups against comparing every pair."""

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tabfit.llm import simhash_groups
from tabfit.llm.simhash_groups import deal, linked, near_duplicates, upper_tree


def slow_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + k] for i in range(len(words) - k + 1)] or ([words] if words else [])
    values = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def slow_groups(prints, bits):
    """prints: id and fingerprint; gives each position's smallest reachable id."""
    low = [i for i, _ in prints]
    changed = True
    while changed:
        changed = False
        for a, (_, p) in enumerate(prints):
            for b, (_, q) in enumerate(prints):
                if (p ^ q).bit_count() <= bits and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def test_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(list("abcdefghijk"), 60)) for _ in range(12)]
    texts = [b + " " + " ".join(rng.choice(["X", "y", "É"], n % 4)) for n, b in enumerate(base * 5)]
    texts += [None, "", " \n", "one", "One two", "one\x0btwo", "a b c", "w " * 200_000]
    docs = [(1000 - i, t) for i, t in enumerate(texts)] + [(5, base[0]), (5, base[0])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, fingerprint string").repartition(4)
    prints = [(i, slow_fingerprint(t, 3)) for i, t in docs]
    want = sorted((i, f"{p:016x}", low) for (i, p), low in zip(prints, slow_groups(prints, 2)))
    assert sorted(tuple(r) for r in near_duplicates(frame).collect()) == want
    assert near_duplicates(frame.limit(0)).count() == 0


def clustered(rng, n):
    """Random fingerprints, half of them a few bit flips from one another."""
    points = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    for i in range(n // 2, n):
        points[i] = points[rng.integers(0, i)] ^ np.uint64(1 << int(rng.integers(64))) ^ np.uint64(1 << int(rng.integers(64)))
    return np.unique(points)


@pytest.mark.parametrize("bits", [0, 2, 3])
def test_trees_lose_no_link(bits):
    points = clustered(np.random.default_rng(8), 3000)
    tree, shards = upper_tree(points[::7], 9)
    pairs = [at[linked(points[at], bits)] for _, at in deal(tree, points, bits)]
    root = np.arange(len(points))
    for a, b in np.concatenate(pairs):
        root[root == max(root[a], root[b])] = min(root[a], root[b])
    close = np.bitwise_count(points[:, None] ^ points) <= bits
    want = np.arange(len(points))
    while (want != (new := np.where(close, want, len(points)).min(axis=1))).any():
        want = new
    assert shards == 9 and (root == want).all()


def test_crowded_points(monkeypatch):
    """Points too close for a tree to part: both ways of grouping agree."""
    rng = np.random.default_rng(1)
    points = np.unique(np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (900, 3), dtype=np.uint64), axis=1))
    assert (simhash_groups._grow(points, 2) == simhash_groups._grow_by_masks(points, 2)).all()
