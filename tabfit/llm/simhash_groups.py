"""Near-duplicate groups of texts by SimHash fingerprints and vantage-point trees.

Each text gets a 64-bit fingerprint: a bit is 1 if more than half of the XXH64 values of its word
shingles have it. Texts whose fingerprints differ in few bits are linked, and links chain to
groups. A vantage-point tree deals the distinct fingerprints to shards by their Hamming distance
to chosen points. A fingerprint nearer to a boundary than the allowed distance goes to both
sides, so by the triangle inequality each linked pair meets in some shard; inside a shard the
same splitting goes on down to small leaves, which are compared exhaustively.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tabfit.llm.components import components
from tabfit.llm.staging import stored

SEED = 42
#: The upper tree is fitted on at most this many fingerprints; all of them are dealt and compared.
SAMPLE = 20_000
SHARD, LEAF = 20_000, 256
_BLOCK = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + _BLOCK)
        end = cut.start() if cut else len(text)
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes, shingle: int) -> bytes:
    """The 8-byte fingerprint; all zero for a text without words."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for block in _word_blocks(text):
        words = words + block
        runs = zip(*(words[i:] for i in range(shingle)), strict=False)
        digests = b"".join([xxh64_digest(b" ".join(run), SEED) for run in runs])
        ones += _bit_counts(digests)
        total += len(digests) // 8
        words = words[max(0, len(words) - shingle + 1) :]
    if not total and words:
        ones, total = _bit_counts(xxh64_digest(b" ".join(words), SEED)), 1
    return np.packbits(2 * ones > total).tobytes()


def _bit_counts(digests: bytes) -> np.ndarray:
    raw = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    rows = -(-len(raw) // 128) * 128
    bits = np.unpackbits(np.pad(raw, ((0, rows - len(raw)), (0, 0))), axis=1)
    return bits.reshape(-1, 128, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed 64-bit integer) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            found = b"".join(fingerprint(texts[i].as_buffer().to_pybytes() if texts[i].is_valid else b"", shingle) for i in range(len(texts)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.frombuffer(found, ">i8").astype(np.int64))], names=["id", "print"])

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(run, f"id {own.schema['id'].dataType.simpleString()}, print bigint")


@dataclass
class Node:
    """Points within ``radius`` of ``vantage`` go to ``near``, the others to ``far``."""

    vantage: np.uint64
    radius: int
    near: Node | int
    far: Node | int


def _split(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int, np.ndarray] | None:
    """The vantage point, of a few tried, whose median distance cuts the points most evenly."""
    best = None
    for vantage in rng.choice(points, 4):
        away = np.bitwise_count(points ^ vantage).astype(np.int16)
        radius = int(np.median(away))
        for r in (radius, radius - 1):
            near = int((away <= r).sum())
            odds = abs(2 * near - len(points))
            if 0 < near < len(points) and (best is None or odds < best[0]):
                best = odds, vantage, r, away
    return best[1:] if best else None


def upper_tree(sample: np.ndarray, shards: int) -> tuple[Node | int, int]:
    """A tree with about ``shards`` leaves, numbered from 0, and their number."""
    rng, count = np.random.default_rng(SEED), 0

    def build(points: np.ndarray, parts: int) -> Node | int:
        nonlocal count
        cut = _split(points, rng) if parts > 1 and len(points) > 1 else None
        if cut is None:
            count += 1
            return count - 1
        vantage, radius, away = cut
        return Node(vantage, radius, build(points[away <= radius], parts // 2), build(points[away > radius], parts - parts // 2))

    return build(sample, shards), count


def deal(node: Node | int, points: np.ndarray, bits: int, at: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Shard numbers with the positions of their points. Near points close to the boundary also go to the far side."""
    at = np.arange(len(points)) if at is None else at
    if isinstance(node, int):
        yield node, at
        return
    away = np.bitwise_count(points[at] ^ node.vantage).astype(np.int16)
    yield from deal(node.near, points, bits, at[away <= node.radius])
    yield from deal(node.far, points, bits, at[away > node.radius - bits])


def _grow(points: np.ndarray, bits: int) -> np.ndarray:
    """For each point the position of its component's first point, by exhaustive comparison."""
    root = np.arange(len(points))
    if len(points) <= 2 * LEAF and (np.bitwise_count(points[:, None] ^ points) <= bits).sum() == len(points):
        return root
    if len(points) > 4 * sum(comb(64, n) for n in range(1, bits + 1)):
        return _grow_by_masks(points, bits)
    rest = np.arange(len(points))
    while len(rest):
        first, rest, edge = rest[0], rest[1:], [rest[0]]
        while edge and len(rest):
            close = np.bitwise_count(points[rest] ^ points[edge.pop()]) <= bits
            if close.any():
                root[rest[close]] = first
                edge.extend(rest[close])
                rest = rest[~close]
    return root


def _masks(bits: int) -> Iterator[int]:
    for n in range(1, bits + 1):
        yield from (sum(1 << i for i in chosen) for chosen in combinations(range(64), n))


def _grow_by_masks(points: np.ndarray, bits: int) -> np.ndarray:
    """The same for many points too close for a tree: look up every value within ``bits`` of each."""
    order = np.argsort(points)
    ranked = points[order]
    root = np.arange(len(points))
    while True:
        before = root.copy()
        for mask in _masks(bits):
            other = ranked ^ np.uint64(mask)
            slot = np.minimum(np.searchsorted(ranked, other), len(ranked) - 1)
            here = np.flatnonzero(ranked[slot] == other)
            np.minimum.at(root, order[here], root[order[slot[here]]])
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            return root


def linked(points: np.ndarray, bits: int, seed: int = SEED) -> np.ndarray:
    """Pairs (position, position) that connect all points within ``bits`` of each other."""
    rng, pairs, todo = np.random.default_rng(seed), [], [np.arange(len(points))]
    while todo:
        at = todo.pop()
        cut = _split(points[at], rng) if len(at) > LEAF else None
        if cut is not None:
            _, radius, away = cut
            near, far = at[away <= radius], at[away > radius - bits]
            if max(len(near), len(far)) < 0.9 * len(at):
                todo += [near, far]
                continue
        root = _grow(points[at], bits)
        moved = np.flatnonzero(root != np.arange(len(at)))
        pairs.append(np.stack([at[moved], at[root[moved]]], axis=1))
    return np.concatenate(pairs) if pairs else np.empty((0, 2), np.int64)


def fingerprint_links(prints: DataFrame, bits: int) -> DataFrame:
    """Edges (a, b) that connect the distinct values of ``print`` within ``bits`` of each other."""
    count = prints.count()
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE).toPandas()["print"].to_numpy(np.int64).view(np.uint64)
    tree, shards = upper_tree(sample, max(1, -(-count // SHARD)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False)
            for shard, at in deal(tree, points.view(np.uint64), bits):
                if len(at):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), shard, np.int32)), pa.array(points[at])], names=["shard", "print"])

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(frame["print"].to_numpy(np.int64))
        pairs = linked(points.view(np.uint64), bits)
        return pd.DataFrame({"a": points[pairs[:, 0]], "b": points[pairs[:, 1]]})

    return prints.select("print").mapInArrow(send, "shard int, print bigint").groupBy("shard").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """Per row of ``docs``: ``id_col``, fingerprint (16 hex digits) and component_id.

    component_id is the smallest id reachable over links of at most ``bits`` differing bits, the
    row's own included. Words are runs between ASCII white space, A-Z count as a-z; a text with
    fewer words than a shingle is hashed whole. Null and wordless texts have fingerprint zero and
    are linked like any other. Repeated rows stay, in the same group. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    prints = stored(marked.groupBy("print").agg(F.min("id").alias("least")), "distinct-simhash")
    roots = components(fingerprint_links(prints, bits)).withColumnRenamed("node", "print")
    rooted = stored(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "rooted-simhash")
    group = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    known = rooted.join(group, "root").select("print", "component_id")
    return marked.join(known, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
