"""Benchmark decontamination by winnowed fingerprints.

Of every window of consecutive k-word grams the one with the smallest hash is kept (the rightmost
of equals), so two texts that share ``SPAN`` words in a row always share a kept gram there. Kept
grams of documents and benchmark items are joined on their hash; each joined pair carries the
hashes of the words around it, which extend the hit to both sides and confirm it word by word.
Items shorter than ``SPAN`` words form one span of their own length; for them every gram of that
length is kept, which is winnowing with a window of one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.byte_words import mixed, powers, text_blocks, words_of
from tabfit.llm.staging import stored

SPAN, GRAM = 13, 8
#: Benchmark fingerprints are sent to every task as a filter up to this number (32 MB); beyond
#: it, all fingerprints of the documents take part in the join.
FILTER_LIMIT = 4_000_000
_GRAM_BASE = 0xD6E8FEB86659FD93
SEED_TYPE = pa.list_(pa.struct([("print", pa.int64()), ("at", pa.int32()), ("side", pa.int32()), ("words", pa.list_(pa.int64()))]))
SEEDS = "array<struct<print:bigint,at:int,side:int,words:array<bigint>>>"


def gram_hashes(words: np.ndarray, n: int, span: int) -> np.ndarray:
    """The hash of each run of ``n`` words; grams kept for different spans get unrelated hashes."""
    out = np.full(max(0, len(words) - n + 1), span, np.uint64)
    for i, factor in enumerate(powers(_GRAM_BASE, n + 1)[1:]):
        out += words[i : i + len(out)] * factor
    return mixed(out)


def winnowed(grams: np.ndarray, window: int, valid: np.ndarray) -> np.ndarray:
    """Positions of the rightmost smallest gram of each window whose start is in ``valid``."""
    n = len(grams) - window + 1
    if n <= 0 or not len(valid):
        return np.empty(0, np.int64)
    least = grams[:n].copy()
    where = np.zeros(n, np.int8)
    for i in range(1, window):
        nearer = grams[i : i + n] <= least
        np.minimum(least, grams[i : i + n], out=least)
        where[nearer] = i
    kept = np.zeros(len(grams), bool)
    kept[valid + where[valid]] = True
    return np.flatnonzero(kept)


def _seeds(hashes: np.ndarray, first: np.ndarray, short: list[int], wanted: np.ndarray | None, outside: int, whole: bool) -> pa.Array:
    """Kept grams of each text with the words around them.

    ``short`` are the lengths under SPAN to look for. With ``whole``, a text gives grams of the
    length that fits it alone (a benchmark item); otherwise grams of every length (a document).
    """
    count = np.diff(first)
    text_of = np.repeat(np.arange(len(count)), count)
    found = []
    for span, gram in [(SPAN, GRAM), *((n, n) for n in short)]:
        start = np.arange(max(0, len(hashes) - span + 1))
        start = start[text_of[start] == text_of[start + span - 1]]
        if whole and span < SPAN:
            start = start[count[text_of[start]] == span]
        grams = gram_hashes(hashes, gram, span)
        at = winnowed(grams, span - gram + 1, start)
        prints = grams[at]
        if wanted is not None:
            slot = np.minimum(np.searchsorted(wanted, prints), max(0, len(wanted) - 1))
            hit = wanted[slot] == prints if len(wanted) else np.zeros(len(prints), bool)
            at, prints = at[hit], prints[hit]
        side = span - gram
        near = at[:, None] + np.arange(-side, gram + side)
        text = text_of[at]
        inside = (near >= first[text][:, None]) & (near < first[text + 1][:, None])
        around = np.where(inside, hashes[np.clip(near, 0, max(0, len(hashes) - 1))] if len(hashes) else 0, np.uint64(outside))
        words = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * near.shape[1], pa.int32()), pa.array(around.astype(np.uint64).view(np.int64).ravel()))
        rows = pa.StructArray.from_arrays(
            [pa.array(prints.view(np.int64)), pa.array((at - first[text]).astype(np.int32)), pa.array(np.full(len(at), side, np.int32)), words],
            fields=list(SEED_TYPE.value_type),
        )
        found.append((text, rows))
    text = np.concatenate([t for t, _ in found])
    order = np.argsort(text, kind="stable")
    rows = pa.concat_arrays([r for _, r in found]).take(pa.array(order))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(count) + 1)), pa.int32()), rows)


def fingerprints(texts: DataFrame, id_col: str, text_col: str, short: list[int] | None = None, wanted=None, whole: bool = False) -> DataFrame:
    """Per row of ``texts``: id, n_words and its kept grams (only those in ``wanted``, if given)."""
    outside = 1 if whole else 0
    lengths = list(range(1, SPAN)) if short is None else short

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        only = None if wanted is None else wanted.value
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch, 1):
                words = words_of(data, offsets)
                seeds = _seeds(words.hashes, words.first, lengths, only, outside, whole)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(np.diff(words.first)), seeds], names=["id", "n_words", "seeds"])

    own = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(run, f"id {own.schema['id'].dataType.simpleString()}, n_words bigint, seeds {SEEDS}")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: how many of its words lie in spans shared with benchmark items.

    Returns ``id_col``, n_words, n_hit (words inside any shared span), n_items, items (their ids as
    sorted strings) and contaminated (n_hit > 0 and at least a twentieth of the words). A null or
    wordless text has no words and no hits; a null or wordless item matches nothing; an item
    without id counts towards n_hit, not towards n_items. Repeated documents are judged each on
    their own. Other columns are ignored. An empty table gives an empty result or no hits.
    """
    spark = docs.sparkSession
    items = stored(fingerprints(benchmark, item_col, item_text_col, whole=True), "benchmark-prints")
    short = sorted(r[0] for r in items.where(f"n_words between 1 and {SPAN - 1}").select("n_words").distinct().collect())
    item_seeds = items.select(F.col("id").cast("string").alias("item"), F.explode("seeds").alias("s")).select("item", F.col("s.print").alias("print"), F.col("s.words").alias("item_words")).distinct()
    prints = item_seeds.select("print").distinct()
    wanted = None
    if prints.count() <= FILTER_LIMIT:
        wanted = spark.sparkContext.broadcast(np.sort(prints.toPandas()["print"].to_numpy(np.int64).view(np.uint64)))
    marked = fingerprints(docs, id_col, text_col, short=short, wanted=wanted)
    marked = stored(marked.withColumn("row", F.monotonically_increasing_id()), "document-prints")

    seeds = marked.select("row", F.explode("seeds").alias("s")).select("row", "s.*")
    same = F.zip_with("words", "item_words", lambda a, b: a == b)

    def run(flags):
        """How many flags hold before the first that doesn't."""
        stop = F.array_position(flags, False)
        return F.when(stop > 0, stop - 1).otherwise(F.size(flags)).cast("int")

    gram = F.size("same") - 2 * F.col("side")
    hits = (
        seeds.join(item_seeds, "print")
        .select("row", "item", "at", "side", same.alias("same"))
        .select("row", "item", "at", "side", gram.alias("gram"), run(F.reverse(F.slice("same", 1, F.col("side")))).alias("left"), run(F.slice("same", F.col("side") + 1, gram + F.col("side"))).alias("right"))
        .where("right >= gram and left + right >= gram + side")
        .select("row", "item", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"))
    )
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    per_row = (
        hits.withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return marked.select("row", "id", "n_words").join(per_row, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        n_hit.cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
