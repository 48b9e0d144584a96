"""Phrases whose words stand together more often than chance would have it.

Fingerprints are prefix polynomials over a text's bytes for words, and over the words for phrases.
A shuffle adds up how often each fingerprint occurs and keeps a pointer to one occurrence. A phrase
can't be more frequent than its parts, so longer phrases are counted only where both parts that are a
word shorter may be frequent; a bitmap of fixed size says so, and can only let too many through. Bare
counts come first, so that pointers are shuffled for frequent phrases alone, whose text is then read there. A second fingerprint of each occurrence
shows where different phrases share the first one; those are counted again by their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabfit.llm.byte_words import LOWER, mixed, powers, text_blocks
from tabfit.llm.staging import stored

#: Bits of the bitmap of frequent fingerprints (8 MB), sent to every task.
FILTER_BITS = 1 << 26
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
#: Bytes of text worked on at a time, and the part of them that a polynomial spans.
_TEXT, _BLOCK = 1 << 20, 1 << 18
#: 0: part of a word, 1: between words, 2: between pieces.
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
#: Words longer than this get a second fingerprint that isn't a polynomial.
_LONG = 255
_BYTE = LOWER.astype(np.uint64) + np.uint64(1)
_TABLES = _BYTE, mixed(_BYTE)
_PRINTS = "print long, low long, high long, count long, row long, at int, size int"


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return powers(base, size), powers(pow(base, -1, 1 << 64), size)


def prints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int, table: np.ndarray | None = None) -> np.ndarray:
    """Fingerprint of ``values[start:end]``, looked up in ``table`` if given, for each span; spans are in order."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK, "right")))
        low, high = int(starts[at]), int(ends[to - 1])
        up, down = _powers(base, max(_BLOCK, 1 << (high - low).bit_length()))
        own = values[low:high] if table is None else table[values[low:high]]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(own * up[: high - low], out=sums[1:])
        out[at:to] = mixed((sums[ends[at:to] - low] - sums[starts[at:to] - low]) * down[starts[at:to] - low])
        at = to
    return out


@dataclass
class _Words:
    """Words of several texts: bytes from ``starts`` to ``ends``, and the piece and text each is in."""

    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    hashes: tuple[np.ndarray, np.ndarray]


def _words(data: np.ndarray, offsets: np.ndarray) -> _Words:
    kind = _KIND[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    piece = np.cumsum(kind == 2)[starts] + text if len(starts) else text
    first, second = (prints(data, starts, ends, base, table) for base, table in zip(_BASES, _TABLES, strict=True))
    for i in np.flatnonzero(ends - starts > _LONG):
        second[i] = xxhash.xxh3_64_intdigest(LOWER[data[starts[i] : ends[i]]].tobytes())
    return _Words(starts, ends, piece, text, (first, second))


def _held(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    slot = fingerprints % np.uint64(FILTER_BITS)
    return (bitmap[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _phrases(words: _Words, n: int, languages: np.ndarray, parts: np.ndarray | None, only: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and both fingerprints of each phrase of ``n`` words; with n = 0 every word holds an empty one.

    ``parts`` and ``only``, if given, are bitmaps that must hold the phrase's two parts of n - 1 words and itself.
    """
    if len(words.starts) < max(1, n):
        return (np.empty(0, np.int64),) * 3
    at = np.arange(len(words.starts) - max(0, n - 1))
    at = at[words.piece[at] == words.piece[at + max(0, n - 1)]]
    language = languages[words.text]

    def fingerprint(at: np.ndarray, n: int) -> np.ndarray:
        return mixed(prints(words.hashes[0], at, at + n, _BASES[0]) ^ language[at])

    if parts is not None:
        may = _held(parts, fingerprint(np.arange(len(words.starts) - n + 2), n - 1))
        at = at[may[at] & may[at + 1]]
    first = fingerprint(at, n)
    if only is not None:
        kept = _held(only, first)
        at, first = at[kept], first[kept]
    return at, first, prints(words.hashes[1], at, at + n, _BASES[1]) ^ language[at]


def _counted(docs: DataFrame, n: int, parts) -> DataFrame:
    """How often each fingerprint of ``n`` words occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pa.default_memory_pool().release_unused()
            languages = batch.column(1).to_numpy().view(np.uint64)
            for a, b, data, offsets in text_blocks(batch, 0, _TEXT):
                found, count = np.unique(_phrases(_words(data, offsets), n, languages[a:b], parts.value)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.uint64).view(np.int64)), pa.array(count.astype(np.int64))], names=["print", "count"])

    found = docs.select("text", F.xxhash64("lang").alias("language")).mapInArrow(run, "print long, count long")
    # Dealt out first: most are rare, so adding up before the shuffle would only fill memory beside the Python workers.
    return found.repartition("print").groupBy("print").agg(F.sum("count").alias("count"))


def _located(docs: DataFrame, lengths: tuple[int, ...], only=None) -> DataFrame:
    """How often each phrase fingerprint occurs, the least and greatest second one, and one occurrence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, languages = batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)
            for a, b, data, offsets in text_blocks(batch, 0, _TEXT):
                words = _words(data, offsets)
                for n in lengths:
                    at, first, second = _phrases(words, n, languages[a:b], None, only and only.value)
                    if not len(at):
                        continue
                    order = np.argsort(first, kind="stable")
                    first, second = first[order], second[order].view(np.int64)
                    new = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                    one = at[order[new]]
                    text = words.text[one]
                    size = words.ends[one + n - 1] - words.starts[one] if n else np.zeros(len(one), int)
                    columns = [
                        first[new].view(np.int64), np.minimum.reduceat(second, new), np.maximum.reduceat(second, new), np.diff(np.append(new, len(first))),
                        rows[a:b][text], (words.starts[one] - offsets[text]).astype(np.int32), size.astype(np.int32),
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["print", "low", "high", "count", "row", "at", "size"])

    found = docs.select("text", "row", F.xxhash64("lang").alias("language")).mapInArrow(run, _PRINTS)
    where = [F.first(c).alias(c) for c in ("row", "at", "size")]
    return found.groupBy("print").agg(F.sum("count").alias("count"), F.min("low").alias("low"), F.max("high").alias("high"), *where)


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """A bit for each fingerprint modulo FILTER_BITS; at most FILTER_BITS / 64 rows come to the driver."""
    slot = F.expr(f"print & {FILTER_BITS - 1}")
    words = frequent.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits"))
    found = words.toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def _read(frequent: DataFrame, docs: DataFrame) -> DataFrame:
    """Language and text of each fingerprint's phrase, read where its pointer points."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text, pointers = batch.column(1)[i].as_buffer(), batch.column(2)[i].values
                at, size = (pointers.field(c).to_pylist() for c in ("at", "size"))
                found = [_shown(text[a : a + n]) for a, n in zip(at, size, strict=True)]
                columns = [pa.array([batch.column(0)[i].as_py()] * len(at), pa.string()), pa.array(found, pa.string()), pointers.field("words"), pointers.field("count")]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "count"])

    pointers = frequent.groupBy("row").agg(F.collect_list(F.struct("at", "size", "words", "count")).alias("pointers"))
    return docs.join(pointers, "row").select("lang", "text", "pointers").mapInArrow(run, "lang string, phrase string, words int, count long")


def _shown(phrase: memoryview | np.ndarray) -> str:
    """Bytes of a phrase in lower case (A-Z only) with single spaces; none of its bytes ends a line."""
    return b" ".join(bytes(phrase).lower().split()).decode()


def _recounted(collided: DataFrame, docs: DataFrame) -> DataFrame:
    """Counts by text of all phrases with the given fingerprints and lengths.

    Of n different phrases, about n * n / 2^65 pairs share a fingerprint, so the list is short.
    """
    by_length = collided.groupBy("words").agg(F.collect_set("print").alias("prints")).collect()
    wanted = docs.sparkSession.sparkContext.broadcast({r["words"]: np.array(r["prints"], np.int64).view(np.uint64) for r in by_length})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(1).to_numpy().view(np.uint64)
            for a, b, data, offsets in text_blocks(batch, 0, _TEXT):
                words, found = _words(data, offsets), Counter()
                for n, shared in wanted.value.items():
                    at, first, _ = _phrases(words, n, languages[a:b], None)
                    for i in at[np.isin(first, shared)]:
                        phrase = _shown(data[words.starts[i] : words.ends[i + n - 1]])
                        found[batch.column(2)[a + int(words.text[i])].as_py(), phrase, n] += 1
                keys = list(zip(*found, strict=True)) if found else [[], [], []]
                columns = [pa.array(k, t) for k, t in zip([*keys, list(found.values())], (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "count"])

    each = docs.select("text", F.xxhash64("lang").alias("language"), "lang").mapInArrow(run, "lang string, phrase string, words int, count long")
    return each.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def frequent_phrases(docs: DataFrame, most_words: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, phrase, words and count of all phrases of up to ``most_words`` words that occur ``least`` times in a language.

    Words are what spaces and tabs divide, A-Z counting as a-z; no phrase goes beyond a line end or one of
    ``.,;:!?``. The empty phrase (words = 0) counts all words of a language. Documents without language
    form the language ``und``; a null text counts as empty. Repeated documents count each time.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang")
    own = docs.select(lang, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    own = stored(own, "phrase-texts")
    often = (F.col("count") >= least) | (F.col("size") == 0)
    found = stored(_located(own, (0, 1)).where(often).withColumn("words", F.when(F.col("size") > 0, 1).otherwise(0)), "phrase-prints")
    send = docs.sparkSession.sparkContext.broadcast
    parts = send(_bitmap(found.where("words = 1")))
    for n in range(2, most_words + 1):
        parts = send(_bitmap(_counted(own, n, parts).where(F.col("count") >= least)))
        found = found.union(stored(_located(own, (n,), parts).where(often).withColumn("words", F.lit(n)), "phrase-prints"))
    shared = (F.col("low") != F.col("high")) & (F.col("words") > 0)
    texts = _read(found.where(~shared), own)
    if not found.where(shared).isEmpty():
        texts = texts.union(_recounted(found.where(shared), own).where(F.col("count") >= least))
    return stored(texts, "frequent-phrases")


def _part(words: Column, start: Column | int, n: Column) -> Column:
    return F.array_join(F.slice(words, start, n), " ")


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, cover: int = 50, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase that occurs ``a`` times is cut in two where its parts, occurring ``l`` and ``r`` times, make
    it least remarkable; its score is a * a / (l * r) in millionths, rounded down. Phrases inside a longer one that
    has at least ``cover`` percent of their occurrences are left out. ``n`` counts the language's words.
    Ties go to the more frequent phrase, then by text. An empty table gives an empty result.
    """
    counts = frequent_phrases(docs, most_words, least, text_col, lang_col)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ", -1).alias("parts"))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.withColumn("left", _part(F.col("parts"), 1, F.col("k"))).withColumn("right", _part(F.col("parts"), F.col("k") + 1, F.col("words") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cut = cut.withColumn("above", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"]).withColumn("below", exact["l"] * exact["r"])
    worst = cut.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "a", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").select("lang", "parts", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "parts", "size", "a", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start"))
    longer = inner.groupBy("lang", _part(F.col("parts"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = worst.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("cut.a")))

    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = kept.select("lang", "phrase", "cut.*").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
