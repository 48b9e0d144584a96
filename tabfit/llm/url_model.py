"""URL filter: explicit rules, and a character language-model ratio for what they leave open.

Two variable-order Markov models are learned, from the URLs that the rules accept and from those
they reject. The probability of a byte mixes its frequency after the last ORDER bytes with that
after fewer, down to none. A URL is judged by the difference of its two log-likelihoods per byte;
the threshold is set on labelled URLs kept out of the counts. The counts are a table that grows with
the input; it is joined to the contexts that occur in the URLs.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.llm.byte_words import text_blocks
from tabfit.llm.staging import stored
from tabfit.session import ship_package

#: The longest context, in bytes.
ORDER = 5
#: Bytes of urls that are judged together. Larger blocks look up fewer counts in all, but hold more at a time.
BLOCK = 1 << 17
#: Weight of the shorter context, in occurrences.
TRUST = 4.0


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands after the first ``://`` up to / ? # or the end, A-Z as a-z; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What stands after the host up to ? # or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(rules: tuple[Rule, ...], value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.concat(F.lit("."), "host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _keys(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 0: the keys of every byte's context, and of the context with the byte.

    A key is made of the bytes themselves, 9 bits each, below its order and kind, so no two contexts
    share one. Each text begins after ORDER zeros, which stand for its start.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.arange(len(data)) + ORDER * (text + 1)
    padded = np.zeros(len(data) + ORDER * len(offsets), np.int64)
    padded[at] = data.astype(np.int64) + 1
    context = np.zeros(len(data), np.int64)
    for order in range(ORDER + 1):
        if order:
            context |= padded[at - order] << (9 * order)
        kind = 2 * order << 9 * (ORDER + 1)
        yield context | kind, context | padded[at] | kind + (1 << 9 * (ORDER + 1))


def _counts(urls: DataFrame) -> DataFrame:
    """Per key: how many times it occurs in rejected and in accepted urls (columns url, accepted)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch, 0, 1 << 20):
                accepted = np.repeat(np.asarray(batch.column(1).slice(a, b - a).to_pylist(), np.int64), np.diff(offsets))
                for keys in chain.from_iterable(_keys(data, offsets)):
                    found, n = np.unique(2 * keys + accepted, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found >> 1), pa.array(found & 1), pa.array(n)], names=["key", "accepted", "n"])

    found = urls.mapInArrow(count, "key bigint, accepted bigint, n bigint")
    return found.groupBy("key").agg(F.sum(F.col("n") * (1 - F.col("accepted"))).alias("rejected"), F.sum(F.col("n") * F.col("accepted")).alias("accepted"))


def _distinct_keys(rows: pa.Table) -> pa.Table:
    """Columns block and key: every key of the urls of one block, once."""
    found = [np.empty(0, np.int64)]
    for batch in rows.to_batches():
        for _, _, data, offsets in text_blocks(batch, 1, 1 << 20):
            found += map(np.unique, chain.from_iterable(_keys(data, offsets)))
    keys = np.unique(np.concatenate(found))
    return pa.table({"block": np.full(len(keys), rows["block"][0].as_py()), "key": keys})


def ratios(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """All columns of ``urls`` but block, with the log-likelihood ratio per byte (0 for a null or empty url).

    Urls of one ``block`` are judged together, by the counts of the keys that occur in them.
    """
    at = urls.columns.index("url")
    schema = T.StructType([*(f for f in urls.schema.fields if f.name != "block"), T.StructField("ratio", T.DoubleType())])

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["key"].to_numpy())
        keys = np.append(known["key"].to_numpy()[order], np.iinfo(np.int64).max)
        table = np.stack([np.append(known[side].to_numpy()[order], 0) for side in ("rejected", "accepted")]).astype(float)

        def times(wanted: np.ndarray) -> np.ndarray:
            place = np.searchsorted(keys, wanted)
            return table[:, np.where(keys[place] == wanted, place, len(keys) - 1)]

        means = [np.empty(0)]
        for batch in rows.to_batches():
            for _, _, data, offsets in text_blocks(batch, at, 1 << 20):
                chance = np.full((2, len(data)), 1 / 256)
                for context, with_byte in _keys(data, offsets):
                    chance = (times(with_byte) + TRUST * chance) / (times(context) + TRUST)
                sums = np.append(0, np.cumsum(np.log(chance[1]) - np.log(chance[0])))
                means.append((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(1, np.diff(offsets)))
        return rows.drop_columns("block").append_column("ratio", pa.array(np.concatenate(means)))

    wanted = urls.select("block", "url").groupBy("block").applyInArrow(_distinct_keys, "block bigint, key bigint")
    known = wanted.join(counts, "key")
    return urls.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(score, schema)


def _in_blocks(urls: DataFrame) -> DataFrame:
    """``urls``, stored, with a number ``block`` that about BLOCK bytes of urls share."""
    rows = stored(urls.withColumn("row", F.monotonically_increasing_id()), "urls")
    size = rows.agg(F.sum(F.coalesce(F.octet_length("url"), F.lit(0)) + 16)).first()[0] or 0
    return rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(size // BLOCK + 1).cast("bigint"))).drop("row")


def _threshold(judged: DataFrame) -> float:
    """The cut, in hundredths, that is right for the largest mean share of both classes; ties go to the nearest to 0."""
    bins = judged.groupBy(F.floor(F.col("ratio") * 100).cast("int").alias("bin"), "accepted").count().collect()
    total = [sum(r["count"] for r in bins if r.accepted == side) for side in (0, 1)]
    if 0 in total:
        return 0.0

    def right(cut: int) -> float:
        return sum(r["count"] / total[r.accepted] for r in bins if (r.bin >= cut) == bool(r.accepted))

    cuts = {0, *(r.bin for r in bins), *(r.bin + 1 for r in bins)}
    return max(cuts, key=lambda c: (right(c), -abs(c))) / 100


def judge(pages: DataFrame, rules: tuple[Rule, ...], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per row of ``pages``: ``id_col``, host, path, rule, verdict (allow or block) and ratio.

    The longest fitting rule decides; without one, a ratio of at least the threshold allows the
    url. Where the rules accept or reject no url at all the models can't be compared, and what no
    rule fits is allowed. So is a null or empty url unless the threshold is above 0. Repeated rows
    are judged alike; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = _in_blocks(own.withColumns({"rule": _by_rule(rules, lambda r: r.name), "ruling": _by_rule(rules, lambda r: r.verdict)}))
    has_label, accepted, kept_out = F.col("ruling").isNotNull(), (F.col("ruling") == "allow").cast("int").alias("accepted"), F.xxhash64("url") % 4 == 0
    learned = ruled.where(has_label & ~kept_out).select("url", accepted)
    judged = stored(ratios(ruled, _counts(learned)), "url-ratios")
    usable = learned.select("accepted").distinct().count() == 2
    threshold = _threshold(judged.where(has_label & kept_out).select("ratio", accepted)) if usable else float("-inf")
    by_model = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruling", by_model).alias("verdict"), "ratio")
