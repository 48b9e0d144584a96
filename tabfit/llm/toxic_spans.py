"""Toxic spans by a linear-chain conditional random field.

Every word of a sentence is tagged clean or toxic. A word's evidence is the sum of learned weights
of the word itself, its beginnings and its endings, so unseen forms of a known stem are found; two
transition weights let toxic words support their neighbours. Forward and backward sums give each
word's probability, and a logistic function of a text's probabilities gives the text's score.

Labels exist for whole texts only. Word labels come from them: in a toxic text, the words whose
parts occur in toxic texts far more often than in clean ones, and at least the most suspicious word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.llm.byte_words import Words, text_blocks, words_of
from tabfit.session import ship_package

#: The field is fitted on at most this many labelled texts of each class, picked by a hash of the
#: id. Of texts with more than SAMPLE_CHARS characters only that many from the start are learned from, and
#: only if shorter texts don't cover both classes. Scoring reads every text whole.
SAMPLE_PER_CLASS, SAMPLE_CHARS = 2000, 20_000
SLOTS = 1 << 18
PARTS = (("first", 2), ("first", 3), ("first", 4), ("first", 5), ("first", 6), ("last", 3), ("last", 4))
#: A sentence ends at . ! ? or a line break, and after this many words.
SENTENCE = 256
#: Least evidence for a toxic word label, besides the most suspicious word of a toxic text.
EVIDENCE = 15.0
#: How much more often, at least, a telling part occurs in toxic texts than in clean ones.
TELLING = 5.0
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n\r")] = True


@dataclass
class Field:
    """Weights by feature slot, log transition odds, and the logistic function for whole texts."""

    weights: np.ndarray
    enter: float
    stay: float
    scale: np.ndarray
    learned: bool = True


def _features(words: Words) -> np.ndarray:
    """Slots of each word's features; a missing part (a word too short for it) has slot 0."""
    return (np.column_stack([words.hashes, words.parts]) % np.uint64(SLOTS)).astype(np.int32)


def _sentences(data: np.ndarray, words: Words) -> np.ndarray:
    """Positions of the words that begin a sentence."""
    n = len(words.starts)
    ends = np.cumsum(_ENDS[data])[words.starts] if n else np.empty(0, np.int64)
    first = np.ones(n, bool)
    first[1:] = ends[1:] != ends[:-1]
    first[words.first[:-1][np.diff(words.first) > 0]] = True
    begin = np.flatnonzero(first)
    length = np.diff(np.append(begin, n))
    parts = -(-length // SENTENCE)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(begin, parts) + SENTENCE * step


def marginals(score: np.ndarray, begin: np.ndarray, enter: float, stay: float) -> tuple[np.ndarray, float, float]:
    """Each word's probability of being toxic, and the expected numbers of entries and stays.

    ``score`` holds log odds by word; sentences begin at ``begin``. Going from clean to toxic
    adds ``enter``, from toxic to toxic ``stay``. All sentences advance together, word by word.
    """
    n = len(score)
    if not n:
        return np.empty(0), 0.0, 0.0
    odds = np.exp(np.clip(score, -30, 30))
    length = np.diff(np.append(begin, n))
    order = np.argsort(-length, kind="stable")
    begin, length = begin[order], length[order]
    on, keep = np.exp(enter), np.exp(stay)
    ahead, behind = odds.copy(), np.ones(n)
    ahead[begin] *= on
    active = np.searchsorted(-length, -np.arange(length[0] + 1))
    for t in range(1, length[0]):
        at = begin[: active[t]] + t
        ahead[at] = odds[at] * (on + ahead[at - 1] * keep) / (1 + ahead[at - 1])
    for t in range(length[0] - 2, -1, -1):
        at = begin[: active[t + 1]] + t
        after = odds[at + 1] * behind[at + 1]
        behind[at] = (1 + keep * after) / (1 + on * after)
    total = ahead * behind
    inner = np.ones(n, bool)
    inner[begin] = False
    at = np.flatnonzero(inner)
    a, b = ahead[at - 1], odds[at] * behind[at]
    every = 1 + a + on * b + keep * a * b
    entries = (on * b / every).sum() + (total[begin] / (1 + total[begin])).sum()
    return total / (1 + total), float(entries), float((keep * a * b / every).sum())


def _total(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum of each word's weights, one feature at a time to hold a single column."""
    total = np.zeros(len(features))
    for column in features.T:
        total += weights[column]
    return total


def _fit_words(features: np.ndarray, begin: np.ndarray, toxic: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, float, float]:
    """Maximum likelihood with an L2 penalty, by full-batch steps with momentum, scaled per weight."""
    start = np.zeros(len(toxic), bool)
    start[begin] = True
    before = np.append(False, toxic[:-1]) & ~start
    seen = (toxic & ~before).sum(), (toxic & before).sum()
    share = np.clip(toxic.mean(), 1e-6, 0.5)
    #: The weights of all slots, then the two transitions.
    now = np.append(np.zeros(SLOTS), [np.log(share / (1 - share)), 0.0])
    pull, power = np.zeros(SLOTS + 2), np.zeros(SLOTS + 2)
    for step in range(1, rounds + 1):
        p, entries, stays = marginals(_total(now, features), begin, *now[SLOTS:])
        slope = np.zeros(SLOTS + 2)
        for column in features.T:
            slope += np.bincount(column, p - toxic, SLOTS + 2)
        slope[SLOTS:] = entries - seen[0], stays - seen[1]
        slope += 0.5 * now
        slope[0] = 0
        pull = 0.8 * pull + 0.2 * slope
        power = 0.9 * power + 0.1 * slope**2
        now -= 0.5 / (1 + 2 * step / rounds) * pull / (1 - 0.8**step) / (np.sqrt(power / (1 - 0.9**step)) + 0.05)
    return now[:SLOTS], *now[SLOTS:]


def _evidence(features: np.ndarray, text_of: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per word, how strongly its most telling part goes with toxic texts."""
    pairs = np.unique(text_of[:, None].astype(np.int64) * SLOTS + features)
    text, slot = pairs // SLOTS, pairs % SLOTS
    with_it = np.bincount(slot, toxic[text], SLOTS)
    without = np.bincount(slot, minlength=SLOTS) - with_it
    odds = (with_it + 0.5) / (toxic.sum() + 1) / ((without + 0.5) / ((~toxic).sum() + 1))
    score = np.where(odds >= TELLING, with_it * np.log(odds), 0)
    score[0] = 0
    return score[features].max(axis=1)


def _worst(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Position of the largest value of each text; texts without words are left out."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, text))
    return order[first[1:][np.diff(first) > 0] - 1]


def _summary(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a text's score is made of: 1, its highest log odds, and the number of likely toxic words."""
    out = np.column_stack([np.ones(len(first) - 1), np.full(len(first) - 1, -12.0), np.zeros(len(first) - 1)])
    full = np.diff(first) > 0
    if full.any():
        top = np.clip(np.maximum.reduceat(p, first[:-1][full]), 6e-6, 1 - 6e-6)
        out[full, 1] = np.log(top / (1 - top))
        out[full, 2] = np.log1p(np.add.reduceat(np.where(p > 0.5, p, 0), first[:-1][full]))
    return out


def _fit_texts(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps; ``weight`` restores the true share of toxic texts."""
    beta, penalty = np.zeros(x.shape[1]), np.diag([1e-3, 0.1, 0.1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - penalty @ beta
        beta += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, slope)
    return beta


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Field:
    """Learn from ``labels`` (id, 0 or 1; null labels don't count) joined to a sample of ``docs``.

    With no labelled text of one of the classes nothing can be told apart: the field then isn't ``learned``,
    and every text gets the score of the share of toxic labels.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("toxic"))
    share = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text"), (F.length(text_col) <= SAMPLE_CHARS).alias("whole")).where("text IS NOT NULL")
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "id").select("text", "whole", "toxic", (F.xxhash64("id") % 4 == 0).alias("judge"))
    batch = sample.toArrow().combine_chunks()
    toxic = np.asarray(batch["toxic"].to_pylist(), int) == 1
    judge, whole = (np.asarray(batch[c].to_pylist(), bool) for c in ("judge", "whole"))
    prior = (share.get(1, 0) + 0.5) / (sum(share.values()) + 1)
    unknown = Field(np.zeros(SLOTS, np.float32), -9.0, 0.0, np.array([np.log(prior / (1 - prior)), 0, 0]), learned=False)
    groups = next((g for g in ([~judge & whole, judge & whole], [~judge, judge]) if all(0 < toxic[rows].sum() < rows.sum() for rows in g)), None)
    if groups is None:
        return unknown
    parts = [_part(batch["text"], toxic, rows) for rows in groups]
    features, begin, first, y = parts[0]
    text_of = np.repeat(np.arange(len(y)), np.diff(first))
    evidence = _evidence(features, text_of, y)
    marked = evidence >= EVIDENCE
    marked[_worst(evidence, first)] = True
    weights, enter, stay = _fit_words(features, begin, marked & y[text_of])
    features, begin, first, y = parts[1]
    p = marginals(_total(weights, features), begin, enter, stay)[0]
    weight = np.where(y, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    return Field(weights.astype(np.float32), enter, stay, _fit_texts(_summary(p, first), y, weight))


def _part(texts: pa.ChunkedArray, toxic: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features, sentence beginnings, text beginnings and labels of the chosen rows."""
    own = pa.RecordBatch.from_arrays([pa.array(texts.filter(pa.array(rows)).to_pylist(), pa.large_string())], names=["text"])
    found = [(words, _sentences(data, words)) for _, _, data, at in text_blocks(own, 0) for words in (words_of(data, at, PARTS),)]
    base = np.cumsum([0, *(len(w.hashes) for w, _ in found)])
    features = np.concatenate([_features(w) for w, _ in found]) if found else np.empty((0, len(PARTS) + 1), np.int32)
    begin = np.concatenate([b + at for (_, b), at in zip(found, base, strict=False)]) if found else np.empty(0, np.int64)
    first = np.concatenate([[0], *(w.first[1:] + at for (w, _), at in zip(found, base, strict=False))])
    return features, begin.astype(np.int64), first.astype(np.int64), toxic[rows]


def _spans(data: np.ndarray, offsets: np.ndarray, words: Words, p: np.ndarray) -> pa.Array:
    """Runs of words more likely toxic than not, as code point offsets into their text."""
    hit = np.flatnonzero(p > 0.5)
    text = np.searchsorted(words.first, hit, "right") - 1
    joined = np.zeros(len(hit), bool)
    joined[1:] = (hit[1:] == hit[:-1] + 1) & (text[1:] == text[:-1])
    low = np.flatnonzero(~joined)
    high = np.append(low[1:], len(hit)) - 1 if len(low) else low
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80)) if len(hit) else np.zeros(1, np.int64)
    base = points[offsets[text[low]]]
    rows = pa.StructArray.from_arrays(
        [pa.array((points[words.starts[hit[low]]] - base).astype(np.int32)), pa.array((points[words.ends[hit[high]]] - base).astype(np.int32))], names=["start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[low], np.arange(len(offsets))), pa.int32()), rows)


def tag(docs: DataFrame, field: Field, text_col: str = "text", score_col: str = "score", spans_col: str = "toxic_spans") -> DataFrame:
    """All columns of ``docs`` with each text's toxicity (0 to 1) and its toxic spans.

    Spans are offsets in code points, end exclusive. A null or wordless text has no spans and the
    lowest evidence. Columns already named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    own = docs.drop(score_col, spans_col)
    sent = docs.sparkSession.sparkContext.broadcast(field)
    column = own.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for a, b, data, offsets in text_blocks(batch, column):
                words = words_of(data, offsets, PARTS)
                score = np.zeros(len(words.hashes), np.float32)
                for slots in (words.hashes, *words.parts.T):
                    score += model.weights[(slots % np.uint64(SLOTS)).astype(np.int32)]
                p = marginals(score.astype(float), _sentences(data, words), model.enter, model.stay)[0]
                logit = _summary(p, words.first) @ model.scale
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30)))), _spans(data, offsets, words, p)], names=[*rows.schema.names, score_col, spans_col])

    new = T.StructType.fromDDL(f"`{score_col}` double, `{spans_col}` array<struct<start:int,end:int>>")
    schema = T.StructType([*own.schema.fields, *new.fields])
    return own.mapInArrow(run, schema)
