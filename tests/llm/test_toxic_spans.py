"""Forward-backward sums against enumerating every tagging, and accuracy on held-out texts."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa

from tabfit.llm.byte_words import text_blocks, words_of
from tabfit.llm.toxic_spans import PARTS, fit, marginals, tag


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    lengths, enter, stay = [3, 1, 5], -0.7, 0.9
    score = rng.normal(size=sum(lengths))
    got = marginals(score, np.cumsum([0, *lengths[:-1]]), enter, stay)
    want, entries, stays, at = [], 0.0, 0.0, 0
    for n in lengths:
        taggings = np.array(list(product((0, 1), repeat=n)))
        before = np.column_stack([np.zeros(len(taggings), int), taggings[:, :-1]])
        enters, kept = (taggings * (1 - before)).sum(1), (taggings * before).sum(1)
        weight = np.exp(taggings @ score[at : at + n] + enter * enters + stay * kept)
        weight /= weight.sum()
        want, entries, stays, at = [*want, *(weight @ taggings)], entries + weight @ enters, stays + weight @ kept, at + n
    assert np.allclose(got[0], want) and np.allclose(got[1:], (entries, stays))


def test_words_of_a_large_batch_take_little_memory():
    batch = pa.RecordBatch.from_pydict({"text": ["plain words of a text " * 50] * 6000})
    tracemalloc.start()
    try:
        found = sum(len(words_of(data, offsets, PARTS).hashes) for _, _, data, offsets in text_blocks(batch, 0))
        assert found == 6000 * 250
        assert tracemalloc.get_traced_memory()[1] < 64e6
    finally:
        tracemalloc.stop()


def made_up(n):
    """Made-up texts; the toxic ones hold forms of an invented insult, some never seen in learning."""
    rng = np.random.default_rng(7)
    syllables = ["ka", "lo", "mi", "ré", "tu", "so", "ne"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    rows = []
    for i in range(n):
        words = [word() + rng.choice(["", "", ".", "\n"]) for _ in range(rng.integers(5, 60))]
        if toxic := int(i % 4 == 0):
            words[rng.integers(len(words))] = "Grblx" + word()
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double").repartition(3)
    labels = spark.createDataFrame([(i, y if i % 7 else None) for i, _, y in rows if i < 400], "doc_id long, toxic int")
    field = fit(docs, labels)
    got = {r.doc_id: r for r in tag(docs, field).collect()}
    new = [(i, t, y) for i, t, y in rows if i >= 400]
    assert np.mean([(got[i].score >= 0.5) == y for i, _, y in new]) > 0.95
    hits = [t[s.start : s.end] for i, t, y in new if y for s in got[i].toxic_spans]
    assert np.mean(["Grblx" in h for h in hits]) > 0.9

    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?!"), (4, "la " * 300_000), (4, "Grblxka"), (4, "Grblxka")], "doc_id long, text string")
    scores = {(r.doc_id, len(r.text or "")): r for r in tag(odd, field).collect()}
    assert all(0 <= r.score <= 1 for r in scores.values())
    assert scores[1, 0].toxic_spans == [] and scores[1, 0].score == scores[2, 0].score < 0.5
    assert tag(odd.limit(0), field).count() == 0


def test_one_class_only(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert {r.score for r in tag(docs, fit(docs, labels)).collect()} == {0.25}
    assert tag(docs, fit(docs, labels.limit(0))).count() == 2
