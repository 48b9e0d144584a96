"""Shared spans found by winnowing against a direct search for every 13-word window."""

import random
import re

import pytest

from tabfit.llm.winnowing import SPAN, contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected(doc, items):
    words, hit, found = WORD.findall(lower(doc)), set(), set()
    for item_id, text in items:
        item = WORD.findall(lower(text))
        n = min(SPAN, len(item))
        windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                if item_id is not None:
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)


def rows():
    """Made-up texts over a small vocabulary, so that spans overlap, repeat and tie."""
    rng = random.Random(5)
    words = ["Öl", "a", "bb", "ccc", "d4", "EE", "été", "x", "naïve", "Zed"]
    text = lambda n, seps=(" ", ", ", "\n", "--"): "".join(rng.choice(words) + rng.choice(seps) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 13, 14, 12, 7, 20, 40, 8])] + [(100, None), (101, ""), (102, "?!"), (None, text(15)), (1, text(16)), (103, "a " * 20)]
    docs = []
    for i in range(60):
        _, source = rng.choice(items)
        part = " ".join((source or "").split()[rng.randrange(5) :][: rng.randrange(8, 30)])
        docs.append((i, text(rng.randrange(30)) + " " + part + " " + text(rng.randrange(30))))
    docs += [(60, None), (61, ""), (62, "a"), (63, "a " * 5000), (64, docs[0][1]), (64, docs[0][1]), (65, "w" * 3_000_000 + " " + items[0][1])]
    return docs, items


@pytest.mark.parametrize("limit", [4_000_000, 0])
def test_equals_direct_search(spark, monkeypatch, limit):
    monkeypatch.setattr("tabfit.llm.winnowing.FILTER_LIMIT", limit)
    docs, items = rows()
    frame = spark.createDataFrame([(i, t, "x", i) for i, t in docs], "doc_id long, text string, items string, row long").repartition(5)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.n_words, r.n_hit, list(r["items"]), r.contaminated, r.n_items == len(r["items"])) for r in contamination(frame, bench).collect())
    assert got == sorted((i, *(e := expected(t, items)), True) for i, t in docs)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination(docs.limit(0), bench).count() == 0
    row = contamination(docs, bench.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
