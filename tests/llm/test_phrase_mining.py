"""Phrase scores against counting every phrase by its text. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabfit.llm import phrase_mining
from tabfit.llm.phrase_mining import collocations


def slow(rows, most=3, least=10, cover=50, top=2000):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, most + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = (b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not any(100 * b >= cover * a for b in inside):
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up():
    rng = random.Random(4)
    words = ["The", "the", "of", "état", "New", "york", "city", "a", "x" * 300, "b", "中文", "ß", "York"]
    glue = [" ", " ", " ", "  ", "\t", " \t ", ". ", ",", "\n", "\r\n", " : "]
    texts = ["".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.randrange(80))) for _ in range(120)]
    rows = [(rng.choice(["en", "de", None]), t) for t in [*texts, None, "", "...", " \t", "new york city " * 4000]]
    return rows + rows[:5]


@pytest.mark.parametrize("most", [3, 4])
def test_equal_to_counting_by_text(spark, most):
    rows = made_up()
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(4)
    got = sorted(map(tuple, collocations(frame, most, top=40).collect()))
    assert got == slow(rows, most, top=40)
    assert collocations(frame.limit(0)).count() == 0


def test_phrases_that_share_a_fingerprint(spark, monkeypatch):
    """With six-bit fingerprints nearly all phrases share theirs, and are told apart by text."""
    rows = made_up()
    frame = spark.createDataFrame(rows, "lang string, text string")
    plain, bits = phrase_mining._phrases, np.uint64(63)

    def short(*args):
        at, first, second = plain(*args)
        return at, first & bits if args[1] else first, second

    monkeypatch.setattr(phrase_mining, "_phrases", short)
    monkeypatch.setattr(phrase_mining, "_bitmap", lambda _: np.full(phrase_mining.FILTER_BITS // 8, 255, np.uint8))
    assert sorted(map(tuple, collocations(frame).collect())) == slow(rows)
