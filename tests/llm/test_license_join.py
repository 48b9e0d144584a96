"""License notices against a comparison of every block with every notice. All texts are made up for the test."""

import random
import re

from tabfit.llm.license_join import NOTICES, PHRASES, THRESHOLD, Notice, licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def slow(text, phrases=PHRASES, notices=NOTICES):
    words = re.findall(WORD, lower(text or ""))
    places, labels = [], set()
    for phrase in phrases:
        want = re.findall(WORD, lower(phrase.text))
        at = [i for i in range(len(words)) if words[i : i + len(want)] == want]
        places += [(phrase.label, len(at), at[0], at[-1])] if at else []
        labels |= {phrase.label} if at else set()
    score, similar = float(bool(labels)), set()
    for block in re.split(r"(?<=[.!?])[ \t\n\x0b\x0c\r]+|\n[ \t\n\x0b\x0c\r]*\n", text or ""):
        have = set(re.findall(WORD, lower(block)))
        for notice in notices:
            want = set(re.findall(WORD, lower(notice.text)))
            if len(have & want) >= THRESHOLD * len(want) - 1e-9:
                score = max(score, len(have & want) / len(want))
                similar.add(notice.label)
    return len(words), places, sorted(labels | similar), round(score, 9)


def shown(rows):
    return [(r.n_words, [tuple(p) for p in r.phrases], list(r.labels), round(r.score, 9)) for r in rows]


def test_every_block_and_place_is_found(spark):
    rng = random.Random(2)
    texts = [None, "", "...", "Under the MIT license", "éunder the mit license", "x Apache-License,\nVERSION 2.0 apache license version 20", "cc by nc cc BY-nc 4", "under the  mit\n\nlicense under the mit license" * 2]
    for notice in NOTICES * 3:
        words = notice.text.split()
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words)), rng.choice(["Ünd", "the", "mit", "\n\n", "word. ", "license"]))
        for _ in range(rng.randrange(3)):
            words.pop(rng.randrange(len(words)))
        texts.append("Some text before. " + rng.choice([" ", "\n", ", "]).join(words) + rng.choice([".", "", "\n\nMore text"]))
    texts.append("filler " * 20_000 + "Released under the MIT License")
    rows = [(i, t, 1.0) for i, t in enumerate(texts)] + [(None, texts[9], 0.0), (3, texts[3], 0.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)
    got = sorted(licenses(frame).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    want = sorted(rows, key=lambda r: (r[0] is None, r[0]))
    assert shown(got) == [slow(t) for _, t, _ in want]
    assert licenses(frame.limit(0)).count() == 0


def test_overlapping_places_and_other_notices(spark):
    frame = spark.createDataFrame([(1, "a b a b a, one two three four"), (2, "four three two")], "doc_id long, text string")
    phrases, notices = (Notice("aba", "a b a"), Notice("bab", "b a b")), (Notice("few", "one two three four"),)
    got = sorted(licenses(frame, phrases, notices).collect(), key=lambda r: r.doc_id)
    assert shown(got) == [slow(t, phrases, notices) for t in ("a b a b a, one two three four", "four three two")]
