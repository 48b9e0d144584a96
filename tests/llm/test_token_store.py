"""Stored ids against encoding whole texts with the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabfit.llm import token_store
from tabfit.llm.token_store import read_store, write_store


@pytest.mark.parametrize("shard", [4000, 50])
def test_round_trip(spark, tmp_path, monkeypatch, shard):
    monkeypatch.setattr(token_store, "SHARD", shard)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(3)
    letters = "aAbé| 1\n'st  Σςñ中🙂\t.,ðÿ \x1c ̈ "
    texts = [None, "", " ", "<|endoftext|> it's", "word " * 30_000, *("".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(200))]
    rows = [(3 * i - 50, t, "x") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    write_store(frame, f"{tmp_path}/store", path, end_id=2)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    start = 0
    got = {r.doc_id: r for r in read_store(spark, f"{tmp_path}/store").collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (np.frombuffer(got[i].ids, "<u4").tolist(), got[i].start, got[i].n_tokens) == (want, start, len(want))
        start += len(want)
    some = {r.doc_id: r.ids for r in read_store(spark, f"{tmp_path}/store", only=[-47, 100, 7]).collect()}
    assert some == {i: got[i].ids for i in (-47, 100, 7)}


def test_few_and_no_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    frame = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b c")], "doc_id long, text string")
    for name, docs, n in (("few", frame, 3), ("none", frame.limit(0), 0)):
        write_store(docs, f"{tmp_path}/{name}", path, end_id=2)
        assert read_store(spark, f"{tmp_path}/{name}").count() == n
    assert sorted((r.doc_id or 0, r.start, r.n_tokens) for r in read_store(spark, f"{tmp_path}/few").collect()) == [(0, 0, 3), (1, 3, 2), (1, 5, 2)]
