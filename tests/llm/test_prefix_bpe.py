"""Token ids against the tiktoken library, decoding, and edits against encoding anew."""

import os
import random

import numpy as np
import pytest
import tiktoken

from tabfit.llm.prefix_bpe import PIECES, EditedText, decode, encode, read_vocabulary

LETTERS = "aAbe 1\n'st  é中🙂\t.,ðÿ \x1c "


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})


def made_up(rng, n):
    return "".join(rng.choice(LETTERS) for _ in range(n))


def test_round_trip(spark, vocabulary, library):
    rng = random.Random(2)
    texts = [None, "", " ", "<|endoftext|>", "word " * 50_000, "x" * 3000, *(made_up(rng, rng.randrange(60)) for _ in range(300))]
    rows = [(i, t, "old") for i, t in enumerate([*texts, texts[3]])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    got = {r.doc_id: r for r in decode(encode(frame, vocabulary), vocabulary).collect()}
    for i, text, _ in rows:
        assert np.frombuffer(got[i].token_ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")
    assert encode(frame.limit(0), vocabulary).count() == 0


def test_edits_equal_encoding_anew(vocabulary, library):
    rng = random.Random(4)
    text = EditedText(vocabulary, "The first line.\n Then  more")
    for _ in range(400):
        start = rng.randrange(len(text.text) + 1)
        end = min(len(text.text), start + rng.randrange(6))
        text.replace(start, end, made_up(rng, rng.randrange(7)))
        text.append(made_up(rng, rng.randrange(3)))
        assert text.ids == library.encode_ordinary(text.text)
