"""Byte-level BPE by prefix dynamic programming.

For every prefix of a byte string exactly one token can be the last one of its encoding: the token
that forms, with the last token before it, a pair which BPE would leave as it is. Storing that
token for each prefix gives the encoding of the whole by walking back, and makes appending exact:
the stored entries stay valid whatever follows, so only new bytes are worked on, and after an edit
only those from the edit to the end of its piece.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabfit.llm.recent import Recent
from tabfit.session import ship_package

#: How a text is cut into pieces, which are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A single space between two visible characters always begins a piece.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_UNEVEN = re.compile(r"\s | \s|\A | \Z")
#: Encoded segments remembered by a worker (about 40 MB).
REMEMBERED = 200_000
#: Pieces that begin with the same bytes share the prefix table of so many of them.
HEAD = 6


def segments(text: str) -> list[str]:
    """``text`` cut before single spaces; pieces never cross these cuts."""
    if _UNEVEN.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    return [first, *(" " + word for word in rest)]


class Vocabulary:
    """Token ranks as in a .tiktoken file: lines of a base64 token and its rank."""

    def __init__(self, lines: bytes) -> None:
        self.lines = lines
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._kept: dict[tuple[bytes, bytes], bool] = {}
        self._heads: dict[bytes, list[bytes]] = {}
        self._merged_from: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._edges: dict[tuple[bytes, int], list[tuple[bytes, float]] | None] = {}

    def __reduce__(self):
        return Vocabulary, (self.lines,)

    @cached_property
    def pieces(self) -> regex.Pattern:
        return regex.compile(PIECES)

    def merged(self, data: bytes, until: int = 1) -> list[bytes]:
        """BPE by its definition: merge the adjacent pair of lowest rank until none is left, or ``until`` parts are."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    @cached_property
    def ordered(self) -> bool:
        """Whether every token has a higher rank than the two it is merged from, as in trained vocabularies."""
        return all(len(t) == 1 or self._halves(t) is None or max(map(self.ranks.__getitem__, self._halves(t))) < rank for t, rank in self.ranks.items())

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that BPE merges into ``token`` last, or None if it never forms it."""
        if token not in self._merged_from:
            parts = self.merged(token, until=2)
            self._merged_from[token] = (parts[0], parts[1]) if len(parts) == 2 and parts[0] + parts[1] in self.ranks else None
        return self._merged_from[token]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]] | None:
        """Tokens at one end of ``token`` while it forms, each with the rank of the merge that ends it."""
        if (token, side) not in self._edges:
            chain, now, ends = [], token, float("inf")
            while now is not None:
                chain.append((now, ends))
                ends, halves = self.ranks[now], self._halves(now) if len(now) > 1 else None
                if halves is None and len(now) > 1:
                    chain = None
                    break
                now = halves and halves[side]
            self._edges[token, side] = chain and chain[::-1]
        return self._edges[token, side]

    def keeps(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves these neighbours as they are (``left`` may be empty)."""
        known = self._kept.get((left, right))
        if known is None:
            if len(self._kept) > 1_000_000:
                self._kept.clear()
            known = self._kept[left, right] = self._apart(left, right)
        return known

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Follow the two tokens that meet at the border while both sides form.

        Merges happen in order of rank, the leftmost of equals first. The sides stay apart unless the pair
        at the border has its turn before either of its tokens is merged away from it.
        """
        if not self.ordered or not left:
            return self.merged(left + right) == [left, right][not left :]
        before, after = self._edge(left, 1), self._edge(right, 0)
        if before is None or after is None:
            return False
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == float("inf"):
                return True
            i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """``last`` holds the last token of each prefix of ``data`` known so far, from the empty one on."""
        for end in range(len(last), len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in self.ranks and self.keeps(last[start], token):
                    last.append(token)
                    break
        return last

    def walk(self, data: bytes, last: list[bytes]) -> list[int]:
        """The encoding of a piece; one that is a token itself stays whole."""
        if data in self.ranks:
            return [self.ranks[data]]
        ids, end = [], len(data)
        while end:
            ids.append(self.ranks[last[end]])
            end -= len(last[end])
        return ids[::-1]

    def table(self, data: bytes) -> list[bytes]:
        """The last token of each prefix of a piece."""
        head = self._heads.get(data[:HEAD])
        if head is None:
            if len(self._heads) > 200_000:
                self._heads.clear()
            head = self._heads[data[:HEAD]] = self.extend(data[:HEAD], [b""])
        return self.extend(data, head.copy())

    def encode(self, text: str) -> list[int]:
        pieces = [p.encode() for p in self.pieces.findall(text)]
        return [i for p in pieces for i in ([self.ranks[p]] if p in self.ranks else self.walk(p, self.table(p)))]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EditedText:
    """A text that keeps its encoding up to date while it is edited."""

    def __init__(self, vocabulary: Vocabulary, text: str = "") -> None:
        self.vocabulary, self.parts, self.states, self.text = vocabulary, [], [], ""
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` for ``text[start:end]``, working only on the segments that the edit touches."""
        low = at = 0
        while low < len(self.parts) and at + len(self.parts[low]) < start:
            at += len(self.parts[low])
            low += 1
        low, at = (low - 1, at - len(self.parts[low - 1])) if low else (low, at)
        high, to = low, at
        while high < len(self.parts) and to <= end + 1:
            to += len(self.parts[high])
            high += 1
        fresh = segments(self.text[at:start] + new + self.text[end:to])
        old = [state for states in self.states[low:high] for state in states]
        self.text = self.text[:start] + new + self.text[end:]
        self.parts[low:high] = fresh
        self.states[low:high] = [[self._state(piece.encode(), old) for piece in self.vocabulary.pieces.findall(part)] for part in fresh]

    def _state(self, data: bytes, old: list[tuple[bytes, list[bytes]]]) -> tuple[bytes, list[bytes]]:
        """The piece with its prefix table, taking over what an old piece has in common with it."""
        shared, last = max(((len(os.path.commonprefix([data, d])), last) for d, last in old), key=lambda x: x[0], default=(0, [b""]))
        return data, self.vocabulary.extend(data, last[: shared + 1])

    @property
    def ids(self) -> list[int]:
        return [i for states in self.states for data, last in states for i in self.vocabulary.walk(data, last)]


_MEMORIES: dict[int, Recent] = {}


def _memory(vocabulary: Vocabulary) -> Recent:
    """Segment to its ids as little-endian unsigned 32-bit integers, shared by the tasks of a worker."""
    key = hash(vocabulary.lines)
    if key not in _MEMORIES:
        _MEMORIES[key] = Recent(lambda new: [np.array(vocabulary.encode(segment), "<u4").tobytes() for segment in new], REMEMBERED)
    return _MEMORIES[key]


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as file:
        return Vocabulary(file.read())


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` with ``ids_col``: the text's token ids as little-endian 32-bit integers.

    A null text counts as empty and has no ids. Text is never read as a special token. A column
    already named ``ids_col`` is replaced.
    """
    ship_package(docs.sparkSession)
    own = docs.drop(ids_col)
    column = own.columns.index(text_col)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _memory(sent.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                cut = [segments(text) if text else [] for text in rows.column(column).to_pylist()]
                known = memory.holding(set().union(*cut))
                ids = [b"".join(map(known.__getitem__, parts)) for parts in cut]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], names=[*rows.schema.names, ids_col])

    return own.mapInArrow(run, T.StructType([*own.schema.fields, T.StructField(ids_col, T.BinaryType())]))


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """All columns of ``encoded`` with ``bytes_col``: the bytes that the ids stand for (null ids: none)."""
    ship_package(encoded.sparkSession)
    own = encoded.drop(bytes_col)
    column = own.columns.index(ids_col)
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = [sent.value.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in rows.column(column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], names=[*rows.schema.names, bytes_col])

    return own.mapInArrow(run, T.StructType([*own.schema.fields, T.StructField(bytes_col, T.BinaryType())]))
