"""Words of UTF-8 text as 64-bit hashes, computed for whole Arrow batches at once.

A word is a maximal run of ASCII digits, ASCII letters and non-ASCII characters; A-Z count as
a-z. The hash of bytes b0 b1 ... is the sum of (b_i + 1) * BASE^i modulo 2^64, finished with a
bit mixer. Prefix sums give it for every word, or any part of a word, without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20

_byte = np.arange(256)
_letter = (_byte >= 65) & (_byte <= 90)
LOWER = np.where(_letter, _byte + 32, _byte).astype(np.uint8)
IN_WORD = ((_byte >= 48) & (_byte <= 57)) | _letter | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Tables:
    """Powers of BASE and of its inverse, grown when a single word is longer than a block."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = powers(int(BASE), n)
            self.down = powers(pow(int(BASE), -1, 1 << 64), n)
        return self.up, self.down


_TABLES = _Tables()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Words:
    """Words of several texts in order; ``first[i]:first[i + 1]`` are those of text i.

    ``starts`` and ``ends`` are byte positions in the joined texts. ``parts`` has a column for
    each (kind, length) asked for: the hash of the word's first or last bytes, 0 if shorter.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    parts: np.ndarray


def text_blocks(batch: pa.RecordBatch, column: int, most: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into row ranges of about ``most`` text bytes: (from row, to row, bytes, offsets).

    A null text counts as empty. A single longer text forms a range of its own.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, where, data = texts.buffers()
    if not len(texts):
        return
    at = np.frombuffer(where, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        to = min(to, len(texts))
        yield row, to, raw[at[row] : at[to]], at[row : to + 1] - at[row]
        row = to


def words_of(data: np.ndarray, offsets: np.ndarray, parts: tuple[tuple[str, int], ...] = ()) -> Words:
    """Find and hash the words of the texts that ``offsets`` cut ``data`` into."""
    inside = IN_WORD[data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    begin[full] = inside[full]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    end[last] = inside[last]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    hashes = np.empty(len(starts), np.uint64)
    more = np.zeros((len(starts), len(parts)), np.uint64)
    word = 0
    while word < len(starts):
        to = max(word + 1, int(np.searchsorted(ends, starts[word] + BLOCK, "right")))
        low, high = starts[word], ends[to - 1]
        up, down = _TABLES.of(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((LOWER[data[low:high]].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        s, e = starts[word:to] - low, ends[word:to] - low
        hashes[word:to] = mixed((sums[e] - sums[s]) * down[s])
        for k, (kind, n) in enumerate(parts):
            a, b = (s, np.minimum(s + n, e)) if kind == "first" else (np.maximum(e - n, s), e)
            part = mixed((sums[b] - sums[a]) * down[a] + np.uint64(2 * k + 1))
            more[word:to, k] = np.where(e - s >= n, part, 0)
        word = to
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), more)
