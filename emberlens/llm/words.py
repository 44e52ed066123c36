"""Vectorised access to the words of a column of texts.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  Texts are handled as one array of UTF-8 bytes
with the offset of each row, so the cost is a few array passes per batch.
Words and longer stretches are compared by 64-bit polynomial hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLANKS = np.zeros(256, dtype=bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True

# Bytes of text handled at once; array temporaries take about 40 times that.
SLICE_BYTES = 1_000_000


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the row offsets; a null text is empty.

    Rows may also be binary pieces of texts, which can begin or end inside a character.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


@cache
def _letters(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1024), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that any of their bits can be compared or sorted."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, skip: np.ndarray) -> np.ndarray:
    """A hash for each stretch from one start to the next, without the skipped bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    values = _letters(7)[data]
    values[skip] = 0
    values *= powers(_BASE, len(data))
    return mix(np.add.reduceat(values, starts) * powers(_BACK, len(data))[starts])


class Words:
    """Start and end byte, row and hash of every word of a slice of texts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n_rows = data, bounds, len(bounds) - 1
        blank = BLANKS[data]
        inside = ~blank
        first, last = inside.copy(), inside.copy()
        first[1:] &= blank[:-1]
        last[:-1] &= blank[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.blank = blank
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.first_word = np.searchsorted(self.starts, bounds)
        self.per_row = np.diff(self.first_word)
        self.row = np.repeat(np.arange(self.n_rows), self.per_row)

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        return cls(*text_bytes(texts))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.blank)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` consecutive words, by position of the first."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[n:] - sums[:count]) * powers(_BACK, count))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`stretch_hashes` gets the hash of any stretch of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters(7)[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each ``start`` to its ``stop``."""
    return mix((sums[stop] - sums[start]) * powers(_BACK, len(sums))[start])


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets ``first``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[first])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
