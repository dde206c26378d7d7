"""Words and word windows of Arrow text columns as flat numpy arrays.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are never cut: a batch is worked on
in slices of rows, and one very long text forms a slice of its own.

Hashes have 64 bits and depend on the content only, so equal words and windows
have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``column`` of at most ``limit`` bytes, or of one row."""
    if len(column) == 0:
        return
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64))
    at = 0
    while at < len(column):
        before = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, before + limit, "right")))
        yield column.slice(at, to - at)
        at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and where each row starts (one more entry than rows); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of the bytes of each span; spans are in order and do not overlap. ``fold_case`` equates A-Z and a-z."""
    out = np.empty(len(start), np.uint64)
    table = _FOLDED if fold_case else _EXACT
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + _BLOCK - 1, "right")))
        size = int(end[to - 1] - base)
        up, down = (_UP, _DOWN) if size < _BLOCK else (_powers(_BASE, size + 1), _powers(_INVERSE, size + 1))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(table[data[base : base + size]] * up[:size], out=total[1:])
        a, b = start[at:to] - base, end[at:to] - base
        out[at:to] = (total[b] - total[a]) * down[a] + (b - a).astype(np.uint64)
        at = to
    return mix(out)


class Words:
    """The words of a text column: byte ``start`` and ``end``, ``hash``, ``row``, and each row's ``first`` word.

    ``gaps`` marks the bytes between words, white space by default.
    """

    def __init__(self, column: pa.Array, fold_case: bool = False, gaps: np.ndarray = SPACE):
        self.data, self.offsets = text_bytes(column)
        self.rows = len(column)
        word = ~gaps[self.data]
        begin, stop = word.copy(), word.copy()
        begin[1:] &= ~word[:-1]
        stop[:-1] &= ~word[1:]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < len(word))]
        begin[edge] = word[edge]
        stop[edge - 1] = word[edge - 1]
        self.start = np.flatnonzero(begin)
        self.end = np.flatnonzero(stop) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(self.rows), self.count)
        self.hash = span_hashes(self.data, self.start, self.end, fold_case)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words that lies within one row."""
        if size < 1:
            raise ValueError("a window has at least one word")
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total *= np.uint64(_BASE)
            total += self.hash[k : k + n]
        start = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        return start, mix(total[start])


def within_rows(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal values of the same row."""
    return mix(values + mix(row.astype(np.uint64) + np.uint64(1)))


def repeated(values: np.ndarray, keep: str | bool = "first") -> np.ndarray:
    """Marks repeated values: all but the first of each, or with ``keep=False`` all of them."""
    return pd.Series(values).duplicated(keep=keep).to_numpy()


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
