"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of bytes other than space and the control characters tab to
carriage return. Words are hashed with a polynomial over 64-bit integers, so
the hashes of all words of many texts come from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20_260_501).integers(1, 1 << 63, 256, dtype=np.uint64)

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < n:
        size = 1 << (n - 1).bit_length()
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:  # tables for rare very long texts are not kept
            _powers[base] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def polynomial_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of values scaled by rising powers of the base; `unscaled` differences are position-free hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return sums


def unscaled(differences: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hashes of the ranges that begin at `start`, from the differences of their running sums."""
    return mix(differences * _power_table(_BASE_INVERSE, int(start[-1]) + 1 if len(start) else 1)[start])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; NULL rows are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `limit` bytes each, or of one longer row."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


class Words:
    """Words of consecutive texts: byte ranges, 64-bit hashes, and the first word of each text.

    `first` has one entry more than there are texts: text i owns the words
    `first[i]` to `first[i + 1]`. Byte ranges refer to `data`.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        base = offsets[0]
        self.data = data[base:offsets[-1]]
        bounds = offsets - base
        space = _SPACE[self.data]
        begins = np.ones(len(space) + 1, bool)
        begins[1:] = np.append(space[1:] != space[:-1], True) if len(space) else False
        begins[bounds] = True
        edges = np.flatnonzero(begins)
        if len(edges) and edges[-1] != len(space):
            edges = np.append(edges, len(space))
        inside = ~space[edges[:-1]] if len(space) else np.zeros(0, bool)
        self.start = edges[:-1][inside] if len(space) else np.zeros(0, np.int64)
        self.end = edges[1:][inside] if len(space) else np.zeros(0, np.int64)
        self.first = np.searchsorted(self.start, bounds)
        values = (_BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES)[self.data]
        sums = polynomial_sums(values)
        self.hash = unscaled(sums[self.end] - sums[self.start], self.start)

    def shingles(self, size: int) -> np.ndarray:
        """Hash of the `size` words that start at each word, whatever text they end in."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(_BASE) + self.hash[i:i + n]
        return mix(total)

    def windows(self, size: int) -> np.ndarray:
        """As `shingles`, at a cost that does not depend on `size`."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        return self._windows(self.hash, size)

    def second_windows(self, size: int) -> np.ndarray:
        """Other hashes of the same windows, as 32-bit numbers, to tell apart windows whose first ones agree."""
        if len(self.hash) < size:
            return np.zeros(0, np.int32)
        return (self._windows(mix(self.hash + np.uint64(1)), size) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    @staticmethod
    def _windows(values: np.ndarray, size: int) -> np.ndarray:
        sums = polynomial_sums(values)
        return unscaled(sums[size:] - sums[:-size], np.arange(len(values) - size + 1))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the `size`-word shingles of each text, lower-cased in A to Z.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    for begin, end in slices(offsets):
        words = Words(data, offsets[begin:end + 1], lower=True)
        hashes = words.shingles(size)
        for i in range(end - begin):
            a, b = int(words.first[i]), int(words.first[i + 1])
            if b - a >= size:
                yield np.unique(hashes[a:b - size + 1])
            elif b > a:
                total = np.full(1, b - a, np.uint64)
                for h in words.hash[a:b]:
                    total = total * np.uint64(_BASE) + h
                yield mix(total)
            else:
                yield np.zeros(0, np.uint64)
