"""Whole Arrow text columns as arrays of word hashes, without making a Python string for each word.

A word is a run of digits, ASCII letters and non-ASCII characters; A-Z count as a-z.
In UTF-8 every byte of a non-ASCII character is 0x80 or more, so words can be cut on bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; a longer text is still handled whole.
SLICE_BYTES = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, lower-cased bytes, offsets of the rows in them) for slices of about SLICE_BYTES; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, raw, data = column.buffers()
    offsets = np.frombuffer(raw, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, _LOWER[data[offsets[row]:offsets[end]]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """The words of a slice of rows, in order."""

    data: np.ndarray      #: lower-cased bytes of the slice
    start: np.ndarray     #: first byte of each word
    end: np.ndarray       #: byte after each word
    hash: np.ndarray      #: 64-bit hash of each word
    row: np.ndarray       #: row of each word, counted in the slice
    first: np.ndarray     #: index of each row's first word, and the number of words at the end

    def text(self, lo: int, hi: int) -> str:
        """Words lo to hi (exclusive), joined by blanks."""
        return b" ".join(self.data[s:e].tobytes() for s, e in zip(self.start[lo:hi], self.end[lo:hi], strict=True)).decode("utf-8", "replace")

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index and hash of the first ``size`` bytes of every longer word."""
        at = np.flatnonzero(self.end - self.start > size)
        h = np.full(len(at), size, np.uint64)
        for k in range(size):
            h = (h << np.uint64(8)) | self.data[self.start[at] + k]
        return at, mixed(h)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``size`` words that lies within one row."""
        n = len(self.start) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        h = self.hash[:n].copy()
        for k in range(1, size):
            h = h * np.uint64(0xD6E8FEB86659FD93) + self.hash[k:n + k]
        at = np.flatnonzero(self.row[:n] == self.row[size - 1:])
        return at, mixed(h[at] + np.uint64(size))


def words_of(data: np.ndarray, offsets: np.ndarray, alphabet: np.ndarray = _IN_WORD) -> Words:
    """Cut one slice of ``text_slices`` into words; ``alphabet`` tells for each byte whether it belongs to a word."""
    inside = alphabet[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    start = np.flatnonzero(inside & (~before | border[:-1]))
    end = np.flatnonzero(inside & (~after | border[1:])) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    h = mixed((sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start])
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, start, end, h, row, first)
