"""Vectorised word and shingle hashes over Arrow string columns.

A word is a run of bytes other than the blank and the control characters 9 to 13. Texts are hashed a
megabyte at a time with array operations, so neither a long text nor a batch of many texts makes a Python
object per word. All hashes are 64 bits and depend only on the bytes, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BYTE, _WORD = 0x9E3779B97F4A7C55, 0xD1342543DE82EF95
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[base] = tuple(tables)
    up, down = _powers[base]
    return up[:n], down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def _runs(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each run, from one prefix sum."""
    up, down = _power_tables(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some consecutive rows: row r holds words first[r] to first[r + 1]."""

    data: np.ndarray    #: the rows' bytes, one after the other
    first: np.ndarray   #: per row, and once more at the end
    starts: np.ndarray  #: byte where each word begins
    ends: np.ndarray    #: byte after each word
    hashes: np.ndarray  #: per word

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of each run of ``size`` words that lies within one row."""
        n = len(self.hashes)
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
        at = np.flatnonzero(left >= size)
        return at, _runs(self.hashes, _WORD, at, at + size)

    def row_hashes(self) -> np.ndarray:
        """Hash of each row's whole word sequence."""
        return _runs(self.hashes, _WORD, self.first[:-1], self.first[1:])


def split_words(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Cut a string column into slices of about 1 MB (one row at least): (first row, row after, words)."""
    if pa.types.is_large_string(column.type):
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    else:
        offsets = np.frombuffer(column.buffers()[1], dtype=np.int32).astype(np.int64) if len(column) else np.zeros(1, np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2] if len(column) else None
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        bounds = offsets[row:end + 1] - offsets[row]
        part = data[offsets[row]:offsets[end]]
        yield row, end, _words(part, bounds)
        row = end


def _words(part: np.ndarray, bounds: np.ndarray) -> Words:
    inside = np.zeros(len(part) + 2, dtype=bool)
    inside[1:-1] = (part != 32) & ((part < 9) | (part > 13))
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(part))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = _runs(part.astype(np.uint64) + np.uint64(1), _BYTE, starts, ends)
    return Words(part, np.searchsorted(starts, bounds), starts, ends, hashes)
