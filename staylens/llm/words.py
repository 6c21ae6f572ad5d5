"""Words of whole Arrow string columns as numpy arrays.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). Texts are read straight from the
Arrow buffers, a block of documents at a time, so a batch never becomes Python
strings and memory stays near the size of one block (or of one very long text).

Hashes have 64 bits. Two different sequences share a hash with probability
2^-64, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        _powers, _inverses = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
        _powers[0] = _inverses[0] = 1
        _powers, _inverses = np.cumprod(_powers), np.cumprod(_inverses)
    return _powers, _inverses


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of every ``data[start:end]`` from one running sum."""
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass
class Block:
    """Consecutive documents of a column. ``starts`` and ``ends`` are byte positions
    in ``data``; row ``first + i`` holds the bytes from ``bounds[i]`` to ``bounds[i + 1]``
    and the words from ``offsets[i]`` to ``offsets[i + 1]``."""
    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        cuts = np.unique(np.searchsorted(self.starts, np.arange(0, len(self.data) + BLOCK_BYTES, BLOCK_BYTES)))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            base = self.starts[a]
            out[a:b] = _hash_spans(self.data[base:self.ends[b - 1]], self.starts[a:b] - base, self.ends[a:b] - base)
        return out

    def rows(self) -> np.ndarray:
        """Row (within the block) of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def words(self, a: int, b: int) -> list[bytes]:
        """Words ``a`` to ``b`` (exclusive) as bytes."""
        return self.data[self.starts[a]:self.ends[b - 1]].tobytes().split() if b > a else []


def blocks(column: pa.Array, table: np.ndarray | None = None) -> Iterator[Block]:
    """Split a string column into blocks of about ``BLOCK_BYTES``. Null counts as
    the empty text; ``table`` replaces bytes first, such as ``LOWER``."""
    column = column.cast(pa.large_string())
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(edges, edges[row] + BLOCK_BYTES, side="right")) - 1)
        last = min(last, len(column))
        part, bounds = data[edges[row]:edges[last]], edges[row:last + 1] - edges[row]
        if table is not None:
            part = table[part]
        white = WHITE[part]
        before, after = np.ones(len(part) + 1, bool), np.ones(len(part) + 1, bool)
        before[1:], after[:-1] = white, white
        before[bounds], after[bounds] = True, True
        starts = np.flatnonzero(~white & before[:-1])
        ends = np.flatnonzero(~white & after[1:]) + 1
        yield Block(row, part, bounds, starts, ends, np.searchsorted(starts, bounds))
        row = last


def windows(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive values, built by doubling."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    found, used, power, width = None, 0, hashes, 1
    while True:
        if k & width:
            part = power[used:used + n]
            found = part if found is None else mix(found * np.uint64(_BASE) + part)
            used += width
        if 2 * width > k:
            return found
        power = mix(power[:-width] * np.uint64(_BASE) + power[width:])
        width *= 2


def sliding_min(values: np.ndarray, k: int) -> np.ndarray:
    """Smallest of every ``k`` consecutive values."""
    width = 1
    while 2 * width <= k:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = k - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def inside(offsets: np.ndarray, k: int, n: int) -> np.ndarray:
    """Whether the window of ``k`` values starting at each of ``n`` positions stays
    within one document."""
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    return np.arange(n) + k <= ends
