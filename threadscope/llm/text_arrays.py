"""Whole texts of an Arrow batch as flat numpy arrays.

A column of strings already lies in memory as one run of UTF-8 bytes with offsets. The
helpers here find words and hash any span of it without creating a Python string per word.
Span hashes are differences of a running polynomial (modulo 2**64, over random byte codes),
so each costs a few array operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Bytes handled at a time; a longer text is handled alone, and whole.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {_BASE: np.ones(1, U64), pow(_BASE, -1, 2**64): np.ones(1, U64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers[base]
    if len(have) < n:
        full = np.full(max(n, SLICE_BYTES + 1), base, U64)
        full[0] = 1
        have = _powers[base] = np.multiply.accumulate(full)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> U64(33))) * U64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> U64(33))) * U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> U64(33))


class Texts:
    """Some whole texts: ``data`` holds their bytes, text ``i`` is ``bounds[i]:bounds[i+1]``."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds
        self.count = len(bounds) - 1

    def running(self, fold_case: bool = False) -> np.ndarray:
        """Running polynomial, for :meth:`span_hash`; ``fold_case`` reads A-Z as a-z."""
        codes = (_FOLDED if fold_case else _CODES)[self.data]
        out = np.zeros(len(codes) + 1, U64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=out[1:])
        return out

    @staticmethod
    def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, equal for equal bytes."""
        inverse = _power(pow(_BASE, -1, 2**64), len(running))
        return mix((running[ends] - running[starts]) * inverse[starts] + (ends - starts).astype(U64))

    @staticmethod
    def rolling_hash(running: np.ndarray, size: int) -> np.ndarray:
        """A hash of the ``size`` bytes from every position on; cheaper, with good high bits only."""
        h = (running[size:] - running[:-size]) * _power(pow(_BASE, -1, 2**64), len(running) - size)
        return h * U64(0x9E3779B97F4A7C15)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word (a run without ASCII white space)."""
        inside = ~SPACE[self.data]
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in order, null as empty, about ``most`` bytes at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        j = min(j, len(column))
        yield Texts(i, data[at[i] : at[j]], at[i : j + 1] - at[i])
        i = j


def shingle_hashes(word_hash: np.ndarray, owner: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``k`` words inside one text, with the index of its first word."""
    n = len(word_hash) - k + 1
    if n <= 0:
        return np.zeros(0, U64), np.zeros(0, np.int64)
    first = np.flatnonzero(owner[:n] == owner[k - 1 :])
    h = np.zeros(len(first), U64)
    for i in range(k):
        h = mix(h * U64(0x2545F4914F6CDD1D) + word_hash[first + i])
    return h, first


def window_extreme(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Smallest (or as ``pick`` says) value of every window of ``width``, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def local_minima(values: np.ndarray, width: int) -> np.ndarray:
    """True where a value is the smallest of some full window of ``width`` that holds it.

    Whether a position is chosen depends on the values around it alone, so equal stretches
    choose equal positions; every window of ``width`` has at least one.
    """
    if len(values) < width:
        return np.zeros(len(values), bool)
    low = window_extreme(values, width)
    edge = np.zeros(width - 1, values.dtype)
    return window_extreme(np.concatenate([edge, low, edge]), width, np.maximum) == values
