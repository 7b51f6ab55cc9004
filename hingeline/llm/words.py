"""Array views of the words in a batch of texts.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  The functions work on
an Arrow string array as a whole, so no Python object is made for a word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table is kept per process."""
    if len(_powers.get(base, ())) < n:
        size = (n | 0xFFFF) + 1
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins and ends in them; null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """Words of a batch: ``start`` and ``end`` in ``data``, 64-bit ``code``, and ``first`` word of each text (one more entry than texts)."""

    def __init__(self, texts: pa.Array, codes: bool = True):
        self.raw, self.offsets = text_bytes(texts)
        self.data = _LOWER[self.raw]
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        np.logical_not(_SPACE[self.data], out=inside[1:-1])
        edge = inside[1:] != inside[:-1]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # two texts that touch without a space
        points = np.flatnonzero(edge)
        if len(cuts):
            points = np.sort(np.concatenate([points, cuts, cuts]), kind="stable")
        self.start, self.end = points[0::2], points[1::2]
        self.first = np.searchsorted(self.start, self.offsets)
        if codes:
            self.code = span_codes(self.data, self.start, self.end)


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit code of each span of bytes that depends on its bytes alone.

    The code is a polynomial over the bytes modulo 2**64, read off running sums.
    """
    codes, out = _byte_codes(), np.empty(len(start), np.uint64)
    block = 1 << 20  # keeps the sums in cache
    i = 0
    while i < len(start):
        j = int(np.searchsorted(start, start[i] + block)) if len(start) > i + 1 else i + 1
        j = max(j, i + 1)
        lo, hi = int(start[i]), int(end[i:j].max())
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(codes[data[lo:hi]] * _powers_of(_BASE, hi - lo), out=sums[1:])
        s, e = start[i:j] - lo, end[i:j] - lo
        out[i:j] = (sums[e] - sums[s]) * _powers_of(_BASE_INVERSE, hi - lo + 1)[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


def sequence_codes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the codes of any spans of 64-bit ``values``, also overlapping ones, each from two running sums."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    back = _powers_of(_BASE_INVERSE, len(values) + 1)
    return lambda start, end: mix((sums[end] - sums[start]) * back[start])


def code_sums(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """As ``sequence_codes``, for the bytes of ``data``."""
    return sequence_codes(_byte_codes()[data])


def release_memory() -> None:
    """Hands freed memory back to the system, which reused Python workers would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts have at most about ``most_bytes`` bytes, or one row each."""
    ends = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
    at = 0
    while at < batch.num_rows:
        limit = most_bytes + (ends[at - 1] if at else 0)
        to = max(at + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(at, to - at)
        at = to
    release_memory()
