"""Words of whole texts and rolling hashes over them, computed on arrays inside tasks.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are handled in portions of bounded size, so a task never holds more than
a few million characters (or one very long text) in working arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

PORTION_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    factors = np.full((2, size), [[_BASE], [_BASE_INVERSE]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]`` for many spans, from one running sum.

    The sum of value times base to the power of its position, between two
    positions, times the inverse power of the first, depends on the span's
    values alone (all modulo 2^64).
    """
    up, down = _powers(1 << max(18, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """Words of a portion of texts: text ``i`` has those from ``first[i]`` up to ``first[i + 1]``."""

    first: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every run of ``size`` words that lies in one text."""
        if len(self.hashes) < size:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts = np.arange(len(self.hashes) - size + 1)
        last_start = np.repeat(self.first[1:] - size, np.diff(self.first))[: len(starts)]
        starts = starts[starts <= last_start]
        return starts, span_hashes(self.hashes, starts, starts + size)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that lie in ``data`` between neighbouring ``offsets``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]]  # a text that ends in a word, before one that begins with one
    starts[edges] = ends[edges] = True
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(np.searchsorted(begin, offsets), span_hashes(_BYTE_VALUE[data], begin, end), begin, end)


def portions(texts: pa.Array, limit: int = PORTION_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into portions: first row, row after the last, their bytes, their offsets.

    Null texts count as empty. A portion holds at most ``limit`` bytes or a single text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
