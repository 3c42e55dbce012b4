"""Whole-text scanning of Arrow string columns with numpy.

A batch's texts lie in one UTF-8 buffer.  Words are found and hashed for the
whole buffer at once, so a task spends a few nanoseconds per byte and its
memory is bounded by :data:`SEGMENT` whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 18  # bytes scanned at a time

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    size = SEGMENT
    while size < n:
        size *= 2
    return _powers(size)


@dataclass
class Words:
    """Words of several texts in order: the row each is in, its hash, and its
    place in ``data`` (lower-cased UTF-8)."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prefix: np.ndarray
    data: np.ndarray

    def head_hash(self, n_bytes: int) -> np.ndarray:
        """Hash of the first ``n_bytes`` of each word that is that long."""
        stop = np.minimum(self.start + n_bytes, self.end)
        return _span_hash(self.prefix, self.start, stop)


def _span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def scan(data: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACES) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``, hashed.

    ``breaks`` tells for each byte value whether it separates words.
    """
    data = LOWER[data]
    inside = ~breaks[data]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    last = bounds[1:] - 1
    after[last[last >= 0]] = False
    end = np.flatnonzero(inside & ~after) + 1
    up, _ = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=prefix[1:])
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(row, _span_hash(prefix, start, end), start, end, prefix, data)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and bounds of a string array; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def blocks(texts: pa.Array, limit: int = SEGMENT) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, bytes, bounds."""
    if not len(texts):
        return
    data, bounds = buffers(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + limit, "right")) - 1)
        yield lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo]
        lo = hi
