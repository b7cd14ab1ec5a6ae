"""Vectorised words and hashes of the texts in an Arrow column.

A task gets its documents as Arrow batches.  Their UTF-8 bytes already lie end to
end in one buffer, so words are found and hashed with array operations over that
buffer; no Python string is made per document or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes handled at once; longer documents make a slice of their own.
SLICE_BYTES = 1 << 18

_ODD = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2^64, and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for k, base in enumerate((_ODD, pow(_ODD, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def word_bytes(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that tells for each byte whether it lies in one of the ranges, ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = word_bytes((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))
#: Digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = word_bytes((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Slice:
    """Consecutive documents of a batch: ``data`` holds the bytes, document i those from ``bounds[i]`` to ``bounds[i + 1]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's texts in slices of about ``limit`` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(binary):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        own = bounds[start : end + 1]
        yield Slice(start, data[own[0] : own[-1]], own - own[0])
        start = end


@dataclass
class Words:
    """Words of a slice in order: hash, document within the slice, first byte and byte after the last."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray


def find_words(part: Slice, is_word: np.ndarray, lower: bool = True) -> Words:
    """Maximal runs of word bytes in each document, hashed to 64 bits; ``lower`` folds A-Z."""
    inside = np.zeros(len(part.data) + 2, bool)
    inside[1:-1] = is_word[part.data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = part.bounds[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word never runs on into the next document
    first[cuts] = True
    last[cuts] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    hashes = span_hashes(part.data, start, end, lower)
    doc = np.searchsorted(part.bounds, start, "right") - 1
    return Words(hashes, doc, start, end, np.bincount(doc, minlength=len(part)))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the values from each start up to each end; equal runs have equal hashes anywhere."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the bytes from each start up to each end; equal bytes give equal hashes anywhere."""
    return run_hashes(_byte_values(lower)[data], start, end)


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every n consecutive hashes."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(_ODD) + hashes[k : len(hashes) - n + 1 + k]
    return mix(out)
