"""Vectorised text kernels for Arrow batches: word hashes, shingles and sets.

A batch's texts lie in one byte buffer. The functions here hash every word of
that buffer with array operations instead of a Python loop over words: a word's
hash is a polynomial over its bytes, read off a running sum. Temporary arrays
take about 40 bytes for each byte of text, so callers go through a batch in
slices of about ``SLICE_BYTES``; only one text longer than that makes a slice
larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.Generator(np.random.PCG64(20240607)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: The bytes that part words: space, tab, newline, vertical tab, form feed, return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII letters, digits and the bytes of non-ASCII characters.
NON_ALPHANUMERIC = np.array([not (b >= 0x80 or chr(b).isalnum()) for b in range(256)])

_LOWER = np.arange(256)
_LOWER[65:91] += 32
CASED = _RANDOM
UNCASED = _RANDOM[_LOWER]

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES * 2)
        for k, base in enumerate((_BASE, _UNBASE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def slices(at: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``limit`` bytes together."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_spans(data: np.ndarray, at: np.ndarray, apart: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each text."""
    inside = ~apart[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = UNCASED) -> np.ndarray:
    """64-bit hashes of byte spans; with ``UNCASED``, A-Z hash as a-z."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def words(data: np.ndarray, at: np.ndarray, apart: np.ndarray = SPACES, letters: np.ndarray = UNCASED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words before each text."""
    starts, ends, bounds = word_spans(data, at, apart)
    return span_hashes(data, starts, ends, letters), bounds


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words, sorted, and where each set begins.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    counts = np.diff(bounds)
    n_windows = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    owner = np.repeat(np.arange(len(counts)), n_windows)
    first = np.concatenate(([0], np.cumsum(n_windows)))
    pos = bounds[:-1][owner] + np.arange(first[-1]) - first[:-1][owner]
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    left = bounds[1:][owner] - pos
    out = np.zeros(len(pos), np.uint64)
    for k in range(size):
        word = padded[pos + k]
        if k:
            word = np.where(left > k, word, np.uint64(0))
        out = (out + word) * np.uint64(_BASE)
    out = mix(out)
    for i in np.flatnonzero(n_windows > 1):
        out[first[i] : first[i + 1]].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    out, owner = out[new], owner[new]
    return out, np.searchsorted(owner, np.arange(len(counts) + 1))


def lines(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines without the white space at their ends: first byte, end, code points; and the lines before each text.

    An empty text has one empty line.
    """
    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate((at[:-1], breaks + 1)), kind="stable")
    end = np.sort(np.concatenate((breaks, at[1:])), kind="stable")
    bounds = np.searchsorted(breaks, at) + np.arange(len(at))
    seen = np.flatnonzero(~SPACES[data])
    first, last = np.searchsorted(seen, begin), np.searchsorted(seen, end)
    full = first < last
    seen = np.append(seen, 0)
    starts, ends = np.where(full, seen[first], begin), np.where(full, seen[last - 1] + 1, begin)
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int64)))
    return starts, ends, points[ends] - points[starts], bounds
