"""Vectorised helpers over UTF-8 text held as one byte buffer with row offsets.

The operators cut texts into words and hash them in bulk with NumPy inside
Spark tasks.  Hashes are 64-bit polynomial sums over the bytes, mixed at the
end, so equal byte strings have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SPAN_BYTES = 1 << 17
# Values looked up at once, so that they stay in the processor's cache.
LOOKUPS = 1 << 16
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE_BASE = pow(BASE, -1, 1 << 64)
# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE = (9, 10, 11, 12, 13, 32)


def lower_table() -> np.ndarray:
    """Byte table that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def space_words() -> np.ndarray:
    """Bytes that belong to words when words are parted by ASCII white space."""
    table = np.ones(256, dtype=bool)
    table[list(WHITE)] = False
    return table


def letter_words() -> np.ndarray:
    """Bytes that belong to words made of digits, ASCII letters and non-ASCII characters."""
    table = np.zeros(256, dtype=bool)
    table[48:58] = table[65:91] = table[97:123] = True
    table[128:] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; a plain sort is several times faster than the hash table of ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def places(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of every value among the sorted distinct ``keys``, which hold them all.

    A table by hash finds nearly all of them at once, and a binary search
    those whose slot went to another key.
    """
    bits = len(keys).bit_length() + 2
    shift = np.uint64(64 - bits)
    table = np.zeros(1 << bits, np.int32)
    table[mix(keys) >> shift] = np.arange(len(keys))
    out = np.empty(len(values), np.int32)
    for i in range(0, len(values), LOOKUPS):
        some = values[i:i + LOOKUPS]
        at = table[mix(some) >> shift]
        other = np.flatnonzero(keys[at] != some)
        at[other] = np.searchsorted(keys, some[other])
        out[i:i + LOOKUPS] = at
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = buffer(batch.column(column))
        cuts = np.flatnonzero(np.diff((offsets[1:] - 1) // size)) + 1
        edges = [0, *cuts.tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a binary or string column; null rows are empty."""
    if pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``inside`` bytes within each row: starts, ends, and the first run of each row."""
    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = offsets[:-1][np.diff(offsets) > 0]
    first[full] = word[full]
    full = offsets[1:][np.diff(offsets) > 0] - 1
    last[full] = word[full]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    up, down = powers(BASE, SPAN_BYTES), powers(INVERSE_BASE, SPAN_BYTES)
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + SPAN_BYTES, side="right")))
        lo, hi = int(starts[a]), int(ends[b - 1])
        if hi - lo > len(up):
            up, down = powers(BASE, hi - lo), powers(INVERSE_BASE, hi - lo)
        total = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(codes[data[lo:hi]] * up[:hi - lo], out=total[1:])
        s, e = starts[a:b] - lo, ends[a:b] - lo
        out[a:b] = (total[e] - total[s]) * down[s] + (e - s).astype(np.uint64)
        a = b
    return mix(out)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive word hashes; empty when there are fewer."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, k):
        out *= np.uint64(BASE)
        out += words[i:i + n]
    return mix(out)
