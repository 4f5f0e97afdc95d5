"""Words and rolling hashes of many texts at once, as numpy arrays.

A batch of texts is one byte array plus offsets. All functions work on whole
batches with a fixed number of array operations, whatever the number of texts.
A word is a run of bytes other than space and 0x09-0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FOLDED_VALUES = BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for exponents 0..n."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(max(n + 1, 1 << 19), base, dtype=np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, dtype=np.uint64)
    return _powers[0][:n + 1], _powers[1][:n + 1]


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the offset of each; NULL is empty."""
    array = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.large_binary())
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``limit`` bytes (one text may exceed it)."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, min(to, n)
        at = to


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each text."""
    inside = ~_SEPARATOR[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``fold_case`` reads A-Z as a-z."""
    power, inverse = power_tables(len(data))
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_VALUES if fold_case else BYTE_VALUES)[data] * power[:-1], out=prefix[1:])
    return mix((prefix[end] - prefix[start]) * inverse[start])


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = power_tables(len(values))
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:-1], out=prefix[1:])
    return mix((prefix[size:] - prefix[:n]) * inverse[:n])


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """True for each word index at which ``size`` words of one text start."""
    n = int(first[-1]) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=bool)
    change = np.zeros(int(first[-1]) + 1, dtype=np.int32)
    stop = np.maximum(first[1:] - size + 1, first[:-1])
    np.add.at(change, first[:-1], 1)
    np.add.at(change, stop, -1)
    return np.cumsum(change)[:n] > 0


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """True for each of ``total`` positions inside a window of ``size`` that begins at ``starts``."""
    change = np.zeros(total + 1, dtype=np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change)[:-1] > 0
