"""Words of whole texts as numpy arrays: where they lie, and hashes of them.

A word is a run of bytes other than space and the control characters tab to
carriage return. The functions work on Arrow string columns inside a task,
a few megabytes of text at a time, and never build a Python string per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20
# Odd, and 3 modulo 4, so that moved letters change almost every bit.
_STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a bijection."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def raw_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the bounds of each text; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(column: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``column`` that hold about ``most_bytes`` of text, or one row."""
    _, bounds = raw_bytes(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(bounds, bounds[start] + most_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


class Words(NamedTuple):
    """Words of some texts, in order."""

    data: np.ndarray  # all bytes
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte behind each word
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(column: pa.Array, belongs: Callable[[np.ndarray], np.ndarray] = lambda data: ~WHITE[data]) -> Words:
    """The words of every text of a string column: runs of bytes for which ``belongs`` holds."""
    data, bounds = raw_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = belongs(data)
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]  # a word never spans two texts
    begins[cuts] = inside[1:-1][cuts]
    stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def spell_words(words: Words) -> pa.DictionaryArray:
    """The words as text, A-Z taken as a-z; equal ones share an entry of the dictionary."""
    data, starts, ends, _ = words
    offsets = np.append(0, np.cumsum(ends - starts))
    letters = _LOWER[data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters)]
    return pa.LargeStringArray.from_buffers(len(starts), *buffers[1:]).cast(pa.string()).dictionary_encode()


def hash_words(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` takes A-Z as a-z first."""
    data, starts, ends, _ = words
    size = len(data) + 1
    with np.errstate(over="ignore"):
        powers = np.full(size, _STEP, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        total = np.zeros(size, np.uint64)
        np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers[:-1], out=total[1:])
        # Dividing by the power at a word's start makes its hash free of its place.
        powers[1:] = pow(_STEP, -1, 1 << 64)
        np.cumprod(powers, out=powers)
        value = (total[ends] - total[starts]) * powers[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes, by the window's first word."""
    count = max(len(hashes) - size + 1, 0)
    value = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size if count else 0):
            value *= np.uint64(0x9E3779B97F4A7C15)
            value += hashes[k : k + count]
        return mix(value)
