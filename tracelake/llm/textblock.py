"""Whole texts as numpy byte arrays, for the operators that run inside Spark tasks.

An Arrow batch is cut into blocks of whole texts with a bounded number of bytes,
so a task's memory depends on the block size and its longest text only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_U64 = np.uint64


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits can pick a bucket."""
    x = values.astype(_U64, copy=True)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


#: One random 64-bit number per byte value.
BYTE_CODES = mix64(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93
_powers: list[np.ndarray] = [np.ones(1, _U64), np.ones(1, _U64)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i in 0..n, kept for the next block of the worker."""
    if len(_powers[0]) <= n:
        size = (n // BLOCK_BYTES + 1) * BLOCK_BYTES + 1
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, _U64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yields (rows, bytes, offsets): text i of the rows is bytes[offsets[i]:offsets[i + 1]]; null is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.binary()), b"").cast(pa.large_binary())
        if not len(texts):
            continue
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        low = 0
        while low < len(texts):
            high = int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1
            high = min(max(high, low + 1), len(texts))
            yield batch.slice(low, high - low), values[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
            low = high


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, words per text) of the maximal runs of bytes that are no separators; none crosses texts."""
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function (starts, ends) that returns a 64-bit hash of each data[start:end], which depends on those bytes alone."""
    up, down = _base_powers(len(data))
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return lambda starts, ends: mix64((sums[ends] - sums[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hasher(data)(starts, ends)
