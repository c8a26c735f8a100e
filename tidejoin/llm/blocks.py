"""Whole texts as byte arrays, for operators that work on many texts at once in numpy.

Texts are joined end to end with a separator, so one array operation covers a megabyte
of text instead of one document, and memory stays bounded whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240304).integers(1, 2**63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def text_blocks(column: pa.Array, separator: bytes = b"\n", lower: bool = False,
                size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, data, at)`` for runs of rows with about ``size`` bytes.

    ``data`` holds the UTF-8 bytes of rows ``first`` to ``last - 1``, each followed by the
    separator; text ``i`` of the run begins at ``at[i]`` and its separator ends at
    ``at[i + 1]``. A null text is empty. A text longer than ``size`` is a run of its own.
    """
    texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(separator)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        joined = separator.join(texts[first:last]) + separator
        yield first, last, np.frombuffer(joined.lower() if lower else joined, np.uint8), \
            ends[first:last + 1] - ends[first]
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are small enough to hold several times over."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hasher(data: np.ndarray):
    """A function ``(starts, ends) -> 64-bit hashes`` of spans of ``data``.

    Equal byte strings have equal hashes wherever they stand. One pass prepares the
    array; each span then costs two lookups, however long it is.
    """
    global _powers
    if len(_powers[0]) <= len(data):
        n = max(len(data) + 1, BLOCK_BYTES * 2)
        bases = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64).repeat(n, axis=1)
        bases[:, 0] = 1
        _powers = tuple(np.cumprod(bases, axis=1, dtype=np.uint64))
    power, inverse = _powers
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all runs of bytes that are not ASCII white space."""
    edge = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]]).astype(np.int8)))
    return edge[0::2], edge[1::2]


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` in each range ``bounds[i]`` to ``bounds[i + 1]``, empty ranges too."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def ranges_between(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())
