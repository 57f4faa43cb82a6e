"""Words of whole text columns as numpy arrays.

The functions take a chunk of an Arrow string column and find, hash and count
its words with a fixed number of array operations, whatever the number of
texts.  ``chunks`` bounds the memory: it cuts a batch into runs of rows of a
few megabytes (a longer text is a chunk of its own).

Hashes are 64 bits wide and depend on the words alone, so they agree between
tasks, batches and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Bytes of words that end at white space, and of words that hold only letters,
# digits and characters outside ASCII.
SPACED = np.array([b not in _SPACES for b in range(256)])
ALNUM = np.array([b >= 0x80 or bytes([b]).isalnum() for b in range(256)])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)])


_held: list[np.ndarray] = []


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the hash's step and of its inverse; kept for the next call."""
    if not _held or len(_held[0]) < size:
        size = size * 9 // 8
        _held[:] = [np.cumprod(np.r_[np.uint64(1), np.full(size, step)], dtype=np.uint64)
                    for step in (_STEP, _STEP_INVERSE)]
    return _held[0], _held[1]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, and the offset of each text (one more than texts).  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts hold about ``size`` bytes together."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


class Words:
    """The words of some texts: byte spans, 64-bit hashes and the words of each text.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, column: pa.Array, kind: np.ndarray = SPACED, lower: bool = False):
        self.data, self.offsets = utf8(column)
        inside = kind[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before[edges], after[edges - 1] = False, False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self._lower = lower

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        size = len(self.data)
        if not size:
            return np.empty(0, np.uint64)
        up, down = powers(size)
        values = (BYTE_VALUES[_LOWER] if self._lower else BYTE_VALUES)[self.data]
        values *= up[:size]
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(values, out=total[1:])
        return mix((total[self.ends] - total[self.starts]) * down[self.starts])


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on (positions near the end have none)."""
    count = max(0, len(words) - n + 1)
    total = words[:count].copy()
    for i in range(1, n):
        total *= _STEP
        total ^= total >> np.uint64(29)
        total += words[i:i + count]
    return mix(total)
