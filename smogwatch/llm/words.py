"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space and the control characters 9 to 13. Tasks work
through an Arrow column in slices of a few megabytes, so their memory follows the slice (or the
longest single text), never the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 19
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Texts:
    """Bytes of consecutive texts; text r is `data[rows[r]:rows[r + 1]]`."""

    data: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """A null text counts as empty."""
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        rows = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        everything = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        return cls(everything[rows[0]:rows[-1]], rows - rows[0])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and `first`: words of text r are first[r]:first[r + 1]."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~SPACE[self.data]
        begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = self.rows[(self.rows > 0) & (self.rows < len(self.data))]
        begins[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        start = np.flatnonzero(begins)
        return start, np.flatnonzero(ends) + 1, np.searchsorted(start, self.rows)

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.rows[1:]] - total[self.rows[:-1]]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most `most` bytes of text, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
        zero_copy_only=False).astype(np.int64))
    low = 0
    while low < len(size):
        high = int(np.searchsorted(size, (size[low - 1] if low else 0) + most, side="right"))
        high = max(high, low + 1)
        yield batch.slice(low, high - low)
        low = high


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


BASE = 0x5851F42D4C957F2D
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; the table is kept and grows as needed."""
    table = _POWERS.get(base, np.ones(1, np.uint64))
    while len(table) < count:
        step = np.uint64(pow(base, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    if len(table) <= 2 * SLICE_BYTES:
        _POWERS[base] = table
    return table[:count]


@cache
def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a sequence: a rolling polynomial hash.

    Prefix sums give the hash of any span in constant time, wherever the span begins.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    back = powers(inverse(BASE), len(values) + 1)[start]
    return mixed((total[end] - total[start]) * back + (end - start).astype(np.uint64))


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return span_hashes(BYTE_VALUES[data], start, end)


def spread(lengths: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """Positions origins[i], origins[i] + 1, ... (lengths[i] of them) for all i, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(origins - (ends - lengths), lengths)
