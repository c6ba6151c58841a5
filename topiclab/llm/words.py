"""Vectorised words and word n-grams of UTF-8 text columns.

Arrow hands a task each text column as one byte buffer with row offsets.
The functions here find, count and hash the words of many texts at once in
numpy, without a Python object per word.  Separators are ASCII characters,
so working on UTF-8 bytes cuts words at the same places as working on
characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled in one numpy step; a longer text gets a step of its own.
STEP_BYTES = 1 << 18
#: Rows turned into one output batch, where a row's result may be larger than its text.
SLICE_ROWS = 1000

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_table(separators: bytes) -> np.ndarray:
    """Lower-cases A-Z, maps every separator to 0 and keeps other bytes.

    A NUL byte that is no separator becomes 0xFF, which UTF-8 never holds.
    """
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


SPACE_TABLE = byte_table(_SPACES)


def slices(batch: pa.RecordBatch, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, without copies, so that results leave a task in small batches."""
    for row in range(0, batch.num_rows, rows):
        yield batch.slice(row, rows)


def text_steps(column: pa.Array | pa.ChunkedArray, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for consecutive rows of a text column.

    ``offsets`` has one entry more than the step has rows and starts at 0.
    Null texts are empty.  Texts are never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + step_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of non-zero bytes), and words per row."""
    inside = data != 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | first[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(stops) + 1, np.diff(np.searchsorted(starts, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            def powers(x: int) -> np.ndarray:
                steps = np.full(n, x, np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)
            cls.up, cls.down = powers(_MULTIPLIER), powers(pow(_MULTIPLIER, -1, 1 << 64))
        return cls.up[:n], cls.down[:n]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, from prefix sums."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(column: pa.Array | pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    """The distinct word n-grams of each text, as ascending 64-bit hashes.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  A text of fewer than ``n`` words has its whole word sequence as
    its only n-gram; a text without words has none.
    """
    for _, data, offsets in text_steps(column):
        data = SPACE_TABLE[data]
        starts, ends, counts = word_bounds(data, offsets)
        words = np.concatenate([word_hashes(data, starts, ends), np.zeros(n, np.uint64)])
        grams = np.zeros(len(starts), np.uint64)
        for k in range(n):
            grams = mix(grams * np.uint64(_MULTIPLIER) + words[k:k + len(starts)])
        begin = 0
        for count in counts.tolist():
            if count >= n:
                yield np.unique(grams[begin:begin + count - n + 1])
            elif count:
                yield mix(words[begin:begin + count] + np.arange(count, dtype=np.uint64)).sum(keepdims=True)
            else:
                yield np.zeros(0, np.uint64)
            begin += count
