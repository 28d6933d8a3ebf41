"""Texts and words as NumPy arrays, for work on whole Arrow batches inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundatlas.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Batches are worked through in slices whose temporary arrays stay in the processor's cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 11

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Rows of unequal length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self, dtype=np.int64) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(self.n_rows, dtype=dtype), self.lengths)

    def sums(self, addends: np.ndarray) -> np.ndarray:
        """Per row, the sum of one number per value."""
        totals = np.zeros(self.n_rows)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(
            addends, self.offsets[:-1][filled], dtype=np.float64
        )
        return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive rows of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_bounded_slices(
    offsets: np.ndarray, max_values: int, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Cut all rows into runs within both bounds. A longer row is a run of its own."""
    start = 0
    while start < len(offsets) - 1:
        fitting = np.searchsorted(offsets, offsets[start] + max_values, "right") - 1
        stop = max(start + 1, min(int(fitting), start + max_rows))
        yield slice(start, stop)
        start = stop


def strings_to_bytes(strings: pa.Array) -> RaggedArray:
    """The bytes of each string. Null is empty."""
    _, offsets, data = (
        strings := strings.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(rows: RaggedArray) -> pa.Array:
    """Rows of bytes as an Arrow array, without copying them."""
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), rows.n_rows, buffers)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, RaggedArray]]:
    """The UTF-8 bytes of whole texts, a few at a time, with the rows that they came from."""
    data, offsets = strings_to_bytes(texts)
    for rows in iter_bounded_slices(offsets, max_bytes):
        own = offsets[rows.start : rows.stop + 1]
        yield rows, RaggedArray(data[own[0] : own[-1]], own - own[0])


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * _MIX_FIRST
    numbers = (numbers ^ (numbers >> np.uint64(27))) * _MIX_SECOND
    return numbers ^ (numbers >> np.uint64(31))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space, or a tab to a carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def hash_words(texts: RaggedArray) -> RaggedArray:
    """A 64-bit hash for each word of each text. A word is a run of anything but ASCII white space."""
    data = texts.values
    inside = ~is_space(data)
    parted = np.ones(len(data) + 1, bool)
    parted[1:-1] = inside[1:] != inside[:-1]
    parted[texts.offsets] = True
    starts = np.flatnonzero(inside & parted[:-1])
    ends = np.flatnonzero(inside & parted[1:]) + 1

    # A word is read eight bytes at a time. Each such chunk is hashed with its distance from the word's end.
    n_chunks = (ends - starts + 7) >> 3
    at = np.repeat(starts, n_chunks) + 8 * ranges(np.zeros_like(starts), n_chunks)
    remaining = (np.repeat(ends, n_chunks) - at).astype(np.uint64)
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )[at]
    chunks <<= np.uint64(64) - np.uint64(8) * np.minimum(remaining, np.uint64(8))
    hashes = np.add.reduceat(
        mix64(chunks + remaining * GOLDEN_GAMMA), lengths_to_offsets(n_chunks)[:-1]
    )
    return RaggedArray(hashes, np.searchsorted(starts, texts.offsets))


def sparse_counts(
    cells: np.ndarray, column_bits: int, n_rows: int
) -> tuple[RaggedArray, np.ndarray]:
    """Count cells given as ``row << column_bits | column``: each row's columns, and their counts."""
    cells = np.sort(cells)
    is_new = np.ones(len(cells), bool)
    is_new[1:] = cells[1:] != cells[:-1]
    firsts = np.flatnonzero(is_new)
    distinct = cells[firsts].astype(np.int64)
    offsets = np.searchsorted(distinct, np.arange(n_rows + 1) << column_bits)
    return RaggedArray(distinct & ((1 << column_bits) - 1), offsets), np.diff(
        firsts, append=len(cells)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that ascend by ``key`` so that none splits a key. Each has one key and up to ``rows`` more rows."""
    held, held_key = [], None

    def joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    for batch in batches:
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            keys = part[key].to_numpy()
            cut = np.searchsorted(keys, keys[-1])
            if keys[-1] != held_key and (held or cut):
                yield joined([*held, part.slice(0, cut)])
                held = []
            held.append(part.slice(cut))
            held_key = keys[-1]
    if held:
        yield joined(held)
