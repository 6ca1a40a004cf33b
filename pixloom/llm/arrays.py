"""Ragged array utilities. Tasks process texts as many short sequences stored in one flat array with offsets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = Sequence[np.ndarray]

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate them in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def bit_length(values: np.ndarray) -> int:
    """Return the bit length of the largest value in a non-negative integer array."""
    return int(values.max(initial=0)).bit_length()


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 48-bit hash for each row of the given integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return (hashes * _HASH_MULTIPLIER >> np.uint64(16)).view(np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    Sorting values is much faster than argsort, so each key is packed with its index in the low bits. Keys too wide
    to fit drop their own low bits, and a final merge sort corrects the nearly sorted result.
    """
    key_bits = bit_length(keys)
    index_bits = len(keys).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    dropped_bits = max(key_bits + index_bits - 63, 0)
    order = keys.astype(np.int64, copy=False) >> dropped_bits
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    return order[np.argsort(keys[order], kind="stable")] if dropped_bits else order


class Grouping:
    """Rows grouped by non-negative integer columns. ``keys`` holds the distinct keys in lexicographic order."""

    def __init__(self, columns: Columns):
        key = columns[0].astype(np.int64)
        for column in columns[1:]:
            column_bits = bit_length(column)
            if bit_length(key) + column_bits > 63:
                key = Grouping([key]).numbers()
            key = key << column_bits | column
        self._order = stable_argsort(key)
        self._starts = np.flatnonzero(run_start_mask(key[self._order]))
        first_row_indices = self._order[self._starts]
        self.keys = [column[first_row_indices] for column in columns]

    def numbers(self) -> np.ndarray:
        """Return the group id of each row."""
        group_ids = np.empty(len(self._order), np.int64)
        group_ids[self._order] = parent_indices(np.append(self._starts, len(group_ids)))
        return group_ids

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row ``values`` into one value per group using ``ufunc``."""
        return ufunc.reduceat(values[self._order], self._starts)


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class TextBuffer(NamedTuple):
    """Byte strings stored in one contiguous buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty strings."""
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Return a new buffer with one text per byte range. Ranges may overlap."""
        return TextBuffer(
            self.data[expand_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )


class TokenizedTexts(NamedTuple):
    """Texts split into words, stored as ``ids`` into a ``vocabulary`` with each word's start and end byte offsets."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, separators: bytes) -> TokenizedTexts:
        """Lowercase ASCII letters and split the texts into non-empty words on any byte in ``separators``."""
        lowered = texts.data.tobytes().lower()
        in_word = np.frombuffer(
            lowered.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        word_bytes = np.frombuffer(lowered.translate(None, separators), np.uint8)
        encoded = pc.dictionary_encode(
            TextBuffer(word_bytes, lengths_to_offsets(ends - starts)).to_arrow()
        )
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, texts.offsets),
            starts,
            ends,
        )


class Spans(NamedTuple):
    """Sorted intervals over a flat array. Intervals in the same row are neither overlapping nor adjacent."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    TYPE = "ARRAY<STRUCT<start BIGINT, end BIGINT>>"

    @classmethod
    def merged(cls, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Merge overlapping or adjacent intervals per row. Intervals must not cross a row boundary in ``offsets``."""
        order = stable_argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        rows = parent_indices_at(offsets, starts)
        is_span_start = run_start_mask(rows)
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        return cls(
            rows[is_span_start],
            starts[is_span_start],
            max_ends[np.roll(is_span_start, -1)],
        )

    def covered(self, offsets: np.ndarray) -> np.ndarray:
        """Count the elements covered by spans in each row."""
        return np.diff(
            lengths_to_offsets(self.ends - self.starts)[self._by_row(offsets)]
        )

    def to_arrow(self, offsets: np.ndarray) -> pa.ListArray:
        """Return each row's spans as an Arrow list, with positions relative to the start of the row."""
        base = offsets[self.rows]
        return to_list_array(
            self._by_row(offsets),
            to_struct_array(start=self.starts - base, end=self.ends - base),
        )

    def cut_from(self, texts: TextBuffer) -> TextBuffer:
        """Return the texts with the spans removed."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        return TextBuffer(
            texts.data[keep_mask],
            texts.offsets - lengths_to_offsets(self.covered(texts.offsets)),
        )

    def _by_row(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(len(offsets)))
