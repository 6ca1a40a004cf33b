"""Conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per list. Every list must have ``width`` values."""
    return (
        pc.list_flatten(column)
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), width)
    )


def to_lists(rows: np.ndarray | Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a matrix or a sequence of arrays to a list column with one flat list per row or array."""
    if isinstance(rows, np.ndarray):
        offsets = np.arange(len(rows) + 1) * rows.shape[1]
        values = rows.ravel()
    else:
        offsets = np.cumsum([0, *(row.size for row in rows)])
        values = np.concatenate(rows, axis=None)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def scatter_with_nulls(
    values: pa.Array, valid_mask: Sequence[bool] | np.ndarray
) -> pa.Array:
    """Scatter the values to the positions where ``valid_mask`` is true and fill the rest with nulls."""
    valid_mask = np.asarray(valid_mask, bool)
    return (
        values
        if valid_mask.all()
        else values.take(pa.array(valid_mask.cumsum() - 1, mask=~valid_mask))
    )
