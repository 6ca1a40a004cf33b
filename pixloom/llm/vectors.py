"""Integer quantization of embeddings, so that dot products and distances are exact and reproducible across clusters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixloom.llm.arrays import to_list_array

SCALE = 256
# Up to this quantized norm, dot products and squared distances fit in 64 bits.
MAX_NORM = 1.5e9
# Relative tolerance for widening floating-point bounds, so that rounding never excludes a valid result.
TOLERANCE = 1e-9


def by_length(rows: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by ``vector`` length and yield each group with its vectors as a matrix."""
    lengths = rows["vector"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        group = rows.filter(lengths == length)
        yield group, group["vector"].flatten().to_numpy(zero_copy_only=False).reshape(
            len(group), length
        )


def quantize_vectors(
    rows: pa.RecordBatch, scale: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like ``by_length``, but quantize each component x to the integer ``floor(scale * x)``.

    Drops vectors that are null, contain a null or non-finite component, or have a quantized norm above ``MAX_NORM``.
    """
    for group, matrix in by_length(rows.filter(pc.is_valid(rows["vector"]))):
        with np.errstate(over="ignore", invalid="ignore"):
            scaled = np.floor(matrix * np.float64(scale))
            is_valid = np.linalg.norm(scaled, axis=1) <= MAX_NORM
        if is_valid.any():
            yield group.filter(is_valid), scaled[is_valid].astype(np.int64)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel())
