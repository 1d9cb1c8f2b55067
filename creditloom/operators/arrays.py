"""Conversions between Arrow columns of equal-length lists and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty list array to a matrix with one row per list. Null elements become NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
