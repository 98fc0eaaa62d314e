"""Embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """One row of ``width`` doubles for each list, filled up with zeros; a null list or entry gives NaN."""
    lengths = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, int)
    missing = column.is_null().to_numpy(zero_copy_only=False)
    lengths[missing] = 0
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(column), width))
    out[row, place] = column.flatten().to_numpy(zero_copy_only=False)
    out[missing] = np.nan
    return out


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
