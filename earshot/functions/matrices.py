"""Executor-side conversions between Arrow columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a table or record batch column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = np.asarray(
        to_contiguous_array(column).flatten().to_numpy(zero_copy_only=False),
        dtype=dtype,
    )
    return values.reshape(len(column), -1 if len(column) else 0)


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def round_half_away(values: np.ndarray, decimals: int = 0) -> np.ndarray:
    """Round half away from zero to match SQL; NumPy rounds half to even."""
    scale = 10.0**decimals
    return np.trunc(values * scale + np.copysign(0.5, values)) / scale + 0.0


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def from_bytes(column: pa.Array) -> np.ndarray:
    """Convert a column of equal-length binary values to a uint8 matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )


def to_bytes(rows: np.ndarray) -> pa.Array:
    """Serialize an array to a binary column with one value per index of its first axis."""
    return pa.array([row.tobytes() for row in rows], pa.binary())
