"""Executor-side helpers for Arrow/NumPy vector conversion and cosine distance.

Distance is one minus cosine similarity, rounded to nine decimals. Tasks represent it in fixed point
as integer *ticks* (units of 1e-9), so tie and threshold comparisons are exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TICKS_PER_UNIT = 1_000_000_000


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to matrix rows. The vectors must be non-null and of equal length."""
    values = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel(), pa.float64()))


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to L2-normalised matrix rows, avoiding overflow and underflow."""
    matrix = to_matrix(vectors)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0.0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_ticks(distance: float | np.ndarray) -> np.ndarray:
    """Convert distances to integer ticks (units of 1e-9)."""
    return np.rint(distance * TICKS_PER_UNIT).astype(np.int64)


def pairwise_distance_ticks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine distances, in ticks, between two matrices of unit row vectors."""
    return to_ticks(1.0 - left @ right.T)


def weighted_sum_by_group(
    group_ids: np.ndarray, indices: np.ndarray, weights, matrix: np.ndarray, size: int
):
    """Sum ``weights * matrix[indices]`` by group id, for each of ``size`` groups.

    Processes one column at a time, so memory scales with the entry count, not the vector dimension.
    """
    columns = np.ascontiguousarray(matrix.T)
    return np.column_stack(
        [np.bincount(group_ids, weights * c[indices], size) for c in columns]
    )
