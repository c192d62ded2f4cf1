"""Column expressions for vectors stored as arrays, and NumPy helpers for processing them in tasks."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    exists,
    greatest,
    isnull,
    lit,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

# Number of values gathered per batch, sized to fit in the CPU cache.
_GATHER_BATCH_VALUES = 65_536


def vector_invalid_reason(
    vector: Column | str, expected_length: int | None = None
) -> Column:
    """Return why a vector is invalid (``missing``, ``wrong_length``, ``not_finite``, ``zero``), or null if valid."""
    # NaN sorts above infinity, so checking the min and max detects any non-finite value.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    reason = when(isnull(vector), "missing")
    if expected_length is not None:
        reason = reason.when(size(vector) != expected_length, "wrong_length")
    return reason.when(
        exists(vector, isnull) | (max_abs >= float("inf")), "not_finite"
    ).when(max_abs.isNull() | (max_abs == 0), "zero")


def add_vectors(vector: Column | str, other: Column | str) -> Column:
    """Add two vectors element-wise; if one is null, return the other."""
    return coalesce(
        zip_with(vector, other, lambda left, right: left + right), vector, other
    ).cast("array<float>")


def scale_vector(vector: Column | str, factor: Column | float) -> Column:
    """Multiply a vector by a scalar."""
    return transform(vector, lambda value: (value * factor).cast("float"))


def dot(vector: Column | str, other: Column | str) -> Column:
    """Compute the dot product of two vectors."""
    products = zip_with(vector, other, lambda left, right: left.cast("double") * right)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def l2_norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm of a vector."""
    return sqrt(
        aggregate(
            vector, lit(0.0), lambda total, value: total + value.cast("double") * value
        )
    )


def null_to_empty_vector(vector_col: str) -> Column:
    """Replace null vectors with empty arrays before passing them to a task; Spark converts null arrays very slowly."""
    return coalesce(vector_col, array()).alias(vector_col)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a non-empty Arrow column of equal-length vectors into a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each ``i``."""
    products = np.empty(len(left_rows), left.dtype)
    batch_size = _GATHER_BATCH_VALUES // (left.shape[1] + 1) + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(products), batch_size)
    ):
        np.einsum(
            "pd,pd->p",
            left.take(left_rows[batch], 0),
            right.take(right_rows[batch], 0),
            out=products[batch],
        )
    return products


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialise the rows of a matrix to an Arrow binary column, which Spark transfers much faster than arrays."""
    rows = np.ascontiguousarray(matrix)
    fixed_width = pa.Array.from_buffers(
        pa.binary(rows.itemsize * rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return fixed_width.cast(pa.binary())


def unpack_matrix(
    packed: pa.Array | pa.ChunkedArray, dtype: type = np.float32
) -> np.ndarray:
    """Deserialise a non-empty column produced by :func:`pack_matrix` into a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(len(packed), -1)


def argsort_descending(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Return each row's column indices by descending score; ties after rounding to ``decimals`` keep their order."""
    return np.argsort(
        -np.round(scores.astype(np.float64), decimals), axis=1, kind="stable"
    )


def top_k_indices(scores: np.ndarray, k: int, decimals: int) -> np.ndarray:
    """Return the first ``k`` indices per row of :func:`argsort_descending`, without sorting entire rows.

    Each row is split into blocks; its top ``k`` scores must lie in the ``k`` blocks with the highest maxima.
    """
    n_columns = scores.shape[1]
    block_size = max(1, math.isqrt(n_columns // k))
    block_maxima = np.maximum.reduceat(
        scores, np.arange(0, n_columns, block_size), axis=1
    )
    top_blocks = np.sort(argsort_descending(block_maxima, decimals)[:, :k], axis=1)
    candidate_indices = (
        top_blocks[:, :, None] * block_size + np.arange(block_size)
    ).reshape(len(scores), -1)
    candidate_scores = np.take_along_axis(
        scores, np.minimum(candidate_indices, n_columns - 1), axis=1
    )
    candidate_scores[candidate_indices >= n_columns] = -np.inf
    return np.take_along_axis(
        candidate_indices, argsort_descending(candidate_scores, decimals)[:, :k], axis=1
    )
