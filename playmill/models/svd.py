"""Truncated singular value decomposition by subspace iteration (Halko, Martinsson and Tropp, 2011).

Both sets of singular vectors stay distributed; only subspace-sized Gram matrices are collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from playmill.operators.factorization import (
    BLOCK_VALUES,
    BlockedMatrix,
    OrthonormalSumUpdate,
    compute_whitening_matrix,
)

# Singular values below this fraction of the largest are indistinguishable from zero in single precision.
_ZERO_THRESHOLD = 1e-5
_TOLERANCE = 0.015
_CONVERGENCE_CHECK_INTERVAL = 2
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class SvdResult:
    """Singular ``values`` in descending order, with the row and column singular vectors as ``id, vector`` tables."""

    values: np.ndarray
    rows: DataFrame
    columns: DataFrame


def truncated_svd(
    cells: DataFrame, rank: int, seed: int = 42, block_values: int = BLOCK_VALUES
) -> SvdResult:
    """Compute the truncated SVD of a ``row, column, weight`` matrix. Components beyond its actual rank are zero."""
    # Listening data has a flat spectrum, so oversample to at least twice the rank to converge in few iterations.
    subspace_dim = max(2 * rank, rank + 16)
    blocked_matrix = BlockedMatrix.of(cells, subspace_dim, block_values)
    column_factors = blocked_matrix.random_columns(subspace_dim, seed)
    for iterations in range(
        _CONVERGENCE_CHECK_INTERVAL, _MAX_ITERATIONS + 1, _CONVERGENCE_CHECK_INTERVAL
    ):
        row_factors, column_factors = blocked_matrix.alternate(
            OrthonormalSumUpdate(), column_factors, _CONVERGENCE_CHECK_INTERVAL
        )
        row_gram = row_factors.gram()
        (previous_values, _), (values, eigenvectors) = _decompose_gram(
            row_gram, rank
        ), _decompose_gram(column_factors.gram(), rank)
        # Even on a flat spectrum the error decays as 1 / (number of updates), so this bounds the remaining error.
        if (
            (values - previous_values) * 2 * iterations
            <= _TOLERANCE * np.maximum(values, values[0] / 20)
        ).all():
            break
    else:
        raise RuntimeError(
            f"the singular values did not settle in {_MAX_ITERATIONS} iterations"
        )

    is_nonzero = values > values[0] * _ZERO_THRESHOLD
    return SvdResult(
        values * is_nonzero,
        row_factors.vectors(
            compute_whitening_matrix(row_gram) @ eigenvectors * is_nonzero
        ),
        column_factors.vectors(eigenvectors / np.where(is_nonzero, values, np.inf)),
    )


def _decompose_gram(gram: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute a matrix's top ``rank`` singular values and right singular vectors from its Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return np.sqrt(eigenvalues.clip(0))[::-1][:rank], eigenvectors[:, ::-1][:, :rank]
