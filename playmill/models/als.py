"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008).

The loss is the sum of ``confidence * (1 - score)^2`` over observed cells, ``score^2`` over all other pairs, and
``regularization`` times each vector's squared L2 norm.

MLlib's ALS factorizes a full rank-by-rank matrix for every vector and keeps all of a user's cells in one
task. Listening data is skewed: most tracks have only a few cells and a few accounts have very many. This
solver therefore sizes each linear system by its cell count and can split long rows across tasks.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame

from playmill.models.factors import FactorModel, with_factors
from playmill.operators.factorization import (
    BLOCK_VALUES,
    BlockedMatrix,
    Factors,
    WeightedSumUpdate,
    compute_whitening_matrix,
)
from playmill.plans.matrix import PlayMatrix


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for ALS training."""

    factors: int = 128
    regularization: float = 0.01
    iterations: int = 15
    seed: int = 42


def fit_als(
    matrix: PlayMatrix,
    settings: AlsSettings = AlsSettings(),
    block_values: int = BLOCK_VALUES,
) -> FactorModel:
    """Fit user and track factors to the play matrix. Save the model before using it more than once."""
    user_factors, track_factors = solve_als(
        BlockedMatrix.of(
            to_weighted_cells(matrix.cells), settings.factors, block_values
        ),
        settings,
    )
    return FactorModel(
        with_factors(matrix.users, user_factors.vectors(), settings.factors),
        with_factors(matrix.tracks, track_factors.vectors(), settings.factors),
        asdict(settings),
    )


def solve_als(
    confidences: BlockedMatrix, settings: AlsSettings
) -> tuple[Factors, Factors]:
    """Fit row and column factors for an arbitrary confidence matrix."""
    initial_factors = confidences.random_columns(settings.factors, settings.seed)
    return confidences.alternate(
        _LeastSquaresSolver(settings.regularization),
        initial_factors,
        settings.iterations,
    )


def fit_users(
    cells: DataFrame, model: FactorModel, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the optimal ``id, vector`` per user in the materialized ``cells``, holding the track factors fixed."""
    n_factors = model.settings["factors"]
    confidences = BlockedMatrix.of(
        to_weighted_cells(cells), n_factors, block_values, once=True
    )
    track_factors = confidences.given_columns(
        model.tracks.selectExpr("track_id id", "factors vector"), n_factors
    )
    return confidences.solve_rows(
        _LeastSquaresSolver(model.settings["regularization"]), track_factors
    ).vectors()


def to_weighted_cells(cells: DataFrame) -> DataFrame:
    """Convert play matrix cells to the ``row, column, weight`` schema."""
    return cells.select("user_id", "track_id", "confidence").toDF(
        "row", "column", "weight"
    )


@dataclass(frozen=True)
class _LeastSquaresSolver(WeightedSumUpdate):
    """Solves ``(I + Z'(C - I)Z) x = Z'c`` exactly, for a row's whitened vectors ``Z`` and confidences ``c``."""

    regularization: float

    def basis(self, gram: np.ndarray) -> np.ndarray:
        return compute_whitening_matrix(gram, self.regularization).astype(np.float32)

    def solve(
        self, vectors: np.ndarray, weights: np.ndarray, basis: np.ndarray
    ) -> np.ndarray:
        _, n_cells, n_factors = vectors.shape
        transposed = vectors.transpose(0, 2, 1)
        identity = np.eye(min(n_cells, n_factors), dtype=vectors.dtype)
        if n_cells < n_factors:
            # By the Woodbury identity, a short row needs only one equation per cell.
            solution = transposed @ np.linalg.solve(
                identity + (weights - 1) * (vectors @ transposed), weights
            )
        else:
            solution = np.linalg.solve(
                identity + transposed @ ((weights - 1) * vectors), transposed @ weights
            )
        return solution[..., 0] @ basis

    def partial(
        self, vectors: np.ndarray, weights: np.ndarray, basis: np.ndarray
    ) -> np.ndarray:
        """Pack a chunk's partial normal equations, the basis, and a count of one used to average the summed bases."""
        return np.concatenate(
            [vectors.T @ ((weights - 1) * vectors), weights.T @ vectors, basis, [1.0]],
            axis=None,
        )

    def finish(self, total: np.ndarray, n_factors: int) -> np.ndarray:
        lhs, rhs, basis_sum = np.split(
            total[:-1].reshape(-1, n_factors), [n_factors, n_factors + 1]
        )
        return np.linalg.solve(np.eye(n_factors) + lhs, rhs[0]) @ basis_sum / total[-1]
