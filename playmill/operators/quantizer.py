"""Inverted-file (IVF) cells and product quantisation for unit vectors (Jégou, Douze and Schmid, 2011).

Each vector is assigned to the cell of its nearest centroid. The residual is split into subvectors, and each
subvector is encoded as the index of the nearest of 256 codewords. A code thus uses one byte per eight dimensions.
"""

from __future__ import annotations

import io
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from playmill.functions.vectors import to_matrix, unit_rows

TRAINING_VECTORS = 32_768
SUBVECTOR_DIM = 8

_CODEBOOK_SIZE = 256
_CELLS_PER_SQRT = 4
_MIN_VECTORS_PER_CELL = 8
_KMEANS_ITERATIONS = 8
_SCORES_PER_BATCH = 4_000_000


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantiser with coarse cell centroids (``centres``) and one codebook per subvector (``words``)."""

    centres: np.ndarray
    words: np.ndarray

    @classmethod
    def fit(
        cls, items: DataFrame, training_vectors: int = TRAINING_VECTORS, seed: int = 42
    ) -> ProductQuantizer:
        """Train on about ``training_vectors`` rows of a non-empty ``item_id, vector`` table, sampled by id hash.

        The number of cells grows with the square root of the row count, with a cap based on the sample size.
        """
        n_items = items.count()
        sample_hash = xxhash64(lit(seed), "item_id")
        sampled = items.filter(
            pmod(sample_hash, lit(n_items)) < training_vectors
        ).select(sample_hash.alias("lot"), "vector")
        sample = unit_rows(
            to_matrix(sampled.toArrow().sort_by("lot")["vector"])
        ).astype(np.float32)
        if sample.shape[1] % SUBVECTOR_DIM:
            raise ValueError(
                f"the length of the vectors must be a multiple of {SUBVECTOR_DIM}"
            )

        n_cells = max(
            min(
                _CELLS_PER_SQRT * math.isqrt(n_items),
                len(sample) // _MIN_VECTORS_PER_CELL,
            ),
            1,
        )
        centroids = np.unique(_fit_kmeans(sample, n_cells, on_sphere=True), axis=0)
        residuals = _split_subvectors(
            sample - centroids[_find_nearest_centroids(sample, centroids)]
        )
        return cls(
            centroids,
            np.stack(
                [
                    _fit_kmeans(subvectors, _CODEBOOK_SIZE, on_sphere=False)
                    for subvectors in residuals
                ]
            ),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> ProductQuantizer:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), centres=self.centres, words=self.words)
        return buffer.getvalue()

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Normalise each vector and return its cell index and code."""
        unit_vectors = unit_rows(vectors)
        cells = _find_nearest_centroids(unit_vectors, self.centres)
        residuals = _split_subvectors(
            (unit_vectors - self.centres[cells]).astype(np.float32)
        )
        return cells, np.column_stack(
            [_find_nearest_centroids(*pair) for pair in zip(residuals, self.words)]
        ).astype(np.uint8)

    def decode(self, cells: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximations of the encoded unit vectors."""
        return self.centres[cells] + self.words[
            np.arange(len(self.words)), codes
        ].reshape(len(codes), -1)

    def nearest_cells(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """Return the ``n`` nearest cells for each vector by cosine similarity to their centroids, unordered."""
        n, batches = min(n, len(self.centres)), _split_batches(vectors, self.centres)
        return np.vstack(
            [
                np.argpartition(batch @ self.centres.T, -n)[:, -n:].astype(np.int32)
                for batch in batches
            ]
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, vectors.shape[1] // SUBVECTOR_DIM, axis=1)


def _split_batches(vectors: np.ndarray, centroids: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        vectors, len(vectors) * len(centroids) // _SCORES_PER_BATCH + 1
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.einsum("md,md->m", centroids, centroids) / 2
    return np.concatenate(
        [
            (batch @ centroids.T - half_squared_norms).argmax(axis=1)
            for batch in _split_batches(vectors, centroids)
        ]
    )


def _fit_kmeans(sample: np.ndarray, n_clusters: int, on_sphere: bool) -> np.ndarray:
    """Run Lloyd's algorithm, initialised with the first ``n_clusters`` rows of a shuffled sample."""
    centroids = sample[:n_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(sample, centroids)
        order = np.argsort(labels, kind="stable")
        cluster_ids, starts, counts = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        cluster_means = np.add.reduceat(sample[order], starts) / counts[:, None]
        centroids[cluster_ids] = (
            unit_rows(cluster_means) if on_sphere else cluster_means
        )
    return centroids
