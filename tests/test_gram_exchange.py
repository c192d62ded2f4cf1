"""Tests for the Gram matrix exchange between blocks during factorization. The input matrix is synthetic."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from playmill.operators.factorization import BlockedMatrix, WeightedSumUpdate

WIDTH = 256


def test_each_block_receives_one_gram_triangle_for_wide_vectors(spark):
    cells = spark.range(200, numPartitions=1).selectExpr(
        "id % 40 row", "id % 41 `column`", "2 + id % 3 weight"
    )
    blocked_matrix = BlockedMatrix.of(cells, WIDTH, block_values=20 * WIDTH, once=True)
    assert (blocked_matrix.n_blocks, blocked_matrix.has_pieces) == (10, False)
    initial_factors = blocked_matrix.random_columns(WIDTH, seed=1)
    for factors in (
        initial_factors,
        *blocked_matrix.alternate(WeightedSumUpdate(), initial_factors, iterations=1),
    ):
        n_broadcast_values = (
            factors.update.filter(col("readers").isNull())
            .agg(F.sum(size("partial")))
            .first()[0]
        )
        assert n_broadcast_values == WIDTH * (WIDTH + 1) // 2
        vectors = np.array([row.vector for row in factors.vectors().collect()])
        np.testing.assert_allclose(factors.gram(), vectors.T @ vectors, atol=1e-9)
