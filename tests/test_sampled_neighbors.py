"""Test approximate neighbour search on sparse vectors for exact scores, high recall and linear scaling."""

from collections import Counter

import numpy as np
import pytest

from playmill.functions.vectors import unit_rows
from playmill.operators.hashed_neighbors import LshNeighborSearch
from playmill.queries import metadata, metadata_sql
from playmill.scratch import checkpoint
from tests.comparison import run_sql
from tests.test_search import expected_top_k


def compute_recall(approx_rows, exact_rows):
    """Return the fraction of exact neighbour pairs present in the approximate results.

    Rows are ``(id, rank, neighbor_id, *scores)``. Also assert that each ID has the expected number of
    distinct neighbours and that scores match for pairs present in both results.
    """
    exact_scores = {(row[0], row[2]): row[3:] for row in exact_rows}
    assert Counter(row[0] for row in approx_rows) == Counter(
        row[0] for row in exact_rows
    )
    assert len({(row[0], row[2]) for row in approx_rows}) == len(approx_rows)
    matched_scores = [
        (row[3:], exact_scores[row[0], row[2]])
        for row in approx_rows
        if (row[0], row[2]) in exact_scores
    ]
    np.testing.assert_allclose(*zip(*matched_scores), atol=1e-9)
    return len(matched_scores) / len(exact_rows)


def test_lsh_finds_similar_artists_with_high_recall(spark, medium_tables):
    approx_rows = metadata.approx_similar_artists(spark, medium_tables).collect()
    assert (
        compute_recall(
            approx_rows, run_sql(medium_tables, metadata_sql.SIMILAR_ARTISTS)[1]
        )
        >= 0.9
    )


@pytest.mark.slow
def test_lsh_scored_pairs_scale_linearly_with_vector_count(spark):
    def count_scored_pairs(n_vectors):
        rng = np.random.default_rng(n_vectors)
        weights = (rng.random((n_vectors, 60)) < 0.5 / np.arange(1, 61) ** 0.7) * (
            1 + np.log(np.arange(1, 61))
        )
        weights[::3] = np.arange(60) < 2
        vectors = unit_rows(weights)
        scored_pairs = spark.sparkContext.accumulator(0)
        entries = [
            (vector_id, feature, vectors.item(vector_id, feature))
            for vector_id, feature in np.argwhere(vectors).tolist()
        ]
        entries_df = spark.createDataFrame(
            entries, "id bigint, feature bigint, weight double"
        )
        scores = vectors @ vectors.T
        exact_rows = expected_top_k(
            np.where((scores == 0) | np.eye(n_vectors, dtype=bool), -np.inf, scores), 5
        )
        assert (
            compute_recall(
                LshNeighborSearch(5, scored_pairs=scored_pairs)
                .neighbors(entries_df)
                .collect(),
                exact_rows,
            )
            >= 0.9
        )
        return scored_pairs.value

    assert count_scored_pairs(6000) < 6 * count_scored_pairs(1500)
