"""Test that score bounds, neighbour descent and block-pair search match brute force while scoring far fewer pairs."""

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from playmill.functions.vectors import to_matrix, unit_rows
from playmill.models.als import fit_als
from playmill.operators.dense_search import DenseSearch
from playmill.operators.mutual_search import (
    ItemBlock,
    BlockPairSearch,
    find_all_neighbors,
)
from playmill.operators.neighbor_descent import NeighborDescent
from playmill.operators.score_bounds import BoundedTile, ScoredPairs
from playmill.queries.inputs import matrix_of
from playmill.scratch import checkpoint, new_scratch_path
from tests.comparison import assert_rows_equal
from tests.disk_use import measure_bytes_written
from tests.test_search import expected_top_k, create_vector_df


@pytest.fixture(scope="module")
def matrix(spark, medium_tables):
    return matrix_of(spark, medium_tables)


@pytest.fixture(scope="module")
def model(spark, matrix):
    return fit_als(matrix).save(new_scratch_path(spark, "model"))


@pytest.fixture(scope="module")
def tracks(model):
    return model.tracks.selectExpr("track_id item_id", "factors vector")


def collect_matrix(vectors_df):
    return to_matrix(vectors_df.toArrow().sort_by(vectors_df.columns[0])["vector"])


def pairwise_cosine_similarity(vectors):
    scores = unit_rows(vectors) @ unit_rows(vectors).T
    np.fill_diagonal(scores, -np.inf)
    return scores


def generate_edge_case_vectors(rng, n, scale=1.0):
    """Generate vectors with varied norms and decaying variance per dimension, including duplicates, near-duplicates and zeros."""
    vectors = (
        rng.normal(size=(n, 16)) * 0.7 ** np.arange(16) * rng.lognormal(size=(n, 1))
    )
    vectors[::5], vectors[1::50] = vectors[0], 0
    vectors[2::30] = vectors[3] * (1 + 1e-8 * np.arange(len(vectors[2::30]))[:, None])
    return vectors * scale


def get_result_scores(result_df, scores, k):
    """Check that each query has k distinct, correctly scored items and return their exact scores by query and rank."""
    query_ids, _, item_ids, actual_scores = (
        column.to_numpy() for column in result_df.orderBy("query_id", "rank").toArrow()
    )
    assert np.array_equal(query_ids, np.arange(len(scores)).repeat(k)) and len(
        set(zip(query_ids, item_ids))
    ) == len(query_ids)
    np.testing.assert_allclose(actual_scores, scores[query_ids, item_ids], atol=1e-6)
    return scores[query_ids, item_ids].reshape(-1, k)


def top_k_scores(scores, k):
    return np.sort(np.partition(scores, -k, axis=1)[:, -k:], axis=1)[:, ::-1]


@pytest.mark.parametrize("scale", [1e-3, 1.0])
@pytest.mark.parametrize("n_items", [1, 5, 6, 900])
def test_bounded_tile_returns_top_k_in_both_directions(scale, n_items):
    rng = np.random.default_rng(n_items)
    queries = generate_edge_case_vectors(rng, 300, scale)
    items = generate_edge_case_vectors(rng, 900)[:n_items]
    excluded = rng.random((300, n_items)) < 0.1
    excluded[100], excluded[101, 3:] = True, True
    scores = np.where(excluded, -np.inf, np.einsum("qd,id->qi", queries, items))

    def top_k_pairs(score_matrix):
        order = np.argsort(-score_matrix.round(12), axis=1, kind="stable")[:, :5]
        return [
            (row, item)
            for row, top_items in enumerate(order)
            for item in top_items
            if score_matrix[row, item] > -np.inf
        ]

    def top_k_thresholds(score_matrix):
        return (
            np.sort(score_matrix, axis=1)[:, -5]
            if score_matrix.shape[1] >= 5
            else np.full(len(score_matrix), -np.inf)
        )

    tile = BoundedTile(queries, items, np.flatnonzero(excluded), 5, 12)
    results = tile.best(np.full(300, -np.inf)), *tile.mutual_best(
        top_k_thresholds(scores), top_k_thresholds(scores.T)
    )
    assert [list(zip(pairs.query, pairs.item)) for pairs in results] == [
        top_k_pairs(scores),
        top_k_pairs(scores),
        top_k_pairs(scores.T),
    ]


@pytest.mark.parametrize("smallest_part", [1, 7, 100, 1000])
@pytest.mark.parametrize("known_floors", [0.0, 0.5, 1.0])
def test_recursive_search_within_block_returns_top_k(smallest_part, known_floors):
    rng = np.random.default_rng(smallest_part)
    vectors = generate_edge_case_vectors(rng, 301)
    scores = pairwise_cosine_similarity(vectors)
    thresholds = np.where(
        rng.random(301) < known_floors, top_k_scores(scores, 4)[:, -1], -np.inf
    )
    partial_results = BlockPairSearch(4, 9, smallest_part=smallest_part).within(
        ItemBlock(np.arange(301) * 2, unit_rows(vectors), thresholds)
    )
    pairs = ScoredPairs.joined(list(partial_results))
    assert len(set(zip(pairs.query, pairs.item))) == len(pairs.query)
    expected = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :4]
    assert np.array_equal(pairs.best(4, 9).item.reshape(-1, 4), expected * 2)


def test_bounds_do_not_overflow_beyond_float32_range():
    queries, items = (
        generate_edge_case_vectors(np.random.default_rng(n), n, 1e45)
        for n in (300, 900)
    )
    pairs = BoundedTile(queries, items, np.empty(0, int), 5, 12).best(
        np.full(300, -np.inf)
    )
    np.testing.assert_allclose(
        pairs.score.reshape(-1, 5), top_k_scores(queries @ items.T, 5), rtol=1e-12
    )


def test_dense_search_prunes_low_norm_items(spark):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(20, 16))
    items = rng.normal(size=(4000, 16)) * rng.lognormal(size=(4000, 1))
    scored_pairs = spark.sparkContext.accumulator(0)
    search = DenseSearch(5, block_values=8000, scored_pairs=scored_pairs)
    result_df = search.run(
        create_vector_df(spark, queries, "query_id"),
        create_vector_df(spark, items, "item_id"),
    )
    assert_rows_equal(result_df, expected_top_k(queries @ items.T, 5))
    assert scored_pairs.value < 20 * 4000 / 3


def test_dense_search_on_trained_factors_is_exact_and_prunes_most_pairs(
    spark, model, matrix, tracks
):
    users_df = model.users.selectExpr("user_id query_id", "factors vector")
    scored_pairs = spark.sparkContext.accumulator(0)
    played_df = matrix.cells.selectExpr("user_id query_id", "track_id item_id")
    scores = collect_matrix(users_df) @ collect_matrix(tracks).T
    scores[*(column.to_numpy() for column in played_df.toArrow())] = -np.inf
    result_df = DenseSearch(10, scored_pairs=scored_pairs).run(
        users_df, tracks, played_df
    )
    np.testing.assert_allclose(
        get_result_scores(checkpoint(result_df), scores, 10),
        top_k_scores(scores, 10),
        atol=1e-11,
    )
    assert scored_pairs.value < scores.size / 5


def test_block_pair_search_on_trained_factors_is_exact_and_prunes_most_pairs(
    spark, tracks
):
    scores = pairwise_cosine_similarity(collect_matrix(tracks))
    scored_pairs = spark.sparkContext.accumulator(0)
    result_df = find_all_neighbors(
        tracks,
        DenseSearch(10, cosine=True, block_values=300_000, scored_pairs=scored_pairs),
    )
    np.testing.assert_allclose(
        get_result_scores(checkpoint(result_df), scores, 10),
        top_k_scores(scores, 10),
        atol=1e-11,
    )
    assert scored_pairs.value < scores.size / 10


@pytest.mark.slow
def test_neighbor_descent_has_high_recall_and_scales_almost_linearly(spark, tracks):
    def count_scored_pairs(vectors):
        scored_pairs = spark.sparkContext.accumulator(0)
        scores = pairwise_cosine_similarity(vectors)
        result_df = NeighborDescent(10, scored_pairs=scored_pairs).neighbors(
            checkpoint(create_vector_df(spark, vectors, "item_id"))
        )
        recall = np.mean(
            get_result_scores(result_df, scores, 10)
            >= top_k_scores(scores, 10)[:, -1:] - 1e-6
        )
        assert recall >= 0.9
        return scored_pairs.value

    vectors = collect_matrix(tracks)
    assert count_scored_pairs(vectors) < 7 * count_scored_pairs(vectors[::4])


def test_neighbor_descent_does_not_shuffle_a_vector_copy_per_group(spark, configure):
    configure({"spark.sql.shuffle.partitions": "64"})
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20, 1024)).repeat(30, axis=0) + rng.normal(
        size=(600, 1024)
    )
    items_df = checkpoint(create_vector_df(spark, vectors, "item_id"))
    scores = pairwise_cosine_similarity(vectors)
    result_df, bytes_written = measure_bytes_written(
        spark, lambda: NeighborDescent(10).neighbors(items_df)
    )
    assert (
        np.mean(
            get_result_scores(result_df, scores, 10)
            >= top_k_scores(scores, 10)[:, -1:] - 1e-6
        )
        >= 0.9
    )
    assert bytes_written < 20 * 4 * vectors.size


def test_block_pair_search_handles_duplicates_zero_vectors_and_shards(
    spark, like_a_cluster
):
    vectors = generate_edge_case_vectors(np.random.default_rng(3), 240)
    small_shard = np.array([[1.0, 0.0], [1.0, 1.0]])
    items_df = create_vector_df(spark, vectors, "item_id").union(
        create_vector_df(spark, small_shard, "item_id").withColumn(
            "item_id", col("item_id") + 1000
        )
    )
    search = DenseSearch(4, cosine=True, level_ties=True, block_values=1300)
    result_df = find_all_neighbors(
        checkpoint(items_df.withColumn("shard", size("vector"))), search
    )
    assert_rows_equal(
        result_df,
        [
            *expected_top_k(pairwise_cosine_similarity(vectors), 4),
            (1000, 1, 1001, 0.5**0.5),
            (1001, 1, 1000, 0.5**0.5),
        ],
    )


@pytest.mark.parametrize("n_items", [0, 3])
def test_neighbor_descent_handles_fewer_than_k_vectors(spark, n_items):
    vectors = np.tril(np.ones((3, 3)))[:n_items]
    result_df = NeighborDescent(5).neighbors(
        create_vector_df(spark, vectors, "item_id")
    )
    assert_rows_equal(result_df, expected_top_k(pairwise_cosine_similarity(vectors), 5))
