"""Test dense, sparse, clustered and substring search against brute-force results."""

import random

import numpy as np
import pytest

from playmill.functions.vectors import unit_rows
from playmill.operators.clustered_search import ClusteredSearch
from playmill.operators.dense_search import DenseSearch
from playmill.operators.substring_search import find_first_matches
from playmill.queries import festivals
from playmill.queries.inputs import matrix_of
from tests.comparison import assert_rows_equal


def create_vector_df(spark, matrix, id_col):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), f"{id_col} bigint, vector array<double>"
    )


def expected_top_k(scores, k):
    """Return ``(row, rank, column, score)`` for each row's top k finite scores, breaking ties by lowest column index."""
    order = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k].tolist()
    ranked = (
        (row, rank, column)
        for row, columns in enumerate(order)
        for rank, column in enumerate(columns, 1)
    )
    return [
        (row, rank, column, scores.item(row, column))
        for row, rank, column in ranked
        if scores[row, column] > -np.inf
    ]


@pytest.mark.parametrize("block_values", [300, 1_000_000])
@pytest.mark.parametrize("cosine", [False, True])
def test_dense_search_handles_duplicates_zero_vectors_and_excluded_pairs(
    spark, cosine, block_values
):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(70, 8))
    items = rng.normal(size=(150, 8))
    items[::3], items[1], queries[2], queries[5] = items[0], 0, 0, items[0]
    excluded = rng.random((70, 150)) < 0.1
    excluded[7], excluded[8, 3:] = True, True

    scores = unit_rows(queries) @ unit_rows(items).T if cosine else queries @ items.T
    result_df = DenseSearch(5, cosine, block_values=block_values).run(
        create_vector_df(spark, queries, "query_id"),
        create_vector_df(spark, items, "item_id"),
        spark.createDataFrame(
            [*np.argwhere(excluded).tolist(), [900, 1], [1, 900]],
            "query_id bigint, item_id bigint",
        ),
    )
    assert_rows_equal(result_df, expected_top_k(np.where(excluded, -np.inf, scores), 5))


def test_dense_search_ranks_scores_indistinguishable_in_float32(spark):
    items = np.column_stack(
        [1 + np.random.default_rng(4).permutation(60) * 1e-8, np.zeros(60)]
    )
    queries = np.array([[1.0, 0.0]])
    result_df = DenseSearch(3).run(
        create_vector_df(spark, queries, "query_id"),
        create_vector_df(spark, items, "item_id"),
    )
    assert_rows_equal(result_df, expected_top_k(queries @ items.T, 3))


def test_dense_search_handles_empty_queries_or_items(spark):
    queries_df = create_vector_df(spark, np.eye(2), "query_id")
    items_df = create_vector_df(spark, np.eye(2), "item_id")
    assert DenseSearch(3).run(queries_df.limit(0), items_df).collect() == []
    assert DenseSearch(3).run(queries_df, items_df.limit(0)).collect() == []


@pytest.mark.parametrize("first_look", [3, 250])
def test_substring_search_matches_literal_terms_of_any_length(
    spark, like_a_cluster, first_look
):
    rng = random.Random(6)
    texts = [
        "",
        *(
            "".join(rng.choices("ab%_.\\\né\U0001f3b5 ", k=rng.randrange(1, 30)))
            for _ in range(200)
        ),
    ]
    search_terms = [
        "absent",
        *(
            text[start : start + rng.randrange(1, 14)]
            for text in texts
            for start in (0, 5)
        ),
    ]
    limits = {term: rng.choice([1, 4, 500]) for term in search_terms if term}
    rows = [(position, text, position % 150) for position, text in enumerate(texts)]
    result_df = find_first_matches(
        spark.createDataFrame(rows, "position int, text string, group int"),
        spark.createDataFrame(
            [*limits.items(), *((term, 1) for term in limits)],
            "needle string, limit int",
        ),
        first_look,
    )
    expected = []
    for term, limit in limits.items():
        first_match_by_group = {
            group: position for position, text, group in reversed(rows) if term in text
        }
        expected += [
            (term, *match)
            for match in enumerate(sorted(first_match_by_group.values())[:limit], 1)
        ]
    assert_rows_equal(result_df, expected)


def test_clustered_search_has_high_recall_on_random_vectors(spark):
    rng = np.random.default_rng(7)
    queries = rng.normal(size=(400, 24))
    items = rng.normal(size=(900, 24))
    items[::3] = items[0]
    scores = unit_rows(queries) @ unit_rows(items).T
    search = ClusteredSearch(5, cosine=True)
    rows = search.run(
        create_vector_df(spark, queries, "query_id"),
        create_vector_df(spark, items, "item_id"),
    ).collect()
    assert len({(row.query_id, row.item_id) for row in rows}) == len(rows) == 400 * 5
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.item_id]) for row in rows
    )
    thresholds = np.sort(scores, axis=1)[:, -5]
    assert (
        np.mean([row.score >= thresholds[row.query_id] - 1e-9 for row in rows]) >= 0.9
    )


def test_clustered_search_returns_k_results_when_nearest_clusters_are_excluded(spark):
    rng = np.random.default_rng(8)
    items = np.repeat(rng.normal(size=(16, 12)), 40, axis=0) + rng.normal(
        scale=0.05, size=(640, 12)
    )
    ranked_item_ids = np.argsort(items @ -items[0]).tolist()
    excluded_df = spark.createDataFrame(
        [(0, item_id) for item_id in ranked_item_ids[:-10]],
        "query_id bigint, item_id bigint",
    )
    queries_df, items_df = (
        create_vector_df(spark, items, id_col) for id_col in ("query_id", "item_id")
    )
    rows = sorted(ClusteredSearch(10).run(queries_df, items_df, excluded_df).collect())
    assert (
        len(rows) == 640 * 10
        and [row.item_id for row in rows[:10]] == ranked_item_ids[-10:]
    )


@pytest.mark.parametrize("n_items", [0, 1])
def test_clustered_search_handles_zero_or_one_item(spark, n_items):
    queries_df = create_vector_df(spark, np.eye(2), "query_id")
    items_df = create_vector_df(spark, np.zeros((n_items, 2)), "item_id")
    assert_rows_equal(
        ClusteredSearch(3).run(queries_df, items_df),
        [(0, 1, 0, 0.0), (1, 1, 0, 0.0)] * n_items,
    )


def test_approx_festival_search_has_high_recall(spark, medium_tables):
    exact_rows = festivals.festival_search(spark, medium_tables).collect()
    thresholds = {row.question_id: row.score for row in exact_rows if row.rank == 5}
    approx_rows = festivals.approx_festival_search(spark, medium_tables).collect()
    assert len(approx_rows) == len(exact_rows)
    assert (
        np.mean(
            [row.score >= thresholds[row.question_id] - 1e-5 for row in approx_rows]
        )
        >= 0.9
    )
