"""Test multi-probe cell search against brute-force scoring, using random vectors."""

import numpy as np
import pyarrow as pa
import pytest

from playmill.functions.vectors import from_matrix
from playmill.operators.dense_search import DenseSearch
from tests.comparison import assert_rows_equal
from tests.test_search import expected_top_k


@pytest.mark.parametrize(("block_values", "n_blocks"), [(10_000, 1), (700, 4)])
def test_returns_top_k_of_probed_cells_with_one_candidate_list_per_block(
    spark, monkeypatch, block_values, n_blocks
):
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(60, 4))
    items = rng.normal(size=(500, 4))
    items[::7], queries[0] = items[0], 0
    cells = np.where(np.arange(500) % 5 < 2, 0, rng.integers(1, 50, 500)).astype(
        np.int32
    )
    probe_lists = np.array([rng.permutation(55)[:30] for _ in queries], np.int32)
    excluded_queries, excluded_items = np.nonzero(rng.random((60, 500)) < 0.1)
    scores = np.where(
        [np.isin(cells, probe_list) for probe_list in probe_lists],
        queries @ items.T,
        -np.inf,
    )
    scores[excluded_queries, excluded_items] = -np.inf

    candidate_counts = []
    original_ranked = DenseSearch.ranked
    monkeypatch.setattr(
        DenseSearch,
        "ranked",
        lambda self, df: candidate_counts.append(df.count())
        or original_ranked(self, df),
    )
    tables = [
        {
            "query_id": range(60),
            "vector": from_matrix(queries),
            "route": from_matrix(probe_lists),
        },
        {"item_id": range(500), "vector": from_matrix(items), "cell": cells},
        {
            "query_id": excluded_queries,
            "item_id": excluded_items,
            "cell": cells[excluded_items],
        },
    ]
    input_dfs = (spark.createDataFrame(pa.table(table)).coalesce(1) for table in tables)
    assert_rows_equal(
        DenseSearch(3, block_values=block_values).visit(*input_dfs),
        expected_top_k(scores, 3),
    )
    assert candidate_counts[0] <= 60 * 3 * n_blocks
