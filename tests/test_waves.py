"""Tests that large shuffles are written and released one task wave at a time. Vectors and sessions are synthetic."""

from contextlib import suppress

import numpy as np
import pytest

from playmill import scratch
from playmill.models.als import AlsSettings, solve_als
from playmill.operators import dense_search, factorization, mutual_search, partitioning
from playmill.operators.dense_search import DenseSearch
from playmill.operators.factorization import BlockedMatrix
from tests.disk_use import list_shuffle_files


def use_small_waves(monkeypatch):
    monkeypatch.setattr(partitioning, "_WAVE_VALUES", 1)
    monkeypatch.setattr(partitioning, "cores", lambda df: 3)


def record_released_tasks(monkeypatch, module):
    task_counts = []

    def checkpoint_spy(df):
        checkpointed_df = scratch.checkpoint_and_release(df)
        task_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(module, "checkpoint_and_release", checkpoint_spy)
    return task_counts


@pytest.fixture
def plays(spark):
    return spark.range(200, numPartitions=1).selectExpr(
        "string(id div 10) user_name",
        "id % 10 div 5 session_no",
        "id % 5 + 1 position",
        "string(id % 13) track_key",
    )


@pytest.mark.parametrize(
    "row", ["id % 17", "if(id < 40, 0, id % 17 + 1)"], ids=["even", "hot_row"]
)
def test_multi_wave_als_fit_matches_single_wave(spark, monkeypatch, row):
    entries_df = spark.range(100, numPartitions=1).selectExpr(
        f"{row} row", "id % 41 `column`", "2 + id % 3 weight"
    )

    def fit_factors():
        factor_matrices = solve_als(
            BlockedMatrix.of(entries_df, 3, block_values=60),
            AlsSettings(factors=3, iterations=2),
        )
        return np.array(
            [
                record.vector
                for matrix in factor_matrices
                for record in sorted(matrix.vectors().collect())
            ]
        )

    expected = fit_factors()
    use_small_waves(monkeypatch)
    task_counts = record_released_tasks(monkeypatch, factorization)
    np.testing.assert_allclose(fit_factors(), expected, rtol=1e-5, atol=1e-6)
    assert [n for n in task_counts if n > 1] == [3, 2] * 4


@pytest.mark.parametrize("cosine", [False, True])
def test_multi_wave_dense_search_matches_single_wave(spark, monkeypatch, cosine):
    vectors = np.random.default_rng(3).normal(size=(60, 4)).tolist()
    items_df = scratch.checkpoint(
        spark.createDataFrame(
            list(enumerate(vectors)), "item_id long, vector array<float>"
        )
    )
    search = DenseSearch(3, cosine, block_values=40)
    expected = sorted(search.neighbors(items_df).collect())
    use_small_waves(monkeypatch)
    task_counts = record_released_tasks(monkeypatch, dense_search)
    assert sorted(search.neighbors(items_df).collect()) == expected
    assert len(task_counts) > 1


def test_multi_wave_mutual_search_matches_dense_search(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(40, 4)).tolist()
    items_df = scratch.checkpoint(
        spark.createDataFrame(
            list(enumerate(vectors)), "item_id long, vector array<float>"
        )
    )
    expected = sorted(DenseSearch(3, cosine=True).neighbors(items_df).collect())
    use_small_waves(monkeypatch)
    task_counts = record_released_tasks(monkeypatch, mutual_search)
    assert (
        sorted(
            mutual_search.find_all_neighbors(
                items_df, DenseSearch(3, cosine=True, block_values=32)
            ).collect()
        )
        == expected
    )
    assert len(task_counts) == 3


def test_persist_and_release_removes_shuffle_files_and_preserves_data(spark):
    paths_before = list_shuffle_files(spark)
    remaining_bytes = 0
    df = spark.range(100_000).selectExpr("xxhash64(id) value").repartition(3)
    try:
        scratch.persist_and_release(df)
        for path in list_shuffle_files(spark) - paths_before:
            with suppress(FileNotFoundError):
                remaining_bytes += path.stat().st_size
        assert remaining_bytes < 10_000
        assert df.distinct().count() == 100_000
    finally:
        df.unpersist()
