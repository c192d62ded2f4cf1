"""Test community-based matrix partitioning, using synthetic user-track interactions."""

import numpy as np
import pytest

from playmill.models.als import AlsSettings, solve_als
from playmill.operators import communities
from playmill.operators.factorization import BlockedMatrix
from playmill.scratch import checkpoint
from tests.disk_use import list_scratch_paths

WIDTH, BLOCK_CELLS = 3, 400


def create_cells_df(spark, interactions):
    rows = [
        (row, column, 2.0 + row % 3)
        for row, column in np.argwhere(interactions).tolist()
    ]
    return checkpoint(
        spark.createDataFrame(rows, "row long, column long, weight double")
    )


@pytest.fixture(scope="module")
def scenes(spark):
    """Return interactions for 30 communities with shuffled IDs, disjoint except for one track played by every user."""
    rng = np.random.default_rng(6)
    interactions = (rng.permutation(300)[:, None] % 30 == rng.permutation(360) % 30) & (
        rng.random((300, 360)) < 0.8
    )
    interactions[:, 0] = True
    return create_cells_df(spark, interactions)


def test_vectors_are_replicated_to_few_blocks(spark, scenes):
    initial_paths = list_scratch_paths(spark, "rdd-*")
    cells = BlockedMatrix.of(scenes, WIDTH, WIDTH * BLOCK_CELLS).cells.collect()
    assert sorted((cell.row, cell.column, cell.weight) for cell in cells) == sorted(
        scenes.collect()
    )
    assert len({(cell.column, cell.row_block) for cell in cells}) < 1.5 * 360
    assert len({(cell.row, cell.column_block) for cell in cells}) < 2.5 * 300
    assert len({cell.column_block for cell in cells if cell.column == 0}) == 2
    assert list_scratch_paths(spark, "rdd-*") <= initial_paths


def test_partitioning_does_not_change_als_factors(scenes):
    def fit_factors(hash_partitioned):
        matrix = BlockedMatrix.of(
            scenes, WIDTH, WIDTH * BLOCK_CELLS, once=hash_partitioned
        )
        factors = solve_als(matrix, AlsSettings(WIDTH, iterations=2))
        return np.array(
            [
                row.vector
                for factor in factors
                for row in sorted(factor.vectors().collect())
            ]
        )

    np.testing.assert_allclose(
        fit_factors(hash_partitioned=False),
        fit_factors(hash_partitioned=True),
        rtol=1e-4,
        atol=1e-5,
    )


def test_single_community_is_split_into_balanced_blocks(spark):
    cells_df = BlockedMatrix.of(
        create_cells_df(spark, np.ones((40, 40))), WIDTH, WIDTH * BLOCK_CELLS
    ).cells
    for block_col in ("row_block", "column_block"):
        assert sorted(cells_df.groupBy(block_col).count().collect()) == [
            (block_id, BLOCK_CELLS) for block_id in range(4)
        ]


def test_subcommunities_are_colocated_by_parent_community(spark):
    """Use eight communities of six dense subcommunities each, with cross-links only within a community."""
    rng = np.random.default_rng(7)
    user_groups = rng.permutation(480)[:, None] % 48
    track_groups = rng.permutation(480) % 48
    probabilities = np.where(
        user_groups == track_groups,
        0.9,
        np.where(user_groups % 8 == track_groups % 8, 0.04, 0),
    )
    interactions = rng.random(probabilities.shape) < probabilities
    matrix = BlockedMatrix.of(
        create_cells_df(spark, interactions),
        WIDTH,
        WIDTH * (int(interactions.sum()) // 8 + 1),
    )
    cells = matrix.cells.collect()
    assert matrix.n_blocks == 8
    assert (
        sorted([cell.row, cell.column] for cell in cells)
        == np.argwhere(interactions).tolist()
    )
    assert len({(cell.column, cell.row_block) for cell in cells}) < 1.5 * 480
    assert len({(cell.row, cell.column_block) for cell in cells}) < 1.5 * 480


def test_popular_tracks_without_community_are_colocated(spark):
    rng = np.random.default_rng(9)
    community_listens = rng.permutation(400)[:, None] % 40 == rng.permutation(400) % 40
    popular_listens = rng.permutation(400)[:, None] % 4 == np.arange(8) % 4
    cells_df = BlockedMatrix.of(
        create_cells_df(spark, np.hstack([popular_listens, community_listens])),
        WIDTH,
        WIDTH * BLOCK_CELLS,
    ).cells
    assert (
        cells_df.filter("`column` < 8").select("column_block").distinct().count()
        == popular_listens.sum() / BLOCK_CELLS
    )


def test_long_ring_of_communities_is_merged_through_all_levels(spark, monkeypatch):
    size_estimate_bits = []
    original_closest = communities._closest

    def record_size_estimate(edges_df):
        size_estimate_bits.append(
            int(
                edges_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            ).bit_length()
        )
        assert size_estimate_bits[-1] < 2000
        return original_closest(edges_df)

    monkeypatch.setattr(communities, "_closest", record_size_estimate)
    communities_df = spark.range(36_000).selectExpr(
        "id div 3 row", "id div 9 * 3 + id % 3 `column`"
    )
    ring_df = checkpoint(
        communities_df.union(
            spark.range(4000).selectExpr("id * 3", "(id * 3 + 3) % 12000")
        )
    )
    assigned_df = communities.assign_community_blocks(ring_df, n_blocks=2, longest=100)
    assert len(size_estimate_bits) == communities._HIERARCHY_LEVELS
    assert assigned_df.count() == 40_000
    assert assigned_df.filter("row_home != column_home").count() < 100
