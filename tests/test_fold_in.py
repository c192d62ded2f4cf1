"""Tests for ALS user fold-in and score explanations against per-user normal equations. Play counts are synthetic."""

import numpy as np
import pytest
from playmill.jobs.listens import open_play_count_store
from playmill.models.als import fit_users
from playmill.models.explanations import explain
from playmill.models.factors import FactorModel
from playmill.plans.matrix import PlayMatrix, build_confidence_cells
from playmill.scratch import checkpoint
from tests.comparison import assert_rows_equal
from tests.disk_use import measure_bytes_written

RNG = np.random.default_rng(1)
TRACK_FACTORS = RNG.normal(size=(90, 6)).astype(np.float32).astype(float)
TRACK_FACTORS[1] = TRACK_FACTORS[0]
# User 0 played most tracks; user 1 played only two, with identical factors. The last ten tracks have no plays.
PLAY_COUNTS = RNG.integers(1, 9, (12, 90)) * (
    RNG.random((12, 90)) < np.r_[0.95, np.full(11, 0.06)][:, None]
)
PLAY_COUNTS[1], PLAY_COUNTS[:, 80:] = 3 * (np.arange(90) < 2), 0
PLAY_COUNTS[2:, 5] = 1


def expected_contributions(play_counts):
    """Return each track's contribution to the factor vector that minimises the user's loss."""
    confidence = 1 + 40 * np.log1p(play_counts)
    return np.linalg.solve(
        TRACK_FACTORS.T * confidence @ TRACK_FACTORS + 0.01 * np.eye(6),
        TRACK_FACTORS.T * confidence * (play_counts > 0),
    ).T


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("trained") / "model")
    users = [(user_id, f"user {user_id}", [float(user_id)] * 6) for user_id in range(3)]
    tracks = [
        (track_id, f"A - {track_id}", vector)
        for track_id, vector in enumerate(TRACK_FACTORS.tolist())
    ]
    FactorModel(
        spark.createDataFrame(
            users, "user_id bigint, user_name string, factors array<float>"
        ),
        spark.createDataFrame(
            tracks, "track_id bigint, track_key string, factors array<float>"
        ),
        {"factors": 6, "regularization": 0.01},
    ).save(model_dir)
    return model_dir


@pytest.fixture(scope="module")
def cells(spark):
    rows = [
        (user_id, track_id, PLAY_COUNTS.item(user_id, track_id))
        for user_id, track_id in np.argwhere(PLAY_COUNTS).tolist()
    ]
    return checkpoint(
        build_confidence_cells(
            spark.createDataFrame(rows, "user_id long, track_id long, play_count long")
        )
    )


def test_fit_users_minimises_loss_when_user_spans_multiple_blocks(
    spark, trained, cells
):
    vectors = sorted(
        fit_users(
            cells, FactorModel.load(spark, trained), block_values=6 * 20
        ).collect()
    )
    np.testing.assert_allclose(
        [row.vector for row in vectors],
        [
            expected_contributions(play_counts).sum(axis=0)
            for play_counts in PLAY_COUNTS
        ],
        atol=1e-4,
    )


@pytest.mark.parametrize("piece_cells", [8, 4096])
def test_explain_returns_top_contributing_track(spark, trained, cells, piece_cells):
    recommendation_rows = [
        (user_id, rank, 79 + rank, 0.5)
        for user_id in range(1, 12)
        for rank in (1, 2, 3)
    ] + [(0, 1, 89, 0.5)]
    recommendations = checkpoint(
        spark.createDataFrame(
            recommendation_rows, "user_id long, rank int, track_id long, score double"
        )
    )
    expected = []
    for row in recommendation_rows:
        play_counts = PLAY_COUNTS[row[0]]
        contributions = expected_contributions(play_counts) @ TRACK_FACTORS[row[2]]
        top_track_id = int(
            np.where(play_counts > 0, contributions.round(9), -np.inf).argmax()
        )
        top_contributor = (
            top_track_id,
            f"A - {top_track_id}",
            play_counts.item(top_track_id),
            contributions.item(top_track_id),
        )
        expected.append(
            (
                *row,
                int(np.count_nonzero(play_counts)),
                *top_contributor,
                float(contributions.sum()),
            )
        )
    assert_rows_equal(
        explain(recommendations, FactorModel.load(spark, trained), cells, piece_cells),
        expected,
    )


def test_explain_shuffles_each_cell_vector_only_once(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 64))
    rows = [
        (track_id, f"A - {track_id}", vector)
        for track_id, vector in enumerate(vectors.tolist())
    ]
    tracks = spark.createDataFrame(
        rows, "track_id long, track_key string, factors array<float>"
    )
    model = FactorModel(
        None, checkpoint(tracks.coalesce(1)), {"factors": 64, "regularization": 0.01}
    )
    cells = checkpoint(
        spark.range(4000).selectExpr("id % 20 user_id", "id track_id", "1L play_count")
    )
    recommendations = checkpoint(
        spark.range(20).selectExpr(
            "id user_id", "1 rank", "id + 1 track_id", "0.5d score"
        )
    )
    explanations, bytes_written = measure_bytes_written(
        spark, lambda: explain(recommendations, model, cells).collect()
    )
    assert [row.n_cells for row in explanations] == [200] * 20
    assert bytes_written < 1.7 * 4 * vectors.size
