"""Test blending model scores with genre similarity, using synthetic candidates and genres."""

from playmill.plans.genres import rerank_by_genre
from playmill.scratch import checkpoint
from tests.comparison import assert_rows_equal
from tests.disk_use import measure_bytes_written


def test_tracks_and_users_without_genres_use_only_model_score(spark):
    vectors_df = spark.createDataFrame(
        [(0, "folk", 0.6), (0, "jazz", 0.8), (1, "jazz", 1.0), (2, "punk", 1.0)],
        "track_id long, term string, unit_weight double",
    )
    interactions_df = spark.createDataFrame(
        [(0, 1), (1, 3)], "user_id long, track_id long"
    )
    candidates_df = spark.createDataFrame(
        [(0, 0, 0.2), (0, 2, 0.4), (0, 3, 0.4), (1, 0, 0.6)],
        "user_id long, track_id long, score double",
    )
    blended_df = rerank_by_genre(
        candidates_df, interactions_df, vectors_df, weight=0.5
    ).drop("model_score", "weight")
    assert_rows_equal(
        blended_df,
        [
            (0, 1, 0, 0.8, 0.5),
            (0, 2, 2, 0.0, 0.2),
            (0, 3, 3, 0.0, 0.2),
            (1, 1, 0, 0.0, 0.3),
        ],
    )


def test_candidates_are_not_shuffled_once_per_genre(spark, like_a_cluster):
    vectors_df = spark.range(800).selectExpr(
        "id div 8 track_id", "string(id % 8) term", "sqrt(1 / 8) unit_weight"
    )
    interactions_df = checkpoint(
        spark.range(400).selectExpr("id user_id", "id % 100 track_id")
    )
    candidates_df = checkpoint(
        spark.range(40_000).selectExpr(
            "id div 100 user_id", "id % 100 track_id", "rand(1) score"
        )
    )
    rows, bytes_written = measure_bytes_written(
        spark,
        lambda: rerank_by_genre(candidates_df, interactions_df, vectors_df).collect(),
    )
    assert len(rows) == 4000
    assert bytes_written < 100 * 40_000
