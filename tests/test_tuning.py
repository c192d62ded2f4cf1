"""Tests for disk usage during hyperparameter search. The user data is synthetic."""

from playmill.models import selection
from playmill.plans.matrix import PlayMatrix
from playmill.plans.splits import TrainTestSplit
from tests.disk_use import list_scratch_paths


def test_large_trials_run_sequentially_and_clean_up_models(spark, monkeypatch):
    ids_df = spark.range(48, numPartitions=1)
    interactions_df = ids_df.selectExpr(
        "id div 4 user_id",
        "id * 3 % 20 track_id",
        "1L play_count",
        "float(9) confidence",
    )
    users_df = ids_df.filter("id < 12").selectExpr("id user_id", "string(id) user_name")
    tracks_df = ids_df.filter("id < 20").selectExpr(
        "id track_id", "string(id) track_key"
    )
    split = TrainTestSplit(
        interactions_df.filter("(user_id + track_id) % 4 > 0"),
        interactions_df.filter("(user_id + track_id) % 4 = 0"),
    )
    paths_before = list_scratch_paths(spark, "model-*")
    model_counts = []
    original_evaluate = selection.evaluate_model

    def count_models_and_evaluate(*args):
        model_counts.append(len(list_scratch_paths(spark, "model-*") - paths_before))
        return original_evaluate(*args)

    monkeypatch.setattr(selection, "evaluate_model", count_models_and_evaluate)
    monkeypatch.setattr(selection, "BLOCK_VALUES", 100)
    trials_df = selection.grid_search(
        PlayMatrix(interactions_df, users_df, tracks_df),
        split,
        [2, 3],
        [0.1],
        iterations=1,
    )
    assert (
        model_counts == [1, 1] and list_scratch_paths(spark, "model-*") == paths_before
    )
    assert sorted(trials_df.select("n_factors", "n_users").collect()) == [
        (2, 12),
        (3, 12),
    ]
