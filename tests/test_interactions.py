"""Tests for interactions, train/test splits, the popularity baseline and ranking metrics."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.evaluation import RankingEvaluator
from pyspark.sql.functions import col

from playmill.plans import splits
from playmill.plans.evaluation import RankingEvaluation
from playmill.plans.interactions import Interactions
from playmill.queries.interactions import holdout_split
from playmill.queries.interactions_sql import CONFIDENCE_CELLS
from tests.builders import LISTENS_SCHEMA, at_minute
from tests.comparison import assert_rows_equal, run_sql

CELLS_SCHEMA = "user_id bigint, track_id bigint"
MINUTES_PER_WEEK = 7 * 24 * 60


def test_users_are_filtered_before_tracks_and_only_once(spark):
    play_counts = {
        ("ana", "hit"): 2,
        ("ana", "rare"): 1,
        ("bo", "own"): 1,
        ("bo", "other"): 1,
        ("bo", "third"): 1,
        ("cy", "rare"): 2,
    }
    rows = [
        (user, None, None, track)
        for (user, track), count in play_counts.items()
        for _ in range(count)
    ]
    interactions = Interactions(
        spark.createDataFrame([*rows, (None, None, "A", "hit")], LISTENS_SCHEMA),
        None,
        3,
        2,
    )
    assert_rows_equal(
        interactions.pairs(), [("ana", "Unknown - hit", 0, 0, 2, None, None)]
    )
    assert_rows_equal(interactions.active_users(), [("ana",), ("bo",)])
    assert interactions.report().first().clean_pct == pytest.approx(800 / 9)


def test_colliding_track_keys_merge_and_redirects_apply_before_filters(spark):
    rows = [
        ("ana", at_minute(1), "A - B", "C"),
        ("ana", at_minute(2), "A", "B - C"),
        ("ana", None, "Z", "typo"),
    ]
    redirects = spark.createDataFrame(
        [("Z - typo", "A - B - C")], "track_key string, canonical_key string"
    )
    interactions = Interactions(
        spark.createDataFrame(rows, LISTENS_SCHEMA), redirects, 1, 3, with_artists=True
    )
    assert_rows_equal(
        interactions.pairs(),
        [("ana", "A - B - C", 0, 0, 0, 3, at_minute(1), at_minute(2))],
    )
    assert_rows_equal(interactions.artists, [(0, "A"), (1, "A - B"), (2, "Z")])
    assert_rows_equal(
        interactions.report().select("n_tracks_heard", "n_tracks_redirected"), [(2, 1)]
    )


def test_time_split_assigns_cutoff_and_null_timestamps_to_train(spark):
    plays = [
        ("a", at_minute(0)),
        ("a", at_minute(MINUTES_PER_WEEK)),
        ("b", at_minute(1)),
        ("c", None),
        ("c", at_minute(5)),
    ]
    interactions = Interactions(
        spark.createDataFrame(
            [("ana", timestamp, "X", track) for track, timestamp in plays],
            LISTENS_SCHEMA,
        ),
        None,
        1,
        1,
    )
    single_play_confidence = 1 + 40 * math.log(2)
    assert_rows_equal(
        splits.by_time(interactions),
        [
            (0, 0, 1, 1, "train", single_play_confidence),
            (0, 1, 0, 1, "test", None),
            (0, 2, 1, 1, "train", single_play_confidence),
        ],
    )


def test_holdout_meets_per_user_quotas_regardless_of_partitioning(
    spark, like_a_cluster
):
    quotas = {1: 0, 2: 1, 9: 1, 10: 2, 15: 3, 4000: 800}
    cells = spark.createDataFrame(
        [(n_tracks, track) for n_tracks in quotas for track in range(n_tracks)],
        CELLS_SCHEMA,
    )
    split_rows = splits.split_random_holdout(cells).collect()
    test_rows = [row for row in split_rows if row.split == "test"]
    assert len(split_rows) == sum(quotas)
    assert Counter(row.user_id for row in test_rows) == Counter(quotas)
    assert 340 < sum(row.track_id >= 2000 for row in test_rows) < 460
    assert_rows_equal(splits.split_random_holdout(cells.repartition(3)), split_rows)
    assert set(splits.split_random_holdout(cells, seed=7).collect()) != set(split_rows)
    with pytest.raises(ValueError):
        splits.split_random_holdout(cells, test_ratio=1)


def test_stored_holdout_assigns_each_cell_to_one_split(spark, tiny_tables):
    split_rows = holdout_split(spark, tiny_tables).collect()
    cells = [
        (user, track, confidence)
        for user, track, _, confidence in run_sql(tiny_tables, CONFIDENCE_CELLS)[1]
    ]
    assert_rows_equal([row[:3] for row in split_rows], cells)
    test_counts = Counter(row.user_id for row in split_rows if row.split == "test")
    assert all(
        test_counts[row.user_id] == row.n_test < row.n_tracks for row in split_rows
    )


def build_evaluation(spark, recommendations, relevant_tracks, cutoffs):
    ranked_rows = [
        (user, track, rank)
        for user, tracks in recommendations.items()
        for rank, track in enumerate(tracks, 1)
    ]
    test = spark.createDataFrame(
        [(user, track) for user, tracks in relevant_tracks.items() for track in tracks],
        CELLS_SCHEMA,
    )
    train = spark.createDataFrame(
        [(0, 1, 3.0), (0, 9, 1.0)], f"{CELLS_SCHEMA}, confidence float"
    )
    return RankingEvaluation(
        spark.createDataFrame(ranked_rows, f"{CELLS_SCHEMA}, rank int"),
        splits.TrainTestSplit(train, test),
        spark.range(10),
        cutoffs,
    )


def test_metrics_match_hand_computed_values(spark):
    report = build_evaluation(
        spark, {1: [1, 2, 3], 3: [7]}, {1: [1, 3, 8], 2: [1]}, [5]
    ).report()
    ndcg = 1.5 / (1.5 + 1 / math.log2(3))
    first_user_metrics = {
        "precision@5": 2 / 5,
        "recall@5": 2 / 3,
        "ndcg@5": ndcg,
        "map": (1 + 2 / 3) / 3,
    }
    means = [
        (metric, value / 2, value / 2, 2)
        for metric, value in first_user_metrics.items()
    ]
    assert_rows_equal(
        report, [*means, ("coverage", 0.3, None, 2), ("novelty", 2.0, None, 2)]
    )


def test_metrics_are_null_without_test_users(spark):
    report = build_evaluation(spark, {1: [1]}, {}, [5, 10, 20]).report()
    assert_rows_equal(report.drop("metric"), [(None, None, 0)] * 12)


def test_metrics_agree_with_mllib(spark):
    rng = random.Random(12)
    recommendations = {user: rng.sample(range(60), 20) for user in range(50)}
    relevant_tracks = {
        user: rng.sample(range(60), rng.randrange(1, 25)) for user in recommendations
    }
    report = build_evaluation(
        spark, recommendations, relevant_tracks, [10]
    ).ranking_report()
    predictions = spark.createDataFrame(
        [(recommendations[user], relevant_tracks[user]) for user in recommendations],
        ["prediction", "label"],
    )
    predictions = predictions.select(
        *(col(name).cast("array<double>") for name in predictions.columns)
    )
    mllib_metric_names = {
        "precision@10": "precisionAtK",
        "recall@10": "recallAtK",
        "ndcg@10": "ndcgAtK",
        "map": "meanAveragePrecision",
    }
    expected = [
        (metric, RankingEvaluator(metricName=name, k=10).evaluate(predictions))
        for metric, name in mllib_metric_names.items()
    ]
    assert_rows_equal(report.select("metric", "metric_value"), expected)
