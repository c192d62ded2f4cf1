"""Tests for model recommendations against brute-force scoring of the learned factors and on held-out plays."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmill.functions.vectors import unit_rows
from playmill.models import selection
from playmill.models.als import AlsSettings, fit_als
from playmill.models.feature_hybrid import FeatureHybridModel
from playmill.plans import genres, metadata, splits
from playmill.plans.evaluation import (
    QUALITY_TARGETS,
    RankingEvaluation,
    summarize_report,
)
from playmill.plans.matrix import CELL_KEY
from playmill.queries import inputs, models, neighborhood_sql
from playmill.scratch import checkpoint
from playmill.sources.tables import read_table
from tests.builders import at_minute
from tests.comparison import assert_top_n, run_sql

FAST_ALS_SETTINGS = AlsSettings(factors=24, iterations=4)


@pytest.fixture(scope="module")
def matrix(spark, small_tables):
    return inputs.matrix_of(spark, small_tables)


@pytest.fixture(scope="module")
def split(matrix):
    return splits.TrainTestSplit.of(
        checkpoint(splits.split_random_holdout(matrix.cells))
    )


@pytest.fixture(scope="module")
def entities(spark, small_tables):
    return inputs.entities_of(spark, small_tables)


@pytest.fixture(scope="module")
def track_artists(spark, small_tables, matrix, entities):
    artists = metadata.resolve_track_artists(
        read_table(spark, small_tables, "listens"), entities
    )
    return checkpoint(
        matrix.tracks.join(artists, "track_key").select("track_id", "artist_mbid")
    )


@pytest.fixture(scope="module")
def model(matrix, tmp_path_factory):
    return fit_als(matrix, FAST_ALS_SETTINGS).save(
        str(tmp_path_factory.mktemp("model"))
    )


@pytest.fixture(scope="module")
def factors(model):
    return [
        np.array([row.factors for row in sorted(factor_table.collect())])
        for factor_table in (model.users, model.tracks)
    ]


@pytest.fixture(scope="module")
def heard(matrix, factors):
    played_mask = np.zeros(
        [len(factor_matrix) for factor_matrix in factors], dtype=bool
    )
    played_mask[tuple(zip(*matrix.cells.select("user_id", "track_id").collect()))] = (
        True
    )
    return played_mask


def compute_recall_at_10(recommendations, split, matrix):
    return (
        summarize_report(
            RankingEvaluation(
                recommendations, split, matrix.tracks, [10]
            ).ranking_report()
        )
        .first()
        .recall_at_10
    )


def test_recommend_returns_top_scoring_unplayed_tracks(model, matrix, factors, heard):
    recommendations = model.with_names(model.recommend(10, matrix.cells)).collect()
    scores = np.where(heard, -np.inf, factors[0] @ factors[1].T)
    assert_top_n(
        [(row.user_id, row.rank, row.track_id, row.score) for row in recommendations],
        scores,
        10,
    )
    assert all(
        row.track_key == f"{row.artist} - {row.track}" for row in recommendations
    )


def test_approximate_search_has_high_recall_against_exact_search(model, matrix, heard):
    def collect_pairs(df, columns):
        return set(map(tuple, df.select(columns).collect()))

    exact, approx = (
        collect_pairs(variant.recommend(10, matrix.cells), CELL_KEY)
        for variant in (model, model.approximate())
    )
    assert len(approx & exact) >= 0.9 * len(exact) and not any(
        heard[cell] for cell in approx
    )
    exact, approx = (
        collect_pairs(variant.similar_tracks(), ["track_id", "similar_id"])
        for variant in (model, model.approximate())
    )
    assert len(approx & exact) >= 0.9 * len(exact) and all(
        track_id != similar_id for track_id, similar_id in approx
    )


def test_similar_users_and_tracks_are_ranked_by_cosine_similarity(model, factors):
    for neighbors, vectors in zip(
        (model.similar_users(), model.similar_tracks()), factors
    ):
        similarities = unit_rows(vectors) @ unit_rows(vectors).T
        np.fill_diagonal(similarities, -np.inf)
        assert_top_n(
            neighbors.select(
                neighbors.columns[0], "rank", "similar_id", "score"
            ).collect(),
            similarities,
            10,
        )


def test_rerank_blends_model_scores_with_genre_cosine_similarity(
    model, matrix, entities, track_artists, factors, heard
):
    genre_vectors = genres.build_track_vectors(track_artists, entities)
    entries = genre_vectors.collect()
    term_index = {
        term: index for index, term in enumerate({entry.term for entry in entries})
    }
    genre_matrix = np.zeros((heard.shape[1], len(term_index)))
    for track_id, term, weight in entries:
        genre_matrix[track_id, term_index[term]] = weight
    candidates = model.recommend(30, matrix.cells)
    candidate_mask = np.zeros_like(heard)
    candidate_mask[tuple(zip(*candidates.select("user_id", "track_id").collect()))] = (
        True
    )
    scores = (
        0.6 * factors[0] @ factors[1].T
        + 0.4 * unit_rows(heard @ genre_matrix) @ genre_matrix.T
    )
    reranked = genres.rerank_by_genre(
        candidates, matrix.cells, genre_vectors, weight=0.6
    ).select("user_id", "rank", "track_id", "score")
    assert_top_n(reranked.collect(), np.where(candidate_mask, scores, -np.inf), 10)


def test_als_model_meets_quality_targets(spark, medium_tables):
    report = models.evaluate_als_model(spark, medium_tables)
    assert report.count() == 12
    metrics = summarize_report(report).first()
    assert all(metrics[metric] > target for metric, target in QUALITY_TARGETS.items())


def test_grid_search_marks_highest_ndcg_trial_as_best(matrix, split):
    trials = selection.grid_search(
        matrix, split, [2, 24], [0.1], iterations=3
    ).collect()
    assert [
        (row.n_factors, row.is_best)
        for row in sorted(trials, key=lambda row: row.ndcg_at_10)
    ] == [(2, False), (24, True)]


def test_comparison_evaluates_all_recommenders_on_same_users(spark, small_tables):
    comparison = selection.compare_recommenders(
        *inputs.load_last_week_split(spark, small_tables), FAST_ALS_SETTINGS
    )
    metrics_by_model = {row.model: row for row in comparison.collect()}
    baseline = {
        metric: values
        for metric, *values in run_sql(small_tables, neighborhood_sql.METRICS_REPORT)[1]
    }
    assert {row.n_users for row in metrics_by_model.values()} == {baseline["map"][-1]}
    assert metrics_by_model["popularity"].ndcg_at_10 == pytest.approx(
        baseline["ndcg@10"][0]
    )
    assert metrics_by_model["popularity"].coverage == pytest.approx(
        run_sql(small_tables, neighborhood_sql.COVERAGE_NOVELTY)[1][0][2]
    )
    assert (
        min(
            metrics_by_model["als"].recall_at_10,
            metrics_by_model["item_based"].recall_at_10,
        )
        > metrics_by_model["popularity"].recall_at_10
    )
    assert not metrics_by_model["popularity"].meets_targets


def test_hybrid_model_beats_random_baseline_on_cold_start_tracks(
    matrix, entities, track_artists, heard
):
    holdout_tracks = checkpoint(
        track_artists.groupBy("artist_mbid").agg(F.max("track_id").alias("track_id"))
    )
    train_matrix = replace(
        matrix, cells=matrix.cells.join(holdout_tracks, "track_id", "left_anti")
    )
    hybrid = FeatureHybridModel.fit(
        train_matrix,
        track_artists,
        genres.count_artist_terms(entities),
        FAST_ALS_SETTINGS,
    )
    recordings = holdout_tracks.selectExpr(
        "string(track_id) recording_mbid",
        "artist_mbid",
        "2025 release_year",
        "'key' track_key",
    )
    recommendations = hybrid.shelves(recordings, n=3).filter("shelf = 'new'").collect()
    random_precision = heard[
        :, [row.track_id for row in holdout_tracks.collect()]
    ].mean()
    assert len(recommendations) == 3 * len(heard)
    assert (
        np.mean(
            [heard[row.user_id, int(row.recording_mbid)] for row in recommendations]
        )
        > 3 * random_precision
    )
