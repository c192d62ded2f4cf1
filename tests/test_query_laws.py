"""Invariant tests for the named queries that have no SQL equivalent."""

import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from playmill.functions.vectors import unit_rows
from playmill.plans.evaluation import QUALITY_TARGETS
from playmill.queries import (
    festivals,
    interactions,
    interactions_sql,
    listens,
    listens_sql,
    metadata,
    metadata_sql,
    models,
    models_sql,
    tracks_sql,
)
from tests.comparison import assert_top_n, assert_rows_equal, run_sql


@pytest.fixture(scope="module", autouse=True)
def one_model_for_all():
    """Cache input loading and model training so queries on the same input reuse the results.

    Functions are patched by name, so the strings below must match attributes of ``models``.
    """
    with pytest.MonkeyPatch.context() as patch:
        for func_name in ("saved_matrix_of", "matrix_of", "entities_of", "_trained"):
            patch.setattr(models, func_name, cache(getattr(models, func_name)))
        yield


@pytest.fixture(scope="module")
def confidences(small_tables):
    user_ids, track_ids, _, weights = zip(
        *run_sql(small_tables, interactions_sql.CONFIDENCE_CELLS)[1]
    )
    matrix = np.zeros((max(user_ids) + 1, max(track_ids) + 1))
    matrix[user_ids, track_ids] = weights
    return matrix


@pytest.fixture(scope="module")
def sides(spark, small_tables):
    rows = sorted(models.train_als_model(spark, small_tables).collect())
    return [[row for row in rows if row.side == side] for side in ("user", "track")]


@pytest.fixture(scope="module")
def factors(sides):
    return [np.array([row.factors for row in factor_rows]) for factor_rows in sides]


@pytest.fixture(scope="module")
def unheard_scores(factors, confidences):
    return np.where(confidences > 0, -np.inf, factors[0] @ factors[1].T)


def pairwise_cosine_similarity(vectors):
    return np.where(
        np.eye(len(vectors)), -np.inf, unit_rows(vectors) @ unit_rows(vectors).T
    )


def group_rows_by(rows, *keys):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank or 0):
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def assert_ten_unheard_tracks_per_user(rows, confidences):
    recs_by_user = group_rows_by(rows, "user_id")
    assert len(recs_by_user) == len(confidences) and not any(
        confidences[row.user_id, row.track_id] for row in rows
    )
    for recs in recs_by_user.values():
        assert (
            len({row.track_id for row in recs}) == 10
            and (np.diff([row.score for row in recs]) < 1e-8).all()
        )


def test_als_factors_minimise_loss(factors, confidences):
    user_factors, track_factors = factors
    assert (len(user_factors), len(track_factors), track_factors.shape[1]) == (
        *confidences.shape,
        128,
    )
    errors = np.where(confidences > 0, confidences, 1) * (
        user_factors @ track_factors.T - (confidences > 0)
    )
    gradient_norms = np.linalg.norm(
        errors.T @ user_factors + 0.01 * track_factors, axis=1
    )
    assert (
        gradient_norms < 0.01 * np.linalg.norm(confidences.T @ user_factors, axis=1)
    ).all()


def test_model_statistics_match_saved_model(spark, small_tables, confidences):
    matrix_stats = (
        *confidences.shape,
        int(np.count_nonzero(confidences)),
        float(np.mean(confidences == 0)),
    )
    assert_rows_equal(
        models.model_statistics(spark, small_tables),
        [(*matrix_stats, 128, 0.01, 15, 42)],
    )


def test_batch_recommendations_return_top_unheard_tracks(
    spark, small_tables, unheard_scores
):
    rows = (
        models.batch_recommendations(spark, small_tables)
        .select("user_id", "rank", "track_id", "score")
        .collect()
    )
    assert_top_n(rows, unheard_scores, 10)


def test_approx_recommendations_are_complete_with_high_recall(
    spark, small_tables, unheard_scores, confidences
):
    rows = models.approx_batch_recommendations(spark, small_tables).collect()
    assert_ten_unheard_tracks_per_user(rows, confidences)
    cutoffs = np.sort(unheard_scores, axis=1)[:, -10]
    assert (
        np.mean(
            [
                unheard_scores[row.user_id, row.track_id] >= cutoffs[row.user_id] - 1e-9
                for row in rows
            ]
        )
        >= 0.9
    )


def test_spot_check_uses_most_active_user(
    spark, small_tables, sides, confidences, unheard_scores
):
    results = group_rows_by(
        models.training_spot_check(spark, small_tables).collect(), "list"
    )
    user_id = np.count_nonzero(confidences, axis=1).argmax()
    assert [row.subject for row in results["recommended"]] == [
        sides[0][user_id].name
    ] * 5
    assert results["recommended"][0].score == pytest.approx(
        unheard_scores[user_id].max(), abs=0.01
    )
    assert [row.subject for row in results["similar"]] == [
        results["recommended"][0].track_key
    ] * 3


@pytest.mark.parametrize(
    ("query", "side"), [(models.similar_users, 0), (models.similar_tracks, 1)]
)
def test_nearest_neighbours_are_exact_and_mostly_share_plays(
    spark, small_tables, factors, confidences, query, side
):
    similar_df = query(spark, small_tables)
    rows = similar_df.select(
        similar_df.columns[0], "rank", "similar_id", "score"
    ).collect()
    assert_top_n(rows, pairwise_cosine_similarity(factors[side]), 10)
    matrix = confidences.T if side else confidences
    assert (
        np.mean(
            [
                matrix[source_id] @ matrix[similar_id] > 0
                for source_id, _, similar_id, _ in rows
            ]
        )
        >= 0.8
    )


def test_valid_recommend_requests_return_recommendations(spark, small_tables, factors):
    resolved_requests = run_sql(small_tables, models_sql.RESOLVED_REQUESTS)[1]
    expected = {
        row[0]: (row[3], row[4])
        for row in resolved_requests
        if row[1:3] == ("recommend", "ok")
    }
    rows = models.answer_recommend_requests(spark, small_tables).collect()
    assert {
        request_id: (len(recs), recs[0].user_id)
        for request_id, recs in group_rows_by(rows, "request_id").items()
    } == expected
    assert all(
        abs(row.score - factors[0][row.user_id] @ factors[1][row.track_id]) < 1e-4
        for row in rows
    )


def test_similar_requests_return_results_or_error_status(spark, small_tables, sides):
    redirects = {
        item_id: canonical
        for item_id, _, canonical, _ in run_sql(small_tables, tracks_sql.REDIRECTS)[1]
    }
    known_keys = {row.name for row in sides[1]}
    track_index = run_sql(small_tables, "SELECT item_id, track_key FROM track_index")[1]
    known_ids = {
        redirects.get(item_id, item_id)
        for item_id, key in track_index
        if key in known_keys
    }
    requests_sql = "SELECT request_id, item_id, coalesce(max_rows, 10) FROM api_requests WHERE endpoint = 'similar'"
    expected = {}
    for request_id, item_id, limit in run_sql(small_tables, requests_sql)[1]:
        response = (
            ("ok", limit)
            if redirects.get(item_id, item_id) in known_ids
            else ("not_found", 1)
        )
        expected[request_id] = response if 1 <= limit <= 50 else ("invalid", 1)
    actual = group_rows_by(
        models.answer_similar_requests(spark, small_tables).collect(), "request_id"
    )
    assert {
        request_id: (rows[0].status, len(rows)) for request_id, rows in actual.items()
    } == expected


def test_search_returns_neighbours_of_first_match(spark, small_tables, sides, factors):
    actual = group_rows_by(
        models.similar_to_searched_tracks(spark, small_tables).collect(), "search_text"
    )
    search_sql = "SELECT DISTINCT search_text FROM api_requests WHERE endpoint = 'track_search' AND search_text <> ''"
    assert set(actual) == {text for (text,) in run_sql(small_tables, search_sql)[1]}
    top_scores = -np.sort(-pairwise_cosine_similarity(factors[1]), axis=1)[:, :10]
    for text, rows in actual.items():
        match = next(
            (track.id for track in sides[1] if text.lower() in track.name.lower()), None
        )
        assert {row.track_id for row in rows} == {match}
        assert [row.score for row in rows] == (
            [None] if match is None else pytest.approx(top_scores[match], abs=1e-4)
        )


def test_search_returns_neighbours_for_each_hit(spark, small_tables, sides, factors):
    requests_sql = "SELECT request_id, search_text, coalesce(max_rows, 50) FROM api_requests WHERE endpoint = 'track_search'"
    hits = {}
    for request_id, text, limit in run_sql(small_tables, requests_sql)[1]:
        search_term, ids_by_key = (text or "").strip().lower(), {}
        for track in (
            track
            for track in sides[1]
            if search_term and search_term in track.name.lower()
        ):
            ids_by_key.setdefault(
                re.sub(
                    "[^a-z0-9]",
                    "",
                    re.sub(r"[(\[{][^)\]}]*[)\]}]", "", track.name).lower(),
                ),
                track.id,
            )
        hits |= {
            (request_id, rank): track
            for rank, track in zip(range(1, limit + 1), ids_by_key.values())
        }
    actual = group_rows_by(
        models.search_similar_tracks(spark, small_tables).collect(),
        "request_id",
        "hit_rank",
    )
    assert hits and {hit: rows[0].track_id for hit, rows in actual.items()} == hits
    top_scores = -np.sort(-pairwise_cosine_similarity(factors[1]), axis=1)[:, :10]
    assert all(
        [row.score for row in actual[hit]]
        == pytest.approx(top_scores[hits[hit]], abs=1e-4)
        for hit in hits
    )


def test_explanations_decompose_recommendation_scores(
    spark, small_tables, factors, confidences, unheard_scores
):
    rows = models.explain_recommendations(spark, small_tables).collect()
    track_factors = factors[1]
    assert_top_n([row[:4] for row in rows], unheard_scores, 10)
    for user_id, recs in group_rows_by(rows, "user_id").items():
        weights = confidences[user_id]
        inverse = np.linalg.inv(
            track_factors.T * np.maximum(weights, 1) @ track_factors
            + 0.01 * np.eye(128)
        )
        for row in recs:
            contribs = weights * (track_factors @ inverse @ track_factors[row.track_id])
            expected = (
                np.count_nonzero(weights),
                contribs[weights > 0].max(),
                contribs[row.because_id],
                contribs.sum(),
            )
            assert (
                row.n_cells,
                row.contribution,
                row.contribution,
                row.total,
            ) == pytest.approx(expected, abs=1e-5)


def test_refresh_recommends_top_tracks_from_updated_user_factors(
    spark, small_tables, sides, factors
):
    track_ids = {track.name: track.id for track in sides[1]}
    track_factors = factors[1]
    play_counts = defaultdict(lambda: np.zeros(len(track_ids)))
    refreshed_users = set()
    for user, track_key, count, new_plays, *_ in run_sql(
        small_tables, listens_sql.MERGED_PLAY_COUNTS
    )[1]:
        if track_key in track_ids:
            play_counts[user][track_ids[track_key]] = count
            refreshed_users |= {user} if new_plays else set()
    recs_by_user = group_rows_by(
        models.refresh_user_recommendations(spark, small_tables).collect(), "user_name"
    )
    assert set(recs_by_user) == refreshed_users
    assert {
        user for user, recs in recs_by_user.items() if recs[0].is_new
    } == refreshed_users - {user.name for user in sides[0]}
    for user, recs in recs_by_user.items():
        played_mask = play_counts[user] > 0
        weights = 1 + 40 * np.log1p(play_counts[user])
        user_vector = np.linalg.solve(
            track_factors.T * weights @ track_factors + 0.01 * np.eye(128),
            track_factors.T @ (weights * played_mask),
        )
        scores = np.where(played_mask, -np.inf, track_factors @ user_vector)
        assert [row.score for row in recs] == pytest.approx(
            -np.sort(-scores)[:10], abs=1e-3
        )
        assert [row.score for row in recs] == pytest.approx(
            scores[[row.track_id for row in recs]], abs=1e-3
        )
        assert recs[0].n_tracks == played_mask.sum()


@pytest.mark.parametrize(
    ("query", "side"),
    [(models.approx_similar_users, 0), (models.approx_similar_tracks, 1)],
)
def test_approx_nearest_neighbours_have_high_recall(
    spark, small_tables, factors, query, side
):
    rows = query(spark, small_tables).collect()
    similarities = pairwise_cosine_similarity(factors[side])
    cutoffs = np.sort(similarities, axis=1)[:, -10]
    assert (
        len({(row[0], row.similar_id) for row in rows})
        == len(rows)
        == 10 * len(similarities)
    )
    assert (
        np.mean(
            [
                similarities[row[0], row.similar_id] >= cutoffs[row[0]] - 1e-6
                for row in rows
            ]
        )
        >= 0.9
    )


def test_hybrid_recommendations_rerank_top_100_candidates(
    spark, small_tables, unheard_scores, confidences
):
    rows = models.hybrid_recommendations(spark, small_tables).collect()
    assert_ten_unheard_tracks_per_user(rows, confidences)
    cutoffs = np.sort(unheard_scores, axis=1)[:, -100]
    for row in rows:
        assert row.model_score == pytest.approx(
            unheard_scores[row.user_id, row.track_id]
        )
        assert row.model_score >= cutoffs[row.user_id] - 1e-9
        assert row.score == pytest.approx(
            row.weight * row.model_score + (1 - row.weight) * row.content_score
        )


def test_graph_recommendations_return_ten_unheard_tracks(
    spark, small_tables, confidences
):
    assert_ten_unheard_tracks_per_user(
        models.graph_recommendations(spark, small_tables).collect(), confidences
    )


def test_feature_model_recommends_multiple_new_recordings_by_same_artist(
    spark, small_tables, confidences
):
    recs_by_shelf = group_rows_by(
        models.feature_hybrid_model(spark, small_tables).collect(), "user_id", "shelf"
    )
    assert Counter(map(len, recs_by_shelf.values())) == {10: 2 * len(confidences)}
    max_per_artist = 0
    for user_id in range(len(confidences)):
        all_recs, new_recs = (
            recs_by_shelf[user_id, "all"],
            recs_by_shelf[user_id, "new"],
        )
        assert not any(
            row.track_id is not None and confidences[user_id, row.track_id]
            for row in all_recs
        )
        mbids_above_cutoff = {
            row.recording_mbid for row in new_recs if row.score > all_recs[-1].score
        }
        assert mbids_above_cutoff <= {row.recording_mbid for row in all_recs}
        max_per_artist = max(
            max_per_artist,
            *Counter(row.track_key.split(" - ")[0] for row in new_recs).values(),
        )
    assert max_per_artist >= 2


def test_sequence_model_recommends_for_latest_session_per_user(spark, tiny_tables):
    latest_sessions_sql = f"SELECT user_name, max(session_no) FROM ({listens_sql.SESSIONS}) GROUP BY user_name"
    actual = group_rows_by(
        models.sequence_model_recommendations(spark, tiny_tables).collect(),
        "user_name",
        "session_no",
    )
    assert set(actual) == set(run_sql(tiny_tables, latest_sessions_sql)[1])
    assert all(
        len({row.track_key for row in recs}) == 10 and recs[0].score > recs[-1].score
        for recs in actual.values()
    )


def test_best_als_hyperparameters_meet_quality_targets(spark, medium_tables):
    trials = models.als_parameter_search(spark, medium_tables).collect()
    assert sorted(row[:2] for row in trials) == [
        (64, 0.01),
        (64, 0.1),
        (128, 0.01),
        (128, 0.1),
    ]
    [best] = (row for row in trials if row.is_best)
    assert best.ndcg_at_10 == max(row.ndcg_at_10 for row in trials)
    assert all(
        best[metric] > QUALITY_TARGETS[metric]
        for metric in ("precision_at_10", "recall_at_10", "ndcg_at_10")
    )


def test_als_outperforms_popularity_baseline_on_recall_and_coverage(
    spark, medium_tables
):
    results = {
        row.model: row
        for row in models.compare_recommenders(spark, medium_tables).collect()
    }
    assert (
        set(results) == {"popularity", "item_based", "als"}
        and results["als"].n_users >= 500
    )
    assert all(
        results["als"][metric] > results["popularity"][metric]
        for metric in ("recall_at_10", "coverage")
    )


def test_training_runs_report_consistent_counts_and_valid_metrics(spark, small_tables):
    staged_run = models.staged_training_run(spark, small_tables).first()
    assert staged_run.n_listens == len(
        run_sql(small_tables, listens_sql.PARSED_LISTENS)[1]
    )
    for run in (
        staged_run,
        models.production_training_run(spark, small_tables).first(),
    ):
        assert (
            run.n_listens > run.n_interactions == run.n_train + run.n_test > run.n_train
        )
        assert 0 < run.precision_at_10 <= 1 and 0 < run.recall_at_10 <= 1


def test_split_holds_out_20_percent_of_interactions_per_user(
    spark, small_tables, confidences
):
    rows = interactions.holdout_split(spark, small_tables).collect()
    assert sorted(row[:2] for row in rows) == list(map(tuple, np.argwhere(confidences)))
    interaction_counts = enumerate(np.count_nonzero(confidences, axis=1))
    holdout_counts = Counter(row.user_id for row in rows if row.split == "test")
    assert holdout_counts == {
        user_id: max(count // 5, 1)
        for user_id, count in interaction_counts
        if count > 1
    }


def test_approx_distinct_counts_are_within_five_percent(spark, small_tables):
    counts_sql = "count(*), count(DISTINCT user_name), count(DISTINCT track_name), count(DISTINCT artist_name) FROM listens"
    month_expr = "coalesce(strftime(listened_at, '%Y-%m'), 'unknown')"
    exact_rows = sorted(
        run_sql(
            small_tables,
            f"SELECT {month_expr}, {counts_sql} GROUP BY 1 UNION ALL SELECT 'all', {counts_sql}",
        )[1]
    )
    for actual, expected in zip(
        sorted(listens.approx_listening_stats(spark, small_tables).collect()),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_metadata_refresh_writes_all_entities_and_joins_all_listens(
    spark, small_tables
):
    row_counts = {
        row.dataset: row.n_rows
        for row in metadata.dated_refresh_run(spark, small_tables).collect()
    }
    assert row_counts.pop("joined") == row_counts.pop("listens") > 0
    assert row_counts == Counter(
        row[0] for row in run_sql(small_tables, metadata_sql.ENTITIES)[1]
    )


def test_documents_embeddings_and_headliners_cover_every_lineup(spark, small_tables):
    scraped_rows = (
        festivals.scrape_festivals(spark, small_tables)
        .orderBy("page_id", "festival_no")
        .collect()
    )
    lineups_by_id = {
        f"festival_{index}": row
        for index, row in enumerate(scraped_rows)
        if row.artistes
    }
    documents_df = festivals.festival_index_documents(spark, small_tables).select(
        "vector_id", "lineup_text"
    )
    assert_rows_equal(
        documents_df,
        [
            (vector_id, ", ".join(row.artistes))
            for vector_id, row in lineups_by_id.items()
        ],
    )

    embedding_rows = festivals.embed_festival_lineups(spark, small_tables).collect()
    assert {
        row.vector_id: len(row.embedding) for row in embedding_rows
    } == dict.fromkeys(lineups_by_id, 512)
    np.testing.assert_allclose(
        np.linalg.norm([row.embedding for row in embedding_rows], axis=1), 1, atol=1e-5
    )

    headliners = group_rows_by(
        festivals.festival_headliners(spark, small_tables).collect(),
        "page_id",
        "festival_no",
    )
    for festival in lineups_by_id.values():
        rows = headliners[festival.page_id, festival.festival_no]
        assert len(rows) == min(len(festival.artistes), 5) and {
            row.artist for row in rows
        } <= set(festival.artistes)
        assert (np.diff([row.n_listeners for row in rows]) <= 0).all()
