"""Queries that train and apply a model. Each query trains its own, whereas jobs share a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmill.jobs import listens, recommendations, tracks, training
from playmill.models import answers, selection, sequence
from playmill.models.factors import FactorModel
from playmill.models.feature_hybrid import FeatureHybridModel
from playmill.models.graph import fit_graph
from playmill.plans import genres, metadata, requests, sessions
from playmill.plans.matrix import PlayMatrix
from playmill.queries.inputs import (
    entities_of,
    load_interactions,
    load_last_week_split,
    matrix_of,
    saved_matrix_of,
)
from playmill.scratch import checkpoint, checkpoint_with_cleanup, new_scratch_path
from playmill.session import run_concurrently
from playmill.sources.tables import read_parquet, read_table, table_path

HYBRID_CANDIDATES = 100


def _trained(spark: SparkSession, matrix_path: str, part: str = "full") -> str:
    model_path = new_scratch_path(spark, "model")
    training.train(spark, matrix_path, model_path, part, spot_check=False)
    return model_path


def _train_and_load_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return FactorModel.load(spark, _trained(spark, saved_matrix_of(spark, data_dir)))


def _run_batch_recommendations(
    spark: SparkSession, data_dir: str, approximate: bool
) -> DataFrame:
    matrix_path = saved_matrix_of(spark, data_dir)
    output_path = new_scratch_path(spark, "recommendations")
    recommendations.recommend(
        spark,
        _trained(spark, matrix_path),
        matrix_path,
        output_path,
        approximate=approximate,
    )
    return read_parquet(spark, f"{output_path}/recommendations")


def _materialize_split_matrix(spark: SparkSession, data_dir: str) -> str:
    matrix_path = saved_matrix_of(spark, data_dir)
    training.split_matrix(spark, matrix_path)
    return matrix_path


def _build_track_artists(
    spark: SparkSession, data_dir: str, matrix: PlayMatrix, entities: DataFrame
) -> DataFrame:
    artists = metadata.resolve_track_artists(
        read_table(spark, data_dir, "listens"), entities
    )
    return checkpoint(
        matrix.tracks.join(artists, "track_key").select("track_id", "artist_mbid")
    )


def _load_matrix_and_entities(
    spark: SparkSession, data_dir: str
) -> tuple[PlayMatrix, DataFrame]:
    return tuple(
        run_concurrently(
            spark,
            lambda: matrix_of(spark, data_dir),
            lambda: entities_of(spark, data_dir),
        )
    )


def _load_ordered_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    listen_events = read_table(spark, data_dir, "listens")
    return checkpoint_with_cleanup(
        spark, lambda: sequence.in_order(sessions.session_plays(listen_events))
    )


def train_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the implicit-feedback ALS model and return its saved user and track factors."""
    return _train_and_load_model(spark, data_dir).factor_table()


def training_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active user's top five recommendations and three tracks similar to the first, for review."""
    return training.train(
        spark, saved_matrix_of(spark, data_dir), new_scratch_path(spark, "model")
    )


def batch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unplayed tracks from the factor model, with names."""
    return _run_batch_recommendations(spark, data_dir, approximate=False)


def approx_batch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's top ten unplayed tracks by searching only the top-scoring track clusters."""
    return _run_batch_recommendations(spark, data_dir, approximate=True)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch recommendation with the played track that contributes most to its score."""
    matrix_path = saved_matrix_of(spark, data_dir)
    output_path = new_scratch_path(spark, "recommendations")
    model_path = _trained(spark, matrix_path)
    recommendations.recommend(spark, model_path, matrix_path, output_path)
    recommendations.explain(
        spark, f"{output_path}/recommendations", model_path, matrix_path, output_path
    )
    return read_parquet(spark, f"{output_path}/explanations")


def refresh_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten tracks to each new or returning user in the daily dumps, without retraining the model."""
    counts_path = new_scratch_path(spark, "play-counts")
    output_path = new_scratch_path(spark, "refreshed")
    model_path, _ = run_concurrently(
        spark,
        lambda: _trained(spark, saved_matrix_of(spark, data_dir)),
        lambda: listens.merge_dumps(
            spark,
            table_path(data_dir, "listens"),
            table_path(data_dir, "dump_lines"),
            counts_path,
        ),
    )
    recommendations.refresh_users(spark, model_path, counts_path, output_path)
    return read_parquet(spark, f"{output_path}/recommendations")


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's ten nearest neighbours in the factor model."""
    return _train_and_load_model(spark, data_dir).similar_tracks()


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten nearest neighbours in the factor model."""
    return _train_and_load_model(spark, data_dir).similar_users()


def approx_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each track's ten nearest neighbours by searching neighbours of neighbours in a k-NN graph."""
    return _train_and_load_model(spark, data_dir).approximate().similar_tracks()


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each user's ten nearest neighbours by searching neighbours of neighbours in a k-NN graph."""
    return _train_and_load_model(spark, data_dir).approximate().similar_users()


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged list request and resolve its user reference to a model user."""
    resolved = requests.resolve(
        read_table(spark, data_dir, "api_requests"),
        load_interactions(spark, data_dir).users,
    )
    return resolved.select(
        "request_id", "endpoint", "status", "list_size", "user_id", "user_name"
    )


def _run_endpoint_requests(
    spark: SparkSession, data_dir: str, endpoint: str, **lookup_paths: str
) -> DataFrame:
    requests_path = table_path(data_dir, "api_requests")
    matrix_path = saved_matrix_of(spark, data_dir)
    output_path = new_scratch_path(spark, "answers")
    recommendations.answer_requests(
        spark,
        requests_path,
        _trained(spark, matrix_path),
        matrix_path,
        output_path,
        [endpoint],
        **lookup_paths,
    )
    return read_parquet(spark, f"{output_path}/{endpoint}_answers")


def answer_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendation responses, applying each request's user, limit and played-track filter."""
    return _run_endpoint_requests(spark, data_dir, "recommend")


def answer_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's most played tracks for each history request, up to the requested limit."""
    return answers.history_answers(
        read_table(spark, data_dir, "api_requests"), matrix_of(spark, data_dir)
    )


def answer_similar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar tracks or an error status for each request, accepting any known spelling of its track."""
    index_path = table_path(data_dir, "track_index")
    dedup_path = new_scratch_path(spark, "dedup")
    tracks.deduplicate(spark, index_path, dedup_path)
    return _run_endpoint_requests(
        spark,
        data_dir,
        "similar",
        track_index=index_path,
        redirects=f"{dedup_path}/redirects",
    )


def similar_to_searched_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's first match for each track search string, with its ten most similar tracks."""
    searches = read_table(spark, data_dir, "api_requests").filter(
        "endpoint = 'track_search'"
    )
    return answers.similar_by_name(searches, _train_and_load_model(spark, data_dir))


def search_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's distinct matching songs for each track search, each with its ten nearest neighbours."""
    return answers.similar_to_hits(
        read_table(spark, data_dir, "api_requests"),
        _train_and_load_model(spark, data_dir),
    )


def saved_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved matrix's shape and sparsity with the saved model's vector counts and hyperparameters."""
    matrix_path = saved_matrix_of(spark, data_dir)
    return recommendations.audit_model(
        spark, _trained(spark, matrix_path), matrix_path
    ).drop("success")


def model_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved factor model's hyperparameters with the size and sparsity of its matrix."""
    matrix_path = saved_matrix_of(spark, data_dir)
    return recommendations.describe_model(
        spark, _trained(spark, matrix_path), matrix_path
    )


def evaluate_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ALS ranking metrics, coverage and novelty on a random 20% holdout of each user's tracks."""
    matrix_path = _materialize_split_matrix(spark, data_dir)
    return training.evaluate(
        spark,
        _trained(spark, matrix_path, "train"),
        matrix_path,
        new_scratch_path(spark, "evaluation"),
    )


def als_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four ALS hyperparameter configurations on held-out data and identify the best."""
    return training.tune(
        spark,
        _materialize_split_matrix(spark, data_dir),
        new_scratch_path(spark, "tuning"),
    )


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate popularity, item-based and factor recommenders against the targets on the last week of data."""
    return selection.compare_recommenders(*load_last_week_split(spark, data_dir))


def staged_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a model from extracted dumps, materializing each stage, and return counts and metrics."""
    return training.run_staged_pipeline(
        spark, table_path(data_dir, "dump_lines"), new_scratch_path(spark, "run")
    )


def production_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model from stored archives with tracks deduplicated, and return counts and metrics."""
    output_path = new_scratch_path(spark, "run")
    tracks.deduplicate(spark, table_path(data_dir, "track_index"), output_path)
    return training.run_production_pipeline(
        spark,
        table_path(data_dir, "store_objects"),
        output_path,
        f"{output_path}/redirects",
    )


def truncated_svd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 128 largest singular values of the confidence matrix and save their singular vectors."""
    return training.decompose(
        spark, saved_matrix_of(spark, data_dir), new_scratch_path(spark, "svd")
    )


def hybrid_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unplayed tracks, blending factor model scores with genre similarity."""
    matrix_path = saved_matrix_of(spark, data_dir)
    matrix = PlayMatrix.load(spark, matrix_path)

    def build_genre_vectors() -> DataFrame:
        entities = entities_of(spark, data_dir)
        return checkpoint(
            genres.build_track_vectors(
                _build_track_artists(spark, data_dir, matrix, entities), entities
            )
        )

    model, vectors = run_concurrently(
        spark,
        lambda: FactorModel.load(spark, _trained(spark, matrix_path)),
        build_genre_vectors,
    )
    return genres.rerank_by_genre(
        model.recommend(HYBRID_CANDIDATES, matrix.cells), matrix.cells, vectors
    )


def feature_hybrid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two top-ten lists per user (all tracks and new tracks only) from a joint track, artist and genre model."""
    matrix, entities = _load_matrix_and_entities(spark, data_dir)
    model = FeatureHybridModel.fit(
        matrix,
        _build_track_artists(spark, data_dir, matrix, entities),
        genres.count_artist_terms(entities),
    )
    return model.shelves(
        metadata.find_unplayed_recordings(
            read_table(spark, data_dir, "listens"), entities
        )
    )


def graph_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unplayed tracks using embeddings propagated over the user-track-artist graph."""
    matrix, entities = _load_matrix_and_entities(spark, data_dir)
    model = fit_graph(
        matrix, _build_track_artists(spark, data_dir, matrix, entities)
    ).save(new_scratch_path(spark, "model"))
    return model.with_names(model.recommend(10, matrix.cells))


def sequence_model_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top ten next tracks for each user's latest session with a neural model trained on all sessions."""
    plays = _load_ordered_plays(spark, data_dir)
    return sequence.SessionModel.fit(plays).next_tracks(
        10, sequence.latest_sessions(plays)
    )


def sequence_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for the session model and the popularity baseline on each user's held-out latest play."""
    return sequence.held_out_accuracy(_load_ordered_plays(spark, data_dir))
