"""Queries on the music catalogue and its links to listens."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmill.jobs import recommendations, refresh
from playmill.models.taste_clusters import cluster_users_by_genre
from playmill.plans import genres, metadata
from playmill.queries.inputs import entities_of
from playmill.scratch import checkpoint, new_scratch_path
from playmill.session import run_concurrently
from playmill.sources.tables import read_parquet, read_table, table_path

RUN_DATE = date(2026, 1, 15)


def _materialize_entities(spark: SparkSession, data_dir: str) -> str:
    output_dir = new_scratch_path(spark, "catalogue")
    refresh.extract_catalogue(spark, table_path(data_dir, "metadata_lines"), output_dir)
    return output_dir


def _materialize_enriched_listens(spark: SparkSession, data_dir: str) -> str:
    work_dir = _materialize_entities(spark, data_dir)
    refresh.join_catalogue(
        spark, work_dir, work_dir, listens=table_path(data_dir, "listens")
    )
    return work_dir


def extract_metadata_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the current artists, release groups, releases and recordings from the catalogue dumps."""
    return refresh.read_entities(spark, _materialize_entities(spark, data_dir))


def enrich_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to its recording, release, release group and artist."""
    return read_parquet(
        spark, f"{_materialize_enriched_listens(spark, data_dir)}/joined"
    )


def generate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of interaction, user and track ranking features per user and played track."""
    work_dir = _materialize_enriched_listens(spark, data_dir)
    refresh.derive_features(spark, work_dir, work_dir)
    return read_parquet(spark, f"{work_dir}/pair_features")


def dated_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh for 2026-01-15 and return the row and link counts of each output dataset."""
    metadata_path = table_path(data_dir, "metadata_lines")
    store_path = table_path(data_dir, "store_objects")
    return refresh.refresh(
        spark, metadata_path, store_path, new_scratch_path(spark, "refresh"), RUN_DATE
    )


def hierarchy_listen_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, listeners and listening time for each recording, release, release group and artist."""
    return metadata.aggregate_entity_listens(
        read_table(spark, data_dir, "listens"), entities_of(spark, data_dir)
    )


def match_tracks_to_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match played tracks that have no recording id to the catalogue by normalised artist and title."""
    return metadata.match_unlinked_tracks(
        read_table(spark, data_dir, "listens"), entities_of(spark, data_dir)
    )


def content_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's ten nearest neighbours by genre TF-IDF similarity."""
    return genres.find_similar_artists(
        metadata.get_latest_entities(read_table(spark, data_dir, "metadata_lines"))
    )


def approx_similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each artist's ten nearest neighbours by genre, using hashing to avoid exhaustive comparisons."""
    return genres.find_approximate_similar_artists(
        metadata.get_latest_entities(read_table(spark, data_dir, "metadata_lines"))
    )


def album_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed albums per user, training on the plays before the final week."""
    work_dir = _materialize_enriched_listens(spark, data_dir)
    recommendations.recommend_albums(spark, f"{work_dir}/joined", work_dir)
    return read_parquet(spark, f"{work_dir}/album_recommendations")


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed artists per user by genre similarity, each with the played artist that explains it."""
    listens = read_table(spark, data_dir, "listens")
    entities = entities_of(spark, data_dir)
    artist_plays, similar_artists = run_concurrently(
        spark,
        lambda: checkpoint(metadata.count_artist_plays(listens, entities, "user_name")),
        lambda: checkpoint(genres.find_similar_artists(entities)),
    )
    return genres.recommend_artists(artist_plays, similar_artists)


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into at most 24 clusters by genre preference."""
    entities = entities_of(spark, data_dir)
    artist_plays = metadata.count_artist_plays(
        read_table(spark, data_dir, "listens"), entities, "user_name"
    )
    return cluster_users_by_genre(artist_plays, genres.count_artist_terms(entities))
