"""Queries on users' likes and playlists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from playmill.jobs import library as jobs
from playmill.plans import library
from playmill.scratch import new_scratch_path
from playmill.sources.tables import read_table, table_path


def current_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's currently liked tracks, in the order they were liked."""
    return library.likes(read_table(spark, data_dir, "library_events"))


def current_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active playlists, in creation order."""
    return library.playlists(read_table(spark, data_dir, "library_events"))


def playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered, deduplicated tracks of each active playlist."""
    return library.get_playlist_tracks(read_table(spark, data_dir, "library_events"))


def playlist_not_found_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return library events referencing a playlist that did not exist at the time of the event."""
    return library.get_not_found_events(read_table(spark, data_dir, "library_events"))


def like_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the like status at request time and the current status for each ``is_liked`` request."""
    return library.check_likes(
        read_table(spark, data_dir, "api_requests"),
        read_table(spark, data_dir, "library_events"),
    )


def library_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exported library document: ordered likes and playlists, with tracks reduced to item ids."""

    def replace_tracks_with_ids(playlist: Column) -> Column:
        return playlist.withField("item_ids", playlist["tracks"]["item_id"]).dropFields(
            "tracks"
        )

    output_dir = new_scratch_path(spark, "libraries")
    jobs.export_libraries(spark, table_path(data_dir, "library_events"), output_dir)
    return jobs.read_libraries(spark, output_dir).select(
        "user_name",
        col("likes.item_id").alias("likes"),
        transform("playlists", replace_tracks_with_ids).alias("playlists"),
    )
