"""Queries on play counts and the confidence matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from playmill.jobs import tracks, training
from playmill.operators.totals import cross_join_totals
from playmill.plans import matrix
from playmill.plans.interactions import Interactions
from playmill.queries.inputs import load_interactions, matrix_of, saved_matrix_of
from playmill.scratch import checkpoint, new_scratch_path
from playmill.sources.tables import read_parquet, read_table, table_path


def _materialize_interactions(
    spark: SparkSession, data_dir: str, redirects_path: str | None = None
) -> str:
    output_dir = new_scratch_path(spark, "aggregated")
    training.aggregate(
        spark, table_path(data_dir, "listens"), output_dir, redirects_path
    )
    return output_dir


def aggregate_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per active user and track, with dense ids."""
    return read_parquet(
        spark, f"{_materialize_interactions(spark, data_dir)}/interactions"
    )


def aggregate_deduped_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts per active user and track after deduplicating track spelling variants."""
    dedup_dir = new_scratch_path(spark, "dedup")
    tracks.deduplicate(spark, table_path(data_dir, "track_index"), dedup_dir)
    output_dir = _materialize_interactions(spark, data_dir, f"{dedup_dir}/redirects")
    return read_parquet(spark, f"{output_dir}/interactions").drop("artist_id")


def activity_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count of each user and each track, and whether it meets the activity threshold."""
    return load_interactions(spark, data_dir).activity()


def build_confidence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user-track confidence matrix and return its entries."""
    matrix_dir = new_scratch_path(spark, "matrix")
    training.build_matrix(spark, _materialize_interactions(spark, data_dir), matrix_dir)
    return matrix.PlayMatrix.load(spark, matrix_dir).cells


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix entries, with a random 20% per user held out for testing."""
    matrix_dir = saved_matrix_of(spark, data_dir)
    training.split_matrix(spark, matrix_dir)
    return read_parquet(spark, [f"{matrix_dir}/train", f"{matrix_dir}/test"]).drop(
        "play_count"
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split interactions by time, using the tracks a user first played in the final week as the test set."""
    matrix_dir = new_scratch_path(spark, "matrix")
    training.split_by_time(spark, table_path(data_dir, "listens"), matrix_dir)
    return read_parquet(spark, [f"{matrix_dir}/train", f"{matrix_dir}/test"]).drop(
        "play_count", "confidence"
    )


def interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matrix's shape and sparsity, and the distribution of its play counts and confidence weights."""
    pairs = Interactions(
        read_table(spark, data_dir, "listens"), with_artists=True
    ).pairs()
    cells = checkpoint(pairs.select(*matrix.CELL_KEY, "artist_id", "play_count"))
    shape = matrix.shape(cells, count_distinct("artist_id").alias("n_artists"))
    return cross_join_totals(
        shape, matrix.summarize_weight_distribution(cells, matrix.confidence())
    )


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by distinct track count."""
    return matrix_of(spark, data_dir).most_active_users()


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's listener count, play count and share of the matrix's total confidence."""
    return matrix_of(spark, data_dir).track_popularity()


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's twenty most played tracks."""
    return matrix_of(spark, data_dir).history()
