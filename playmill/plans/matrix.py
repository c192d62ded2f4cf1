"""The sparse user-by-track matrix of confidence weights and its summary statistics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    log1p,
    median,
    try_divide,
)

from playmill.functions.track_keys import extract_artist, extract_title
from playmill.operators.ranking import global_top_k, top_k_per_group
from playmill.plans.interactions import Interactions
from playmill.sources.tables import read_parquet, write_tables

ALPHA = 40.0

CELL_KEY = ["user_id", "track_id"]
CELLS_SCHEMA = "user_id bigint, track_id bigint, play_count bigint, confidence float"
USERS_SCHEMA = "user_id bigint, user_name string"
TRACKS_SCHEMA = "track_id bigint, track_key string"


def confidence(
    play_count: Column | str = "play_count", alpha: Column | float = ALPHA
) -> Column:
    """Return the implicit-feedback confidence weight, which grows logarithmically with the play count."""
    return 1 + alpha * log1p(play_count)


def build_confidence_cells(
    pairs: DataFrame, alpha: float = ALPHA, raw_counts: bool = False
) -> DataFrame:
    """Weight user-track pairs by :func:`confidence`, or by play count if ``raw_counts`` is set."""
    weight = col("play_count") if raw_counts else confidence(alpha=alpha)
    return pairs.select(
        *CELL_KEY, "play_count", weight.cast("float").alias("confidence")
    )


@dataclass(frozen=True)
class PlayMatrix:
    """A sparse matrix stored as non-zero cells, with user and track id mappings that define its shape."""

    cells: DataFrame
    users: DataFrame
    tracks: DataFrame

    @classmethod
    def of(cls, interactions: Interactions) -> PlayMatrix:
        """Build a matrix from interactions using the default confidence weights."""
        return cls(
            build_confidence_cells(interactions.pairs()),
            interactions.users,
            interactions.tracks,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, split: str = "full") -> PlayMatrix:
        """Read the saved ``full`` matrix or, if it has been split, its ``train`` or ``test`` set."""
        return cls(
            read_parquet(spark, f"{folder}/{split}", CELLS_SCHEMA),
            *read_mappings(spark, folder),
        )

    def save(self, folder: str) -> PlayMatrix:
        """Write the matrix and its mappings, and return the saved matrix."""
        return PlayMatrix(
            *write_tables(folder, full=self.cells, users=self.users, tracks=self.tracks)
        )

    def most_active_users(self, n: int = 10) -> DataFrame:
        """Return the top ``n`` users by distinct track count."""
        totals = self.cells.groupBy("user_id").agg(
            count("*").alias("n_tracks"), F.sum("play_count").alias("n_plays")
        )
        top_users = global_top_k(totals, n, [desc("n_tracks"), "user_id"])
        return top_users.join(self.users, "user_id").select(
            "rank", "user_id", "user_name", "n_tracks", "n_plays"
        )

    def track_popularity(self) -> DataFrame:
        """Return each track's listener count, play count and share of total confidence."""
        totals = self.cells.groupBy("track_id").agg(
            count("*").alias("n_listeners"),
            F.sum("play_count").alias("n_plays"),
            F.sum(confidence()).alias("confidence_sum"),
        )
        confidence_share = (
            col("confidence_sum") / self.cells.agg(F.sum(confidence())).scalar()
        )
        return self.tracks.join(totals, "track_id").withColumn(
            "popularity", confidence_share
        )

    def history(self, n: int = 20) -> DataFrame:
        """Return each user's ``n`` most played tracks, with user, artist and track names."""
        top_tracks = top_k_per_group(
            self.cells, n, ["user_id"], [desc("play_count"), "track_id"]
        )
        return (
            top_tracks.join(self.users, "user_id")
            .join(self.tracks, "track_id")
            .select(
                "user_id",
                "rank",
                "user_name",
                "track_id",
                extract_artist("track_key").alias("artist"),
                extract_title("track_key").alias("track"),
                F.round(confidence(), 2).alias("confidence_score"),
            )
        )


def read_mappings(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the user and track id mappings saved with interactions, a matrix or a model."""
    return read_parquet(spark, f"{folder}/users", USERS_SCHEMA), read_parquet(
        spark, f"{folder}/tracks", TRACKS_SCHEMA
    )


def shape(cells: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row with the cell, user and track counts, any ``extra_aggregates``, and the sparsity."""
    counts = cells.agg(
        count("*").alias("n_interactions"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("track_id").alias("n_tracks"),
        *extra_aggregates,
    )
    matrix_size = col("n_users").cast("double") * col("n_tracks")
    return counts.withColumn("sparsity", 1 - try_divide("n_interactions", matrix_size))


def summarize_weight_distribution(cells: DataFrame, weight: Column) -> DataFrame:
    """Return one row of summary statistics for play counts and their weights.

    The medians are exact. Spark computes them with one counter per distinct value, and ``n`` plays produce
    at most ``sqrt(2n)`` distinct play counts.
    """
    return cells.agg(
        avg("play_count").alias("mean_plays"),
        median("play_count").alias("median_plays"),
        F.max("play_count").alias("max_plays"),
        F.min(weight).alias("min_confidence"),
        F.max(weight).alias("max_confidence"),
        avg(weight).alias("mean_confidence"),
        median(weight).alias("median_confidence"),
    )
