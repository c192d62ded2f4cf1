"""Features for ranking models, derived from listens enriched with catalogue metadata."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    lit,
    log2,
    lower,
    min_by,
    struct,
    transform,
    try_divide,
    weekday,
    zeroifnull,
)

from playmill.functions.text import has_text
from playmill.operators.partitioning import join_skewed_aggregate
from playmill.plans.listens import (
    USER_TRACK_KEY,
    merge_play_aggregates,
    play_aggregates,
)
from playmill.plans.matrix import confidence
from playmill.plans.metadata import build_recording_hierarchy
from playmill.scratch import checkpoint

# Plays before this hour (UTC) count as night listening.
NIGHT_END_HOUR = 6


@dataclass(frozen=True)
class Features:
    """User, track and user-track features. Ages are in days before the latest play, for reproducibility."""

    enriched: DataFrame
    entities: DataFrame

    @cached_property
    def _counts(self) -> DataFrame:
        """Base aggregates for all features, computed in a single scan of the listens."""
        listened_at = col("listened_at")
        return checkpoint(
            self.enriched.groupBy(*USER_TRACK_KEY, "recording_mbid", "artist_mbid").agg(
                *play_aggregates(),
                count(listened_at).alias("timed_plays"),
                count_if(weekday(listened_at) >= 5).alias("weekend_plays"),
                count_if(hour(listened_at) < NIGHT_END_HOUR).alias("night_plays"),
            )
        )

    def _days_since(self, timestamp_col: str) -> Column:
        seconds = (
            self._counts.agg(F.max("last_listen")).scalar() - col(timestamp_col)
        ).cast("long")
        return seconds / timedelta(days=1).total_seconds()

    @cached_property
    def _artist_plays(self) -> DataFrame:
        matched = self._counts.dropna(subset="artist_mbid")
        return checkpoint(
            matched.groupBy("user_name", "artist_mbid").agg(
                F.sum("play_count").alias("artist_plays")
            )
        )

    def users(self) -> DataFrame:
        """Compute per-user features for play volume, diversity, listening times and recency."""
        activity = self._counts.groupBy("user_name").agg(
            F.sum("play_count").alias("user_plays"),
            count_distinct("track_key").alias("user_tracks"),
            try_divide(F.sum("weekend_plays"), F.sum("timed_plays")).alias(
                "user_weekend_share"
            ),
            try_divide(F.sum("night_plays"), F.sum("timed_plays")).alias(
                "user_night_share"
            ),
            F.max("last_listen").alias("last_listen"),
        )
        plays = col("artist_plays")
        entropy = greatest(
            log2(F.sum(plays)) - F.sum(plays * log2(plays)) / F.sum(plays), lit(0.0)
        )
        diversity = self._artist_plays.groupBy("user_name").agg(
            count("*").alias("user_artists"), entropy.alias("user_artist_entropy")
        )
        return (
            activity.join(diversity, "user_name", "left")
            .fillna(0, ["user_artists"])
            .withColumn("user_idle_days", self._days_since("last_listen"))
            .drop("last_listen")
        )

    def tracks(self) -> DataFrame:
        """Compute each track's popularity and age, with catalogue metadata from its most often matched recording."""
        popularity = self._counts.groupBy("track_key").agg(
            F.sum("play_count").alias("track_plays"),
            count_distinct("user_name").alias("track_listeners"),
            F.min("first_listen").alias("first_listen"),
        )
        recordings = (
            self._counts.dropna(subset="recording_mbid")
            .groupBy("track_key", "recording_mbid")
            .agg(F.sum("play_count").alias("plays"))
            .groupBy("track_key")
            .agg(
                min_by("recording_mbid", struct(-col("plays"), "recording_mbid")).alias(
                    "recording_mbid"
                )
            )
            .join(build_recording_hierarchy(self.entities), "recording_mbid")
            .select(
                "track_key",
                "recording_mbid",
                "artist_mbid",
                "length_ms",
                "release_year",
            )
        )
        genres = array_distinct(transform(F.filter("genres", has_text), lower))
        artists = (
            self.entities.filter(col("entity") == "artist")
            .select(col("mbid").alias("artist_mbid"), genres.alias("genres"))
            .join(
                self._artist_plays.groupBy("artist_mbid").agg(
                    count("*").alias("artist_listeners")
                ),
                "artist_mbid",
            )
        )
        return (
            popularity.join(
                join_skewed_aggregate(recordings, artists, "artist_mbid", "left"),
                "track_key",
                "left",
            )
            .withColumn("track_age_days", self._days_since("first_listen"))
            .drop("first_listen")
        )

    def pairs(self, user_features: DataFrame, track_features: DataFrame) -> DataFrame:
        """Build one training row per user and track, joining interaction features to the stored features of both."""
        interactions = self._counts.groupBy(USER_TRACK_KEY).agg(
            *merge_play_aggregates()
        )
        pair_features = interactions.select(
            *USER_TRACK_KEY,
            "play_count",
            confidence().alias("confidence"),
            self._days_since("last_listen").alias("idle_days"),
        )
        return (
            pair_features.join(track_features, "track_key")
            .join(self._artist_plays, ["user_name", "artist_mbid"], "left")
            .join(user_features, "user_name")
            .select(
                *pair_features.columns,
                (col("play_count") / col("user_plays")).alias("track_affinity"),
                (zeroifnull("artist_plays") / col("user_plays")).alias(
                    "artist_affinity"
                ),
                *user_features.drop("user_name").columns,
                *track_features.drop("track_key").columns,
            )
        )
