"""Interactions: play counts per active user and track, with dense ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from playmill.functions.track_keys import artist_or_unknown
from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import with_row_number
from playmill.operators.totals import cross_join_totals, count_table_rows
from playmill.plans.listens import (
    USER_TRACK_KEY,
    merge_play_aggregates,
    play_aggregates,
    filter_plays,
)
from playmill.scratch import checkpoint
from playmill.session import run_concurrently

MIN_USER_PLAYS = 5
MIN_TRACK_PLAYS = 3

_ID_COLUMNS = {"user_name": "user_id", "track_key": "track_id", "artist": "artist_id"}


@dataclass(frozen=True)
class Interactions:
    """Listens aggregated into user-track pairs, with shared stages computed once.

    Listens are scanned once and aggregated before any join. Track keys are then mapped to canonical keys using
    ``redirects``, if given. Users are filtered by ``min_user_plays``, then tracks by ``min_track_plays`` among
    the remaining users; the user filter is not reapplied. Ids are assigned from 0 in code-point order, so they
    do not depend on partitioning.
    """

    listens: DataFrame
    redirects: DataFrame | None = None
    min_user_plays: int = MIN_USER_PLAYS
    min_track_plays: int = MIN_TRACK_PLAYS
    with_artists: bool = False

    @cached_property
    def _heard(self) -> DataFrame:
        """Play aggregates per user, track key, original key (``spelled``) and, optionally, ``artist``."""
        artist_columns = (
            [artist_or_unknown().alias("artist")] if self.with_artists else []
        )
        counts = (
            filter_plays(self.listens)
            .groupBy(*USER_TRACK_KEY, *artist_columns)
            .agg(*play_aggregates())
        )
        if self.redirects is None:
            return checkpoint(counts).withColumn("spelled", col("track_key"))
        redirected = checkpoint(
            counts.join(
                self.redirects.select("track_key", "canonical_key"), "track_key", "left"
            )
        )
        key_columns = {
            "spelled": col("track_key"),
            "track_key": coalesce("canonical_key", "track_key"),
        }
        return redirected.withColumns(key_columns).drop("canonical_key")

    def _user_plays(self) -> DataFrame:
        return self._heard.groupBy("user_name").agg(
            F.sum("play_count").alias("n_plays")
        )

    def active_users(self) -> DataFrame:
        """Return the names of users who meet ``min_user_plays``, even if all their tracks are filtered out."""
        return (
            self._user_plays()
            .filter(col("n_plays") >= self.min_user_plays)
            .select("user_name")
        )

    @cached_property
    def kept(self) -> DataFrame:
        """Aggregates that meet both thresholds, keyed by name; a pair can have a row per original key and artist."""
        active_user_plays = join_skewed_aggregate(
            self._heard, self.active_users(), "user_name", "left_semi"
        )
        track_plays = active_user_plays.groupBy("track_key").agg(
            F.sum("play_count").alias("n_plays")
        )
        eligible_tracks = track_plays.filter(col("n_plays") >= self.min_track_plays)
        return checkpoint(
            join_skewed_aggregate(
                active_user_plays, eligible_tracks, "track_key", "left_semi"
            ).drop("spelled")
        )

    @cached_property
    def _mappings(self) -> dict[str, DataFrame]:
        filtered = self.kept
        columns = [column for column in _ID_COLUMNS if column in filtered.columns]

        def assign_ids(column: str) -> DataFrame:
            return with_row_number(
                filtered.select(column).distinct(), _ID_COLUMNS[column], [column]
            ).select(_ID_COLUMNS[column], column)

        return dict(
            zip(
                columns,
                run_concurrently(
                    filtered.sparkSession,
                    *(partial(assign_ids, column) for column in columns),
                ),
            )
        )

    @property
    def users(self) -> DataFrame:
        """The mapping from ``user_id`` to ``user_name``."""
        return self._mappings["user_name"]

    @property
    def tracks(self) -> DataFrame:
        """The mapping from ``track_id`` to ``track_key``."""
        return self._mappings["track_key"]

    @property
    def artists(self) -> DataFrame:
        """The mapping from ``artist_id`` to ``artist``; requires ``with_artists``."""
        return self._mappings["artist"]

    def pairs(self) -> DataFrame:
        """Return names, ids and aggregates per pair, plus the minimum ``artist_id`` if ``with_artists`` is set."""
        aggregates = self.kept
        if self.with_artists:
            with_artist_ids = aggregates.join(self.artists, "artist")
            aggregates = with_artist_ids.groupBy(USER_TRACK_KEY).agg(
                F.min("artist_id").alias("artist_id"), *merge_play_aggregates()
            )
        elif self.redirects is not None:
            aggregates = aggregates.groupBy(USER_TRACK_KEY).agg(
                *merge_play_aggregates()
            )
        with_ids = aggregates.join(self.tracks, "track_key").join(
            self.users, "user_name"
        )
        return with_ids.select(
            *USER_TRACK_KEY,
            "user_id",
            "track_id",
            *aggregates.drop(*USER_TRACK_KEY).columns,
        )

    def activity(self) -> DataFrame:
        """Return total plays, qualifying plays and a ``passes`` flag for every user and track before filtering."""
        user_plays = self._user_plays()
        qualifying_plays = when(
            col("n_plays") >= self.min_user_plays, col("play_count")
        ).otherwise(0)
        users = user_plays.select(
            lit("user").alias("side"),
            col("user_name").alias("name"),
            "n_plays",
            col("n_plays").alias("n_counted"),
        )
        tracks = (
            join_skewed_aggregate(self._heard, user_plays, "user_name")
            .groupBy("track_key")
            .agg(F.sum("play_count"), F.sum(qualifying_plays))
            .select(lit("track"), "*")
        )
        threshold = when(col("side") == "user", self.min_user_plays).otherwise(
            self.min_track_plays
        )
        return users.union(tracks).withColumn("passes", col("n_counted") >= threshold)

    def report(self) -> DataFrame:
        """Return a one-row summary of the aggregation.

        Includes the percentage of listens that are plays, track counts before and after redirects, and user and
        track counts after filtering.
        """
        play_stats = self._heard.agg(
            zeroifnull(F.sum("play_count")).alias("n_plays"),
            count_distinct("spelled").alias("n_tracks_heard"),
            count_distinct("track_key").alias("n_tracks_redirected"),
        )
        row_counts = count_table_rows(
            n_listens=self.listens, n_users_kept=self.users, n_tracks_kept=self.tracks
        )
        return cross_join_totals(play_stats, row_counts).withColumn(
            "clean_pct", try_divide(100 * col("n_plays"), "n_listens")
        )
