"""Incrementally update likes and playlists from the library event stream.

Events can be duplicated, out of order or arbitrarily late, so the current lists are not sufficient state: a late
unlike between two likes makes the second like the effective one. The state holds every event that can still affect
the result. Each batch and each compaction prunes events superseded by a later removal, creation or deletion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmill.plans import library
from playmill.scratch import checkpoint
from playmill.sources.batch_store import BatchStore, TableSpec, hash_bucketer
from playmill.streaming.arrivals import run_foreach_batch


def _build_event_table_spec(
    prune_events: Callable[[DataFrame], DataFrame], *key_columns: str
) -> TableSpec:
    return TableSpec(
        library.EVENTS_SCHEMA,
        lambda events: prune_events(events).distinct(),
        hash_bucketer(*key_columns),
    )


_LIKES_TABLE = _build_event_table_spec(
    library.standing_like_events, "user_name", "item_id"
)
_PLAYLISTS_TABLE = _build_event_table_spec(
    library.standing_playlist_events, "user_name", "playlist_id"
)


def _store(spark: SparkSession, output_dir: str, table_spec: TableSpec) -> BatchStore:
    return BatchStore(spark, output_dir, {"events": table_spec})


def _apply_event_stream(
    events: DataFrame, output_dir: str, table_spec: TableSpec
) -> None:
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        _store(batch_df.sparkSession, output_dir, table_spec).commit(
            batch_id, events=batch_df
        )

    run_foreach_batch(events, output_dir, commit_batch)


def read_likes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the likes as of the last batch committed by :func:`apply_like_stream`."""
    return library.likes(
        checkpoint(_store(spark, output_dir, _LIKES_TABLE).read("events"))
    )


def apply_like_stream(events: DataFrame, output_dir: str) -> DataFrame:
    """Apply a stream of library events to the stored likes and return the updated likes."""
    _apply_event_stream(events, output_dir, _LIKES_TABLE)
    return read_likes(events.sparkSession, output_dir)


def read_playlists(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the active playlists as of the last batch committed by :func:`apply_playlist_stream`."""
    events = checkpoint(_store(spark, output_dir, _PLAYLISTS_TABLE).read("events"))
    return library.get_playlists_with_tracks(events).selectExpr(
        "user_name",
        "playlist_id",
        "playlist_name",
        "created_seq",
        "tracks.item_id item_ids",
    )


def apply_playlist_stream(events: DataFrame, output_dir: str) -> DataFrame:
    """Apply a stream of library events to the stored playlists and return the updated playlists."""
    _apply_event_stream(events, output_dir, _PLAYLISTS_TABLE)
    return read_playlists(events.sparkSession, output_dir)
