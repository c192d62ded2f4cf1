"""User libraries (likes and playlists), reconstructed from the event log.

Events apply in ``event_seq`` order. Instead of replaying the log row by row, each list's contents are derived
from the last removal and the first subsequent addition of each item. These are max and min aggregates, which
Spark partially aggregates before the shuffle and which are unaffected by duplicate or out-of-order delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import with_group_row_number, with_preceding_aggregates

EVENTS_SCHEMA = """
    event_seq bigint, occurred_at timestamp_ntz, user_name string, event_kind string, playlist_id string,
    playlist_name string, item_id bigint, track struct<artist: string, title: string, canonical_name: string>
"""
_TRACK_ARRAY_TYPE = "array<struct<item_id: bigint, artist: string, title: string, canonical_name: string>>"
DOCUMENT_SCHEMA = f"""
    user_name string, likes {_TRACK_ARRAY_TYPE},
    playlists array<struct<playlist_id: string, playlist_name: string, tracks: {_TRACK_ARRAY_TYPE}>>
"""

LIKE, UNLIKE = "like", "unlike"
CREATE = "create_playlist"
RENAME = "rename_playlist"
DELETE = "delete_playlist"
ADD, REMOVE = "add_track", "remove_track"

_LIKE_KEY = ["user_name", "item_id"]
_PLAYLIST_KEY = ["user_name", "playlist_id"]


def _is_event_kind(*kinds: str) -> Column:
    return col("event_kind").isin(*kinds)


def _event_seq_for_kinds(*kinds: str) -> Column:
    return when(_is_event_kind(*kinds), col("event_seq"))


def _get_events_since_last(
    events: DataFrame, key_columns: list[str], *kinds: str
) -> DataFrame:
    """Return each key's events at or after its last event in ``kinds``, or all its events if none matches."""
    resets = (
        events.filter(_is_event_kind(*kinds))
        .groupBy(key_columns)
        .agg(F.max("event_seq").alias("reset_seq"))
    )
    is_current = col("reset_seq").isNull() | (col("event_seq") >= col("reset_seq"))
    return (
        join_skewed_aggregate(events, resets, key_columns, "left")
        .filter(is_current)
        .select(events.columns)
    )


def _get_first_events(events: DataFrame, key_columns: list[str]) -> DataFrame:
    first_event = min_by(
        struct("event_seq", "occurred_at", "track"), "event_seq"
    ).alias("first")
    return events.groupBy(key_columns).agg(first_event).select(*key_columns, "first.*")


def standing_like_events(events: DataFrame) -> DataFrame:
    """Compact like and unlike events, dropping only those that stay superseded whatever arrives later."""
    return _get_events_since_last(
        events.filter(_is_event_kind(LIKE, UNLIKE) & col("item_id").isNotNull()),
        _LIKE_KEY,
        UNLIKE,
    )


def standing_playlist_events(events: DataFrame) -> DataFrame:
    """Compact playlist events, dropping only those that stay superseded whatever arrives later."""
    playlist_events = events.filter(col("playlist_id").isNotNull()).filter(
        _is_event_kind(CREATE, RENAME, DELETE)
        | (_is_event_kind(ADD, REMOVE) & col("item_id").isNotNull())
    )
    current_events = _get_events_since_last(
        playlist_events, _PLAYLIST_KEY, CREATE, DELETE
    )
    keyed_events = current_events.withColumn(
        "item_id", when(_is_event_kind(ADD, REMOVE), col("item_id"))
    )
    return _get_events_since_last(keyed_events, [*_PLAYLIST_KEY, "item_id"], REMOVE)


def _get_current_likes(events: DataFrame) -> DataFrame:
    return _get_first_events(
        standing_like_events(events).filter(_is_event_kind(LIKE)), _LIKE_KEY
    )


def _get_active_playlists(events: DataFrame) -> DataFrame:
    return (
        events.filter(
            _is_event_kind(CREATE, RENAME, DELETE) & col("playlist_id").isNotNull()
        )
        .groupBy(_PLAYLIST_KEY)
        .agg(
            max_by("playlist_name", _event_seq_for_kinds(CREATE, RENAME)).alias(
                "playlist_name"
            ),
            F.max(_event_seq_for_kinds(CREATE)).alias("created_seq"),
            max_by("occurred_at", _event_seq_for_kinds(CREATE)).alias("created_at"),
            F.max(_event_seq_for_kinds(CREATE, DELETE)).alias("decided_seq"),
        )
        .filter(col("created_seq") == col("decided_seq"))
        .drop("decided_seq")
    )


def _get_playlist_entries(events: DataFrame) -> DataFrame:
    entry_key = [*_PLAYLIST_KEY, "item_id"]
    track_events = events.filter(
        _is_event_kind(ADD, REMOVE) & col("item_id").isNotNull()
    )
    active_playlists = _get_active_playlists(events).select(
        *_PLAYLIST_KEY, "created_seq"
    )
    add_events = join_skewed_aggregate(
        _get_events_since_last(track_events, entry_key, REMOVE).filter(
            _is_event_kind(ADD)
        ),
        active_playlists,
        _PLAYLIST_KEY,
    )
    return _get_first_events(
        add_events.filter(col("event_seq") > col("created_seq")), entry_key
    )


def likes(events: DataFrame) -> DataFrame:
    """Return each user's liked items, numbered in the order they were liked."""
    return with_group_row_number(
        _get_current_likes(events), "like_pos", ["user_name"], ["event_seq"]
    ).selectExpr(
        *_LIKE_KEY, "like_pos", "event_seq liked_seq", "occurred_at liked_at", "track.*"
    )


def playlists(events: DataFrame) -> DataFrame:
    """Return each user's active playlists with their current names, numbered in creation order."""
    numbered = with_group_row_number(
        _get_active_playlists(events), "playlist_pos", ["user_name"], ["created_seq"]
    )
    return numbered.select(
        *_PLAYLIST_KEY, "playlist_name", "playlist_pos", "created_seq", "created_at"
    )


def get_playlist_tracks(events: DataFrame) -> DataFrame:
    """Return the tracks of each active playlist, numbered in the order they were added."""
    return with_group_row_number(
        _get_playlist_entries(events), "track_pos", _PLAYLIST_KEY, ["event_seq"]
    ).selectExpr(
        *_PLAYLIST_KEY,
        "item_id",
        "track_pos",
        "event_seq added_seq",
        "track.artist",
        "track.title",
    )


def _collect_ordered(order_column: str, *fields: str) -> Column:
    return sort_array(
        collect_list(struct(order_column, struct(*fields).alias("member")))
    )["member"]


def get_playlists_with_tracks(events: DataFrame) -> DataFrame:
    """Return one row per active playlist, with an ordered ``tracks`` array."""
    track_lists = (
        _get_playlist_entries(events)
        .groupBy(_PLAYLIST_KEY)
        .agg(_collect_ordered("event_seq", "item_id", "track.*").alias("tracks"))
    )
    joined = _get_active_playlists(events).join(track_lists, _PLAYLIST_KEY, "left")
    return joined.withColumn("tracks", coalesce("tracks", array()))


def build_user_documents(events: DataFrame) -> DataFrame:
    """Build one document per user in the event log, with ordered ``likes`` and ``playlists`` arrays."""
    user_likes = (
        _get_current_likes(events)
        .groupBy("user_name")
        .agg(_collect_ordered("event_seq", "item_id", "track.*").alias("likes"))
    )
    user_playlists = (
        get_playlists_with_tracks(events)
        .groupBy("user_name")
        .agg(
            _collect_ordered(
                "created_seq", "playlist_id", "playlist_name", "tracks"
            ).alias("playlists")
        )
    )
    users = (
        events.select("user_name")
        .distinct()
        .join(user_likes, "user_name", "left")
        .join(user_playlists, "user_name", "left")
    )
    return users.withColumns(
        {name: coalesce(name, array()) for name in ("likes", "playlists")}
    )


def get_not_found_events(events: DataFrame) -> DataFrame:
    """Return events that referenced a playlist that did not exist at the time, with the ``reason``."""
    columns = ["event_seq", "user_name", "event_kind", "playlist_id"]
    deduplicated = (
        events.filter(_is_event_kind(CREATE, RENAME, DELETE, ADD, REMOVE))
        .select(columns)
        .distinct()
    )
    aggregates = {
        "created_seq": (
            F.max,
            when(col("playlist_id").isNotNull(), _event_seq_for_kinds(CREATE)),
        ),
        "deleted_seq": (F.max, _event_seq_for_kinds(DELETE)),
    }
    created_seq = col("created_seq")
    reason = when(created_seq.isNull(), "unknown").when(
        col("deleted_seq") > created_seq, "deleted"
    )
    history = with_preceding_aggregates(
        deduplicated, _PLAYLIST_KEY, ["event_seq"], aggregates
    )
    return history.filter(~_is_event_kind(CREATE) & reason.isNotNull()).select(
        *columns, reason.alias("reason")
    )


def check_likes(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the point-in-time and current like status for each ``is_liked`` request.

    Requests and events are unioned into one timeline per user and item, so the cost for a frequently toggled
    and requested item grows with the sum of its events and requests rather than their product.
    """
    like_requests = requests.filter(col("endpoint") == "is_liked").selectExpr(
        "user_ref user_name", "item_id", "requested_at moment", "request_id"
    )
    changes = (
        events.filter(_is_event_kind(LIKE, UNLIKE) & col("item_id").isNotNull())
        .groupBy(*_LIKE_KEY, col("occurred_at").alias("moment"))
        .agg(
            F.max(struct("event_seq", _is_event_kind(LIKE).alias("liked"))).alias(
                "change"
            )
        )
    )
    # Changes have a null request id, so they sort before requests with the same timestamp.
    timeline = like_requests.unionByName(changes, allowMissingColumns=True)
    as_of_state = with_preceding_aggregates(
        timeline, _LIKE_KEY, ["moment", "request_id"], {"then": (F.max, col("change"))}
    )
    current_state = changes.groupBy(_LIKE_KEY).agg(F.max("change").alias("now"))
    return join_skewed_aggregate(
        as_of_state.dropna(subset="request_id"), current_state, _LIKE_KEY, "left"
    ).select(
        "request_id",
        *(
            coalesce(f"{column}.liked", lit(False)).alias(f"liked_{column}")
            for column in ("then", "now")
        ),
    )
