"""Tests for library state aggregation against a sequential replay of the event log."""

import random
from collections import defaultdict
from types import SimpleNamespace

import pytest

from playmill.jobs.library import export_libraries, read_libraries
from playmill.plans import library
from tests.builders import (
    REQUESTS_SCHEMA,
    at_minute,
    generate_library_events,
    make_requests,
)
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("like_a_cluster")

LIBRARY_LOG = generate_library_events(seed=13)


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(LIBRARY_LOG, library.EVENTS_SCHEMA)


@pytest.fixture(scope="module")
def replayed():
    likes = defaultdict(dict)
    playlists = defaultdict(dict)
    ever_created = set()
    not_found = []
    for seq, timestamp, user, event_type, playlist_id, name, item_id, track in sorted(
        set(LIBRARY_LOG), key=lambda event: event[0]
    ):
        playlist = playlists[user].get(playlist_id)
        if event_type == "like" and item_id is not None:
            likes[user].setdefault(item_id, (seq, timestamp, *(track or [None] * 3)))
        elif event_type == "unlike":
            likes[user].pop(item_id, None)
        elif event_type == "create_playlist" and playlist_id is not None:
            playlists[user].pop(playlist_id, None)
            playlists[user][playlist_id] = SimpleNamespace(
                name=name, created=(seq, timestamp), tracks={}
            )
            ever_created.add((user, playlist_id))
        elif (
            event_type
            in ("rename_playlist", "delete_playlist", "add_track", "remove_track")
            and playlist is None
        ):
            not_found.append(
                (
                    seq,
                    user,
                    event_type,
                    playlist_id,
                    "deleted" if (user, playlist_id) in ever_created else "unknown",
                )
            )
        elif event_type == "rename_playlist":
            playlist.name = name
        elif event_type == "delete_playlist":
            del playlists[user][playlist_id]
        elif event_type == "add_track" and item_id is not None:
            playlist.tracks.setdefault(item_id, (seq, *(track or [None] * 3)[:2]))
        elif event_type == "remove_track":
            playlist.tracks.pop(item_id, None)
    return SimpleNamespace(likes=likes, playlists=playlists, not_found=not_found)


def to_ranked_rows(entries_by_owner):
    return [
        (owner, key, position, value)
        for owner, entries in entries_by_owner.items()
        for position, (key, value) in enumerate(entries.items(), 1)
    ]


def test_likes_match_replay(events, replayed):
    assert_rows_equal(
        library.likes(events),
        [(*prefix, *like) for *prefix, like in to_ranked_rows(replayed.likes)],
    )


def test_playlists_match_replay(events, replayed):
    expected = [
        (user, playlist_id, playlist.name, position, *playlist.created)
        for user, playlist_id, position, playlist in to_ranked_rows(replayed.playlists)
    ]
    assert_rows_equal(library.playlists(events), expected)


def test_playlist_tracks_match_replay(events, replayed):
    tracks_by_playlist = {
        (user, playlist_id): playlist.tracks
        for user, playlist_id, _, playlist in to_ranked_rows(replayed.playlists)
    }
    expected = [
        (*playlist_key, item_id, position, *track_fields)
        for playlist_key, item_id, position, track_fields in to_ranked_rows(
            tracks_by_playlist
        )
    ]
    assert len(expected) > 10
    assert_rows_equal(library.get_playlist_tracks(events), expected)


def test_reports_events_for_unknown_or_deleted_playlists(events, replayed):
    assert_rows_equal(library.get_not_found_events(events), replayed.not_found)


def test_check_likes_returns_point_in_time_and_current_state(spark, events):
    rng = random.Random(14)
    users = ["relay", "ana", "nobody", None]
    item_ids = [0, 1, 2, 99, None]
    lookups = [
        (rng.choice(users), rng.choice(item_ids), at_minute(rng.randrange(-50, 950)))
        for _ in range(400)
    ]
    request_fields = (
        {
            "endpoint": "is_liked",
            "user_ref": user,
            "item_id": item_id,
            "requested_at": timestamp,
        }
        for user, item_id, timestamp in lookups
    )

    def is_liked(user, item_id, as_of):
        matching_events = [
            event
            for event in LIBRARY_LOG
            if (event[2], event[6]) == (user, item_id)
            and event[1] <= as_of
            and item_id is not None
        ]
        return max(
            (
                (event[0], event[3] == "like")
                for event in matching_events
                if event[3] in ("like", "unlike")
            ),
            default=(0, False),
        )[1]

    expected = [
        (request_id, is_liked(*lookup), is_liked(*lookup[:2], at_minute(9999)))
        for request_id, lookup in enumerate(lookups)
    ]
    assert_rows_equal(
        library.check_likes(
            spark.createDataFrame(make_requests(*request_fields), REQUESTS_SCHEMA),
            events,
        ),
        expected,
    )


def test_library_documents_round_trip(spark, events, tmp_path):
    noop_event = spark.createDataFrame(
        [(-1, at_minute(0), "idle", "share", None, None, None, None)],
        library.EVENTS_SCHEMA,
    )
    events.union(noop_event).write.parquet(str(tmp_path / "events"))
    export_libraries(spark, str(tmp_path / "events"), str(tmp_path))
    assert_rows_equal(
        read_libraries(spark, str(tmp_path)),
        [*library.build_user_documents(events).collect(), ("idle", [], [])],
    )
