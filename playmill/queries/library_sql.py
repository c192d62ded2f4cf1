"""DuckDB reference SQL for the library queries."""

_LIBRARY_STATE_CTE = """
log AS (SELECT DISTINCT * FROM library_events),
liked AS (
    SELECT user_name, item_id, row_number() OVER (PARTITION BY user_name ORDER BY event_seq) AS like_pos,
        event_seq AS liked_seq, occurred_at AS liked_at, track.artist, track.title, track.canonical_name
    FROM (
        SELECT * FROM log e WHERE event_kind = 'like' AND item_id IS NOT NULL AND NOT EXISTS (
            FROM log WHERE event_kind = 'unlike' AND user_name = e.user_name AND item_id = e.item_id
                AND event_seq > e.event_seq
        ) QUALIFY row_number() OVER (PARTITION BY user_name, item_id ORDER BY event_seq) = 1
    )
),
live AS (
    SELECT user_name, playlist_id,
        (
            SELECT playlist_name FROM log WHERE event_kind IN ('create_playlist', 'rename_playlist')
                AND user_name = e.user_name AND playlist_id = e.playlist_id ORDER BY event_seq DESC LIMIT 1
        ) AS playlist_name,
        row_number() OVER (PARTITION BY user_name ORDER BY event_seq) AS playlist_pos,
        event_seq AS created_seq, occurred_at AS created_at
    FROM log e WHERE event_kind = 'create_playlist' AND playlist_id IS NOT NULL AND NOT EXISTS (
        FROM log WHERE event_kind IN ('create_playlist', 'delete_playlist') AND user_name = e.user_name
            AND playlist_id = e.playlist_id AND event_seq > e.event_seq
    )
),
listed AS (
    SELECT user_name, playlist_id, item_id,
        row_number() OVER (PARTITION BY user_name, playlist_id ORDER BY event_seq) AS track_pos,
        event_seq AS added_seq, track.artist, track.title
    FROM (
        SELECT e.* FROM log e JOIN live USING (user_name, playlist_id)
        WHERE event_kind = 'add_track' AND item_id IS NOT NULL AND event_seq > created_seq AND NOT EXISTS (
            FROM log WHERE event_kind = 'remove_track' AND user_name = e.user_name AND playlist_id = e.playlist_id
                AND item_id = e.item_id AND event_seq > e.event_seq
        ) QUALIFY row_number() OVER (PARTITION BY user_name, playlist_id, item_id ORDER BY event_seq) = 1
    )
),
filled AS (
    SELECT user_name, playlist_id, playlist_name, created_seq,
        coalesce(list(item_id ORDER BY track_pos) FILTER (item_id IS NOT NULL), []) AS item_ids
    FROM live LEFT JOIN listed USING (user_name, playlist_id) GROUP BY ALL
)"""

LIKES = f"WITH {_LIBRARY_STATE_CTE} SELECT * FROM liked"

PLAYLISTS = f"WITH {_LIBRARY_STATE_CTE} SELECT * FROM live"

PLAYLIST_TRACKS = f"WITH {_LIBRARY_STATE_CTE} SELECT * FROM listed"

LIBRARY_DOCUMENTS = f"""
WITH {_LIBRARY_STATE_CTE}
SELECT user_name,
    (SELECT coalesce(list(item_id ORDER BY like_pos), []) FROM liked WHERE user_name = u.user_name) AS likes,
    (
        SELECT coalesce(list(struct_pack(playlist_id, playlist_name, item_ids) ORDER BY created_seq), [])
        FROM filled WHERE user_name = u.user_name
    ) AS playlists
FROM (SELECT DISTINCT user_name FROM log) u
"""

NOT_FOUND_EVENTS = """
SELECT DISTINCT e.event_seq, e.user_name, e.event_kind, e.playlist_id,
    if(earlier.was_created, 'deleted', 'unknown') AS reason
FROM library_events e
ASOF LEFT JOIN (
    SELECT *, bool_or(event_kind = 'create_playlist') OVER so_far AS was_created
    FROM library_events WHERE event_kind IN ('create_playlist', 'delete_playlist')
    WINDOW so_far AS (PARTITION BY user_name, playlist_id ORDER BY event_seq)
) earlier
    ON e.user_name = earlier.user_name AND e.playlist_id = earlier.playlist_id AND e.event_seq > earlier.event_seq
WHERE e.event_kind IN ('rename_playlist', 'delete_playlist', 'add_track', 'remove_track')
    AND earlier.event_kind IS DISTINCT FROM 'create_playlist'
"""

LIKE_CHECKS = """
SELECT request_id,
    coalesce(arg_max(event_kind, event_seq) FILTER (occurred_at <= requested_at) = 'like', false) AS liked_then,
    coalesce(arg_max(event_kind, event_seq) = 'like', false) AS liked_now
FROM api_requests r
LEFT JOIN library_events e ON user_name = user_ref AND e.item_id = r.item_id AND event_kind IN ('like', 'unlike')
WHERE endpoint = 'is_liked' GROUP BY request_id
"""
