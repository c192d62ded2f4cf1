"""DuckDB reference SQL for the listen queries."""

TRACK_KEY = "coalesce(artist_name, 'Unknown') || ' - ' || track_name"
PLAYS_CTE = f"""
plays AS (SELECT *, {TRACK_KEY} AS track_key FROM listens WHERE user_name IS NOT NULL AND track_name IS NOT NULL)"""

_LISTEN_TIME_RANGE = "min(listened_at) AS first_listen, max(listened_at) AS last_listen"
_YEAR_PREDICATE = (
    "listened_at BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31 23:59:59'"
)
_PARSED_CTE = r"""
objects AS (
    SELECT *, string_split(member_path, '/')[-1] AS file_name,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM dump_lines
),
decoded AS (
    SELECT dump_name, member_path, line_no, doc ->> '$.user_name' AS user_name,
        CASE WHEN json_type(doc, '$.listened_at') IN ('BIGINT', 'UBIGINT')
            AND abs(try_cast(doc ->> '$.listened_at' AS HUGEINT)) <= 9223372036
            THEN make_timestamp((doc ->> '$.listened_at')::BIGINT * 1000000) END AS listened_at,
        doc ->> '$.track_metadata.track_name' AS track_name,
        doc ->> '$.track_metadata.artist_name' AS artist_name,
        doc ->> '$.track_metadata.release_name' AS release_name,
        doc ->> '$.track_metadata.additional_info.recording_mbid' AS recording_mbid,
        doc ->> '$.track_metadata.additional_info.release_mbid' AS release_mbid,
        doc ->> '$.track_metadata.additional_info.artist_mbids[0]' AS artist_mbid,
        NOT contains(file_name, '.')
            OR (regexp_matches(file_name, '\.jsonl?$') AND contains(lower(file_name), 'listen')) AS is_listen_file,
        CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank' WHEN doc IS NULL THEN 'malformed'
            WHEN user_name <> '' AND track_name <> '' THEN 'accepted' ELSE 'incomplete' END AS verdict
    FROM objects
),
parsed AS (SELECT * EXCLUDE (is_listen_file, verdict) FROM decoded WHERE is_listen_file AND verdict = 'accepted')"""
_SESSION_EVENTS_CTE = f"""
{PLAYS_CTE},
steps AS (
    SELECT *, lag(track_key) OVER w AS previous_key,
        coalesce(listened_at > lag(listened_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT user_name, listened_at, track_key FROM plays WHERE listened_at IS NOT NULL)
    WINDOW w AS (PARTITION BY user_name ORDER BY listened_at, track_key)
)"""

PARSED_LISTENS = f"WITH {_PARSED_CTE} SELECT * FROM parsed"

DUMP_FILE_REPORT = f"""
WITH {_PARSED_CTE}
SELECT dump_name, member_path, is_listen_file, count(*) AS n_lines,
    count(*) FILTER (verdict = 'blank') AS n_blank, count(*) FILTER (verdict = 'malformed') AS n_malformed,
    count(*) FILTER (verdict = 'incomplete') AS n_incomplete, count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM decoded GROUP BY ALL
"""

MERGED_PLAY_COUNTS = f"""
WITH {_PARSED_CTE}, {PLAYS_CTE}
SELECT user_name, {TRACK_KEY} AS track_key, count(*) AS play_count, count(dump_name) AS new_plays, {_LISTEN_TIME_RANGE}
FROM (SELECT * EXCLUDE (track_key) FROM plays UNION ALL BY NAME SELECT * FROM parsed) GROUP BY ALL
"""

CONSOLIDATED_PLAYS = f"""
WITH {_PARSED_CTE}
SELECT user_name, listened_at, {TRACK_KEY} AS track_key, min(nullif(lower(recording_mbid), '')) AS recording_mbid,
    count(export_file) AS n_export, count(dump_name) AS n_dump
FROM (SELECT * FROM listens UNION ALL BY NAME SELECT * FROM parsed)
WHERE user_name <> '' AND track_name <> '' AND listened_at IS NOT NULL GROUP BY ALL
"""

LISTENS_IN_YEAR = f"SELECT * FROM listens WHERE {_YEAR_PREDICATE}"

YEAR_FILTER_STATS = f"""
SELECT *, n_kept > 0 AS file_kept, (sum(n_kept) OVER ())::BIGINT AS total_rows_kept,
    count(*) FILTER (n_kept > 0) OVER () AS total_files_kept
FROM (SELECT export_file, count(*) AS n_rows, count(*) FILTER ({_YEAR_PREDICATE}) AS n_kept FROM listens GROUP BY ALL)
"""

SAMPLE_PROFILE = rf"""
SELECT export_file, count(*) AS n_rows, {_LISTEN_TIME_RANGE}
FROM listens WHERE regexp_full_match(export_file, '[0-9]\.parquet') GROUP BY ALL
"""

MONTHLY_LISTENS = f"""
SELECT year(listened_at)::INT AS listen_year, month(listened_at)::INT AS listen_month, count(*) AS n_listens,
    count(DISTINCT user_name) AS n_users, {_LISTEN_TIME_RANGE}
FROM listens GROUP BY ALL
"""

LISTEN_SUMMARY = f"""
SELECT count(*) AS n_rows, count(DISTINCT user_name) AS n_users, count(DISTINCT track_name) AS n_track_names,
    count(DISTINCT artist_name) AS n_artists, {_LISTEN_TIME_RANGE}, count(user_name || track_name) AS n_clean,
    100 * n_clean / nullif(n_rows, 0) AS clean_pct
FROM listens
"""

SESSIONS = f"""
WITH {_SESSION_EVENTS_CTE}
SELECT user_name, session_no, min(listened_at) AS started_at, max(listened_at) AS ended_at, count(*) AS n_plays,
    count(DISTINCT track_key) AS n_tracks
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY listened_at, track_key) AS session_no
    FROM steps
) GROUP BY ALL
"""

NEXT_TRACKS = f"""
WITH {_SESSION_EVENTS_CTE},
counts AS (
    SELECT previous_key, track_key AS next_key, count(*) AS n_transitions
    FROM steps WHERE NOT opens AND previous_key <> track_key GROUP BY ALL
)
SELECT previous_key AS track_key,
    (row_number() OVER (PARTITION BY previous_key ORDER BY n_transitions DESC, next_key))::INT AS rank,
    next_key, n_transitions, n_transitions / sum(n_transitions) OVER (PARTITION BY previous_key) AS probability
FROM counts QUALIFY rank <= 10
"""
