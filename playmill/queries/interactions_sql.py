"""DuckDB reference SQL for the interaction queries."""

from playmill.queries.listens_sql import PLAYS_CTE
from playmill.queries.tracks_sql import REDIRECTS, extract_artist_sql, extract_title_sql


def _build_pairs_cte(plays_table: str) -> str:
    return f"""
active AS (SELECT * FROM {plays_table} QUALIFY count(*) OVER (PARTITION BY user_name) >= 5),
popular AS (SELECT * FROM active QUALIFY count(*) OVER (PARTITION BY track_key) >= 3),
kept AS (
    SELECT *, dense_rank() OVER (ORDER BY user_name) - 1 AS user_id,
        dense_rank() OVER (ORDER BY track_key) - 1 AS track_id,
        dense_rank() OVER (ORDER BY coalesce(artist_name, 'Unknown')) - 1 AS artist_no
    FROM popular
),
pairs AS (
    SELECT user_name, track_key, user_id, track_id, min(artist_no) AS artist_id, count(*) AS play_count,
        min(listened_at) AS first_listen, max(listened_at) AS last_listen
    FROM kept GROUP BY ALL
),
cells AS (SELECT *, 1 + 40 * ln(1 + play_count) AS confidence FROM pairs)"""


PAIRS_CTE = f"{PLAYS_CTE}, {_build_pairs_cte('plays')}"
TEMPORAL_SPLIT_CTE = f"""{PAIRS_CTE},
counted AS (
    SELECT user_id, track_id, count(*) AS n,
        count(*) FILTER (listened_at > (SELECT max(listened_at) - INTERVAL 7 DAY FROM kept)) AS test_plays
    FROM kept GROUP BY user_id, track_id
),
timed AS (
    SELECT user_id, track_id, n - test_plays AS train_plays, test_plays, if(train_plays > 0, 'train', 'test') AS split,
        if(train_plays > 0, 1 + 40 * ln(1 + train_plays), NULL) AS train_confidence
    FROM counted
)"""

INTERACTIONS = f"WITH {PAIRS_CTE} SELECT * FROM pairs"

DEDUPED_INTERACTIONS = f"""
WITH {PLAYS_CTE},
redirected AS (
    SELECT plays.* REPLACE (coalesce(canonical_key, track_key) AS track_key)
    FROM plays LEFT JOIN ({REDIRECTS}) USING (track_key)
), {_build_pairs_cte("redirected")}
SELECT * EXCLUDE (artist_id) FROM pairs
"""

ACTIVITY_COUNTS = f"""
WITH {PLAYS_CTE}, marked AS (SELECT *, count(*) OVER (PARTITION BY user_name) >= 5 AS is_active FROM plays)
SELECT 'user' AS side, user_name AS name, count(*) AS n_plays, count(*) AS n_counted, count(*) >= 5 AS passes
FROM marked GROUP BY user_name
UNION ALL
SELECT 'track', track_key, count(*), count(*) FILTER (is_active), count(*) FILTER (is_active) >= 3
FROM marked GROUP BY track_key
"""

CONFIDENCE_CELLS = f"""
WITH {PAIRS_CTE}
SELECT user_id, track_id, play_count, confidence::FLOAT AS confidence FROM cells
"""

TEMPORAL_SPLIT = f"WITH {TEMPORAL_SPLIT_CTE} SELECT * FROM timed"

INTERACTION_STATS = f"""
WITH {PAIRS_CTE}
SELECT count(*) AS n_interactions, count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks,
    count(DISTINCT artist_id) AS n_artists, 1 - n_interactions / nullif(n_users * n_tracks, 0) AS sparsity,
    avg(play_count) AS mean_plays, median(play_count) AS median_plays, max(play_count) AS max_plays,
    min(confidence) AS min_confidence, max(confidence) AS max_confidence, avg(confidence) AS mean_confidence,
    median(confidence) AS median_confidence
FROM cells
"""

MOST_ACTIVE_USERS = f"""
WITH {PAIRS_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS rank, user_id, user_name, count(*) AS n_tracks,
    sum(play_count)::BIGINT AS n_plays
FROM pairs GROUP BY user_id, user_name QUALIFY rank <= 10
"""

TRACK_POPULARITY = f"""
WITH {PAIRS_CTE}
SELECT track_id, track_key, count(*) AS n_listeners, sum(play_count)::BIGINT AS n_plays,
    sum(confidence) AS confidence_sum, sum(confidence) / sum(sum(confidence)) OVER () AS popularity
FROM cells GROUP BY track_id, track_key
"""

RANKED_HISTORY = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC, track_id))::INT AS rank, user_name,
    track_id, {extract_artist_sql("track_key")} AS artist, {extract_title_sql("track_key")} AS track,
    round(confidence, 2) AS confidence_score
FROM cells
"""

USER_HISTORY = f"WITH {PAIRS_CTE} {RANKED_HISTORY} QUALIFY rank <= 20"
