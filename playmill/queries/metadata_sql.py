"""DuckDB SQL for the catalogue metadata queries."""

from playmill.queries.listens_sql import PLAYS_CTE, TRACK_KEY
from playmill.queries.neighborhood_sql import rank_by_score
from playmill.queries.tracks_sql import build_normalize_sql

_ENRICHED_CTE = f"""{PLAYS_CTE},
entities AS (
    SELECT entity, lower(doc ->> '$.id') AS mbid, doc ->> if(entity = 'artist', '$.name', '$.title') AS name,
        lower(CASE entity WHEN 'release-group' THEN doc ->> '$.artist.id' WHEN 'recording' THEN doc ->> '$.release.id'
            WHEN 'release' THEN doc ->> '$."release-group".id' END) AS parent_mbid,
        try_cast(regexp_extract(doc ->> '$.date', '^[0-9]{{4}}') AS INT) AS release_year,
        CASE WHEN json_type(doc, '$.length') IN ('BIGINT', 'UBIGINT')
            THEN (doc ->> '$.length')::BIGINT END AS length_ms,
        try_cast(doc -> '$.genres' AS VARCHAR[]) AS genres, dump_date
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM metadata_lines)
    WHERE entity IN ('artist', 'release-group', 'release', 'recording') AND mbid <> ''
    QUALIFY row_number() OVER (PARTITION BY entity, mbid ORDER BY dump_date DESC, line_no DESC) = 1
),
chain AS (
    SELECT r.mbid AS recording_mbid, r.name AS recording_title, l.mbid AS release_mbid, l.name AS release_title,
        g.mbid AS group_mbid, g.name AS group_title, a.mbid AS artist_mbid, a.name AS linked_artist_name, r.length_ms
    FROM entities r
    LEFT JOIN entities l ON l.entity = 'release' AND l.mbid = r.parent_mbid
    LEFT JOIN entities g ON g.entity = 'release-group' AND g.mbid = l.parent_mbid
    LEFT JOIN entities a ON a.entity = 'artist' AND a.mbid = g.parent_mbid
    WHERE r.entity = 'recording'
),
enriched AS (
    SELECT user_name, listened_at, track_key, chain.*
    FROM plays LEFT JOIN chain ON chain.recording_mbid = lower(plays.recording_mbid)
)"""

_SIMILAR_ARTISTS_CTE = f"""{_ENRICHED_CTE},
terms AS (
    SELECT mbid, lower(genre) AS term, count(*) AS n
    FROM (SELECT mbid, unnest(genres) AS genre FROM entities WHERE entity = 'artist') WHERE genre <> '' GROUP BY ALL
),
weights AS (
    SELECT *, n * (1 + ln((1 + count(DISTINCT mbid) OVER ()) / (1 + count(*) OVER (PARTITION BY term)))) AS w FROM terms
),
units AS (SELECT mbid, term, w / sqrt(sum(w * w) OVER (PARTITION BY mbid)) AS u FROM weights),
alike AS (
    SELECT artist_mbid, {rank_by_score("artist_mbid", "similar_mbid")}, similar_mbid, score
    FROM (
        SELECT a.mbid AS artist_mbid, b.mbid AS similar_mbid, sum(a.u * b.u) AS score
        FROM units a JOIN units b ON a.term = b.term AND a.mbid <> b.mbid GROUP BY ALL
    ) QUALIFY rank <= 10
)"""

ENTITIES = f"WITH {_ENRICHED_CTE} SELECT * FROM entities"

ENRICHED_LISTENS = f"WITH {_ENRICHED_CTE} SELECT * EXCLUDE (length_ms) FROM enriched"

HIERARCHY_TOTALS = f"""
WITH {_ENRICHED_CTE},
reached AS (
    SELECT user_name, recording_mbid, length_ms AS ms,
        unnest(['recording', 'release', 'release-group', 'artist']) AS entity,
        unnest([recording_mbid, release_mbid, group_mbid, artist_mbid]) AS mbid
    FROM enriched
)
SELECT entity, mbid, name, count(user_name) AS n_plays, count(DISTINCT user_name) AS n_listeners,
    count(DISTINCT recording_mbid) AS n_recordings, coalesce(sum(ms) FILTER (ms > 0), 0)::BIGINT AS listened_ms
FROM entities LEFT JOIN reached USING (entity, mbid) GROUP BY ALL
"""

RECORDING_MATCHES = f"""
WITH {_ENRICHED_CTE},
unlinked AS (
    SELECT {TRACK_KEY} AS track_key, count(*) AS n_listens
    FROM listens WHERE track_name IS NOT NULL AND coalesce(recording_mbid, '') = '' GROUP BY ALL
),
named AS (SELECT recording_mbid AS mbid, linked_artist_name || ' - ' || recording_title AS track_key FROM chain)
SELECT heard.track_key, n_listens, count(mbid) AS n_candidates, if(count(mbid) = 1, min(mbid), NULL) AS recording_mbid
FROM ({build_normalize_sql("unlinked")}) heard LEFT JOIN ({build_normalize_sql("named")}) known ON heard.norm = nullif(known.norm, '')
GROUP BY ALL
"""

SIMILAR_ARTISTS = f"WITH {_SIMILAR_ARTISTS_CTE} SELECT * FROM alike"

ARTIST_RECOMMENDATIONS = f"""
WITH {_SIMILAR_ARTISTS_CTE},
heard AS (SELECT user_name, artist_mbid, count(*) AS n FROM enriched GROUP BY ALL),
votes AS (
    SELECT user_name, artist_mbid AS giver, similar_mbid, ln(1 + n) * score AS vote
    FROM heard JOIN alike USING (artist_mbid)
),
totals AS (
    SELECT user_name, similar_mbid AS artist_mbid, first(giver ORDER BY round(vote, 9) DESC, giver) AS because_mbid,
        sum(vote) AS score
    FROM votes GROUP BY ALL
)
SELECT user_name, {rank_by_score("user_name", "artist_mbid")}, artist_mbid, because_mbid, score
FROM totals ANTI JOIN heard USING (user_name, artist_mbid) QUALIFY rank <= 10
"""
