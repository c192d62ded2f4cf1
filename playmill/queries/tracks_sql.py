"""DuckDB SQL for the deduplication and catalogue queries.

DuckDB supports neither Unicode word boundaries nor Unicode decomposition. These statements use explicit boundary
patterns and strip accents instead, which matches the library's behaviour for Latin, Cyrillic and kana.
"""

from playmill.queries.listens_sql import PARSED_LISTENS, TRACK_KEY

_WORD_BOUNDARY_PATTERN = r"[^\pL\pN_)\]）]"
# Matches bracketed text that contains a variant tag as a whole word.
_VARIANT_PATTERN = (
    rf"(?i)[(\[（]([^)\]）]*{_WORD_BOUNDARY_PATTERN})?(remix|rmx|live|acoustic|radio.?edit|radio.?version|remaster|remastered|official"
    rf"|video|clip|lyric|version|edit|extended|instrumental|cover|tribute|karaoke)({_WORD_BOUNDARY_PATTERN}[^)\]）]*)?[)\]）]"
)


def _folded(text: str) -> str:
    return (
        rf"trim(regexp_replace(lower(strip_accents({text})), '[^\pL\pN_]+', ' ', 'g'))"
    )


def build_normalize_sql(relation: str) -> str:
    """Return SQL that adds ``artist_norm``, ``title_norm`` and ``norm`` to a relation with a ``track_key``."""
    artist = "CASE WHEN contains(track_key, ' - ') THEN split_part(track_key, ' - ', 1) ELSE '' END"
    artist = rf"regexp_replace({artist}, '(?i)(feat|ft|featuring)($|[^\pL\pN_].*)|[&,].*', '', 'g')"
    title = "CASE WHEN contains(track_key, ' - ') THEN track_key[strpos(track_key, ' - ') + 3:] ELSE track_key END"
    title = rf"regexp_replace({title}, '^[\s\pZ]*\p{{Nd}}{{1,3}}[.\-\s\pZ]+', '')"
    title = rf"regexp_replace({title}, '(^|[^\pL\pN_])(feat|ft|featuring)($|[^\pL\pN_].*)', '\1', 'g')"
    title = f"regexp_replace({title}, '{_VARIANT_PATTERN}', '', 'g')"
    return f"""
    SELECT *, {_folded(artist)} AS artist_norm, {_folded(title)} AS title_norm,
        concat_ws(' - ', nullif(artist_norm, ''), nullif(title_norm, '')) AS norm
    FROM {relation}"""


def _token_sorted_chars_sql(text: str) -> str:
    return f"regexp_extract_all(array_to_string(list_sort(string_split({text}, ' ')), ' '), '.')"


def _lcs_similarity_sql(left: str, right: str) -> str:
    """Return SQL for longest common subsequence similarity (0-100), with one DP row per character of ``left``."""
    matches = f"[[(l = r)::INT FOR r IN {right}] FOR l IN {left}]"
    candidate_lengths = "list_transform(hit, lambda h, j: greatest(above[j], coalesce(above[j - 1], 0) + h))"
    dp_row = f"[list_transform(g, lambda x, j: list_max(g[:j])) FOR g IN [{candidate_lengths}]][1]"
    lcs_length = (
        f"list_reduce({matches}, lambda above, hit: {dp_row}, [0 FOR r IN {right}])[-1]"
    )
    return f"CASE WHEN {left} = {right} THEN 100 ELSE 200 * coalesce({lcs_length}, 0) / (len({left}) + len({right})) END"


def _longest_word_sql(text: str) -> str:
    stop_words = "('this', 'that', 'with', 'have', 'from', 'dans', 'avec')"
    words = f"[w FOR w IN string_split({text}, ' ') IF length(w) >= 4 AND w NOT IN {stop_words}]"
    return f"list_min(list_transform({words}, lambda w, i: {{'size': -length(w), 'place': i, 'word': w}})).word"


# Roman numerals from 1 to 12.
_ROMAN_NUMERALS = (
    "['i', 'ii', 'iii', 'iv', 'v', 'vi', 'vii', 'viii', 'ix', 'x', 'xi', 'xii']"
)
_DEDUP_CTE = rf"""RECURSIVE
keys AS ({build_normalize_sql("track_index")}),
norms AS (
    SELECT norm, min(item_id) AS norm_id, arg_min(title_norm, item_id) AS title,
        CASE WHEN contains(norm, ' - ') THEN string_split(norm, ' - ')
            ELSE [left(norm, length(norm) // 2), norm[length(norm) // 2 + 1:]] END AS sides
    FROM keys GROUP BY norm
),
keyed AS (
    SELECT *, nullif(concat_ws('_', {_longest_word_sql("sides[1]")}, {_longest_word_sql("sides[2]")}), '') AS block_key
    FROM norms
),
blocks AS (
    SELECT *, count(block_key) OVER (PARTITION BY block_key) AS block_size, block_size BETWEEN 2 AND 500 AS compared,
        {_token_sorted_chars_sql("norm")} AS letters, {_token_sorted_chars_sql("title")} AS title_letters,
        len([w FOR w IN string_split(title, ' ') IF length(w) >= 4]) <= 1 AS is_short,
        list_sort(list_distinct(regexp_extract_all(title, '\p{{Nd}}+')
            || [list_position({_ROMAN_NUMERALS}, w)::VARCHAR FOR w IN string_split(title, ' ')])) AS numbers
    FROM keyed
),
scored AS MATERIALIZED (
    SELECT a.norm AS norm_a, b.norm AS norm_b, a.block_key, a.norm_id AS id_a, b.norm_id AS id_b,
        {_lcs_similarity_sql("a.title_letters", "b.title_letters")} AS title_score, {_lcs_similarity_sql("a.letters", "b.letters")} AS full_score,
        a.numbers = b.numbers AS same_numbers, a.is_short OR b.is_short AS short_title
    FROM blocks a JOIN blocks b ON a.block_key = b.block_key AND a.norm < b.norm WHERE a.compared
),
fuzzy AS (SELECT * FROM scored WHERE same_numbers AND title_score >= 88 AND (NOT short_title OR full_score >= 88)),
links AS (SELECT id_a, id_b FROM fuzzy UNION ALL SELECT id_b, id_a FROM fuzzy),
reached(norm_id, other_id) AS (
    SELECT norm_id, norm_id FROM norms UNION SELECT norm_id, id_b FROM reached JOIN links ON other_id = id_a
),
clustered AS (
    SELECT keys.item_id, keys.track_key, norm, canonical_id, oldest.track_key AS canonical_key
    FROM keys JOIN norms USING (norm)
    JOIN (SELECT norm_id, min(other_id) AS canonical_id FROM reached GROUP BY ALL) USING (norm_id)
    JOIN track_index oldest ON oldest.item_id = canonical_id
),
redirects AS (SELECT * EXCLUDE (norm) FROM clustered WHERE item_id <> canonical_id)"""


def extract_artist_sql(key: str) -> str:
    """Return SQL that extracts the artist, the text before a track key's first separator."""
    return f"CASE WHEN contains({key}, ' - ') THEN split_part({key}, ' - ', 1) ELSE 'Unknown' END"


def extract_title_sql(key: str) -> str:
    """Return SQL that extracts the title, the text after a track key's first separator."""
    return f"CASE WHEN contains({key}, ' - ') THEN {key}[strpos({key}, ' - ') + 3:] ELSE {key} END"


_TRIM_PATTERN = r"'^[\s\pZ]+|[\s\pZ]+$'"
_CATALOG_CTE = f"""{_DEDUP_CTE},
entries AS (
    SELECT canonical_id AS item_id, row_number() OVER (ORDER BY canonical_key) - 1 AS catalog_pos,
        canonical_key AS canonical_name,
        regexp_replace({extract_artist_sql("canonical_key")}, {_TRIM_PATTERN}, '', 'g') AS artist,
        regexp_replace({extract_title_sql("canonical_key")}, {_TRIM_PATTERN}, '', 'g') AS title
    FROM (SELECT DISTINCT canonical_id, canonical_key FROM redirects)
)"""

NORMALIZED_KEYS = build_normalize_sql("track_index")

EXACT_REDIRECTS = f"""
SELECT item_id, track_key, norm, min(item_id) OVER w AS canonical_id,
    arg_min(track_key, item_id) OVER w AS canonical_key
FROM ({NORMALIZED_KEYS}) WINDOW w AS (PARTITION BY norm) QUALIFY item_id <> canonical_id
"""

BLOCKS = f"WITH {_DEDUP_CTE} SELECT norm, block_key, block_size, compared FROM blocks"

PAIR_SCORES = f"WITH {_DEDUP_CTE} SELECT norm_a, norm_b, block_key, title_score, full_score, same_numbers FROM scored"

FUZZY_PAIRS = f"WITH {_DEDUP_CTE} SELECT norm_a, norm_b, title_score, full_score, short_title FROM fuzzy"

REDIRECTS = f"WITH {_DEDUP_CTE} SELECT * FROM redirects"

_CLUSTER_ASSIGNMENTS = f"WITH {_DEDUP_CTE} SELECT * FROM clustered"
EXTENDED_INDEX = f"""
WITH at_first AS MATERIALIZED ({_CLUSTER_ASSIGNMENTS}),
added AS MATERIALIZED (
    SELECT (SELECT coalesce(max(item_id), -1) FROM at_first) + row_number() OVER (ORDER BY first_dump, track_key)
        AS item_id, track_key, first_dump
    FROM (SELECT {TRACK_KEY} AS track_key, min(dump_name) AS first_dump FROM ({PARSED_LISTENS}) GROUP BY ALL)
    ANTI JOIN at_first USING (track_key)
),
extended AS MATERIALIZED (SELECT item_id, track_key FROM at_first UNION ALL SELECT item_id, track_key FROM added)
SELECT item_id, at_last.track_key, first_dump, at_last.canonical_id, at_last.canonical_key,
    coalesce(at_last.canonical_id <> at_first.canonical_id, false) AS changed
FROM ({_CLUSTER_ASSIGNMENTS.replace("track_index", "extended")}) at_last
LEFT JOIN at_first USING (item_id) LEFT JOIN added USING (item_id)
"""

CLUSTERS = f"""
WITH {_DEDUP_CTE}
SELECT canonical_id, canonical_key, count(*) AS n_keys, count(DISTINCT norm) AS n_norms,
    row_number() OVER (ORDER BY count(*) DESC, canonical_id) AS size_rank, list(item_id ORDER BY item_id) AS member_ids
FROM clustered GROUP BY canonical_id, canonical_key HAVING count(*) > 1
"""

DEDUP_REPORT = f"""
WITH {_DEDUP_CTE},
sizes AS (
    SELECT (SELECT count(*) FROM keys) AS n_keys, (SELECT count(*) - count(DISTINCT norm) FROM keys) AS n_exact_merges,
        (SELECT count(DISTINCT block_key) FROM blocks WHERE compared) AS n_blocks,
        (SELECT count(DISTINCT block_key) FROM blocks WHERE block_size > 500) AS n_skipped_blocks,
        (SELECT count(*) FROM scored) AS n_comparisons, (SELECT count(*) FROM fuzzy) AS n_fuzzy_pairs,
        (SELECT count(*) FROM redirects) AS n_merged
)
SELECT *, n_keys - n_merged AS n_after, 100 * n_merged / nullif(n_keys, 0) AS reduction_pct FROM sizes
"""

CATALOG = f"WITH {_CATALOG_CTE} SELECT * FROM entries"

CATALOG_PAGES = f"""
WITH {_CATALOG_CTE},
asked AS (
    SELECT request_id, coalesce(page_no, 0) AS page_no, coalesce(max_rows, 48) AS page_size
    FROM api_requests WHERE endpoint = 'catalog_page'
)
SELECT asked.*, (SELECT count(*) FROM entries) AS n_total,
    coalesce(list(item_id ORDER BY catalog_pos) FILTER (item_id IS NOT NULL), []) AS item_ids
FROM asked LEFT JOIN entries ON catalog_pos // greatest(page_size, 1) = page_no
WHERE page_no >= 0 AND page_size BETWEEN 1 AND 200 GROUP BY request_id, page_no, page_size
"""

CATALOG_MATCHES = f"""
WITH {_CATALOG_CTE}
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY catalog_pos))::INT AS rank,
    entries.item_id, canonical_name, artist, title
FROM api_requests JOIN entries ON contains(lower(canonical_name), lower(search_text))
WHERE endpoint = 'catalog_search' AND search_text <> '' AND coalesce(max_rows, 24) <= 100
QUALIFY rank <= coalesce(max_rows, 24)
"""

TRACK_MATCHES = r"""
WITH songs AS (
    SELECT request_id, coalesce(max_rows, 10) AS wanted, min(t.item_id) AS item_id,
        arg_min(track_key, t.item_id) AS track_key,
        regexp_replace(lower(regexp_replace(t.track_key, '[(\[{][^)\]}]*[)\]}]', '', 'g')), '[^a-z0-9]', '', 'g')
            AS loose_key
    FROM api_requests JOIN track_index t ON contains(lower(t.track_key), lower(search_text))
    WHERE endpoint = 'track_search' AND search_text <> '' GROUP BY ALL
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY item_id))::INT AS rank, item_id, track_key,
    loose_key
FROM songs QUALIFY rank <= wanted
"""

ITEM_NAMES = f"""
SELECT item_id, track_key IS NOT NULL AS known, coalesce(track_key, 'Unknown (ID: ' || item_id || ')') AS display_name,
    {extract_artist_sql("display_name")} AS artist, {extract_title_sql("display_name")} AS track
FROM (SELECT item_id FROM api_requests UNION SELECT item_id FROM library_events) LEFT JOIN track_index USING (item_id)
WHERE item_id IS NOT NULL
"""
