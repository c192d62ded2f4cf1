"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

CHAT_TRAINING_TEXTS = r"""
WITH messages AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text FROM conversations
), pieces AS (
    SELECT conv_id, role, text, '<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10) AS piece,
        sha256(length(role) || ':' || role || ':' || text) AS digest,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, digest) AS place
    FROM messages
), placed AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY conv_id ORDER BY place)::BIGINT AS stop FROM pieces
), chats AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(piece, '' ORDER BY place) AS text,
        string_agg(digest, '' ORDER BY place) AS trail,
        coalesce(
            list({'start': stop - length(placed.text) - 11, 'end': stop} ORDER BY place) FILTER (role = 'assistant'), []
        ) AS trained_spans
    FROM placed GROUP BY conv_id
)
SELECT conv_id, n_turns, text, trained_spans FROM chats
WHERE NOT EXISTS (
    SELECT 1 FROM chats longer WHERE longer.n_turns > chats.n_turns AND starts_with(longer.trail, chats.trail)
)
QUALIFY row_number() OVER (PARTITION BY trail ORDER BY conv_id NULLS FIRST) = 1
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT *, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, row_no, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.row_no, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no) WHERE NOT is_item
"""

# The columns of ``quality_verdicts`` that do not depend on the learned rules.
BASE_QUALITY_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS row_no, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS place,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS phrase
    FROM texts
), covered AS (
    SELECT row_no, unnest(range(place, place + 3)) AS word
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1)
), repeats AS (
    SELECT row_no, count(DISTINCT word) AS n_covered FROM covered GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
"""
