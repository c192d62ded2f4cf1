"""DuckDB SQL for the model queries that do not depend on learned factors."""

from playmill.queries.interactions_sql import PAIRS_CTE, RANKED_HISTORY

_RESOLVED_REQUESTS_CTE = f"""{PAIRS_CTE},
users AS (SELECT DISTINCT user_id, user_name FROM pairs),
checked AS (
    SELECT *, coalesce(max_rows, usual) AS list_size, endpoint IN ('recommend', 'history') AS needs_user,
        list_size BETWEEN 1 AND most AND NOT (endpoint = 'catalog_page' AND coalesce(page_no, 0) < 0)
            AND NOT (endpoint = 'catalog_search' AND coalesce(search_text, '') = '') AS is_valid,
        CASE WHEN regexp_full_match(user_ref, '[0-9]+') THEN try_cast(user_ref AS BIGINT) END AS number
    FROM api_requests JOIN (
        VALUES ('recommend', 10, 100), ('history', 20, 100), ('similar', 10, 50), ('catalog_search', 24, 100),
            ('catalog_page', 48, 200)
    ) sizes(endpoint, usual, most) USING (endpoint)
),
resolved AS (
    SELECT request_id, endpoint,
        CASE WHEN NOT is_valid THEN 'invalid' WHEN needs_user AND user_id IS NULL THEN 'not_found'
            ELSE 'ok' END AS status,
        list_size, user_id, user_name
    FROM checked LEFT JOIN users ON is_valid AND needs_user AND (user_id = number OR user_name = user_ref)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY user_id IS DISTINCT FROM number) = 1
)"""

RESOLVED_REQUESTS = f"WITH {_RESOLVED_REQUESTS_CTE} SELECT * FROM resolved"

HISTORY_RESPONSES = f"""
WITH {_RESOLVED_REQUESTS_CTE}
SELECT request_id, rank, user_id, track_id, artist, track, confidence_score
FROM resolved JOIN ({RANKED_HISTORY}) USING (user_id) WHERE endpoint = 'history' AND rank <= list_size
"""

SAVED_MODEL_STATS = f"""
WITH {PAIRS_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_items, count(*) AS n_interactions,
    1 - n_interactions / nullif(n_users * n_items, 0) AS sparsity, n_users AS n_user_vectors,
    n_items AS n_item_vectors, 128 AS model_factors, 0.01::DOUBLE AS model_regularization
FROM pairs
"""
