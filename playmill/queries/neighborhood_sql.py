"""DuckDB SQL for the neighbourhood and baseline queries, using brute-force pairwise comparison."""

from playmill.queries.interactions_sql import PAIRS_CTE, TEMPORAL_SPLIT_CTE

VALID_VECTOR_PREDICATE = """
len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0"""


def rank_by_score(partition_col: str, tiebreak_col: str) -> str:
    """Return SQL for a ``rank`` column ordered by descending score, rounded to nine decimal places."""
    return f"(row_number() OVER (PARTITION BY {partition_col} ORDER BY round(score, 9) DESC, {tiebreak_col}))::INT AS rank"


def _build_neighbors_cte(id_col: str, feature_col: str) -> str:
    return f"""{PAIRS_CTE},
sized AS (SELECT user_id, track_id, count(*) OVER (PARTITION BY {id_col}) AS n FROM pairs),
shared AS (
    SELECT a.{id_col}, b.{id_col} AS neighbor_id, count(*) AS n_shared, count(*) / sqrt(max(a.n * b.n)) AS score
    FROM sized a JOIN sized b ON a.{feature_col} = b.{feature_col} AND a.{id_col} <> b.{id_col} GROUP BY ALL
),
neighbors AS (
    SELECT {id_col}, {rank_by_score(id_col, "neighbor_id")}, neighbor_id, n_shared, score FROM shared QUALIFY rank <= 10
)"""


def _build_top_unheard_sql(candidates_sql: str) -> str:
    return f"""
SELECT user_id, {rank_by_score("user_id", "track_id")}, track_id, n_sources, score
FROM (SELECT user_id, track_id, count(*) AS n_sources, sum(score) AS score FROM ({candidates_sql}) GROUP BY ALL)
ANTI JOIN pairs USING (user_id, track_id) QUALIFY rank <= 10
"""


_BASELINE_CTE = f"""{TEMPORAL_SPLIT_CTE},
train AS (SELECT * FROM timed WHERE split = 'train'),
test AS (SELECT * FROM timed WHERE split = 'test'),
chart AS (SELECT track_id, count(*) AS n_listeners, sum(train_confidence) AS weight FROM train GROUP BY ALL),
lists AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n_listeners DESC, track_id))::INT AS rank,
        track_id, n_listeners
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM timed), chart) ANTI JOIN train USING (user_id, track_id)
    QUALIFY rank <= 20
),
found AS (
    SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank NULLS LAST) AS hit_no
    FROM test LEFT JOIN lists USING (user_id, track_id)
),
counted_hits AS (
    SELECT user_id, k, count(*) AS n_relevant, count(*) FILTER (rank <= k) AS hits,
        coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain, coalesce(sum(hit_no / rank), 0) AS precisions
    FROM found, (VALUES (5), (10), (20)) cutoffs(k) GROUP BY user_id, k
),
metrics AS (
    SELECT user_id, k, n_relevant, hits, hits / k AS precision_at_k, hits / n_relevant AS recall_at_k,
        gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(k, n_relevant))]) AS ndcg_at_k,
        precisions / n_relevant AS average_precision
    FROM counted_hits
)"""

POPULAR_UNHEARD = f"WITH {_BASELINE_CTE} SELECT * FROM lists"

USER_METRICS = f"WITH {_BASELINE_CTE} SELECT * FROM metrics"

METRICS_REPORT = f"""
WITH {_BASELINE_CTE}
SELECT metric, avg(x) AS metric_value, stddev_pop(x) AS std, count(*) AS n_users
FROM (
    SELECT 'precision@' || k AS metric, precision_at_k AS x FROM metrics
    UNION ALL SELECT 'recall@' || k, recall_at_k FROM metrics
    UNION ALL SELECT 'ndcg@' || k, ndcg_at_k FROM metrics
    UNION ALL SELECT 'map', average_precision FROM metrics WHERE k = 20
) GROUP BY metric
"""

COVERAGE_NOVELTY = f"""
WITH {_BASELINE_CTE},
shown AS (
    SELECT count(*) AS n_recommended, (SELECT count(DISTINCT track_id) FROM timed) AS n_total,
        avg(weight) / (SELECT sum(weight) FROM chart) AS avg_popularity
    FROM chart WHERE track_id IN (SELECT track_id FROM lists SEMI JOIN test USING (user_id))
)
SELECT n_recommended, n_total, n_recommended / nullif(n_total, 0) AS coverage, avg_popularity,
    -log2(avg_popularity) AS novelty
FROM shown
"""

TRACK_NEIGHBORS = (
    f"WITH {_build_neighbors_cte('track_id', 'user_id')} SELECT * FROM neighbors"
)

USER_NEIGHBORS = (
    f"WITH {_build_neighbors_cte('user_id', 'track_id')} SELECT * FROM neighbors"
)

ITEM_BASED = f"WITH {_build_neighbors_cte('track_id', 'user_id')}" + _build_top_unheard_sql(
    "SELECT user_id, neighbor_id AS track_id, score FROM pairs JOIN neighbors USING (track_id)"
)

USER_BASED = f"WITH {_build_neighbors_cte('user_id', 'track_id')}" + _build_top_unheard_sql(
    "SELECT neighbors.user_id, track_id, score FROM neighbors JOIN pairs ON neighbor_id = pairs.user_id"
)

EMBEDDING_NEIGHBORS = f"""
WITH usable AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE {VALID_VECTOR_PREDICATE}),
scored AS (
    SELECT a.vec_id, b.vec_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS score
    FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
)
SELECT vec_id, {rank_by_score("vec_id", "neighbor_id")}, neighbor_id, score FROM scored QUALIFY rank <= 10
"""
