"""DuckDB reference SQL for the vector index and chat queries."""

from playmill.queries.neighborhood_sql import VALID_VECTOR_PREDICATE, rank_by_score

_SEARCH_RESULTS_CTE = f"""
indexed AS (
    SELECT *, count(DISTINCT write_seq) OVER (PARTITION BY vector_id) AS n_writes
    FROM festival_vectors WHERE len(embedding) = 512 AND {VALID_VECTOR_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY write_seq DESC) = 1
),
asked AS MATERIALIZED (SELECT * FROM festival_questions WHERE len(embedding) = 512 AND {VALID_VECTOR_PREDICATE}),
scored AS (
    SELECT question_id, vector_id, metadata,
        list_cosine_similarity(asked.embedding::DOUBLE[], indexed.embedding::DOUBLE[]) AS score
    FROM asked, indexed
),
answers AS (
    SELECT question_id, {rank_by_score("question_id", "vector_id")}, vector_id, score,
        metadata.nom, metadata.dates, metadata.lieu, metadata.billetterie, metadata.text AS lineup_text
    FROM scored QUALIFY rank <= 5
)"""

UPSERTED_VECTORS = f"WITH {_SEARCH_RESULTS_CTE} SELECT vector_id, write_seq, n_writes, embedding, metadata FROM indexed"

NEAREST_FESTIVALS = f"WITH {_SEARCH_RESULTS_CTE} SELECT * FROM answers"

LOW_RELEVANCE = f"""
WITH {_SEARCH_RESULTS_CTE}
SELECT question_id, arg_min(score, rank) AS top_score,
    coalesce(bool_or(list_contains(string_split(lower(lineup_text), ', '), lower(artist_name))), false) AS artist_found,
    top_score < 0.3 AND NOT artist_found AS low_relevance
FROM answers JOIN asked USING (question_id) GROUP BY question_id
"""

CHAT_HISTORIES = """
SELECT conv_id, count(*) AS n_messages,
    list(struct_pack(turn, role, text) ORDER BY turn NULLS FIRST, role NULLS FIRST, text NULLS FIRST) AS messages
FROM conversations GROUP BY conv_id
"""
