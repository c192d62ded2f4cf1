"""Test that corpus queries with a shuffle recover from lost shuffle output, as happens on executor loss."""

import pytest

from playmill.llm import queries
from tests.comparison import assert_rows_equal
from tests.test_lost_shuffles import losing_shuffles

QUERIES = [
    queries.chat_training_texts,
    queries.token_file_contents,
    queries.passage_dedup,
    queries.near_duplicates,
    queries.line_dedup,
    queries.packed_pieces,
]


@pytest.mark.slow
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_result_is_unchanged_by_shuffle_loss(
    spark, small_tables, like_a_cluster, query
):
    expected = query(spark, small_tables).collect()
    with losing_shuffles(spark):
        assert_rows_equal(query(spark, small_tables), expected)
