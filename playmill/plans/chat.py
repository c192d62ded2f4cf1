"""Conversations with the festival assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, sort_array, struct


def build_session_histories(conversations: DataFrame) -> DataFrame:
    """Return one row per conversation, with all its messages ordered by turn."""
    return conversations.groupBy("conv_id").agg(
        count("*").alias("n_messages"),
        sort_array(collect_list(struct("turn", "role", "text"))).alias("messages"),
    )
