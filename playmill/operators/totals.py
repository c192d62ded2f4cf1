"""Global aggregates, attached as scalar subqueries to avoid a join or a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, struct


def cross_join_totals(df: DataFrame, *totals: DataFrame) -> DataFrame:
    """Add the columns of single-row aggregates to every row of ``df``."""
    for total in totals:
        with_total = df.withColumn(
            "_total", total.select(struct(*total.columns)).scalar()
        )
        df = with_total.select(*df.columns, "_total.*")
    return df


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with the row count of each named table."""
    return cross_join_totals(
        *(df.agg(count("*").alias(name)) for name, df in tables.items())
    )
