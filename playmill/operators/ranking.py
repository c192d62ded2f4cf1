"""Ranks, row numbers and running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from playmill.scratch import checkpoint

# Scores that agree to this many decimals are tied, so floating-point summation order does not affect ranks.
SCORE_DECIMALS = 9

# The largest k for which Spark applies a partial window group limit in each task before the shuffle.
_PARTIAL_LIMIT = 1000

SortOrder = Sequence[Column | str]


def score_sort_key(score_col: str = "score") -> Column:
    """Return a rounded sort key that treats nearly equal scores as ties."""
    return rint(col(score_col) * 10.0**SCORE_DECIMALS)


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Keep the first ``k`` rows of each group and add a 1-based ``rank``.

    Each task emits at most ``k`` rows per group, so a skewed group is reduced before the shuffle.
    """
    if k > _PARTIAL_LIMIT:
        numbered = with_group_row_number(df, "rank", group_cols, order_by).filter(
            col("rank") <= k
        )
        return numbered.withColumn("rank", col("rank").cast("int"))
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k)


def global_top_k(df: DataFrame, k: int, order_by: SortOrder) -> DataFrame:
    """Keep the first ``k`` rows of the whole table and add a 1-based ``rank``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def sample_rows(df: DataFrame, n: int, key_col: str, seed: int) -> DataFrame:
    """Sample ``n`` rows at random; the same keys and seed give the same sample under any partitioning."""
    return df.orderBy(xxhash64(lit(seed), key_col), key_col).limit(n)


def with_row_number(
    df: DataFrame, output_col: str, order_by: SortOrder, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order. The result is checkpointed and cheap to reuse.

    Rows are sorted into range partitions, and each partition is offset by the row counts of the preceding ones.
    Only one summary row per partition is collected to the driver.
    """
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = start - first_id
        start += n_rows
    return partitioned.withColumn(
        output_col, col(output_col) + lit(offsets)[col("_range")]
    ).drop("_range")


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add a column for each entry in ``aggregates``, computed over the preceding rows of the same group.

    Each entry pairs ``F.sum``, ``F.min`` or ``F.max`` with its input column; the result is null for a group's
    first row. Rows are range-partitioned by group and sort order, so a skewed group is spread across tasks.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = ["_range", *group_cols]

    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = (
        partitioned.groupBy(*keys)
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .select(
            struct(*keys).alias("_piece"),
            count("*").over(preceding_partitions).alias("_earlier"),
            struct(
                *(
                    agg_fn(col(name)).over(preceding_partitions).alias(name)
                    for name, (agg_fn, _) in aggregates.items()
                )
            ).alias("_carried"),
        )
        .filter(col("_earlier") > 0)
    )

    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs = partitioned.withColumns(
        {
            name: agg_fn(value).over(preceding_rows)
            for name, (agg_fn, value) in aggregates.items()
        }
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined = local_aggs.join(
        broadcast(prefix_aggs), struct(*keys) == col("_piece"), "left"
    )
    return joined.withColumns(
        {
            name: _merge_aggregates(agg_fn, col(name), col("_carried")[name])
            for name, (agg_fn, _) in aggregates.items()
        }
    ).drop("_range", *prefix_aggs.columns)


def _merge_aggregates(
    agg_fn: Callable[[Column], Column], local_agg: Column, prefix_agg: Column
) -> Column:
    if agg_fn is F.sum:
        return coalesce(local_agg + prefix_agg, local_agg, prefix_agg)
    return {F.min: least, F.max: greatest}[agg_fn](local_agg, prefix_agg)


def with_group_row_number(
    df: DataFrame, output_col: str, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add 1-based row numbers within each group, spreading large groups across tasks."""
    counted = with_preceding_aggregates(
        df, group_cols, order_by, {output_col: (F.sum, lit(1))}
    )
    return counted.withColumn(output_col, coalesce(output_col, lit(0)) + 1)
