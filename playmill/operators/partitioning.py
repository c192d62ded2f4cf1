"""Helpers for partitioning DataFrames and handling data skew."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

# Maximum number of tasks per stage. Above this, multiple blocks share a task.
MAX_TASKS = 50_000
# Shuffles with more than this many vector values in total are split into multiple waves.
_WAVE_VALUES = 512_000_000


def cores(df: DataFrame) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over all shuffle partitions before a fan-out, where sizing by input alone would use too few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan with fewer splits than cores, so that expensive per-row work uses every core."""
    if df.isStreaming or df.rdd.getNumPartitions() >= cores(df):
        return df
    return df.repartition(cores(df))


def hash_to_block(key: Column | str, n_blocks: Column | int) -> Column:
    """Hash a key to a zero-based block id."""
    return pmod(xxhash64(key), lit(n_blocks)).cast("int")


def task_per_block(df: DataFrame, block: str, n_blocks: int) -> DataFrame:
    """Give each block id its own partition. Hash collisions would overload some tasks and leave others idle."""
    # Use at least two partitions: Spark does not assume a single one is small, and would reshuffle it before a cogroup.
    return df.repartitionById(min(max(n_blocks, 2), MAX_TASKS), block)


def waves(df: DataFrame, n_blocks: int, n_values: int, most: int = 8) -> list[range]:
    """Split blocks totalling ``n_values`` values into waves: ranges that are shuffled and released sequentially.

    Waves are sized to use all cores. Each one rescans the input, so their number is capped at ``most``.
    """
    n_waves = max(min(math.ceil(n_values / _WAVE_VALUES), most), 1)
    wave_size = math.ceil(n_blocks / n_waves / cores(df)) * cores(df)
    return [
        range(start, min(start + wave_size, n_blocks))
        for start in range(0, n_blocks, wave_size)
    ]


def partition_wave(df: DataFrame, block: str, wave: range) -> DataFrame:
    """Filter to the blocks in one of the :func:`waves` and partition them with :func:`task_per_block`."""
    return task_per_block(
        df.filter(col(block).between(wave[0], wave[-1])), block, len(wave)
    )


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate grouped by the join key, allowing skewed partitions to be split.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle. The aggregate is
    already partitioned by the join key, so without the rebalance hint all rows for a hot key would go to one task.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def left_join_nullable_key(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Left join on a frequently null key. Rows with a null key bypass the shuffle to avoid skewing one partition."""
    joined_df = left_df.filter(col(key).isNotNull()).join(right_df, key, "left")
    return joined_df.unionByName(
        left_df.filter(col(key).isNull()), allowMissingColumns=True
    )
