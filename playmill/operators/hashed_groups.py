"""Group vectors into small sets of candidate neighbours using sign random projection LSH (Charikar, 2002)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, struct, xxhash64

from playmill.operators.partitioning import hash_to_block, join_skewed_aggregate


def compute_band_bits(n_vectors: int, group_size: int) -> int:
    """Return the bits per band needed for buckets of about ``group_size`` vectors, assuming a uniform distribution."""
    return max(math.ceil(math.log2(max(n_vectors, 1) / group_size)), 1)


def split_large_buckets(buckets_df: DataFrame, group_size: int) -> DataFrame:
    """Map ``id, bucket`` to ``id, group``, salting oversized buckets into groups of about ``group_size``."""
    group_counts = buckets_df.groupBy("bucket").agg(
        ceil(count("*") / group_size).alias("n_groups")
    )
    group_key = xxhash64(
        "bucket", hash_to_block(struct("bucket", "id"), col("n_groups"))
    )
    return join_skewed_aggregate(buckets_df, group_counts, "bucket").select(
        "id", group_key.alias("group")
    )
