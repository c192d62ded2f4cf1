"""Split oversized LSH buckets caused by templated texts, using prefix filtering so that no similar pair is lost.

The similarity of two texts is bounded by the weight of their shared shingles. Shingles that occur in the same set of
texts are grouped into one *part*, and each text's parts are sorted rarest first. Two similar texts then have a common
*path*: the sequence of the first parts they share. Each text has few paths, because it can skip only a little weight.
Oversized buckets are re-keyed by path, and oversized paths are extended, for as long as that reduces shuffle volume.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playmill.llm.arrays import lists
from playmill.llm.frames import map_texts, materialize
from playmill.llm.prob_minhash import WeightedShingles
from playmill.operators.partitioning import join_skewed_aggregate

ANY_BAND = -1

# Counting a bucket's shingles only pays off when it has more than this many blocks to pair up.
_OVERSIZED_BUCKET_BLOCKS = 3
_MEMBER_COLUMNS = ["node", "label", "share"]


def _find_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that contain more than one component.

    ``core`` is the largest component, and ``n_core`` and ``n_rest`` are the block counts for it and for the others.
    ``cost`` is the volume of text that pairing those blocks would shuffle.
    """
    core_size = F.max("share")
    rest_size = F.sum("share") - F.max("share")
    return materialize(
        members.groupBy("bucket", "label")
        .agg(F.sum("share").alias("share"))
        .groupBy("bucket")
        .agg(
            F.max(struct("share", "label"))["label"].alias("core"),
            ceil(core_size).alias("n_core"),
            ceil(rest_size).alias("n_rest"),
            (
                (core_size + rest_size) * ceil(rest_size) + rest_size * ceil(core_size)
            ).alias("cost"),
            (ceil(rest_size) > _OVERSIZED_BUCKET_BLOCKS).alias("crowded"),
        )
        .filter(col("n_rest") > 0)
    )


def _sum_column(df: DataFrame, column: Column | str) -> float:
    return df.agg(F.sum(column)).first()[0] or 0.0


def _find_shared_parts(
    nodes: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the ``parts``, rarest first, of each node that shares at least ``threshold`` weight with other components.

    Each part has its own ``weight`` and ``left``, the total weight of that part and all later ones.
    """

    def extract_shingles(texts: pa.Array) -> list[pa.Array]:
        weighted = WeightedShingles(texts, shingle_words)
        entries = pa.StructArray.from_arrays(
            [weighted.shingles.view(np.int64), weighted.weights], ["shingle", "weight"]
        )
        return [lists(weighted.offsets, entries)]

    shingled = map_texts(
        nodes,
        "shingles array<struct<shingle: long, weight: double>>",
        extract_shingles,
        drop=["text"],
    )
    shingles = shingled.select("node", "label", inline("shingles"))
    node_set_key = struct(count("*"), bit_xor(xxhash64("node"))).alias("holders")
    shared = (
        shingles.groupBy("shingle")
        .agg(node_set_key, (F.min("label") < F.max("label")).alias("shared"))
        .filter("shared")
    )
    return materialize(
        join_skewed_aggregate(shingles, shared, "shingle")
        .groupBy("node", "holders")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "left",
            F.sum("weight").over(Window.partitionBy("node").orderBy(desc("holders"))),
        )
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("holders", "weight", "left"))).alias("parts")
        )
        .filter(col("parts")[0]["left"] >= threshold)
    )


def _extend_path(threshold: float) -> Column:
    """Return the valid extensions of a path. A path whose ``gained`` weight meets the threshold may also terminate."""

    def extend(part: Column, index: Column) -> Column:
        path_weight = col("gained") + zeroifnull(part["weight"])
        fields = (
            xxhash64("bucket", part["holders"]).alias("bucket"),
            index.alias("place"),
            path_weight.alias("gained"),
        )
        is_feasible = (index > col("place")) & (
            col("gained") + zeroifnull(part["left"]) >= threshold
        )
        return when(is_feasible, struct(*fields))

    terminal_step = extend(get("parts", -1), col("place") + size("parts") + 1)
    return array_compact(array_append(transform("parts", extend), terminal_step))


def assign_member_blocks(
    members: DataFrame, contents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the members of mixed buckets with their bucket's block counts, splitting oversized buckets.

    Candidate pairs that could reach ``threshold`` still share a bucket after the split.
    """
    buckets = _find_mixed_buckets(members)
    if buckets.filter("crowded").isEmpty():
        return members.join(buckets, "bucket")

    def select_members(oversized: bool) -> DataFrame:
        return members.join(buckets.filter(col("crowded") == oversized), "bucket")

    assigned = select_members(False)
    oversized_members = select_members(True)
    nodes = materialize(oversized_members.select(_MEMBER_COLUMNS).distinct())
    parts = _find_shared_parts(
        nodes.join(contents.select("node", "text"), "node"), shingle_words, threshold
    )
    members = materialize(
        oversized_members.join(parts, "node", "left_semi").select(
            *_MEMBER_COLUMNS, "band", "bucket"
        )
    )
    buckets, paths = _find_mixed_buckets(members), nodes.selectExpr(
        "*", "0L bucket", "-1 place", "0d gained"
    )
    while cost := _sum_column(buckets.filter("crowded"), "cost"):
        extensions = paths.join(parts, "node").withColumn(
            "steps", _extend_path(threshold)
        )
        if _sum_column(extensions, col("share") * size("steps")) >= cost:
            break
        extended_paths = materialize(
            extensions.select(
                *_MEMBER_COLUMNS, lit(ANY_BAND).alias("band"), inline("steps")
            )
        )
        if (
            _sum_column(split_buckets := _find_mixed_buckets(extended_paths), "cost")
            >= 0.9 * cost
        ):
            break
        assigned = assigned.union(select_members(False).select(assigned.columns))
        members, buckets = extended_paths, split_buckets
        paths = select_members(True)
    return assigned.union(members.join(buckets, "bucket").select(assigned.columns))
