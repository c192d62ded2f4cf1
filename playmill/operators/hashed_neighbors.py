"""Approximate nearest neighbours by cosine similarity for short sparse vectors, in time linear in the vector count.

Vectors are deduplicated first, so even a vector shared by a third of all ids is searched only once. Distinct vectors
are compared in small candidate groups: one per LSH band and one per feature. The feature groups ensure that every
neighbour list is as long as in an exact search. Each group computes exact similarities and emits only the top matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from playmill.operators.hashed_groups import compute_band_bits, split_large_buckets
from playmill.operators.partitioning import (
    repartition_for_fan_out,
    join_skewed_aggregate,
)
from playmill.operators.ranking import SCORE_DECIMALS, score_sort_key, top_k_per_group
from playmill.operators.score_bounds import ScoredPairs
from playmill.scratch import checkpoint

# Vectors are treated as duplicates if their normalized weights match to this many decimal places.
_TIE_DECIMALS = 12


@dataclass(frozen=True)
class LshNeighborSearch:
    """Approximate ``k``-nearest-neighbour search using ``n_bands`` LSH bands and groups of about ``group_size``.

    The optional ``scored_pairs`` accumulator counts the pairs compared.
    """

    k: int
    n_bands: int = 16
    group_size: int = 64
    seed: int = 42
    scored_pairs: Accumulator | None = None

    def neighbors(self, entries: DataFrame) -> DataFrame:
        """Return ``id, rank, neighbor_id, score`` for unit vectors given as ``id, feature, weight`` rows.

        Neighbours must share a feature. Scores are exact cosine similarities, and ties go to the smaller id.
        """
        entry_struct = struct(
            xxhash64("feature").alias("feature"),
            F.round("weight", _TIE_DECIMALS).alias("weight"),
        )
        vectors_df = checkpoint(
            entries.groupBy("id").agg(
                sort_array(collect_list(entry_struct)).alias("vector")
            )
        )
        # Only the k + 1 smallest ids per distinct vector can appear in a neighbour list. The smallest represents them.
        distinct_df = checkpoint(
            top_k_per_group(vectors_df, self.k + 1, ["vector"], ["id"])
            .groupBy("vector")
            .agg(F.min("id").alias("id"), collect_list("id").alias("members"))
        )

        self_pairs = distinct_df.select(
            "id", col("id").alias("other"), lit(1.0).alias("score")
        )
        candidates = (
            self_pairs.union(self._nearest_classes(distinct_df))
            .join(distinct_df.selectExpr("id other", "members"), "other")
            .select("id", explode("members").alias("neighbor_id"), "score")
        )
        neighbor_lists = (
            top_k_per_group(
                candidates, self.k + 1, ["id"], [score_sort_key().desc(), "neighbor_id"]
            )
            .groupBy("id")
            .agg(
                sort_array(collect_list(struct("rank", "neighbor_id", "score"))).alias(
                    "list"
                )
            )
            .join(distinct_df, "id")
            .select("vector", "list")
        )
        top_k_without_self = F.slice(
            F.filter("list", lambda entry: entry["neighbor_id"] != col("id")), 1, self.k
        )
        exploded_df = join_skewed_aggregate(
            vectors_df, neighbor_lists, "vector"
        ).select("id", posexplode(top_k_without_self).alias("place", "entry"))
        return exploded_df.select(
            "id", (col("place") + 1).alias("rank"), "entry.neighbor_id", "entry.score"
        )

    def _buckets(self, n_vectors: int) -> Column:
        """Return a vector's bucket keys, one per band and one per feature. Hyperplane coefficients come from a hash."""
        n_bits = compute_band_bits(n_vectors, self.group_size)

        def compute_sign_bit(band: Column, bit: Column) -> Column:
            def add_term(acc: Column, entry: Column) -> Column:
                return acc + entry["weight"] * xxhash64(
                    lit(self.seed), band, bit, entry["feature"]
                )

            return aggregate("vector", lit(0.0), add_term) > 0

        def hash_band(band: Column) -> Column:
            return xxhash64(
                band,
                transform(
                    sequence(lit(1), lit(n_bits)),
                    lambda bit: compute_sign_bit(band, bit),
                ),
            )

        return concat(
            transform(sequence(lit(1), lit(self.n_bands)), hash_band),
            col("vector.feature"),
        )

    def _nearest_classes(self, distinct_df: DataFrame) -> DataFrame:
        k = self.k
        scored_pairs = self.scored_pairs
        id_type = dict(distinct_df.dtypes)["id"]
        buckets_df = checkpoint(
            repartition_for_fan_out(distinct_df).select(
                "id", explode(self._buckets(distinct_df.count())).alias("bucket")
            )
        )
        groups = (
            repartition_for_fan_out(
                split_large_buckets(buckets_df, self.group_size).join(
                    distinct_df, "id"
                ),
                "group",
            )
            .groupBy("group")
            .agg(sort_array(collect_list(struct("id", "vector"))).alias("members"))
            .filter(F.size("members") > 1)
        )

        def score_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group_sizes = pc.list_value_length(batch["members"]).to_numpy()
                if scored_pairs is not None:
                    scored_pairs.add(int((group_sizes * (group_sizes - 1)).sum()) // 2)
                ids, vectors = batch["members"].flatten().flatten()
                pairs = ScoredPairs.joined(
                    list(_find_top_k_within_groups(vectors, group_sizes, k))
                )
                columns = [ids.take(pairs.query), ids.take(pairs.item), pairs.score]
                yield pa.record_batch(columns, names=["id", "other", "score"])

        candidates = groups.select("members").mapInArrow(
            score_groups, f"id {id_type}, other {id_type}, score double"
        )
        unique_pairs = candidates.groupBy("id", "other").agg(
            F.max("score").alias("score")
        )
        return top_k_per_group(
            unique_pairs, k, ["id"], [score_sort_key().desc(), "other"]
        ).drop("rank")


def _find_top_k_within_groups(
    vectors: pa.Array, group_sizes: np.ndarray, k: int
) -> Iterator[ScoredPairs]:
    """Yield each vector's ``k`` nearest neighbours within its group, using a dense matrix of only that group's features."""
    features, weights = (field.to_numpy() for field in vectors.flatten().flatten())
    vector_indices = np.repeat(np.arange(len(vectors)), pc.list_value_length(vectors))
    for start, size in zip(np.cumsum(group_sizes) - group_sizes, group_sizes):
        group_slice = slice(*np.searchsorted(vector_indices, [start, start + size]))
        group_features, feature_indices = np.unique(
            features[group_slice], return_inverse=True
        )
        matrix = np.zeros((size, len(group_features)))
        matrix[vector_indices[group_slice] - start, feature_indices] = weights[
            group_slice
        ]
        scores = np.minimum(matrix @ matrix.T, 1) * (1 - np.eye(size))
        row, column = np.nonzero(scores)
        yield ScoredPairs(row + start, column + start, scores[row, column]).best(
            k, SCORE_DECIMALS
        )
