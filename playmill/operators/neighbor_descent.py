"""Build an approximate cosine k-NN graph in near-linear time with NN-Descent (Dong et al., 2011).

A neighbour of a neighbour is likely to be a neighbour too. The graph is initialized from random projection LSH buckets.
Each iteration runs a local join over every vector's forward and reverse neighbours, and updates their neighbour lists
with any better matches. Groups with no new edges are skipped, and the search converges once few lists change.

Each vector belongs to a few dozen groups. Overlapping groups are co-located in the same block, and an iteration
shuffles the vector once to each block that needs it. For hubs, each iteration uses only a sample of reverse neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from playmill.functions.vectors import unpack_matrix, to_matrix, pack_matrix, unit_rows
from playmill.operators.dense_search import DenseSearch
from playmill.operators.hashed_groups import compute_band_bits, split_large_buckets
from playmill.operators.partitioning import hash_to_block, cores, task_per_block
from playmill.operators.ranking import SCORE_DECIMALS, score_sort_key, top_k_per_group
from playmill.operators.score_bounds import ScoredPairs
from playmill.scratch import checkpoint

_GROUPS_PER_BATCH = 256
# Target number of groups per block, and the approximate limit on groups co-located because of a shared member.
_GROUPS_PER_BLOCK = 4096
_RELATED_GROUPS = 256


@dataclass(frozen=True)
class NeighborDescent:
    """Approximate ``k``-nearest-neighbour search for every vector, using NN-Descent.

    Neighbour lists hold ``spare`` extra entries during refinement. The graph is initialized from ``n_bands`` LSH bands
    with groups of about ``group_size``, and converges when the fraction of new edges is at most ``settled_share``.
    The optional ``scored_pairs`` accumulator counts the pairs compared.
    """

    k: int
    spare: int = 6
    n_bands: int = 8
    group_size: int = 48
    settled_share: float = 0.1
    seed: int = 42
    scored_pairs: Accumulator | None = None

    def neighbors(self, items: DataFrame) -> DataFrame:
        """Return ``query_id, rank, item_id, score`` for a materialized table of integer ``item_id`` and ``vector``.

        Incomplete neighbour lists fall back to exact search. Scores are cosine similarities accurate to single
        precision, and ties go to the smaller id.
        """
        n_items = items.count()
        nodes = self._nodes(items, n_items)
        n_blocks = max(math.ceil(n_items / _GROUPS_PER_BLOCK), cores(items))
        buckets_df = nodes.select("id", explode("buckets").alias("bucket"))
        initial_groups = split_large_buckets(buckets_df, self.group_size).selectExpr(
            "*", "true is_new", "`group` kin"
        )
        empty_graph = nodes.selectExpr(
            "id", "id neighbor", "0d score", "false is_new", "0 rank"
        ).limit(0)
        graph = self._improved(empty_graph, initial_groups, nodes, n_blocks)
        iteration = 0
        while (
            graph.agg(avg(col("is_new").cast("int"))).first()[0] or 0
        ) > self.settled_share:
            graph = self._improved(
                graph, self._circles(graph, iteration), nodes, n_blocks
            )
            iteration = iteration + 1

        top_k_df = graph.filter(col("rank") <= self.k).selectExpr(
            "id query_id", "rank", "neighbor item_id", "score"
        )
        complete_ids = top_k_df.filter(col("rank") == self.k).select("query_id")
        incomplete_items = checkpoint(
            items.join(complete_ids.toDF("item_id"), "item_id", "left_anti")
        )
        if incomplete_items.isEmpty():
            return top_k_df
        exact_df = DenseSearch(self.k, cosine=True, level_ties=True).neighbors(
            items, incomplete_items
        )
        return top_k_df.join(complete_ids, "query_id", "left_semi").union(exact_df)

    def _nodes(self, items: DataFrame, n_items: int) -> DataFrame:
        """Normalize each vector and assign it one LSH bucket per band, plus a bucket shared by all vectors."""
        n_bands = self.n_bands
        n_bits = compute_band_bits(n_items, self.group_size)
        seed = self.seed

        @arrow_udf("vector binary, buckets array<long>")
        def normalize_and_hash(vectors: pa.Array) -> pa.Array:
            unit_vectors = unit_rows(to_matrix(vectors))
            hyperplanes = np.random.default_rng(seed).normal(
                size=(unit_vectors.shape[1], n_bands * n_bits)
            )
            signatures = (unit_vectors @ hyperplanes > 0).reshape(
                len(unit_vectors), n_bands, n_bits
            ) @ (1 << np.arange(n_bits))
            buckets = np.column_stack(
                [
                    signatures * n_bands + np.arange(n_bands),
                    np.full(len(unit_vectors), -1),
                ]
            )
            fields = [
                pack_matrix(unit_vectors.astype(np.float32)),
                pa.array(list(buckets)),
            ]
            return pa.StructArray.from_arrays(fields, ["vector", "buckets"])

        nodes = items.select(
            col("item_id").cast("long").alias("id"),
            normalize_and_hash("vector").alias("node"),
        )
        return checkpoint(nodes.select("id", "node.*"))

    def _circles(self, graph: DataFrame, iteration: int) -> DataFrame:
        """Return ``id, group, is_new, kin`` for each group of a vector, its neighbours and sampled reverse neighbours.

        ``kin`` is a co-location key based on the group's MinHash, so groups with more overlap are more likely to share it.
        """
        sample_key = xxhash64(lit(self.seed + iteration), "id", "neighbor")
        incoming_edges = top_k_per_group(
            graph.drop("rank"),
            self.k + self.spare,
            ["neighbor"],
            [desc("is_new"), sample_key],
        )
        edges = graph.select("id", "neighbor", "is_new").union(
            incoming_edges.select("neighbor", "id", "is_new")
        )
        groups = (
            edges.toDF("group", "id", "is_new")
            .groupBy("group")
            .agg(
                collect_set("id").alias("all"),
                collect_set(when(col("is_new"), col("id"))).alias("new"),
            )
        )
        members_with_self = array_append("all", col("group"))
        active_groups = checkpoint(
            groups.filter(F.size("new") > 0).withColumn("all", members_with_self)
        )
        min_hashes = active_groups.select(
            "group", array_min(transform("all", lambda member: xxhash64(member)))
        )
        colocation_keys = split_large_buckets(
            min_hashes.toDF("id", "bucket"), _RELATED_GROUPS
        ).toDF("group", "kin")
        members = active_groups.join(colocation_keys, "group").withColumn(
            "id", explode("all")
        )
        return members.select(
            "id", "group", array_contains("new", col("id")).alias("is_new"), "kin"
        )

    def _improved(
        self, graph: DataFrame, members: DataFrame, nodes: DataFrame, n_blocks: int
    ) -> DataFrame:
        """Run a local join within each group and merge the best candidates into the graph."""
        list_size = self.k + self.spare
        scored_pairs = self.scored_pairs
        neighbor_lists = graph.groupBy("id").agg(
            collect_list("neighbor").alias("known"),
            F.max(when(col("rank") == list_size, col("score"))).alias("floor"),
        )
        padded_neighbors = concat(
            coalesce("known", array()), array_repeat("id", list_size)
        )
        node_states = nodes.join(neighbor_lists, "id", "left").select(
            "id",
            "vector",
            F.slice(padded_neighbors, 1, list_size).alias("known"),
            coalesce("floor", lit(-2)).alias("floor"),
        )
        memberships = members.groupBy(
            hash_to_block("kin", n_blocks).alias("block"), "id"
        ).agg(collect_list(struct("group", "is_new")).alias("seats"))
        blocks = task_per_block(
            memberships.join(node_states, "id"), "block", n_blocks
        ).groupBy("block")

        def score_block(block: pa.Table) -> pa.Table:
            pairs = _deduplicate_pairs(
                ScoredPairs.joined(list(_find_improving_pairs(block, scored_pairs)))
            )
            return pa.table(
                list(pairs.best(list_size, SCORE_DECIMALS)),
                names=["id", "neighbor", "score"],
            )

        candidate_edges = blocks.applyInArrow(
            score_block, "id long, neighbor long, score double"
        )
        existing_edges = graph.select("id", "neighbor", "score", lit(False))
        # Each block emits at most one neighbour list per vector, so one shuffle by id can both deduplicate and rank.
        all_edges = (
            candidate_edges.withColumn("is_new", lit(True))
            .union(existing_edges)
            .repartition("id")
        )
        unique_edges = all_edges.groupBy("id", "neighbor").agg(
            F.max("score").alias("score"), F.min("is_new").alias("is_new")
        )
        return checkpoint(
            top_k_per_group(
                unique_edges, list_size, ["id"], [score_sort_key().desc(), "neighbor"]
            )
        )


def _find_improving_pairs(
    block: pa.Table, scored_pairs: Accumulator | None
) -> Iterator[ScoredPairs]:
    """Yield within-group pairs that are not yet in the query's neighbour list and exceed its score threshold."""
    ids = block["id"].to_numpy()
    thresholds = block["floor"].to_numpy()
    vectors = unpack_matrix(block["vector"])
    neighbor_ids = pc.list_flatten(block["known"]).to_numpy().reshape(len(ids), -1)
    memberships = block["seats"].combine_chunks()
    group_ids, is_new = (
        field.to_numpy(zero_copy_only=False)
        for field in memberships.flatten().flatten()
    )
    node_indices = pc.list_parent_indices(memberships).to_numpy()
    group_order = np.argsort(group_ids)
    group_sizes = np.unique(group_ids, return_counts=True)[1]
    if scored_pairs is not None:
        scored_pairs.add(int((group_sizes * (group_sizes - 1)).sum()) // 2)
    offsets = np.cumsum(group_sizes) - group_sizes
    for size in np.unique(group_sizes):
        same_size_offsets = offsets[group_sizes == size]
        for start in range(0, len(same_size_offsets), _GROUPS_PER_BATCH):
            batch_indices = group_order[
                same_size_offsets[start : start + _GROUPS_PER_BATCH, None]
                + np.arange(size)
            ]
            members = node_indices[batch_indices]
            member_vectors = vectors[members].astype(np.float64)
            scores = member_vectors @ member_vectors.transpose(0, 2, 1)
            is_new_pair = (
                is_new[batch_indices][:, :, None] | is_new[batch_indices][:, None, :]
            ) & ~np.eye(size, dtype=bool)
            group, row, column = np.nonzero(
                is_new_pair
                & (scores > thresholds[members][:, :, None] + 10.0**-SCORE_DECIMALS)
            )
            query_indices = members[group, row]
            candidate_ids = ids[members[group, column]]
            is_new_neighbor = (
                neighbor_ids[query_indices] != candidate_ids[:, None]
            ).all(axis=1)
            yield ScoredPairs(
                ids[query_indices],
                candidate_ids,
                scores[group, row, column].clip(-1, 1),
            ).take(is_new_neighbor)


def _deduplicate_pairs(pairs: ScoredPairs) -> ScoredPairs:
    pairs = pairs.take(np.lexsort((pairs.item, pairs.query)))
    is_first = np.ones(len(pairs.score), bool)
    is_first[1:] = (pairs.query[1:] != pairs.query[:-1]) | (
        pairs.item[1:] != pairs.item[:-1]
    )
    return pairs.take(is_first)
