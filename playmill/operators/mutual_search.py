"""Exact nearest-neighbour self-join over a table of vectors.

Cosine similarity is symmetric, so each pair of blocks is compared in a single tile that covers both directions, and a
block is compared with itself by splitting it in half. Pruning thresholds come from an approximate neighbour graph.
They are close to the final scores, so each tile scores and emits very few pairs. Large tile sets are processed in
waves, so peak disk usage for replicated vectors grows only linearly with the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
)

from playmill.functions.vectors import to_matrix, unit_rows
from playmill.operators.dense_search import DenseSearch
from playmill.operators.neighbor_descent import NeighborDescent
from playmill.operators.partitioning import (
    MAX_TASKS,
    hash_to_block,
    partition_wave,
    waves,
)
from playmill.operators.score_bounds import BoundedTile, ScoredPairs
from playmill.scratch import checkpoint, checkpoint_and_release

# Allows for float32 rounding error in the approximate graph's scores.
_SCORE_TOLERANCE = 1e-6
# Stop splitting at this many vectors, where recomputing the bounds would cost more than it saves.
_MIN_PART_SIZE = 10_000


def find_all_neighbors(items: DataFrame, search: DenseSearch) -> DataFrame:
    """Return the same result as ``search.neighbors(items)`` for a cosine search on a materialized table with integer ids.

    A table or ``shard`` that fits in one block is searched directly, as it is too small to justify building a graph.
    """
    shard_cols = ["shard"] if "shard" in items.columns else []
    shard_sizes = items.groupBy(*shard_cols).agg(
        F.sum(F.size("vector")).alias("n_values")
    )
    large_shards = shard_sizes.filter(col("n_values") > search.block_values).collect()
    if not large_shards:
        return search.neighbors(items)
    if not shard_cols:
        return _search_symmetric_tiles(items, search, large_shards[0].n_values)
    shard_results = (
        _search_symmetric_tiles(
            items.filter(col("shard") == key).drop("shard"), search, size
        )
        for key, size in large_shards
    )
    small_shard_items = items.filter(
        ~col("shard").isin([key for key, _ in large_shards])
    )
    return reduce(DataFrame.union, shard_results, search.neighbors(small_shard_items))


def _search_symmetric_tiles(
    items: DataFrame, search: DenseSearch, n_values: int
) -> DataFrame:
    n_blocks = math.ceil(n_values / search.block_values)
    graph = NeighborDescent(search.k).neighbors(items)
    thresholds = (
        graph.filter(col("rank") == search.k)
        .select("query_id", col("score") - _SCORE_TOLERANCE)
        .toDF("item_id", "floor")
    )
    max_block = greatest("block", "partner").cast("long")
    min_block = least("block", "partner")
    n_tiles = n_blocks * (n_blocks + 1) // 2
    # Every wave scans all blocks, so give it at least as many tiles as there are blocks.
    task_waves = waves(
        items, min(n_tiles, MAX_TASKS), n_values * n_blocks, most=n_tiles // n_blocks
    )
    items_with_thresholds = items.join(thresholds, "item_id", "left")
    tiles = (
        (
            items_with_thresholds
            if len(task_waves) == 1
            else checkpoint(items_with_thresholds)
        )
        .withColumn("block", hash_to_block("item_id", n_blocks))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumn("tile", shiftright(max_block * (max_block + 1), 1) + min_block)
        .withColumn("task", (col("tile") % MAX_TASKS).cast("int"))
    )
    pair_search = BlockPairSearch(search.k, search.decimals, search.scored_pairs)

    def search_wave(wave: range) -> DataFrame:
        candidates = (
            partition_wave(tiles, "task", wave)
            .groupBy("task", "tile")
            .applyInArrow(
                lambda tile: _search_tile(tile, pair_search),
                "query_id long, item_id long, score double",
            )
        )
        return search.ranked(candidates)

    wave_results = [search_wave(wave) for wave in task_waves]
    return (
        wave_results[0]
        if len(wave_results) == 1
        else search.ranked(
            reduce(DataFrame.union, map(checkpoint_and_release, wave_results))
        )
    )


class ItemBlock(NamedTuple):
    """Items sorted by ``ids``, with their unit ``vectors`` and score thresholds (``floors``)."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> ItemBlock:
        items = items.sort_by("item_id")
        thresholds = items["floor"].fill_null(-np.inf).to_numpy()
        return cls(
            items["item_id"].to_numpy(),
            unit_rows(to_matrix(items["vector"])),
            thresholds,
        )

    def halves(self) -> list[ItemBlock]:
        return [
            ItemBlock(*columns)
            for columns in zip(*(np.array_split(column, 2) for column in self))
        ]

    def named(self, pairs: ScoredPairs, other: ItemBlock) -> ScoredPairs:
        """Map pairs of row indices in this block and ``other`` to pairs of item ids."""
        return ScoredPairs(
            self.ids[pairs.query], other.ids[pairs.item], pairs.score.clip(-1, 1)
        )


class BlockPairSearch(NamedTuple):
    """Finds candidate id pairs that include each item's top ``k`` matches at or above its score threshold."""

    k: int
    decimals: int
    scored_pairs: Accumulator | None = None
    smallest_part: int = _MIN_PART_SIZE

    def between(self, left: ItemBlock, right: ItemBlock) -> Iterator[ScoredPairs]:
        forward, backward = self._tile(left, right, np.empty(0, np.int64)).mutual_best(
            left.floors, right.floors
        )
        yield from (left.named(forward, right), right.named(backward, left))

    def within(self, block: ItemBlock) -> Iterator[ScoredPairs]:
        """Search a block by splitting it recursively. Only the base case evaluates each pair in both directions."""
        if (size := len(block.ids)) <= self.smallest_part:
            yield block.named(
                self._tile(block, block, np.arange(size) * (size + 1)).best(
                    block.floors
                ),
                block,
            )
            return
        left, right = block.halves()
        yield from (*self.between(left, right), *self.within(left), *self.within(right))

    def _tile(
        self, left: ItemBlock, right: ItemBlock, barred: np.ndarray
    ) -> BoundedTile:
        return BoundedTile(
            left.vectors,
            right.vectors,
            barred,
            self.k,
            self.decimals,
            self.scored_pairs,
        )


def _search_tile(tile: pa.Table, pair_search: BlockPairSearch) -> pa.Table:
    block_ids = {tile[name][0].as_py() for name in ("block", "partner")}
    blocks = [
        tile.filter(pc.equal(tile["block"], block_id)) for block_id in sorted(block_ids)
    ]
    candidates = []
    if all(map(len, blocks)):
        candidates = list(
            (pair_search.within if len(blocks) == 1 else pair_search.between)(
                *map(ItemBlock.of, blocks)
            )
        )
    return pa.table(
        list(ScoredPairs.joined(candidates).best(pair_search.k, pair_search.decimals)),
        names=["query_id", "item_id", "score"],
    )
