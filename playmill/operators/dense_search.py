"""Exact top-k search over dense vectors.

Queries and items are hash-partitioned into blocks of bounded size. A task multiplies one block of each (a tile) and
emits only the top ``k`` items per query, so the full score matrix is never shuffled, stored or held in memory. Large
numbers of tiles are processed in waves, so peak disk usage for replicated vectors grows only linearly with the input.

Within a tile, score bounds prune most pairs before full scoring (:mod:`playmill.operators.score_bounds`). Items that
span several blocks are also bucketed by L2 norm: a query takes its ``k``-th score from the largest-norm items, and is
then routed only to items whose norm is large enough to reach that score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    try_divide,
    when,
)

from playmill.functions.vectors import (
    null_to_empty_vector,
    to_matrix,
    unit_rows,
    l2_norm,
)
from playmill.operators.cell_runs import CellRanges, search_probed_cells
from playmill.operators.partitioning import (
    MAX_TASKS,
    hash_to_block,
    cores,
    partition_wave,
    waves,
)
from playmill.operators.ranking import SCORE_DECIMALS, score_sort_key, top_k_per_group
from playmill.operators.score_bounds import BoundedTile, ScoredPairs
from playmill.scratch import checkpoint, checkpoint_and_release

# Vector elements per block.
BLOCK_VALUES = 8_000_000
# Minimum number of queries that justifies replicating the items to another task.
_MIN_QUERIES = 500
# Beyond this many decimals, floating-point error in a matrix product may give identical vectors different scores.
_NOISE_DECIMALS = 12
# Item norms decrease by this factor from one band to the next; the last band holds all remaining items.
_BAND_RATIO = 1.25
_MAX_BAND = 24


@dataclass(frozen=True)
class _TileLayout:
    """Query and item block counts: a per-shard DataFrame if there is a shard column, otherwise literals.

    Shards may share queries, so ``n_query_blocks`` is the maximum across shards.
    """

    shard: list[str]
    blocks: DataFrame | dict[str, Column]
    n_item_blocks: int
    n_query_blocks: int
    n_tiles: int

    @property
    def n_tasks(self) -> int:
        return min(self.n_tiles, MAX_TASKS)


@dataclass(frozen=True)
class DenseSearch:
    """Finds each query's top ``k`` items by dot product or ``cosine`` similarity.

    Ties go to the smaller item id. With ``level_ties``, scores that agree to nine decimals are tied.
    ``scored_pairs`` is an optional accumulator that counts fully scored pairs. ``item_matrix`` converts a tile's
    item rows to a matrix of vectors.
    """

    k: int
    cosine: bool = False
    level_ties: bool = False
    block_values: int = BLOCK_VALUES
    scored_pairs: Accumulator | None = None
    item_matrix: Callable[[pa.Table], np.ndarray] = lambda items: to_matrix(
        items["vector"]
    )

    @property
    def decimals(self) -> int:
        """The number of decimal places used to compare scores within a tile."""
        return SCORE_DECIMALS if self.level_ties else _NOISE_DECIMALS

    def run(
        self, queries: DataFrame, items: DataFrame, barred: DataFrame | None = None
    ) -> DataFrame:
        """Search ``(item_id, vector)`` for ``(query_id, vector)``; return ``query_id, rank, item_id, score``.

        ``barred`` lists ``(query_id, item_id)`` pairs to exclude from the results. If the inputs have a
        ``shard`` column, a query is scored only against the items in its shard; it may appear in several shards.
        Queries and items are read twice, so pass stored or checkpointed tables.
        """
        layout = self._layout(queries, items)
        if layout.shard or self.cosine or layout.n_item_blocks == 1:
            return self._scan(queries, items, barred, layout)
        return self._by_length(queries, items, barred, layout.n_item_blocks)

    def neighbors(self, items: DataFrame, of: DataFrame | None = None) -> DataFrame:
        """Find the nearest neighbors in ``items`` of every item, or only of those in ``of``, excluding self-matches."""
        queries = (items if of is None else of).withColumn("query_id", col("item_id"))
        return self.run(queries.drop("item_id"), items, barred=queries)

    def visit(
        self, queries: DataFrame, items: DataFrame, barred: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`run`, but search only the items whose ``cell`` is in the query's ``route``, an integer array.

        ``barred`` pairs must include the item's ``cell``. Cells are packed into blocks, so a query is shuffled, and
        emits its top ``k``, once per probed block, regardless of how many cells it probes in that block.
        """
        ranges = CellRanges.of(items, self.block_values)
        query_side = ranges.legs(queries)
        item_side = ranges.placed(items)
        layout = self._layout(query_side, item_side, n_shards=ranges.n_runs)
        return self._scan(
            query_side,
            item_side,
            None if barred is None else ranges.placed(barred),
            layout,
            by_cell=True,
        )

    def _by_length(
        self,
        queries: DataFrame,
        items: DataFrame,
        barred: DataFrame | None,
        n_blocks: int,
    ) -> DataFrame:
        """Search the block of largest-norm items (shard 0), then only the norm bands that can reach the top ``k``."""
        with_norms = checkpoint(
            items.select("item_id", "vector", l2_norm("vector").alias("length"))
        )
        norm_cutoff = with_norms.approxQuantile(
            "length", [1 - 1 / n_blocks], 0.1 / n_blocks
        )[0]

        def get_band(norm: Column) -> Column:
            steps = floor(log(_BAND_RATIO, try_divide(lit(norm_cutoff), norm)))
            return least(steps + 1, lit(_MAX_BAND)).cast("int")

        def route_to_bands(with_thresholds: DataFrame) -> DataFrame:
            min_norm = try_divide(
                col("floor") - 10.0**-self.decimals, l2_norm("vector") * (1 + 1e-9)
            )
            pending_queries = with_thresholds.withColumn(
                "last_band", get_band(min_norm)
            ).filter(col("last_band") > 0)
            return pending_queries.withColumn("route", sequence(lit(1), "last_band"))

        banded = with_norms.withColumn(
            "shard",
            when(col("length") >= norm_cutoff, 0).otherwise(get_band(col("length"))),
        )
        return self._in_two_passes(
            queries.withColumn("route", array(lit(0))), banded, barred, route_to_bands
        )

    def _in_two_passes(
        self,
        queries: DataFrame,
        items: DataFrame,
        barred: DataFrame | None,
        reroute: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Search the shards in each query's ``route``, then those in the second route that ``reroute`` assigns.

        ``reroute`` receives the queries with a ``floor`` threshold: the ``k``-th score, or null with fewer results.
        """
        items = items.withColumnRenamed("shard", "cell")
        if barred is not None:
            barred = checkpoint(
                barred.select("query_id", "item_id").join(
                    items.select("item_id", "cell"), "item_id"
                )
            )

        def run_pass(routed: DataFrame) -> DataFrame:
            return self.visit(checkpoint(routed), items, barred)

        first_pass = checkpoint(run_pass(queries))
        thresholds = first_pass.filter(col("rank") == self.k).selectExpr(
            "query_id", "score floor"
        )
        return self.ranked(
            first_pass.union(
                run_pass(
                    reroute(queries.drop("route").join(thresholds, "query_id", "left"))
                )
            )
        )

    def _scan(
        self,
        queries: DataFrame,
        items: DataFrame,
        barred: DataFrame | None,
        layout: _TileLayout | None = None,
        by_cell: bool = False,
    ) -> DataFrame:
        """Score each query against all items, the items in its shards or, with ``by_cell``, its probed cells."""
        layout = layout or self._layout(queries, items)
        shard_cols = layout.shard
        id_types = dict(queries.dtypes)["query_id"], dict(items.dtypes)["item_id"]

        threshold_cols = ["floor"] if "floor" in queries.columns else []
        route_cols, cell_cols = (["route"], ["cell"]) if by_cell else ([], [])
        null_query_id, null_item_id = (lit(None).cast(id_type) for id_type in id_types)
        query_side = queries.select(
            *shard_cols,
            *threshold_cols,
            *route_cols,
            "query_id",
            "vector",
            null_item_id.alias("item_id"),
        )
        if barred is not None:
            query_side = query_side.unionByName(
                barred.select(*shard_cols, "query_id", "item_id"),
                allowMissingColumns=True,
            )
            query_side = query_side.withColumns(
                {name: null_to_empty_vector(name) for name in ("vector", *route_cols)}
            )
        item_side = items.select(
            *shard_cols,
            *cell_cols,
            null_query_id.alias("query_id"),
            "vector",
            "item_id",
        )

        group_keys = ["task", *shard_cols, "query_block", "item_block"]
        options = (
            self.k,
            self.cosine,
            self.decimals,
            self.item_matrix,
            self.scored_pairs,
            self.block_values,
        )

        def search_wave(wave: range) -> DataFrame:
            left, right = (
                partition_wave(_replicate_to_tiles(side, layout), "task", wave).groupBy(
                    *group_keys
                )
                for side in (query_side, item_side)
            )
            candidates = left.cogroup(right).applyInArrow(
                lambda query_tile, item_tile: _search_tile(
                    query_tile, item_tile, *options
                ),
                "query_id {}, item_id {}, score double".format(*id_types),
            )
            return self.ranked(candidates)

        # Every wave reads all blocks, so give each wave at least as many tiles as there are blocks.
        max_waves = layout.n_tiles // (layout.n_query_blocks + layout.n_item_blocks)
        results = [
            search_wave(wave)
            for wave in waves(
                items, layout.n_tasks, 2 * self.block_values * layout.n_tiles, max_waves
            )
        ]
        return (
            results[0]
            if len(results) == 1
            else self.ranked(
                reduce(DataFrame.union, map(checkpoint_and_release, results))
            )
        )

    def ranked(self, candidates: DataFrame) -> DataFrame:
        """Rank scored pairs and keep the top ``k`` for each query."""
        score = score_sort_key() if self.level_ties else col("score")
        ranked = top_k_per_group(
            candidates, self.k, ["query_id"], [score.desc(), "item_id"]
        )
        return ranked.select("query_id", "rank", "item_id", "score")

    def _layout(
        self, queries: DataFrame, items: DataFrame, n_shards: int = 1
    ) -> _TileLayout:
        """Compute the block counts for each shard, given that ``n_shards`` shards share the available cores."""
        shard_cols = ["shard"] if "shard" in items.columns else []
        sizes = queries.select(*shard_cols, size("vector").alias("asked")).unionByName(
            items.select(*shard_cols, size("vector").alias("offered")),
            allowMissingColumns=True,
        )
        item_blocks = greatest(ceil(F.sum("offered") / self.block_values), lit(1))
        min_query_blocks = ceil(F.sum("asked") / self.block_values)
        # Add query blocks to fill the last wave of tasks, as long as each block still has enough queries.
        cores_per_shard = math.ceil(cores(items) / n_shards)
        full_wave_blocks = floor(
            ceil(min_query_blocks * item_blocks / cores_per_shard)
            * cores_per_shard
            / item_blocks
        )
        query_blocks = greatest(
            min_query_blocks,
            least(full_wave_blocks, floor(F.count("asked") / _MIN_QUERIES)),
            lit(1),
        )
        layout = sizes.groupBy(*shard_cols).agg(
            query_blocks.alias("query_blocks"), item_blocks.alias("item_blocks")
        )
        if not shard_cols:
            counts = layout.first().asDict()
            blocks = {name: lit(count) for name, count in counts.items()}
            return _TileLayout(
                shard_cols,
                blocks,
                counts["item_blocks"],
                counts["query_blocks"],
                math.prod(counts.values()),
            )
        layout = checkpoint(layout)
        n_tiles = col("query_blocks") * col("item_blocks")
        totals = layout.agg(
            F.sum("item_blocks"), F.max("query_blocks"), F.sum(n_tiles)
        ).first()
        return _TileLayout(shard_cols, layout, *(total or 1 for total in totals))


def _replicate_to_tiles(side: DataFrame, layout: _TileLayout) -> DataFrame:
    """Replicate each row to its tiles: on each axis, the block that its id hashes to, or all if the id is null."""
    tiled = (
        side.join(layout.blocks, "shard")
        if layout.shard
        else side.withColumns(layout.blocks)
    )
    for axis in ("query", "item"):
        key = col(f"{axis}_id")
        n_blocks = col(f"{axis}_blocks").cast("int")
        blocks = when(key.isNull(), sequence(lit(0), n_blocks - 1)).otherwise(
            array(hash_to_block(key, n_blocks))
        )
        tiled = tiled.withColumn(f"{axis}_block", explode(blocks))
    tile = col("query_block").cast("long") * col("item_blocks") + col("item_block")
    task = pmod(
        tile + (F.hash("shard") if layout.shard else 0), lit(layout.n_tasks)
    ).cast("int")
    # Re-alias the columns to avoid ambiguous references when both sides of the cogroup derive from one table.
    aliased_cols = (
        col(name).alias(name) for name in (*side.columns, "query_block", "item_block")
    )
    return tiled.select(task.alias("task"), *aliased_cols)


def _search_tile(
    query_tile: pa.Table,
    item_tile: pa.Table,
    k: int,
    cosine: bool,
    decimals: int,
    item_matrix: Callable[[pa.Table], np.ndarray],
    scored_pairs: Accumulator | None,
    block_values: int,
) -> pa.Table:
    queries, items = query_tile.filter(
        pc.is_null(query_tile["item_id"])
    ), item_tile.sort_by("item_id")
    top_k = ScoredPairs.joined([])
    if len(queries) and len(items):
        preprocess = unit_rows if cosine else np.asarray
        query_vectors = preprocess(to_matrix(queries["vector"]))
        excluded = _get_excluded_indices(
            query_tile, queries["query_id"], items["item_id"]
        )
        thresholds = (
            queries["floor"]
            if "floor" in queries.column_names
            else pa.nulls(len(query_vectors), pa.float64())
        )
        thresholds = thresholds.fill_null(-np.inf).to_numpy()
        if "route" in queries.column_names:
            items, batch_size = (
                items.combine_chunks(),
                2 * block_values // max(query_vectors.shape[1], 1) + 1,
            )

            def build_tile(
                query_rows: np.ndarray, item_rows: np.ndarray, tile_excluded: np.ndarray
            ) -> BoundedTile:
                return BoundedTile(
                    query_vectors[query_rows],
                    preprocess(item_matrix(items.take(item_rows))),
                    tile_excluded,
                    k,
                    decimals,
                    scored_pairs,
                )

            cells = items["cell"].to_numpy()
            top_k = search_probed_cells(
                queries["route"],
                cells,
                excluded,
                thresholds,
                build_tile,
                batch_size,
                k,
                decimals,
            )
        else:
            top_k = BoundedTile(
                query_vectors,
                preprocess(item_matrix(items)),
                excluded,
                k,
                decimals,
                scored_pairs,
            ).best(thresholds)
    return pa.table(
        {
            "query_id": queries["query_id"].take(top_k.query),
            "item_id": items["item_id"].take(top_k.item),
            "score": top_k.score.clip(-1, 1) if cosine else top_k.score,
        }
    )


def _get_excluded_indices(
    query_tile: pa.Table, query_ids: pa.ChunkedArray, item_ids: pa.ChunkedArray
) -> np.ndarray:
    """Return the sorted indices of the excluded pairs in a tile's flattened score matrix."""
    rows = pc.index_in(query_tile["query_id"], query_ids).cast(pa.int64())
    flat_indices = pc.add(
        pc.multiply(rows, len(item_ids)), pc.index_in(query_tile["item_id"], item_ids)
    )
    return np.sort(flat_indices.drop_null().to_numpy())
