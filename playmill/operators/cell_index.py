"""A persistent inverted file (IVF) index: vectors and PQ codes stored by cell, updated and searched without training.

An entry is one ``version`` of an item in its cell. An updated item may move to another cell, so its old entry is
deleted by a tombstone (an entry without a code) in the old cell. Each cell can therefore be read independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, explode, when

from playmill.functions.vectors import (
    from_matrix,
    unpack_matrix,
    to_matrix,
    pack_matrix,
    unit_rows,
)
from playmill.operators.dense_search import DenseSearch
from playmill.operators.partitioning import MAX_TASKS, hash_to_block, task_per_block
from playmill.operators.quantizer import ProductQuantizer
from playmill.operators.ranking import top_k_per_group
from playmill.scratch import checkpoint

ENTRIES_SCHEMA = (
    "cell int, item_id string, version bigint, code array<tinyint>, vector array<float>"
)

_PROBES_PER_SQRT = 3.5
_SHORTLIST_FACTOR = 8
# Vector elements on each side of a rescoring tile. The tile builds no score matrix, so it can be large.
_RESCORED_VALUES = 32_000_000
_PAIRS_PER_BATCH = 1024


def entries(quantizer: ProductQuantizer, changes: DataFrame) -> DataFrame:
    """Encode ``item_id, version, vector`` rows as index entries. Rows flagged ``withdrawn`` become tombstones."""

    @arrow_udf("cell int, code array<tinyint>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        cells, codes = quantizer.encode(to_matrix(vectors))
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), from_matrix(codes.view(np.int8))], ["cell", "code"]
        )

    encoded = changes.withColumn("encoded", encode_vectors("vector")).select(
        "*", "encoded.*"
    )
    payload_cols = (
        when(~col("withdrawn"), col(name)).alias(name) for name in ("code", "vector")
    )
    return encoded.select("cell", "item_id", "version", *payload_cols)


def latest_entries(stored_entries: DataFrame) -> DataFrame:
    """Return the latest entry for each item in each cell. A tombstone supersedes an entry of the same version."""
    return top_k_per_group(
        stored_entries,
        1,
        ["cell", "item_id"],
        [desc("version"), col("code").isNotNull()],
    ).drop("rank")


def _build_quantized_search(quantizer: ProductQuantizer, k: int) -> DenseSearch:
    """Build a search that shuffles items as PQ codes and decodes them within each tile, one cell at a time."""

    def decode_items(items: pa.Table) -> np.ndarray:
        codes = (
            pc.list_flatten(items["vector"])
            .to_numpy()
            .view(np.uint8)
            .reshape(len(items), -1)
        )
        return quantizer.decode(items["cell"].to_numpy(), codes).astype(np.float64)

    return DenseSearch(k, item_matrix=decode_items)


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index defined by a quantizer and a ``read`` function that loads the entries of the given cells."""

    quantizer: ProductQuantizer
    read: Callable[[Sequence[int]], DataFrame]

    def search(
        self, queries: DataFrame, k: int, visits: int | None = None
    ) -> DataFrame:
        """Return ``query_id, rank, item_id, score`` for a materialized table of ``query_id, vector``.

        Each query probes its ``visits`` nearest cells; the default grows with the square root of the cell count.
        PQ codes select a shortlist, which is rescored by exact cosine similarity using the full vectors.
        Queries with fewer than ``k`` results are retried with four times as many probes.
        """
        quantizer = self.quantizer
        n_cells = len(self.quantizer.centres)
        visits = visits or math.ceil(_PROBES_PER_SQRT * math.sqrt(n_cells))

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            return from_matrix(quantizer.nearest_cells(to_matrix(vectors), visits))

        routed = checkpoint(queries.withColumn("route", find_nearest_cells("vector")))
        stored_entries = self.read(
            [cell for (cell,) in routed.select(explode("route")).distinct().collect()]
        )
        live_entries = checkpoint(
            latest_entries(stored_entries.drop("vector")).filter(
                col("code").isNotNull()
            )
        )
        quantized_search = _build_quantized_search(quantizer, _SHORTLIST_FACTOR * k)
        shortlist = quantized_search.visit(
            routed, live_entries.selectExpr("cell", "item_id", "code vector")
        )
        vectors = stored_entries.filter(col("vector").isNotNull()).join(
            live_entries, ["item_id", "version"], "left_semi"
        )
        block_counts = (
            df.count() * quantizer.centres.shape[1] // _RESCORED_VALUES + 1
            for df in (routed, live_entries)
        )
        results = checkpoint(
            DenseSearch(k).ranked(
                _rescore_shortlist(shortlist, queries, vectors, *block_counts)
            )
        )
        if visits >= n_cells:
            return results

        complete_ids = results.filter(col("rank") == k).select("query_id")
        retry_queries = queries.join(complete_ids, "query_id", "left_anti")
        if retry_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "left_semi").union(
            self.search(checkpoint(retry_queries), k, 4 * visits)
        )


def _rescore_shortlist(
    shortlist: DataFrame,
    queries: DataFrame,
    items: DataFrame,
    n_query_blocks: int,
    n_item_blocks: int,
) -> DataFrame:
    """Compute exact cosine similarity for shortlisted pairs, shuffling each vector once per tile, not once per pair."""

    @arrow_udf("binary")
    def normalize_and_pack(vectors: pa.Array) -> pa.Array:
        return pack_matrix(unit_rows(to_matrix(vectors)).astype(np.float32))

    def group_vectors_by_tile(
        tile_rows: DataFrame, vectors: DataFrame, join_key: str
    ) -> GroupedData:
        joined = tile_rows.join(
            vectors.select(join_key, normalize_and_pack("vector").alias("direction")),
            join_key,
        )
        # Re-alias the column to avoid an ambiguous reference, as both sides of the cogroup derive from one table.
        with_task = joined.withColumns(
            {"task": (col("tile") % MAX_TASKS).cast("int"), "tile": col("tile")}
        )
        return task_per_block(
            with_task, "task", n_query_blocks * n_item_blocks
        ).groupBy("task", "tile")

    tile = hash_to_block("query_id", n_query_blocks).cast(
        "long"
    ) * n_item_blocks + hash_to_block("item_id", n_item_blocks)
    pairs = checkpoint(shortlist.select(tile.alias("tile"), "query_id", "item_id"))
    candidate_lists = pairs.groupBy("tile", "query_id").agg(
        collect_list("item_id").alias("item_ids")
    )
    item_groups = group_vectors_by_tile(
        pairs.select("tile", "item_id").distinct(), items, "item_id"
    )
    schema = "query_id {query_id}, item_id {item_id}, score double".format(
        **dict(pairs.dtypes)
    )
    tiles = group_vectors_by_tile(candidate_lists, queries, "query_id").cogroup(
        item_groups
    )
    return tiles.applyInArrow(
        lambda query_tile, item_tile: _compute_cosines(query_tile, item_tile), schema
    )


def _compute_cosines(query_tile: pa.Table, item_tile: pa.Table) -> pa.Table:
    item_ids = pc.list_flatten(query_tile["item_ids"])
    query_rows = np.repeat(
        np.arange(len(query_tile)),
        pc.list_value_length(query_tile["item_ids"]).to_numpy(),
    )
    item_rows = pc.index_in(item_ids, item_tile["item_id"]).to_numpy()
    item_vectors = unpack_matrix(item_tile["direction"])
    scores = np.empty(len(query_rows))
    for start in range(0, len(query_rows), _PAIRS_PER_BATCH):
        rows = query_rows[batch := slice(start, start + _PAIRS_PER_BATCH)]
        query_vectors = unpack_matrix(query_tile["direction"][rows[0] : rows[-1] + 1])
        scores[batch] = np.einsum(
            "pd,pd->p",
            query_vectors[rows - rows[0]],
            item_vectors[item_rows[batch]],
            dtype=np.float64,
        )
    return pa.table(
        {
            "query_id": query_tile["query_id"].take(query_rows),
            "item_id": item_ids,
            "score": scores.clip(-1, 1),
        }
    )
