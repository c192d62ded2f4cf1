"""Sparse matrix factorization with alternating updates of the row and column factors.

Matrix entries are partitioned into blocks of bounded size, once by row and once by column. Each half-iteration is one
cogroup of a block's entries with the vectors they reference on the opposite side, and each updated vector is routed
only to the blocks that need it. Entries stay cached on executor disks, so only vectors are shuffled; if an executor
is lost, its entries are reloaded from shared storage. Large matrices are updated in waves of blocks, keeping only one
wave's shuffle files and the latest vectors on disk, regardless of the number of iterations.

A vector is shuffled once per block that reads it. Large matrices are therefore partitioned by community, so that most
references to a vector fall in a few blocks (:mod:`playmill.operators.communities`). Small ones are hash partitioned.

Rows or columns too large for a block are split into chunks whose partial sums are merged afterwards, so a hot user or
track never has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from playmill.functions.vectors import from_matrix, null_to_empty_vector, to_matrix
from playmill.operators.communities import assign_community_blocks
from playmill.operators.partitioning import (
    hash_to_block,
    cores,
    partition_wave,
    join_skewed_aggregate,
    task_per_block,
    waves,
)
from playmill.operators.vector_sums import sum_vectors
from playmill.scratch import checkpoint, checkpoint_and_release, delete_checkpoint
from playmill.session import run_concurrently

# Budget of vector values referenced by one block's entries, and the minimum entry count that justifies a block.
BLOCK_VALUES = 32_000_000
_SMALL_BLOCK_SIZE = 18_000
# Each block sums the partial Gram matrices locally, which saves a stage, as long as the block count and the total
# number of replicated values (one copy per pair of blocks) stay within these limits.
_SMALL_BLOCK_COUNT = 64
_GRAM_VALUES = 2_000_000
# Shuffle files stay on disk until the next checkpoint, taken after this many updates or shuffled vector values.
_UPDATES_PER_CHECKPOINT = 10
_VALUES_PER_CHECKPOINT = 128_000_000

# Output schema of an update. A row with an id holds that id's packed vector or one of its partial sums. A row with a
# null id holds the lower triangle of the output vectors' Gram matrix. Rows with null readers are sent to all blocks.
_UPDATE_ARROW_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "vector": pa.binary(),
        "partial": pa.list_(pa.float64()),
        "readers": pa.list_(pa.int32()),
    }
)
_UPDATE_SCHEMA = from_arrow_schema(_UPDATE_ARROW_SCHEMA)


class WeightedSumUpdate:
    """Base update rule that sets a row's vector to the weighted sum of the vectors its entries reference."""

    def basis(self, gram: np.ndarray) -> np.ndarray:
        """Return the transform applied to the opposite side's vectors before solving, given their Gram matrix."""
        return np.eye(len(gram))

    def solve(
        self, vectors: np.ndarray, weights: np.ndarray, basis: np.ndarray
    ) -> np.ndarray:
        """Update a batch of equal-length rows from arrays of shape ``(rows, cells, width)`` and ``(rows, cells, 1)``."""
        return (weights.transpose(0, 2, 1) @ vectors)[:, 0]

    def partial(
        self, vectors: np.ndarray, weights: np.ndarray, basis: np.ndarray
    ) -> np.ndarray:
        """Reduce one chunk of a split row to a flat array that can be summed across chunks."""
        return weights[:, 0] @ vectors

    def finish(self, total: np.ndarray, width: int) -> np.ndarray:
        """Compute a split row's vector from its merged partial sums."""
        return total


class OrthonormalSumUpdate(WeightedSumUpdate):
    """Subspace iteration step that orthonormalizes the opposite side's vectors before summing them."""

    def basis(self, gram: np.ndarray) -> np.ndarray:
        return compute_whitening_matrix(gram)


@dataclass(frozen=True)
class Factors:
    """The row or column vectors of a matrix factorization."""

    update: DataFrame
    width: int

    def vectors(self, transform: np.ndarray | None = None) -> DataFrame:
        """Return ``id, vector``, each vector multiplied by ``transform`` if one is given."""
        width = self.width

        @arrow_udf("array<float>")
        def unpack_vectors(packed: pa.Array) -> pa.Array:
            matrix = _unpack(packed, width)
            return from_matrix(
                matrix if transform is None else (matrix @ transform).astype(np.float32)
            )

        return self.update.where(col("id").isNotNull()).select(
            "id", unpack_vectors("vector").alias("vector")
        )

    def gram(self) -> np.ndarray:
        """Return the ``width`` by ``width`` Gram matrix, the sum of the vectors' outer products."""
        partials = self.update.where(col("id").isNull()).select("partial").toArrow()
        return _unpack_gram_triangles(partials["partial"], self.width)


@dataclass(frozen=True)
class BlockedMatrix:
    """A sparse matrix with each entry assigned to a row block and a column block."""

    cells: DataFrame
    n_blocks: int
    has_pieces: bool
    n_cells: int
    waves: list[range]

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        width: int,
        block_values: int = BLOCK_VALUES,
        once: bool = False,
    ) -> BlockedMatrix:
        """Partition distinct ``(row, column, weight)`` entries with 64-bit ids, for vectors of dimension ``width``.

        ``cells`` is scanned several times, so pass a materialized or checkpointed table. Set ``once`` for a single
        update to use hash partitioning at any size, since community detection would cost more than it saves.
        """
        block_size = max(block_values // width, 2)
        chunk_size = block_size // 2
        n_cells = cells.count()
        n_blocks = max(
            math.ceil(n_cells / block_size),
            min(n_cells // _SMALL_BLOCK_SIZE, cores(cells)),
            1,
        )

        by_community = n_cells > block_size and not once
        blocked_df = (
            assign_community_blocks(cells, n_blocks, chunk_size)
            if by_community
            else cells
        )
        has_chunks = False
        for side, other_side in (("row", "column"), ("column", "row")):
            n_chunks_col = f"{side}_pieces"
            chunk_counts = cells.groupBy(side).agg(
                ceil(count("*") / chunk_size).cast("int").alias(n_chunks_col)
            )
            hot_keys = chunk_counts.where(col(n_chunks_col) > 1)
            if n_cells > chunk_size and not hot_keys.isEmpty():
                blocked_df = join_skewed_aggregate(
                    blocked_df, hot_keys, side, "left"
                ).fillna(1, [n_chunks_col])
                has_chunks = True
            else:
                blocked_df = blocked_df.withColumn(n_chunks_col, lit(1))
            salted_block = (
                hash_to_block(side, n_blocks)
                + hash_to_block(other_side, col(n_chunks_col))
            ) % n_blocks
            community_col = f"{side}_home"
            blocked_df = blocked_df.withColumn(
                f"{side}_block",
                coalesce(community_col, salted_block) if by_community else salted_block,
            ).drop(community_col)
        return cls(
            blocked_df,
            n_blocks,
            has_chunks,
            n_cells,
            waves(cells, n_blocks, n_cells * width),
        )

    def reweighted(self, weight: str) -> BlockedMatrix:
        """Return a matrix with the same partitioning and weights taken from the given column."""
        return replace(self, cells=self.cells.withColumn("weight", col(weight)))

    def random_columns(self, width: int, seed: int) -> Factors:
        """Initialize the column factors with small random values."""
        columns = task_per_block(
            self._sides[1].select("block", "id", "readers"), "block", self.n_blocks
        )
        initial_df = columns.groupBy("block").applyInArrow(
            lambda rows: _initialize_block(rows, width, seed), _UPDATE_SCHEMA
        )
        if self._has_many_grams(width):
            initial_df = _finalize_update(
                initial_df, _sum_partials(initial_df, WeightedSumUpdate(), width)
            )
        return Factors(initial_df, width)

    def given_columns(self, vectors: DataFrame, width: int) -> Factors:
        """Build column factors from ``id, vector`` rows. Columns with no entries still contribute to the Gram matrix."""

        def to_update_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _build_update_table(
                    batch, to_matrix(batch["vector"]), []
                ).to_batches()

        readers = self.cells.groupBy(col("column").alias("id")).agg(
            collect_set("row_block").alias("readers")
        )
        routed_df = vectors.join(readers, "id", "left").select(
            "id", "vector", null_to_empty_vector("readers")
        )
        update_df = checkpoint_and_release(
            routed_df.mapInArrow(to_update_batches, _UPDATE_SCHEMA)
        )
        return Factors(
            _finalize_update(
                update_df, _sum_partials(update_df, WeightedSumUpdate(), width)
            ),
            width,
        )

    def solve_rows(self, rule: WeightedSumUpdate, column_factors: Factors) -> Factors:
        """Update the row factors once, holding the column factors fixed."""
        return self._take_turns(
            [self._dealt(self._gathered("row", "column"))], rule, column_factors
        )[1]

    def alternate(
        self, rule: WeightedSumUpdate, column_factors: Factors, iterations: int
    ) -> tuple[Factors, Factors]:
        """Starting from ``column_factors``, update rows and then columns ``iterations`` times and return both factors."""
        if iterations < 1:
            raise ValueError("iterations must be at least 1")
        with self._settled_sides() as sides:
            return self._take_turns(sides * iterations, rule, column_factors)

    def _has_many_grams(self, width: int) -> bool:
        return (
            self.n_blocks > _SMALL_BLOCK_COUNT
            or self.n_blocks**2 * _triangle_size(width) > _GRAM_VALUES
        )

    def _take_turns(
        self,
        steps: list[list[DataFrame]],
        rule: WeightedSumUpdate,
        column_factors: Factors,
    ) -> tuple[Factors, Factors]:
        width = column_factors.width
        previous_df = None
        current_df = column_factors.update
        readers = coalesce("readers", sequence(lit(0), lit(self.n_blocks - 1)))
        message_cols = [
            explode(readers).alias("block"),
            col("id"),
            col("vector"),
            null_to_empty_vector("partial"),
        ]
        checkpoint_interval = min(
            max(_VALUES_PER_CHECKPOINT // max(self.n_cells * width, 1), 1),
            _UPDATES_PER_CHECKPOINT,
        )
        needs_merge = self.has_pieces or self._has_many_grams(width)
        checkpoints: list[list[DataFrame]] = []

        def update_wave(adjacency_df: DataFrame, vectors: DataFrame) -> DataFrame:
            blocks = adjacency_df.groupBy("block").cogroup(vectors.groupBy("block"))
            return blocks.applyInArrow(
                lambda rows, messages: _update_block(rows, messages, rule, width),
                _UPDATE_SCHEMA,
            )

        for step, side in enumerate(steps, 1):
            wave_dfs = list(
                map(update_wave, side, self._dealt(current_df.select(message_cols)))
            )
            if (
                needs_merge
                or len(wave_dfs) > 1
                or step >= len(steps) - 1
                or step % checkpoint_interval == 0
            ):
                wave_dfs = [checkpoint_and_release(df) for df in wave_dfs]
                checkpoints.append(wave_dfs)
            updated_df = reduce(DataFrame.union, wave_dfs)
            if needs_merge:
                checkpoints[-1].append(_sum_partials(updated_df, rule, width))
                updated_df = _finalize_update(updated_df, checkpoints[-1][-1])
            # Each checkpoint supersedes the previous one, except for the last two, which are both returned.
            if len(checkpoints) > 1 and step < len(steps):
                for stale_df in checkpoints.pop(0):
                    delete_checkpoint(stale_df)
            previous_df, current_df = current_df, updated_df
        return Factors(previous_df, width), Factors(current_df, width)

    @contextmanager
    def _settled_sides(self) -> Iterator[list[list[DataFrame]]]:
        """Partition both sides by block and cache them eagerly. Spark only reuses a materialized cache's partitioning."""
        sides = [
            [df.sortWithinPartitions("block") for df in self._dealt(side)]
            for side in self._sides
        ]
        cached_dfs = [
            df.persist(StorageLevel.DISK_ONLY) for side in sides for df in side
        ]
        try:
            run_concurrently(self.cells.sparkSession, *(df.count for df in cached_dfs))
            yield sides
        finally:
            for df in cached_dfs:
                df.unpersist()

    @cached_property
    def _sides(self) -> list[DataFrame]:
        """The row and column adjacency lists, with each id's entries and the blocks that read its vector."""
        spark = self.cells.sparkSession
        return run_concurrently(
            spark,
            lambda: self._gathered("row", "column"),
            lambda: self._gathered("column", "row"),
        )

    def _gathered(self, side: str, other_side: str) -> DataFrame:
        renames = {f"{side}_block": "block", side: "id", other_side: "other"}
        adjacency_df = (
            self.cells.withColumnsRenamed(renames)
            .groupBy("block", "id", (col(f"{side}_pieces") > 1).alias("is_piece"))
            .agg(
                collect_list(
                    struct("other", col("weight").cast("float").alias("weight"))
                ).alias("cells"),
                collect_set(f"{other_side}_block").alias("readers"),
            )
            .withColumn("cells", sort_array("cells"))
        )
        return checkpoint(
            adjacency_df.select("*", "cells.other", "cells.weight").drop("cells")
        )

    def _dealt(self, df: DataFrame) -> list[DataFrame]:
        return [partition_wave(df, "block", wave) for wave in self.waves]


def with_normalized_strength(cells: DataFrame, strength: Column) -> DataFrame:
    """Add ``flow``, computed as ``strength / sqrt(row_total * column_total)`` to downweight hubs."""
    with_totals_df = cells
    for side in ("row", "column"):
        with_totals_df = join_skewed_aggregate(
            with_totals_df,
            cells.groupBy(side).agg(F.sum(strength).alias(f"{side}_total")),
            side,
        )
    return with_totals_df.select(
        *cells.columns,
        (strength / sqrt("row_total") / sqrt("column_total")).alias("flow"),
    )


def compute_whitening_matrix(gram: np.ndarray, ridge: float = 0.0) -> np.ndarray:
    """Return the inverse square root of ``gram + ridge * I``, dropping components with near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = eigenvalues + ridge
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-11
    return (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    ) @ eigenvectors[:, is_nonzero].T


def _finalize_update(update_df: DataFrame, merged_partials_df: DataFrame) -> DataFrame:
    return update_df.where(col("partial").isNull()).union(merged_partials_df)


def _sum_partials(
    update_df: DataFrame, rule: WeightedSumUpdate, width: int
) -> DataFrame:
    """Merge an update's partial sums into the split rows' vectors and a few partial Gram matrices."""

    def finalize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros(_triangle_size(width))
        for batch in batches:
            for row_id, total in zip(batch["id"].to_pylist(), batch["partial"]):
                if row_id is None:
                    gram += total.values.to_numpy()
                    continue
                vector = rule.finish(total.values.to_numpy(), width).astype(np.float32)
                gram += _pack_gram_triangle(vector[None])
                yield pa.RecordBatch.from_pylist(
                    [{"id": row_id, "vector": vector.tobytes()}], _UPDATE_ARROW_SCHEMA
                )
        if gram.any():
            yield pa.RecordBatch.from_pylist([{"partial": gram}], _UPDATE_ARROW_SCHEMA)

    totals = sum_vectors(update_df.where(col("partial").isNotNull()), ["id"], "partial")
    return checkpoint_and_release(
        totals.coalesce(_SMALL_BLOCK_COUNT).mapInArrow(
            finalize_batches, update_df.schema
        )
    )


def _initialize_block(rows: pa.Table, width: int, seed: int) -> pa.Table:
    """Generate small random vectors by hashing each id (SplitMix64), so they are independent of partitioning."""
    state = rows["id"].to_numpy().astype(np.uint64)[:, None] * np.uint64(
        width
    ) + np.arange(width, dtype=np.uint64)
    state = state * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return _build_update_table(rows, (state / 2.0**64 - 0.5) * 0.02, [])


def _update_block(
    rows: pa.Table, messages: pa.Table, rule: WeightedSumUpdate, width: int
) -> pa.Table:
    if not len(rows):
        return _UPDATE_ARROW_SCHEMA.empty_table()
    basis = rule.basis(_unpack_gram_triangles(messages["partial"], width))
    vectors = np.concatenate(
        [
            _unpack(chunk.drop_null(), width) @ basis
            for chunk in messages["vector"].chunks
        ]
    )

    vector_indices = pc.index_in(
        pc.list_flatten(rows["other"]), messages["id"].drop_null()
    ).to_numpy()
    weights = pc.list_flatten(rows["weight"]).to_numpy()[:, None].astype(basis.dtype)
    lengths = pc.list_value_length(rows["other"]).to_numpy()
    is_chunk = rows["is_piece"].to_numpy()
    offsets = np.cumsum(lengths) - lengths

    solutions = np.zeros((len(rows), width), np.float32)
    for length in np.unique(lengths[~is_chunk]):
        row_indices = np.flatnonzero((lengths == length) & ~is_chunk)
        for batch in np.array_split(
            row_indices, min(len(row_indices), 1 + len(row_indices) * length // 2048)
        ):
            entry_indices = offsets[batch, None] + np.arange(length)
            solutions[batch] = rule.solve(
                vectors[vector_indices[entry_indices]], weights[entry_indices], basis
            )

    partials = []
    for row in np.flatnonzero(is_chunk):
        entry_indices = slice(offsets[row], offsets[row] + lengths[row])
        total = rule.partial(
            vectors[vector_indices[entry_indices]], weights[entry_indices], basis
        )
        partials.append(
            {"id": rows["id"][row].as_py(), "partial": total.astype(np.float64)}
        )
    return _build_update_table(rows.filter(~is_chunk), solutions[~is_chunk], partials)


def _build_update_table(
    rows: pa.Table, vectors: np.ndarray, partials: list[dict]
) -> pa.Table:
    vectors_f32 = vectors.astype(np.float32)
    packed = pa.Array.from_buffers(
        pa.binary(4 * vectors_f32.shape[1]),
        len(vectors_f32),
        [None, pa.py_buffer(vectors_f32)],
    )
    vector_table = pa.table(
        [rows["id"], packed, pa.nulls(len(rows)), rows["readers"]],
        schema=_UPDATE_ARROW_SCHEMA,
    )
    partial_table = pa.Table.from_pylist(
        [*partials, {"partial": _pack_gram_triangle(vectors_f32)}], _UPDATE_ARROW_SCHEMA
    )
    return pa.concat_tables([vector_table, partial_table])


def _unpack(packed: pa.Array, width: int) -> np.ndarray:
    fixed_binary = packed.cast(pa.binary(4 * width))
    values = np.frombuffer(
        fixed_binary.buffers()[1],
        np.float32,
        len(fixed_binary) * width,
        fixed_binary.offset * 4 * width,
    )
    return values.reshape(len(fixed_binary), width)


def _triangle_size(width: int) -> int:
    return width * (width + 1) // 2


def _pack_gram_triangle(vectors: np.ndarray) -> np.ndarray:
    vectors_f64 = vectors.astype(np.float64)
    return (vectors_f64.T @ vectors_f64)[np.tril_indices(vectors_f64.shape[1])]


def _unpack_gram_triangles(triangles: pa.ChunkedArray, width: int) -> np.ndarray:
    gram = np.empty((width, width))
    lower_indices = np.tril_indices(width)
    gram[lower_indices] = gram.T[lower_indices] = (
        pc.list_flatten(triangles)
        .to_numpy()
        .reshape(-1, _triangle_size(width))
        .sum(axis=0)
    )
    return gram
