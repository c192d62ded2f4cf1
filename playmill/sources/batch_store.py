"""Incrementally updated Parquet tables whose write cost is proportional to the size of the change.

Each batch is a directory that is committed by writing its completion marker, so readers never see a partial batch and
a batch can be retried after a crash. Rows are bucketed by key, and a batch adds one *segment* to each bucket it
touches. The table's ``merge`` function combines a bucket's segments at read time (merge-on-read).

A new segment is compacted with the most recent segments in its bucket while they are less than twice its size. This
keeps both segments per bucket and rewrites per row logarithmic, and a small batch never rewrites a large state. The
latest batch's ``manifest.json`` lists the live segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from playmill.operators.partitioning import hash_to_block
from playmill.scratch import checkpoint, scratch_scope
from playmill.session import run_concurrently
from playmill.sources import files
from playmill.sources.tables import read_parquet, write_table

_MAX_BUCKETS = 1024
_GROWTH_FACTOR = 2

# Maps each bucket to its segments, oldest first, as (batch ID, cumulative input row count).
_Segments = dict[str, list[tuple[int, int]]]


def hash_bucketer(*key_columns: str) -> Callable[[int], Column]:
    """Return a bucketing function that hashes ``key_columns``."""
    return lambda n_buckets: hash_to_block(struct(*key_columns), n_buckets)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, merge function and bucketing function, which takes the number of buckets.

    A table without ``merge`` is append-only. ``merge`` must be idempotent and give the same result regardless of
    which subsets of the data have already been merged.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    bucket: Callable[[int], Column] = lambda n_buckets: lit(0)


@dataclass(frozen=True)
class BatchStore:
    """A single-writer set of tables under ``path``, with each batch committed atomically across tables.

    The first batch fixes the number of hash buckets at one per cluster core.
    """

    spark: SparkSession
    path: str
    tables: Mapping[str, TableSpec]

    def next_batch(self) -> int:
        """Return the number of committed batches. Batch IDs are contiguous, which allows an exponential search."""
        n_committed, step = 0, 1
        while self._is_committed(n_committed + step - 1):
            n_committed, step = n_committed + step, 2 * step
        while step := step // 2:
            n_committed += step * self._is_committed(n_committed + step - 1)
        return n_committed

    def commit(self, batch_id: int, **updates: DataFrame) -> None:
        """Commit a batch of rows to the given tables. Does nothing if ``batch_id`` is already committed."""
        if batch_id < (expected_id := self.next_batch()):
            return
        if batch_id > expected_id:
            raise ValueError(
                f"batch {batch_id} cannot be committed before batch {expected_id}"
            )
        manifest = self._manifest()
        with files.completion_marker(self.spark, self._folder(batch_id)), scratch_scope(
            self.spark
        ):
            writes = (
                partial(self._write, name, df, batch_id, manifest)
                for name, df in updates.items()
            )
            updated_segments = dict(zip(updates, run_concurrently(self.spark, *writes)))
            tables = {
                name: updated_segments.get(name, manifest["tables"].get(name, {}))
                for name in self.tables
            }
            files.write_json(
                self.spark,
                f"{self._folder(batch_id)}/manifest.json",
                {**manifest, "tables": tables},
            )

    def read(self, name: str) -> DataFrame:
        """Return the current snapshot of a table."""
        merge = self.tables[name].merge
        df = self.segments(name)
        return merge(df) if merge else df

    def segments(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Return the unmerged rows of ``buckets`` (all by default). Other buckets are not opened or listed."""
        segments = self._manifest()["tables"].get(name, {})
        selected_buckets = (
            segments if buckets is None else segments.keys() & set(map(str, buckets))
        )
        return self._rows(
            name, {bucket: segments[bucket] for bucket in selected_buckets}
        )

    def buckets_of(self, name: str, df: DataFrame) -> list[int]:
        """Return the distinct buckets of a table that the keys in ``df`` map to."""
        bucket_col = self.tables[name].bucket(self._manifest()["n_buckets"])
        return [row[0] for row in df.select(bucket_col).distinct().collect()]

    def _write(
        self, name: str, df: DataFrame, batch_id: int, manifest: dict
    ) -> _Segments:
        table = self.tables[name]
        batch_dir = self._folder(batch_id)
        segments = {
            bucket: list(entries)
            for bucket, entries in manifest["tables"].get(name, {}).items()
        }
        df = df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(table.schema)
            )
        )
        bucket_col = table.bucket(manifest["n_buckets"]).alias("bucket")
        row_counts = {}
        if table.merge:
            df = checkpoint(table.merge(df))
            row_counts = {
                str(key): count
                for key, count in df.select(bucket_col)
                .groupBy("bucket")
                .count()
                .collect()
            }
            to_compact: _Segments = {}
            for key in row_counts:
                while (
                    segments.get(key)
                    and segments[key][-1][1] < _GROWTH_FACTOR * row_counts[key]
                ):
                    to_compact.setdefault(key, []).append(segments[key].pop())
                    row_counts[key] += to_compact[key][-1][1]
            if to_compact:
                df = table.merge(df.unionByName(self._rows(name, to_compact)))
        bucketed = df.select("*", bucket_col)
        write_table(
            bucketed.hint("rebalance", "bucket") if len(row_counts) > 1 else bucketed,
            batch_dir,
            name,
            ["bucket"],
        )
        for path in files.glob_paths(self.spark, f"{batch_dir}/{name}/bucket=*"):
            key = path.rpartition("=")[2]
            segments.setdefault(key, []).append((batch_id, row_counts.get(key, 0)))
        return segments

    def _rows(self, name: str, segments: _Segments) -> DataFrame:
        paths = [
            f"{self._folder(batch_id)}/{name}/bucket={key}"
            for key, entries in segments.items()
            for batch_id, _ in entries
        ]
        return read_parquet(self.spark, paths, self.tables[name].schema)

    def _manifest(self) -> dict:
        if n_batches := self.next_batch():
            return files.read_json(
                self.spark, f"{self._folder(n_batches - 1)}/manifest.json"
            )
        return {
            "n_buckets": min(self.spark.sparkContext.defaultParallelism, _MAX_BUCKETS),
            "tables": {},
        }

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:010d}"

    def _is_committed(self, batch_id: int) -> bool:
        return files.exists(
            self.spark, f"{self._folder(batch_id)}/{files.COMPLETION_MARKER}"
        )
