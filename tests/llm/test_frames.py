"""Test materialization of the corpus operators' intermediate DataFrames."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from playmill.llm import frames
from playmill.scratch import checkpoint


def has_dictionary(df):
    (file,) = df.inputFiles()
    return pq.read_metadata(file).row_group(0).column(0).has_dictionary_page


def test_materialize_disables_dictionary_encoding_only_for_its_own_write(
    spark, monkeypatch
):
    low_cardinality_df = spark.range(1000, numPartitions=1).selectExpr("id % 3 value")
    other_checkpoints = []

    def checkpoint_with_interleaved_write(*args):
        other_checkpoints.append(checkpoint(low_cardinality_df))
        return checkpoint(*args)

    monkeypatch.setattr(frames, "checkpoint", checkpoint_with_interleaved_write)
    assert not has_dictionary(frames.materialize(low_cardinality_df))
    assert has_dictionary(*other_checkpoints)


def test_materialize_returns_freed_native_driver_memory_to_os(spark):
    status_path = Path(f"/proc/{spark.sparkContext._gateway.proc.pid}/status")
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    chunk_bytes = 120_000

    def read_rss_mb():
        return int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1]) / 1000

    def measure_released_mb():
        """Free 108 MB and return the RSS drop across materialize. Keep every tenth chunk to prevent automatic heap trimming."""
        chunks = [platform.allocateMemory(chunk_bytes) for _ in range(1000)]
        for chunk in chunks:
            platform.copyMemory(None, chunks[0], None, chunk, chunk_bytes)
        for chunk in set(chunks) - set(chunks[::10]):
            platform.freeMemory(chunk)
        rss_before = read_rss_mb()
        frames.materialize(spark.range(1, numPartitions=1))
        rss_after = read_rss_mb()
        for chunk in chunks[::10]:
            platform.freeMemory(chunk)
        return rss_before - rss_after

    frames.materialize(spark.range(1, numPartitions=1))
    assert sorted(measure_released_mb() for _ in range(3))[1] > 50
