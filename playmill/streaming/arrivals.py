"""Helpers for streaming files from a directory and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from playmill.scratch import scratch_scope
from playmill.session import enable_skew_join_optimization
from playmill.sources.store import objects_from_listing

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    enable_skew_join_optimization(spark)
    # Effectively disable maxFileAge: by default Spark skips files over a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files in ``input_dir`` as a streaming DataFrame."""
    return _build_stream_reader(spark, schema, files_per_batch).parquet(input_dir)


def read_object_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files of any format from ``input_dir`` as object store rows. Spark skips empty files."""
    return objects_from_listing(
        _build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).load(
            input_dir, "binaryFile"
        ),
        input_dir,
    )


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all available data and stop. The next run resumes from the checkpoint under ``output_dir``."""
    writer.option("checkpointLocation", f"{output_dir}/_progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def run_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID, cleaning up scratch tables after each call."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.foreachBatch(process_with_cleanup), output_dir
    )
