"""Read and write Parquet and JSON tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmill.session import enable_skew_join_optimization, run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def is_parquet_table(path: str) -> bool:
    """Return whether ``path`` is a Parquet table rather than a directory of raw files, based on its suffix."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read one or more Parquet paths as a single DataFrame. Passing ``schema`` avoids a schema inference job."""
    enable_skew_join_optimization(spark)
    return (spark.read.schema(schema) if schema else spark.read).load(
        path, format="parquet"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Overwrite several tables in ``folder`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(write_table, df, folder, name) for name, df in tables.items())
    )


def write_json_lines(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the JSON Lines dataset ``name`` in ``folder`` and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return read_json_lines(df.sparkSession, path, df.schema)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read JSON Lines written by this library, failing on any record that does not match the schema."""
    enable_skew_join_optimization(spark)
    return spark.read.json(path, schema, mode="FAILFAST")
