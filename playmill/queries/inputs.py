"""Derived inputs shared across query modules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playmill.plans import splits
from playmill.plans.interactions import Interactions
from playmill.plans.matrix import PlayMatrix
from playmill.plans.metadata import get_latest_entities
from playmill.scratch import checkpoint, new_scratch_path
from playmill.sources.tables import read_table


def entities_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each catalogue entity."""
    return checkpoint(
        get_latest_entities(read_table(spark, data_dir, "metadata_lines"))
    )


def load_interactions(spark: SparkSession, data_dir: str) -> Interactions:
    """Load interactions from the listens table with the default activity thresholds."""
    return Interactions(read_table(spark, data_dir, "listens"))


def matrix_of(spark: SparkSession, data_dir: str) -> PlayMatrix:
    """Build the confidence matrix from the listens table."""
    matrix = PlayMatrix.of(load_interactions(spark, data_dir))
    return replace(matrix, cells=checkpoint(matrix.cells))


def saved_matrix_of(spark: SparkSession, data_dir: str) -> str:
    """Write the confidence matrix of the listens table to a scratch directory and return its path."""
    output_dir = new_scratch_path(spark, "matrix")
    PlayMatrix.of(load_interactions(spark, data_dir)).save(output_dir)
    return output_dir


def load_last_week_split(
    spark: SparkSession, data_dir: str
) -> tuple[PlayMatrix, splits.TrainTestSplit]:
    """Return the matrix as of one week before the last play, and the train/test split that holds out that week."""
    interactions = load_interactions(spark, data_dir)
    split = splits.TrainTestSplit.of(
        splits.to_matrix_cells(checkpoint(splits.by_time(interactions)))
    )
    return PlayMatrix(split.train, interactions.users, interactions.tracks), split
