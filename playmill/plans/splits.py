"""Random and time-based train/test splits of interactions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import with_group_row_number
from playmill.plans.interactions import Interactions
from playmill.plans.listens import USER_TRACK_KEY, filter_plays
from playmill.plans.matrix import CELL_KEY, confidence

TEST_RATIO = 0.2
SEED = 42
TEST_DAYS = 7


@dataclass(frozen=True)
class TrainTestSplit:
    """Train and test cells."""

    train: DataFrame
    test: DataFrame

    @classmethod
    def of(cls, labelled_cells: DataFrame) -> TrainTestSplit:
        """Separate rows by their ``split`` column."""
        return cls(
            *(
                labelled_cells.filter(col("split") == split)
                for split in ("train", "test")
            )
        )


def split_random_holdout(
    cells: DataFrame, test_ratio: float = TEST_RATIO, seed: int = SEED
) -> DataFrame:
    """Label a random fraction of each user's cells as ``test``.

    Every user keeps at least one training cell, and users with multiple cells get at least one test cell.
    Cells are sampled in seeded hash order, so the split is deterministic regardless of partitioning or retries.
    """
    if not 0 < test_ratio < 1:
        raise ValueError("test_ratio must lie between 0 and 1")
    n_tracks = count("*")
    n_test = least(
        greatest(floor(n_tracks * Decimal(str(test_ratio))), lit(1)), n_tracks - 1
    )
    holdout_sizes = cells.groupBy("user_id").agg(
        n_tracks.alias("n_tracks"), n_test.cast("long").alias("n_test")
    )
    hashed = cells.withColumn("lot", xxhash64(lit(seed), *CELL_KEY))
    ranked = join_skewed_aggregate(
        with_group_row_number(hashed, "turn", ["user_id"], ["lot", "track_id"]),
        holdout_sizes,
        "user_id",
    )
    split = when(col("turn") <= col("n_test"), "test").otherwise("train")
    return ranked.select(*cells.columns, "n_tracks", "n_test", split.alias("split"))


def by_time(interactions: Interactions, test_days: int = TEST_DAYS) -> DataFrame:
    """Label pairs first played in the last ``test_days`` days as ``test``.

    Plays after the cutoff are excluded from the training weights.
    """
    cutoff = interactions.kept.agg(
        F.max("last_listen") - lit(timedelta(days=test_days))
    ).scalar()
    test_counts = (
        filter_plays(interactions.listens)
        .filter(col("listened_at") > cutoff)
        .groupBy(USER_TRACK_KEY)
        .count()
    )
    train_plays = col("play_count") - zeroifnull("count")
    return (
        interactions.pairs()
        .join(test_counts, USER_TRACK_KEY, "left")
        .select(
            *CELL_KEY,
            train_plays.alias("train_plays"),
            zeroifnull("count").alias("test_plays"),
            when(train_plays > 0, "train").otherwise("test").alias("split"),
            when(train_plays > 0, confidence(train_plays)).alias("train_confidence"),
        )
    )


def to_matrix_cells(temporal_split: DataFrame) -> DataFrame:
    """Add ``play_count`` and ``confidence`` to the output of :func:`by_time`, using training plays only."""
    return temporal_split.withColumns(
        {"play_count": col("train_plays"), "confidence": col("train_confidence")}
    )
