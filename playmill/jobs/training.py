"""Model training and evaluation jobs. Each stage reads the previous stage's files, so it can run independently."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from playmill.jobs.listens import parse_dumps
from playmill.models import selection
from playmill.models.als import AlsSettings, to_weighted_cells, fit_als
from playmill.models.factors import FactorModel, with_factors
from playmill.models.svd import truncated_svd
from playmill.operators.ranking import sample_rows
from playmill.operators.totals import cross_join_totals, count_table_rows
from playmill.plans import splits
from playmill.plans.dedup import REDIRECTS_SCHEMA
from playmill.plans.dumps import extract_archive_listens
from playmill.plans.evaluation import CUTOFFS, summarize_report
from playmill.plans.interactions import MIN_TRACK_PLAYS, MIN_USER_PLAYS, Interactions
from playmill.plans.matrix import (
    ALPHA,
    PlayMatrix,
    build_confidence_cells,
    read_mappings,
    shape,
    summarize_weight_distribution,
)
from playmill.scratch import checkpoint
from playmill.sources import files
from playmill.sources.store import (
    DAILY_DUMPS_PREFIX,
    LISTEN_ARCHIVE_SUFFIX,
    key_has_prefix_and_suffix,
    read_store,
)
from playmill.sources.tables import read_parquet, write_json_lines, write_tables

log = logging.getLogger(__name__)


def _read_redirects(spark: SparkSession, path: str | None) -> DataFrame | None:
    if path and files.exists(spark, path):
        return read_parquet(spark, path, REDIRECTS_SCHEMA)
    if path:
        log.warning("no redirect map at %s; track keys are counted as spelled", path)
    return None


def read_split(spark: SparkSession, matrix_dir: str) -> splits.TrainTestSplit:
    """Read the train and test cells written by :func:`split_matrix`."""
    return splits.TrainTestSplit(
        *(PlayMatrix.load(spark, matrix_dir, part).cells for part in ("train", "test"))
    )


def aggregate(
    spark: SparkSession,
    listens: str,
    output: str,
    redirects: str | None = None,
    min_user_plays: int = MIN_USER_PLAYS,
    min_track_plays: int = MIN_TRACK_PLAYS,
) -> DataFrame:
    """Aggregate listens into the ``interactions`` table and the ``users``, ``tracks`` and ``artists`` id mappings."""
    listens_df = read_parquet(spark, listens)
    redirects_df = _read_redirects(spark, redirects)
    interactions = Interactions(
        listens_df, redirects_df, min_user_plays, min_track_plays, with_artists=True
    )
    pairs = interactions.pairs()
    write_tables(
        output,
        interactions=pairs,
        users=interactions.users,
        tracks=interactions.tracks,
        artists=interactions.artists,
    )
    return interactions.report()


def build_matrix(
    spark: SparkSession,
    interactions: str,
    output: str,
    alpha: float = ALPHA,
    raw_counts: bool = False,
) -> DataFrame:
    """Build the ``full`` confidence matrix from stored interactions and save it with its id mappings."""
    cells = build_confidence_cells(
        read_parquet(spark, f"{interactions}/interactions"), alpha, raw_counts
    )
    saved_matrix = PlayMatrix(cells, *read_mappings(spark, interactions)).save(output)
    return cross_join_totals(
        shape(saved_matrix.cells),
        summarize_weight_distribution(saved_matrix.cells, col("confidence")),
    )


def split_matrix(
    spark: SparkSession,
    matrix: str,
    test_ratio: float = splits.TEST_RATIO,
    seed: int = splits.SEED,
) -> DataFrame:
    """Hold out a random fraction of each user's tracks.

    ``train`` and ``test`` are written next to the full matrix. They share its id mappings and therefore its shape.
    """
    split = splits.TrainTestSplit.of(
        checkpoint(
            splits.split_random_holdout(
                PlayMatrix.load(spark, matrix).cells, test_ratio, seed
            )
        )
    )
    train_cells, test_cells = write_tables(matrix, train=split.train, test=split.test)
    return count_table_rows(n_train=train_cells, n_test=test_cells)


def split_by_time(
    spark: SparkSession, listens: str, output: str, test_days: int = splits.TEST_DAYS
) -> DataFrame:
    """Write ``train``, ``test`` and the id mappings, holding out pairs first played in the last ``test_days`` days."""
    interactions = Interactions(read_parquet(spark, listens))
    cells = splits.to_matrix_cells(checkpoint(splits.by_time(interactions, test_days)))
    split = splits.TrainTestSplit.of(
        cells.withColumn("confidence", col("confidence").cast("float"))
    )
    tables = write_tables(
        output,
        train=split.train,
        test=split.test,
        users=interactions.users,
        tracks=interactions.tracks,
    )
    return count_table_rows(n_train=tables[0], n_test=tables[1])


def train(
    spark: SparkSession,
    matrix: str,
    output: str,
    part: str = "full",
    factors: int = AlsSettings.factors,
    regularization: float = AlsSettings.regularization,
    iterations: int = AlsSettings.iterations,
    seed: int = AlsSettings.seed,
    spot_check: bool = True,
) -> DataFrame:
    """Fit an ALS model on the ``full`` or ``train`` part of a stored matrix and save it.

    Return a spot check for manual review: five recommendations for the most active user, and three tracks
    similar to the first one. If ``spot_check`` is false, return the model's user and track counts instead.
    """
    play_matrix = PlayMatrix.load(spark, matrix, part)
    model = fit_als(
        play_matrix, AlsSettings(factors, regularization, iterations, seed)
    ).save(output)
    return (
        selection.spot_check(model, play_matrix)
        if spot_check
        else count_table_rows(n_users=model.users, n_tracks=model.tracks)
    )


def evaluate(
    spark: SparkSession,
    model: str,
    matrix: str,
    output: str,
    cutoffs: Sequence[int] = CUTOFFS,
    sample_users: int | None = None,
    seed: int = splits.SEED,
) -> DataFrame:
    """Evaluate a model fitted on a matrix's ``train`` part against its ``test`` part; write ``evaluation`` as JSON."""
    split = read_split(spark, matrix)
    test_users = split.test.select("user_id").distinct()
    sampled_users = (
        None
        if sample_users is None
        else sample_rows(test_users, sample_users, "user_id", seed)
    )
    report = selection.evaluate_model(
        FactorModel.load(spark, model), split, cutoffs, sampled_users
    ).report()
    return write_json_lines(report, output, "evaluation")


def tune(
    spark: SparkSession,
    matrix: str,
    output: str,
    factors: Sequence[int] = (64, 128),
    regularizations: Sequence[float] = (0.01, 0.1),
    iterations: int = AlsSettings.iterations,
) -> DataFrame:
    """Run a hyperparameter grid search on a split matrix and write the results to ``trials`` as JSON."""
    train_matrix = PlayMatrix.load(spark, matrix, "train")
    split = read_split(spark, matrix)
    trials = selection.grid_search(
        train_matrix, split, factors, regularizations, iterations
    )
    return write_json_lines(trials, output, "trials")


def compare(
    spark: SparkSession,
    matrix: str,
    output: str,
    iterations: int = AlsSettings.iterations,
) -> DataFrame:
    """Evaluate the popularity, item-based and ALS recommenders on a split matrix; write ``comparison`` as JSON."""
    train_matrix = PlayMatrix.load(spark, matrix, "train")
    split = read_split(spark, matrix)
    comparison = selection.compare_recommenders(
        train_matrix, split, AlsSettings(iterations=iterations)
    )
    return write_json_lines(comparison, output, "comparison")


def decompose(
    spark: SparkSession, matrix: str, output: str, components: int = 128
) -> DataFrame:
    """Run truncated SVD on a stored matrix, save the singular vectors and report each component's energy share."""
    play_matrix = PlayMatrix.load(spark, matrix)
    rank = min(
        components,
        *count_table_rows(
            n_users=play_matrix.users, n_tracks=play_matrix.tracks
        ).first(),
    )
    svd = truncated_svd(to_weighted_cells(play_matrix.cells), max(rank, 1))
    singular_values = svd.values[:rank]
    FactorModel(
        with_factors(play_matrix.users, svd.rows, rank),
        with_factors(play_matrix.tracks, svd.columns, rank),
        {"singular_values": singular_values.tolist()},
    ).save(output)
    energy = play_matrix.cells.agg(F.sum(F.pow("confidence", 2)).alias("energy"))
    return energy.select(
        "energy", posexplode(lit(singular_values)).alias("index", "singular_value")
    ).select(
        (col("index") + 1).alias("component"),
        "singular_value",
        (F.pow("singular_value", 2) / col("energy")).alias("energy_share"),
    )


def run_staged_pipeline(
    spark: SparkSession,
    dumps: str,
    output: str,
    factors: int = AlsSettings.factors,
    iterations: int = 20,
    sample_users: int = 5000,
) -> DataFrame:
    """Parse, aggregate, build, split, train and evaluate. Fail fast, and mark the run complete only on success."""
    parsed_dir, interactions_dir, matrix_dir, model_dir = (
        f"{output}/{stage}" for stage in ("parsed", "aggregated", "matrix", "model")
    )
    with files.completion_marker(spark, output):
        listen_count = parse_dumps(spark, dumps, parsed_dir).selectExpr(
            "n_rows n_listens"
        )
        aggregate(spark, f"{parsed_dir}/listens", interactions_dir)
        matrix_stats = build_matrix(spark, interactions_dir, matrix_dir).selectExpr(
            "n_users", "n_tracks n_items", "n_interactions"
        )
        split_counts = split_matrix(spark, matrix_dir)
        train(
            spark,
            matrix_dir,
            model_dir,
            "train",
            factors,
            iterations=iterations,
            spot_check=False,
        )
        metrics = summarize_report(
            evaluate(spark, model_dir, matrix_dir, output, sample_users=sample_users)
        )
    return cross_join_totals(
        listen_count,
        matrix_stats,
        split_counts,
        metrics.withColumnRenamed("n_users", "n_evaluated"),
    )


def run_production_pipeline(
    spark: SparkSession,
    store: str,
    output: str,
    redirects: str | None = None,
    factors: int = AlsSettings.factors,
    iterations: int = AlsSettings.iterations,
    sample_users: int = 1000,
) -> DataFrame:
    """Train and publish a model from the stored daily archives, evaluate it on a sample, and mark the run complete.

    Listens are aggregated directly from the archives, without writing an intermediate table.
    """
    archives = read_store(spark, store).filter(
        key_has_prefix_and_suffix(DAILY_DUMPS_PREFIX, LISTEN_ARCHIVE_SUFFIX)
    )
    interactions = Interactions(
        extract_archive_listens(archives), _read_redirects(spark, redirects)
    )
    matrix_dir = f"{output}/matrix"
    model_dir = f"{output}/model"
    with files.completion_marker(spark, output):
        full_matrix = PlayMatrix.of(interactions).save(matrix_dir)
        split_counts = split_matrix(spark, matrix_dir)
        train(
            spark,
            matrix_dir,
            model_dir,
            "train",
            factors,
            iterations=iterations,
            spot_check=False,
        )
        sampled_users = sample_rows(
            interactions.active_users(), sample_users, "user_name", splits.SEED
        ).join(full_matrix.users, "user_name")
        evaluation = selection.evaluate_model(
            FactorModel.load(spark, model_dir),
            read_split(spark, matrix_dir),
            [10],
            sampled_users,
        )
        summary = cross_join_totals(
            interactions.report().selectExpr("n_plays n_listens"),
            count_table_rows(
                n_users=interactions.active_users(),
                n_items=full_matrix.tracks,
                n_interactions=full_matrix.cells,
            ),
            split_counts,
            summarize_report(evaluation.ranking_report()).select(
                "precision_at_10", "recall_at_10"
            ),
        )
        return write_json_lines(summary, output, "evaluation")
