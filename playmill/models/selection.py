"""Evaluation, hyperparameter tuning and comparison of recommenders on held-out tracks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextvars import copy_context
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from playmill.models.als import AlsSettings, fit_als
from playmill.models.factors import FactorModel
from playmill.operators.factorization import BLOCK_VALUES
from playmill.operators.ranking import global_top_k
from playmill.plans import neighborhood
from playmill.plans.evaluation import (
    CUTOFFS,
    RankingEvaluation,
    summarize_report,
    meets_targets,
)
from playmill.plans.matrix import PlayMatrix
from playmill.plans.splits import TrainTestSplit
from playmill.scratch import (
    checkpoint,
    checkpoint_and_release,
    delete_checkpoint,
    new_scratch_path,
    scratch_scope,
)
from playmill.session import run_concurrently

_METRICS_AT_10 = ["n_users", "precision_at_10", "recall_at_10", "ndcg_at_10"]


def evaluate_model(
    model: FactorModel,
    split: TrainTestSplit,
    cutoffs: Sequence[int] = CUTOFFS,
    users: DataFrame | None = None,
) -> RankingEvaluation:
    """Evaluate a model fitted on ``split.train``, for all test users or for those in ``users``.

    Only training cells are excluded from recommendations; otherwise the test tracks could never be recommended.
    """
    if users is not None:
        split = replace(
            split, test=checkpoint(split.test.join(users, "user_id", "left_semi"))
        )
    # The search's shuffle files are much larger than its output, so release them immediately.
    search_results = checkpoint_and_release(
        model.recommend(max(cutoffs), heard=split.train, users=split.test)
    )
    recommendations = checkpoint(search_results)
    delete_checkpoint(search_results)
    return RankingEvaluation(recommendations, split, model.tracks, cutoffs)


def spot_check(model: FactorModel, matrix: PlayMatrix) -> DataFrame:
    """Return five recommendations for the most active user, and three tracks similar to the top one."""
    recommendations = checkpoint(
        model.with_names(model.recommend(5, matrix.cells, matrix.most_active_users(1)))
    )
    similar = model.similar_tracks(3, of=recommendations.filter(col("rank") == 1))
    combined = recommendations.select(
        lit("recommended"), "user_name", "rank", "track_key", "score"
    ).union(similar.select(lit("similar"), "track_key", "rank", "similar_key", "score"))
    return combined.toDF("list", "subject", "rank", "track_key", "score")


def grid_search(
    matrix: PlayMatrix,
    split: TrainTestSplit,
    factors: Sequence[int] = (64, 128),
    regularizations: Sequence[float] = (0.01, 0.1),
    iterations: int = AlsSettings.iterations,
) -> DataFrame:
    """Fit and evaluate every hyperparameter combination on one split, and flag the best by NDCG@10.

    Each trial keeps its metrics row and deletes its model. Trials run sequentially to limit disk usage to one
    fit, unless the whole grid fits in one block, in which case they run concurrently to avoid idle cores.
    """
    spark = matrix.cells.sparkSession

    def run_trial(settings: AlsSettings) -> DataFrame:
        param_columns = lit(settings.factors).alias("n_factors"), lit(
            settings.regularization
        ).alias("regularization")
        outer_context = copy_context()
        with scratch_scope(spark):
            model = fit_als(replace(matrix, cells=split.train), settings).save(
                new_scratch_path(spark, "model")
            )
            metrics = summarize_report(
                evaluate_model(model, split, [10]).ranking_report()
            )
            return outer_context.run(
                checkpoint, metrics.select(*param_columns, *_METRICS_AT_10)
            )

    grid = [
        AlsSettings(n_factors, regularization, iterations)
        for n_factors, regularization in product(factors, regularizations)
    ]
    fits_in_block = (
        split.train.count() * sum(settings.factors for settings in grid) <= BLOCK_VALUES
    )
    results = (
        run_concurrently(spark, *(partial(run_trial, settings) for settings in grid))
        if fits_in_block
        else map(run_trial, grid)
    )
    trials = reduce(DataFrame.union, results)
    ranked = global_top_k(
        trials, len(grid), [desc("ndcg_at_10"), "n_factors", "regularization"]
    )
    return ranked.select(*trials.columns, (col("rank") == 1).alias("is_best"))


def compare_recommenders(
    matrix: PlayMatrix, split: TrainTestSplit, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Evaluate the popularity, item-based and ALS recommenders on one split against the quality targets."""
    spark, n = matrix.cells.sparkSession, max(CUTOFFS)
    test_users = split.test.select("user_id").distinct()

    def recommend_with_als() -> DataFrame:
        train_matrix = PlayMatrix(
            split.train,
            matrix.users.join(
                split.train.select("user_id").distinct(), "user_id", "left_semi"
            ),
            matrix.tracks.join(
                split.train.select("track_id").distinct(), "track_id", "left_semi"
            ),
        )
        return (
            fit_als(train_matrix, settings)
            .save(new_scratch_path(spark, "model"))
            .recommend(n, split.train, test_users)
        )

    def evaluate_recommender(
        name: str, recommend: Callable[[], DataFrame]
    ) -> DataFrame:
        report = RankingEvaluation(
            checkpoint(recommend()), split, matrix.tracks, [10]
        ).report()
        return checkpoint(
            summarize_report(report).select(
                lit(name).alias("model"), *_METRICS_AT_10, "coverage"
            )
        )

    recommenders = {
        "popularity": partial(neighborhood.popular_unheard, split.train, test_users, n),
        "item_based": partial(neighborhood.item_based, split.train, n),
        "als": recommend_with_als,
    }
    results = run_concurrently(
        spark,
        *(
            partial(evaluate_recommender, name, recommend)
            for name, recommend in recommenders.items()
        ),
    )
    return reduce(DataFrame.union, results).withColumn("meets_targets", meets_targets())
