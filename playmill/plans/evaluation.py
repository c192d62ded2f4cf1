"""Offline evaluation of recommendations against held-out tracks."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from playmill.operators.totals import cross_join_totals, count_table_rows
from playmill.plans.matrix import CELL_KEY
from playmill.plans.splits import TrainTestSplit

CUTOFFS = (5, 10, 20)
# Metric thresholds that a recommender must exceed.
QUALITY_TARGETS = {
    "precision_at_10": 0.1,
    "recall_at_10": 0.05,
    "ndcg_at_10": 0.15,
    "coverage": 0.3,
}


@dataclass(frozen=True)
class RankingEvaluation:
    """Evaluates recommendation ``lists`` (``user_id, rank, track_id``) for every user in the test set.

    Users without recommendations score zero. ``tracks`` is the full catalogue, used to compute coverage.
    """

    lists: DataFrame
    split: TrainTestSplit
    tracks: DataFrame
    cutoffs: Sequence[int] = CUTOFFS

    def _hits(self) -> DataFrame:
        """Return ``n_relevant`` and sorted ``hit_ranks`` per test user. List length bounds the array size."""
        return (
            self.split.test.join(self.lists.select(*CELL_KEY, "rank"), CELL_KEY, "left")
            .groupBy("user_id")
            .agg(
                count("*").alias("n_relevant"),
                sort_array(collect_list("rank")).alias("hit_ranks"),
            )
        )

    def per_user(self) -> DataFrame:
        """Compute the ranking metrics for each user at each cutoff ``k``."""
        k = col("k")
        return (
            self._hits()
            .withColumn("k", explode(lit(list(self.cutoffs))))
            .select(
                "user_id",
                "k",
                "n_relevant",
                size(_hits_at_k(k)).cast("long").alias("hits"),
                *(metric(k).alias(f"{name}_at_k") for name, metric in _METRICS.items()),
                _average_precision().alias("average_precision"),
            )
        )

    def ranking_report(self) -> DataFrame:
        """Return the mean, population standard deviation and user count for each ranking metric."""
        metric_columns = {
            f"{name}@{k}": metric(lit(k))
            for name, metric in _METRICS.items()
            for k in self.cutoffs
        }
        metric_columns["map"] = _average_precision()
        metric_stats = (
            struct(
                lit(name).alias("metric"),
                avg(name).alias("metric_value"),
                stddev_pop(name).alias("std"),
                count("*").alias("n_users"),
            )
            for name in metric_columns
        )
        return (
            self._hits()
            .withColumns(metric_columns)
            .agg(array(*metric_stats).alias("rows"))
            .select(inline("rows"))
        )

    def reach(self) -> DataFrame:
        """Return one row with the catalogue coverage and novelty of the tracks recommended to test users."""
        recommended = self.lists.join(
            self.split.test.select("user_id").distinct(), "user_id", "left_semi"
        )
        track_weights = self.split.train.groupBy("track_id").agg(
            F.sum("confidence").alias("weight")
        )
        totals = (
            recommended.select("track_id")
            .distinct()
            .join(track_weights, "track_id", "left")
            .agg(
                count("*").alias("n_recommended"),
                avg(zeroifnull("weight")).alias("weight"),
            )
        )
        popularity = try_divide("weight", "all_weight")
        total_weight = self.split.train.agg(F.sum("confidence").alias("all_weight"))
        return cross_join_totals(
            totals, count_table_rows(n_total=self.tracks), total_weight
        ).select(
            "n_recommended",
            "n_total",
            try_divide("n_recommended", "n_total").alias("coverage"),
            popularity.alias("avg_popularity"),
            (-log2(popularity)).alias("novelty"),
        )

    def report(self) -> DataFrame:
        """Return the ranking report plus coverage and novelty rows. Values are null if there are no test users."""
        user_count = self.split.test.agg(count_distinct("user_id").alias("n_users"))
        reach_metrics = cross_join_totals(self.reach(), user_count).unpivot(
            "n_users", ["coverage", "novelty"], "metric", "metric_value"
        )
        masked_metrics = reach_metrics.withColumn(
            "metric_value", when(col("n_users") > 0, col("metric_value"))
        )
        return self.ranking_report().unionByName(
            masked_metrics, allowMissingColumns=True
        )


def summarize_report(report: DataFrame) -> DataFrame:
    """Pivot a report into one row: ``n_users``, the mean metrics at k=10, mean average precision and coverage."""
    metric_by_column = {f"{name}_at_10": f"{name}@10" for name in _METRICS}
    metric_by_column |= {"mean_average_precision": "map", "coverage": "coverage"}
    return report.agg(
        F.max("n_users").alias("n_users"),
        *(
            F.max(when(col("metric") == metric, col("metric_value"))).alias(name)
            for name, metric in metric_by_column.items()
        ),
    )


def meets_targets() -> Column:
    """True for a summary row that exceeds every quality target."""
    return coalesce(
        reduce(
            operator.and_,
            (col(name) > target for name, target in QUALITY_TARGETS.items()),
        ),
        lit(False),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _hits_at_k(k: Column) -> Column:
    return F.filter("hit_ranks", lambda rank: rank <= k)


def _dcg(ranks: Column) -> Column:
    return _array_sum(transform(ranks, lambda rank: 1 / log2(rank + 1)))


def _average_precision() -> Column:
    return _array_sum(
        transform("hit_ranks", lambda rank, index: (index + 1) / rank)
    ) / col("n_relevant")


_METRICS: dict[str, Callable[[Column], Column]] = {
    "precision": lambda k: size(_hits_at_k(k)) / k,
    "recall": lambda k: size(_hits_at_k(k)) / col("n_relevant"),
    "ndcg": lambda k: _dcg(_hits_at_k(k))
    / _dcg(sequence(lit(1), least(k, "n_relevant"))),
}
