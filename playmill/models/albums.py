"""Album recommendations using the implicit-feedback model. Albums are the catalogue's release groups."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from playmill.models.als import AlsSettings, fit_als
from playmill.models.factors import FactorModel
from playmill.operators.ranking import with_row_number
from playmill.plans.evaluation import RankingEvaluation, summarize_report
from playmill.plans.matrix import PlayMatrix, build_confidence_cells
from playmill.plans.splits import TEST_DAYS, TrainTestSplit
from playmill.scratch import checkpoint
from playmill.session import run_concurrently

# There are far fewer albums than tracks, so confidence weights are lower and regularization is stronger. With the track
# settings, the model would overfit each user's library and score everything else near zero.
ALPHA = 10.0
ALBUM_ALS_SETTINGS = AlsSettings(factors=128, regularization=30.0, iterations=6)


@dataclass(frozen=True)
class AlbumPlays:
    """Album play counts from a stored table of listens joined to the catalogue.

    Plays from the last ``test_days`` days are held out, or none if it is ``None``; plays without a timestamp are used
    for training. In the matrix and the model, albums take the place of tracks.
    """

    joined: DataFrame
    test_days: int | None = TEST_DAYS

    @cached_property
    def _pairs(self) -> DataFrame:
        """Every user-album pair with its training ``play_count``, which is 0 for a held-out pair."""
        plays = self.joined.dropna(subset="group_mbid")
        is_held_out = lit(False)
        if self.test_days is not None:
            cutoff = plays.agg(
                F.max("listened_at") - lit(timedelta(days=self.test_days))
            ).scalar()
            is_held_out = coalesce(col("listened_at") > cutoff, lit(False))
        return checkpoint(
            plays.withColumn("is_held_out", is_held_out)
            .groupBy("user_name", "group_mbid", "group_title", "linked_artist_name")
            .agg(count_if(~col("is_held_out")).alias("play_count"))
        )

    @cached_property
    def _sides(self) -> list[DataFrame]:
        """The user and album dimensions, with ids in code-point order and ``is_known`` marking rows with training plays."""
        pairs = self._pairs

        def build_dimension(id_column: str, *columns: str) -> DataFrame:
            return with_row_number(
                pairs.groupBy(*columns).agg(
                    (F.max("play_count") > 0).alias("is_known")
                ),
                id_column,
                columns[:1],
            )

        return run_concurrently(
            pairs.sparkSession,
            lambda: build_dimension("user_id", "user_name"),
            lambda: build_dimension(
                "track_id", "group_mbid", "group_title", "linked_artist_name"
            ),
        )

    @cached_property
    def _split(self) -> TrainTestSplit:
        users, albums = self._sides
        indexed_pairs = self._pairs.join(users.filter("is_known"), "user_name").join(
            albums, "group_mbid"
        )
        cells = checkpoint(build_confidence_cells(indexed_pairs, ALPHA))
        return TrainTestSplit(
            cells.filter(col("play_count") > 0), cells.filter(col("play_count") == 0)
        )

    def fit(self, settings: AlsSettings = ALBUM_ALS_SETTINGS) -> FactorModel:
        """Fit an ALS model on the users and albums that have training plays."""
        users, albums = (dimension.filter("is_known") for dimension in self._sides)
        mappings = users.select("user_id", "user_name"), albums.selectExpr(
            "track_id", "group_mbid track_key"
        )
        return fit_als(PlayMatrix(self._split.train, *mappings), settings)

    def recommend(self, model: FactorModel, n: int) -> DataFrame:
        """Return each user's top ``n`` albums as ids, excluding albums they played in the training set."""
        return checkpoint(model.recommend(n, self._split.train))

    def with_names(self, recommendations: DataFrame) -> DataFrame:
        """Join user, album and artist names onto the recommendations."""
        users, albums = self._sides
        enriched = recommendations.join(users, "user_id").join(albums, "track_id")
        return enriched.select(
            "user_name",
            "rank",
            "group_mbid",
            "group_title",
            "linked_artist_name",
            "score",
        )

    def quality(self, recommendations: DataFrame) -> DataFrame:
        """Return one row of ranking metrics on the held-out albums, plus ``coverage`` of all played albums."""
        albums = self._sides[1]
        n_recommended = recommendations.agg(count_distinct("track_id")).scalar()
        n_played = albums.agg(count("*")).scalar()
        metrics = summarize_report(
            RankingEvaluation(recommendations, self._split, albums).ranking_report()
        )
        return metrics.withColumn("coverage", try_divide(n_recommended, n_played))
