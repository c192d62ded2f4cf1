"""Incremental fold-in of users into a trained factor model between training runs.

With the track vectors fixed, the vector that minimises the model's loss for one user has a closed form: a single
half step of alternating least squares. This reuses the blocked ALS solver, so large histories are split across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from playmill.models.als import fit_users
from playmill.models.factors import FactorModel
from playmill.operators.ranking import with_row_number
from playmill.operators.totals import cross_join_totals
from playmill.plans.matrix import PlayMatrix, build_confidence_cells
from playmill.scratch import checkpoint


@dataclass(frozen=True)
class FoldInModel:
    """Updates a ``trained`` model from cumulative ``counts`` of ``user_name, track_key, play_count, new_plays``.

    A user's cells are their play counts for tracks in the model. Any user with new plays in a cell is refreshed,
    with no minimum threshold. Each vector is recomputed from all of the user's cells, independently of its previous
    value, so folding in the same counts is idempotent.
    """

    trained: FactorModel
    counts: DataFrame

    @cached_property
    def _heard(self) -> DataFrame:
        """Play counts with a ``track_id``, which is null for tracks not in the model."""
        counts_with_ids = self.counts.join(
            self.trained.tracks.select("track_id", "track_key"), "track_key", "left"
        )
        return checkpoint(
            counts_with_ids.select("user_name", "track_id", "play_count", "new_plays")
        )

    @cached_property
    def refreshed(self) -> DataFrame:
        """Refreshed users as ``user_id, user_name, is_new, n_tracks``. New users get the next ids, in name order."""
        active_users = checkpoint(
            self._heard.dropna(subset="track_id")
            .groupBy("user_name")
            .agg(count("*").alias("n_tracks"), F.max("new_plays").alias("new_plays"))
            .filter(col("new_plays") > 0)
            .join(
                self.trained.users.select("user_id", "user_name"), "user_name", "left"
            )
            .select(
                "user_id",
                "user_name",
                col("user_id").isNull().alias("is_new"),
                "n_tracks",
            )
        )
        next_id = self.trained.users.agg(zeroifnull(F.max("user_id") + 1)).first()[0]
        new_users = with_row_number(
            active_users.filter("is_new"), "user_id", ["user_name"], next_id
        )
        return active_users.filter(~col("is_new")).unionByName(new_users)

    def matrix(self) -> PlayMatrix:
        """Build the current play matrix for both existing and new users."""
        users = self.trained.users.select("user_id", "user_name")
        users = users.union(self.refreshed.filter("is_new").select(users.columns))
        cells = build_confidence_cells(
            self._heard.dropna(subset="track_id").join(users, "user_name")
        )
        return PlayMatrix(
            cells, users, self.trained.tracks.select("track_id", "track_key")
        )

    def model(self, matrix: PlayMatrix) -> FactorModel:
        """Return the model with the refreshed users' vectors upserted, given the saved output of :meth:`matrix`."""
        cells = checkpoint(matrix.cells.join(self.refreshed, "user_id", "left_semi"))
        vectors = fit_users(cells, self.trained).toDF("user_id", "factors")
        unchanged_users = self.trained.users.join(
            self.refreshed, "user_id", "left_anti"
        )
        users = unchanged_users.union(
            self.refreshed.join(vectors, "user_id").select(unchanged_users.columns)
        )
        return FactorModel(users, self.trained.tracks, self.trained.settings)

    def report(self) -> DataFrame:
        """Return one row counting the new and returning users refreshed, and the plays of tracks not in the model."""
        user_counts = self.refreshed.agg(
            count_if("is_new").alias("n_new_users"),
            count_if(~col("is_new")).alias("n_returning_users"),
        )
        unknown_track_plays = self._heard.filter(col("track_id").isNull()).agg(
            zeroifnull(F.sum("play_count")).alias("n_unknown_track_plays"),
            zeroifnull(F.sum("new_plays")).alias("n_new_unknown_track_plays"),
        )
        return cross_join_totals(user_counts, unknown_track_plays)
