"""Tests for recovery from shuffle output lost mid-job, as happens on executor loss."""

import threading
from contextlib import contextmanager

import numpy as np
import pytest

from playmill.models.als import AlsSettings, fit_als
from playmill.queries import inputs, library, listens, tracks

pytestmark = pytest.mark.slow

QUERIES = [
    listens.merge_play_counts,
    listens.next_track_transitions,
    tracks.track_dedup_map,
    tracks.track_search_distinct,
    library.current_likes,
]


@contextmanager
def losing_shuffles(spark):
    """Repeatedly unregister all shuffle output, with exponential backoff so that jobs can finish."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()
    host = spark_env.blockManager().blockManagerId().host()

    def unregister_shuffle_outputs():
        delay_seconds = 0.7
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
            delay_seconds *= 1.3

    fault_thread = threading.Thread(target=unregister_shuffle_outputs)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()


def test_als_factors_are_unchanged_by_shuffle_loss(spark, small_tables):
    matrix = inputs.matrix_of(spark, small_tables)

    def fit_user_factors():
        model = fit_als(
            matrix, AlsSettings(factors=8, iterations=3), block_values=20_000
        )
        return np.array([row.factors for row in sorted(model.users.collect())])

    baseline_factors = fit_user_factors()
    with losing_shuffles(spark):
        np.testing.assert_allclose(fit_user_factors(), baseline_factors, atol=1e-3)
