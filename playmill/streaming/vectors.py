"""Incrementally update the festival index from a stream of vector writes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmill.plans.festival_index import FestivalIndex
from playmill.streaming.arrivals import run_foreach_batch


def upsert_vector_stream(updates: DataFrame, output_dir: str) -> FestivalIndex:
    """Upsert each micro-batch into the index at ``output_dir``. Upserts are idempotent, so replays are safe."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        FestivalIndex(batch_df.sparkSession, output_dir).upsert(batch_df)

    run_foreach_batch(updates, output_dir, upsert_batch)
    return FestivalIndex(updates.sparkSession, output_dir)
