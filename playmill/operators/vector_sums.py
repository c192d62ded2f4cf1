"""Distributed sums of vectors and their outer products."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from playmill.functions.vectors import to_matrix


def sum_vectors(df: DataFrame, group_cols: Sequence[str], vector_col: str) -> DataFrame:
    """Return ``group_cols`` and the element-wise sum of each group's equal-length vectors, as doubles.

    Each position is summed separately, so partial aggregation reduces a hot key before the shuffle.
    """
    return (
        df.select(*group_cols, posexplode(vector_col).alias("_position", "_value"))
        .groupBy(*group_cols, "_position")
        .agg(F.sum("_value").alias("_value"))
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_list(struct("_position", "_value")))["_value"].alias(
                vector_col
            )
        )
    )


def gram_matrix(df: DataFrame, vector_col: str, n_dims: int) -> np.ndarray:
    """Return the ``n_dims`` by ``n_dims`` sum of the vectors' outer products; each task emits one partial sum."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch[0]) for batch in filter(len, batches))
        yield pa.record_batch(
            {
                "part": [
                    sum(
                        (matrix.T @ matrix for matrix in matrices),
                        np.zeros((n_dims, n_dims)),
                    ).ravel()
                ]
            }
        )

    total = sum_vectors(
        df.select(vector_col).mapInArrow(compute_partial_gram, "part array<double>"),
        [],
        "part",
    ).first()[0]
    return np.reshape(total or np.zeros(n_dims**2), (n_dims, n_dims))
