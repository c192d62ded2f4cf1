"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame


def plain(value: Any) -> Any:
    """Recursively convert rows and structs to tuples, and arrays to lists."""
    if isinstance(value, dict):
        return plain(tuple(value.values()))
    if isinstance(value, (tuple, list)):
        return (list if isinstance(value, list) else tuple)(map(plain, value))
    return value


def _row_sort_key(row: tuple) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value:.4e}" for value in row if isinstance(value, float)
    ]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            plain(data.collect() if isinstance(data, DataFrame) else data),
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual_rows, expected_rows)
            if not _is_close(left, right)
        ),
        None,
    )
    assert (
        mismatch is None
    ), f"found {mismatch[0]}, expected {mismatch[1]} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(data_dir, query)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def assert_top_n(rows: list, scores: np.ndarray, n: int) -> None:
    """Assert that ``(query_id, rank, item_id, score)`` rows rank each query's top ``n`` distinct items by score."""
    assert sorted(row[:2] for row in rows) == [
        (query_id, rank + 1) for query_id in range(len(scores)) for rank in range(n)
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    sorted_scores = -np.sort(-scores, axis=1)
    for query_id, rank, item_id, score in rows:
        assert scores[query_id, item_id] == pytest.approx(
            sorted_scores[query_id, rank - 1], abs=1e-9
        )
        assert score == pytest.approx(scores[query_id, item_id], abs=5.1e-5)
