"""Test ranking, row numbering and running aggregates on groups that span many partitions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from playmill.operators.partitioning import join_skewed_aggregate
from playmill.operators.ranking import (
    sample_rows,
    global_top_k,
    with_row_number,
    with_group_row_number,
    top_k_per_group,
    with_preceding_aggregates,
)
from playmill.operators.totals import cross_join_totals, count_table_rows
from playmill.operators.vector_sums import sum_vectors
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rows():
    rng = random.Random(1)
    group_keys = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    return [
        (rng.choice(group_keys), index, rng.choice([None, rng.randrange(1000)]))
        for index in range(3000)
    ]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(
        random.Random(2).sample(rows, len(rows)), "owner string, turn int, value bigint"
    )


def group_by_owner(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups.values()


def test_rows_are_numbered_in_code_point_order(spark):
    names = ["", " ", "Z", "a", "é", "é", "￿", "\U0001f3b5", *map(str, range(500))]
    numbered_df = with_row_number(
        spark.createDataFrame([(name,) for name in names], "name string"),
        "id",
        ["name"],
        start=1,
    )
    assert_rows_equal(
        numbered_df,
        [(name, row_number) for row_number, name in enumerate(sorted(names), 1)],
    )


def test_row_numbering_handles_empty_input(frame):
    assert with_row_number(frame.limit(0), "id", ["turn"]).collect() == []
    assert (
        with_group_row_number(frame.limit(0), "id", ["owner"], ["turn"]).collect() == []
    )


def test_running_aggregates_span_partitions(frame, rows):
    value = col("value")
    result_df = with_preceding_aggregates(
        frame,
        ["owner"],
        ["turn"],
        {"sum": (F.sum, value), "min": (F.min, value), "max": (F.max, value)},
    )
    expected = []
    for group in group_by_owner(rows):
        preceding = []
        for row in group:
            expected.append(
                (
                    *row,
                    *(
                        agg_func(preceding) if preceding else None
                        for agg_func in (sum, min, max)
                    ),
                )
            )
            preceding += [] if row[2] is None else [row[2]]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_keeps_the_first_rows_of_each_group(frame, rows, k):
    expected = [
        (*row, rank)
        for group in group_by_owner(rows)
        for rank, row in enumerate(group[::-1][:k], 1)
    ]
    assert_rows_equal(top_k_per_group(frame, k, ["owner"], [desc("turn")]), expected)


def test_top_k_applies_partial_group_limit_before_shuffle(frame, capsys):
    top_k_per_group(frame, 3, ["owner"], ["turn"]).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]


def test_global_top_k_ranks_across_all_rows(frame, rows):
    assert_rows_equal(
        global_top_k(frame, 2, [desc("turn")]), [(*rows[-1], 1), (*rows[-2], 2)]
    )


def test_sample_depends_on_seed_but_not_partitioning(frame):
    sample = sample_rows(frame, 20, "turn", seed=1).collect()
    assert len(sample) == 20
    assert sample == sample_rows(frame.repartition(3), 20, "turn", seed=1).collect()
    assert sample != sample_rows(frame, 20, "turn", seed=2).collect()


def test_aggregate_join_uses_aqe_skew_join_for_hot_key(spark, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    plays_df = spark.range(60_000, numPartitions=8).withColumn(
        "user", when(col("id") % 5 > 0, -1).otherwise(col("id"))
    )
    joined_df = (
        join_skewed_aggregate(plays_df, plays_df.groupBy("user").count(), "user")
        .groupBy("user")
        .agg(F.max("id"), F.max("count"))
    )
    assert len(joined_df.collect()) == 12_001
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_cross_join_adds_totals_to_every_row(spark):
    counts_df = count_table_rows(none=spark.range(0), some=spark.range(5))
    assert_rows_equal(
        cross_join_totals(spark.range(2), counts_df), [(0, 0, 5), (1, 0, 5)]
    )


def test_vectors_are_summed_by_key(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 2.0]), (1, [3.0, -2.0]), (None, [5.0, 6.0])],
        "key int, v array<double>",
    )
    assert_rows_equal(
        sum_vectors(vectors_df, ["key"], "v"), [(1, [4.0, 0.0]), (None, [5.0, 6.0])]
    )
