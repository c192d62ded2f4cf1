"""Test incremental batch stores: table contents, write amplification and bucket pruning."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmill.sources import files
from playmill.sources.batch_store import BatchStore, TableSpec, hash_bucketer
from tests.builders import write_files
from tests.comparison import assert_rows_equal

SCHEMA = "key bigint, n bigint"
TABLES = {
    "totals": TableSpec(
        SCHEMA,
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        hash_bucketer("key"),
    ),
    "log": TableSpec(SCHEMA),
}


def create_unit_counts_df(spark, start, stop):
    return spark.range(start, stop, numPartitions=1).selectExpr("id key", "1 n")


def test_small_batches_keep_write_amplification_and_segment_count_low(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), TABLES)
    expected = Counter()
    for batch_id, key_range in enumerate(
        [(0, 20_000), *((start, start + 30) for start in range(0, 170, 10))]
    ):
        store.commit(batch_id, totals=create_unit_counts_df(spark, *key_range))
        expected.update(range(*key_range))
    assert dict(store.read("totals").collect()) == expected

    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("*/totals/*/*.parquet")
    )
    assert rows_written - 20_000 < 4 * 17 * 30
    (bucket,) = store.buckets_of("totals", create_unit_counts_df(spark, 25, 26))
    bucket_df = store.segments("totals", [bucket])
    assert (
        len(bucket_df.inputFiles()) <= 5
        and bucket_df.filter("key = 25").agg(F.sum("n")).first()[0] == expected[25]
    )


def test_commits_are_idempotent_and_sequential(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), TABLES)
    assert store.read("log").collect() == []
    for batch_id, n_keys in [(0, 0), (1, 2), (2, 1), (2, 5), (1, 5)]:
        store.commit(
            batch_id,
            totals=create_unit_counts_df(spark, 0, n_keys),
            log=create_unit_counts_df(spark, 0, n_keys),
        )
    assert_rows_equal(store.read("totals"), [(0, 2), (1, 1)])
    assert store.read("log").count() == 3
    with pytest.raises(ValueError, match="before batch 3"):
        store.commit(4, log=create_unit_counts_df(spark, 0, 1))


def test_next_batch_is_found_without_listing_all_batches(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), TABLES)
    for batch_id in range(35):
        assert store.next_batch() == batch_id
        write_files(
            tmp_path, {f"batch-{batch_id:010d}/{files.COMPLETION_MARKER}": "{}"}
        )
