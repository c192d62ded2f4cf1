"""Test scratch storage and checkpoint cleanup for intermediate results."""

from unittest.mock import Mock

import pytest

from playmill import scratch
from playmill.session import run_concurrently
from playmill.sources import files


def cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    scratch.get_scratch_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session({}))


def test_checkpoint_is_readable_after_shuffle_cleanup(spark):
    df = spark.range(10)
    for _ in range(3):
        df = scratch.checkpoint_and_release(
            df.repartition(3).selectExpr("id + 1 AS id")
        )
    assert sorted(row.id for row in df.collect()) == list(range(3, 13))


def test_delete_checkpoint_rejects_tables_not_from_checkpoint_and_release(spark):
    df = scratch.checkpoint(spark.range(3))
    with pytest.raises(ValueError, match="checkpoint_and_release"):
        scratch.delete_checkpoint(df)
    assert df.count() == 3


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    def list_scratch_paths():
        return files.glob_paths(
            spark, f"{scratch.get_scratch_root(spark)}/{{table,scope}}-*"
        )

    outer_df = scratch.checkpoint(spark.range(3))
    paths_before = list_scratch_paths()
    with scratch.scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: scratch.checkpoint(outer_df))
        assert (
            scoped_df.count() == 3
            and len(list_scratch_paths()) == len(paths_before) + 1
        )
    assert list_scratch_paths() == paths_before and outer_df.count() == 3
