"""Scratch storage for intermediate results, in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from playmill.session import SHUFFLE_CLEANUP_SETTINGS, configured
from playmill.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_scope_paths: ContextVar[list[str]] = ContextVar("made_in_scope")
_owned_checkpoints: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a dedicated temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None)
                or _create_local_scratch_root(sc.master)
            )
        return sc.getCheckpointDir()


def _create_local_scratch_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="playmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, inside the current :func:`scratch_scope` if there is one."""
    return f"{_scope.get() or get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a new directory that is deleted on exit.

    Results needed afterwards must be written elsewhere or collected inside the block.
    """
    scope_dir = new_scratch_path(spark, "scope")
    cleanup_paths = [scope_dir]
    tokens = _scope.set(scope_dir), _scope_paths.set(cleanup_paths)
    try:
        yield
    finally:
        for token in tokens:
            token.var.reset(token)
        for path in cleanup_paths:
            filesystem, hadoop_path = files.resolve(spark, path)
            filesystem.delete(hadoop_path, True)


def checkpoint(
    df: DataFrame, writer_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet in the scratch directory and read it back to truncate its lineage.

    Parquet allows column pruning downstream and lets Spark base broadcast decisions on the table's actual size.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.options(**(writer_options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint ``build_df()``, deleting shuffle files after each action and intermediate tables at the end."""
    outer_context = copy_context()
    with scratch_scope(spark), configured(spark, SHUFFLE_CLEANUP_SETTINGS):
        return outer_context.run(checkpoint, build_df())


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Truncate lineage in a loop and delete upstream shuffle files, which would otherwise accumulate on executors."""
    get_scratch_root(df.sparkSession)
    checkpointed = df.checkpoint()
    _owned_checkpoints[checkpointed] = (
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    _scope_paths.get([]).append(_owned_checkpoints[checkpointed])
    df.rdd.cleanShuffleDependencies()
    return checkpointed


def persist_and_release(df: DataFrame) -> None:
    """Persist ``df`` to executor disks, preserving its partitioning, and delete its upstream shuffle files."""
    df.persist(StorageLevel.DISK_ONLY).count()
    # Spark's shuffle cleanup stops at a cache, so it must start from the cached RDD rather than a downstream reader.
    df._jdf.queryExecution().withCachedData().cacheBuilder().cachedColumnBuffers().cleanShuffleDependencies(
        True
    )


def delete_checkpoint(df: DataFrame) -> None:
    """Delete the files :func:`checkpoint_and_release` wrote for ``df``. Any other DataFrame raises ``ValueError``."""
    if df not in _owned_checkpoints:
        raise ValueError(
            "only a result of checkpoint_and_release can be discarded, and only once"
        )
    filesystem, hadoop_path = files.resolve(df.sparkSession, _owned_checkpoints.pop(df))
    filesystem.delete(hadoop_path, True)
