"""Helpers for measuring the disk usage of Spark jobs."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

from playmill.scratch import get_scratch_root


def list_scratch_paths(spark, pattern):
    return set(Path(urlparse(get_scratch_root(spark)).path).rglob(pattern))


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def measure_bytes_written(spark, job):
    """Run ``job`` and return its result and the total size in bytes of its shuffle files and scratch tables.

    Shuffle files are polled while the job runs, because Spark may clean up a consumed shuffle at any time.
    """
    existing_paths = list_shuffle_files(spark) | list_scratch_paths(spark, "part-*")
    file_sizes = {}
    is_done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        while not is_done:
            is_done = bool(wait([future], timeout=0.05).done)
            for path in (
                list_shuffle_files(spark)
                | (list_scratch_paths(spark, "part-*") if is_done else set())
            ) - existing_paths:
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
    return future.result(), sum(file_sizes.values())
