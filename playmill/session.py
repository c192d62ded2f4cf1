"""Spark session setup."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import copy_context
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Lets adaptive query execution (AQE) split skewed join partitions even if that adds a shuffle after the join.
FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Deletes an action's shuffle files when it completes; otherwise they remain until the driver runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    FORCE_SKEW_JOIN_KEY: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many short stages, so avoid the overhead of capturing call sites and recompiling generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, using spark-submit's master if ``master`` is omitted.

    Unless set explicitly, the shuffle partition count is the larger of Spark's default and four per core. AQE
    coalesces small partitions but never adds any.
    """
    builder = SparkSession.builder.appName("playmill").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        default_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            max(default_partitions, 4 * spark.sparkContext.defaultParallelism),
        )
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization in an externally created session, unless the option is already set."""
    if spark.conf.get(FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_KEY, "true")


def trim_driver_memory(spark: SparkSession) -> None:
    """Release the driver JVM's freed native memory to the OS, if the JVM supports it.

    The C allocator retains memory used by compilers and short-lived threads. In a job with many queries, this
    off-heap memory accumulates and counts against the driver container's memory limit.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The platform MBeanServer's implementation class is not exported, so the call must go through its interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
