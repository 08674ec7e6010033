"""Spark session setup tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by plant and day; the default falls back to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The JVM does not JIT-compile generated methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A micro-batch generates more classes than the default cache size of 100, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These jobs add no session artifacts, and isolation makes each stream compile its own classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep streaming state, such as one row per meter, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

# Readings take about 10 bytes per row in Parquet and over 100 in memory, so a default-size split expands to gigabytes.
# Spark's default file open cost would limit a task to 32 files, no matter how small they are.
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.files.openCostInBytes": 16 * 2**10,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("wattmill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def bulk_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism so that each task lists many paths instead of one."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    max_tasks = 4 * max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return using_settings(spark, {key: str(min(int(spark.conf.get(key)), max_tasks))})


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file splits at a size a task can sort in memory. Lower existing values are preserved."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    original_settings = {key: spark.conf.get(key) for key in _SMALL_SPLIT_SETTINGS}
    # Restore only the settings this call lowered, so overlapping calls in parallel steps do not leak overrides.
    lowered_keys = [
        key
        for key, limit in _SMALL_SPLIT_SETTINGS.items()
        if parse_bytes(original_settings[key]) > limit
    ]
    try:
        for key in lowered_keys:
            spark.conf.set(key, str(_SMALL_SPLIT_SETTINGS[key]))
        yield
    finally:
        for key in lowered_keys:
            spark.conf.set(key, original_settings[key])


def run_in_parallel(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that their Spark jobs share the executors."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
