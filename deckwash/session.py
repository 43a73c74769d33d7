"""Spark session setup and performance tuning. None of these settings affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These take effect only when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One run compiles a few hundred small plans; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, codegen queries the driver for every unresolved class name.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Records the shuffle partition count set by this library, to distinguish it from a user override.
MANAGED_PARTITIONS_SETTING = "spark.deckwash.shuffle.partitions"

SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

METHOD_SIZE_SETTING = "spark.sql.codegen.hugeMethodLimit"

# The JVM does not JIT-compile methods above this bytecode size, however often they run.
MAX_COMPILED_METHOD_BYTES = 8000

INPUT_BYTES_PER_SHUFFLE_PARTITION = 128 * 1024**2
MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session."""
    builder = SparkSession.builder.appName("deckwash")
    if master:
        builder = builder.master(master)
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Size shuffle partitions for a single-job session.

    Like `increase_shuffle_partitions`, but starts from one partition per core.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        _set_shuffle_partitions(spark, spark.sparkContext.defaultParallelism)
    increase_shuffle_partitions(spark, input_bytes)


def increase_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the shuffle partition count to fit the input size, unless the user has set it.

    Spark coalesces small partitions, but cannot go above its default of 200 on its own.
    """
    target_partitions = min(
        input_bytes // INPUT_BYTES_PER_SHUFFLE_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions <= int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)):
        return
    managed_partitions = spark.conf.get(MANAGED_PARTITIONS_SETTING, None)
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) in (None, managed_partitions):
        _set_shuffle_partitions(spark, target_partitions)


@contextmanager
def scans_split(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily request at least ``tasks`` partitions per file scan (best effort)."""
    previous = spark.conf.get(SCAN_TASKS_SETTING, None)
    baseline_tasks = int(previous or spark.sparkContext.defaultParallelism)
    spark.conf.set(SCAN_TASKS_SETTING, str(max(tasks, baseline_tasks)))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(SCAN_TASKS_SETTING)
        else:
            spark.conf.set(SCAN_TASKS_SETTING, previous)


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap whole-stage codegen methods at the JIT limit, unless a limit is already set.

    Imputing, scaling and encoding a row in one oversized method is several times slower.
    """
    if spark.conf.get(METHOD_SIZE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(METHOD_SIZE_SETTING, str(MAX_COMPILED_METHOD_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(METHOD_SIZE_SETTING)


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already explicitly configured."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _set_shuffle_partitions(spark: SparkSession, num_partitions: int) -> None:
    for key in (SHUFFLE_PARTITIONS_KEY, MANAGED_PARTITIONS_SETTING):
        spark.conf.set(key, str(num_partitions))
