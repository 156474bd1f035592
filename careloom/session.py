"""SparkSession setup, scoped configuration and concurrent execution of Spark actions."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Repeated runs and micro-batches generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Apply a runtime Bloom filter of the job's patients to every scan larger than one split. The
    # filter takes 8 MB and has a 10% false positive rate at ten million patients.
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "128m",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 26),
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 16

# Target number of narrow rows per aggregation task, and their approximate shuffle size.
_NARROW_TASK_ROWS = 500_000
_NARROW_TASK_SIZE = "4m"


def build_session(
    app_name: str = "careloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``.

    The settings only affect performance: jobs return the same results on any other session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def tune_shuffle_for_narrow_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily limit shuffle partition size for ``row_count`` narrow rows of ids and counts.

    Spark sizes partitions by compressed bytes and caps the partition count. Narrow rows compress
    to a few bytes each, but need 10 to 30 times as much memory during aggregation.
    """
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(default_partitions, math.ceil(row_count / _NARROW_TASK_ROWS))
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _NARROW_TASK_SIZE,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return session_defaults(spark, settings)


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results once all finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
