"""Spark session setup and helpers for running independent steps concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Recommended Spark configuration for these jobs. Results do not depend on it.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Coded answers compress about 50x in Parquet, so use a lower broadcast threshold for file size than runtime size.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Checkpoints are intermediate data: clean them up when their DataFrames go out of scope.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single job overflows the default codegen cache, and each isolated session compiles its own classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every Column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_PARALLEL_STEPS = 32


def build_session(
    app_name: str = "kinfold",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. `settings` overrides `RECOMMENDED_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_cpu_bound_partitions(spark: SparkSession) -> int:
    """Return a partition count for CPU-bound work on data so small that Spark would use a single task."""
    return min(get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so small ones do not leave the cluster idle, and return their results."""
    with ThreadPoolExecutor(min(len(steps), MAX_PARALLEL_STEPS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
