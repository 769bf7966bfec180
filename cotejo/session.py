"""SparkSession helpers and the configuration that the jobs are tuned for."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Allow small partitions: even 1 MB of compressed lines takes seconds to parse and write.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Lets a task write parsed rows partitioned by table without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A load compiles several hundred generated classes; keep them cached for the next batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cotejo").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(
    spark: SparkSession, action: Callable[[str, Any], Any], items: Mapping[str, Any]
) -> dict[str, Any]:
    """Run an action for each named item concurrently, so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name, item)
            for name, item in items.items()
        }
    return {name: future.result() for name, future in futures.items()}
