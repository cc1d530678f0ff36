"""Spark session configuration and concurrent execution of independent actions.

These settings do not affect results: jobs return the same rows in any session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Cleaning 21 fields generates a method too large for HotSpot to JIT-compile. This makes Spark split it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write valid and rejected lines to their output partitions without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Unlike the default INT96, this type has min/max statistics, so load time filters can skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SESSION_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # A refresh runs many short queries; the next three settings reduce per-query overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def job_settings(spark: SparkSession) -> Iterator[None]:
    """Apply any ``JOB_SETTINGS`` not already set on the session for the duration of the ``with`` block."""
    unset_keys = [key for key in JOB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, JOB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently so that small jobs do not underutilize the cluster.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
