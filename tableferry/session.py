"""Spark session setup and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CLEAN_CHECKPOINTS = "spark.cleaner.referenceTracking.cleanCheckpoints"

# Spark settings tuned for these jobs. They do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    CLEAN_CHECKPOINTS: "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run many short queries, so cache generated code and reuse it across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "tableferry",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``SETTINGS``; ``master`` defaults to that of ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each SQL setting that is not already explicitly set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item in a thread pool, so small jobs share the cluster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        # Each call needs its own copy of the caller's context, job group and local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
