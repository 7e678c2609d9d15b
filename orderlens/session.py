"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

REQUIRED_SETTINGS = {
    # Feed timestamps are in UTC but carry no time zone.
    "spark.sql.session.timeZone": "UTC",
    # An amount that overflows must fail the job rather than turn into null.
    "spark.sql.ansi.enabled": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# AQE detects skew by compressed size, and rows with a hot key compress far better than others.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_settings = get_unset_settings(spark, settings)
    for name, value in unset_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in unset_settings:
            spark.conf.unset(name)


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` and any unset ``DEFAULT_SETTINGS`` to the session."""
    for name, value in (
        get_unset_settings(spark, DEFAULT_SETTINGS) | REQUIRED_SETTINGS
    ).items():
        spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str = "orderlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a configured session; master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Recording the Python call site of every expression doubles the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently to use otherwise idle cores.

    Actions inherit the caller's job group. Errors are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
