"""Spark session helpers: creation, scoped config overrides, caching and concurrent jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_JOBS = 16

# Maps (session ID, config key) to the original value, followed by each active override.
_ACTIVE_OVERRIDES: dict[tuple[int, str], dict[object, str | None]] = {}
_SETTINGS_LOCK = threading.Lock()

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the call site of each column expression makes building plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(app_name: str = "riskloom") -> SparkSession:
    """Get or create the CLI's Spark session. Master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit.

    Contexts in different threads may exit in any order. The latest active override applies.
    """
    token = object()
    with _SETTINGS_LOCK:
        for key, value in values.items():
            _ACTIVE_OVERRIDES.setdefault(
                (id(spark), key), {None: spark.conf.get(key, None)}
            )[token] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in values:
                _release_override(spark, key, token)


def _release_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _ACTIVE_OVERRIDES[id(spark), key]
    del overrides[token]
    if len(overrides) == 1:
        del _ACTIVE_OVERRIDES[id(spark), key]
    if (value := next(reversed(overrides.values()))) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the defaults whose config keys are not already set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    if table.storageLevel != StorageLevel.NONE:
        yield table
        return
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
