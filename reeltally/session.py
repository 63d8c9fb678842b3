"""Spark session configuration and concurrent execution of independent actions."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Reuse generated classes across loop iterations so that the JVM compiles them only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Concurrent writers avoid a sort in tasks with few output partitions; TIMESTAMP_MICROS gives usable statistics.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 4

# Delete shuffle files when their action finishes. Otherwise they remain until the driver runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps (session, setting) to the original value under the key None, followed by each active context's override.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_setting_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "reeltally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`.

    The master, the memory sizes and the number of shuffle partitions are left to `spark-submit`.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL `settings` for the duration of the context.

    Overrides are session-wide. If contexts overlap, even across threads, the most recent active one takes precedence.
    """
    token = object()
    try:
        with _setting_overrides_lock:
            for name, value in settings.items():
                _setting_overrides.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )[token] = value
            for name, value in settings.items():
                spark.conf.set(name, value)
        yield
    finally:
        with _setting_overrides_lock:
            for name in settings:
                overrides = _setting_overrides[spark, name]
                del overrides[token]
                *earlier_values, value = overrides.values()
                if not earlier_values:
                    del _setting_overrides[spark, name]
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like `changed_settings`, but skip any `settings` that the user has explicitly configured on the session."""
    with _setting_overrides_lock:
        originals = {
            name: _setting_overrides.get(
                (spark, name), {None: spark.conf.get(name, None)}
            )[None]
            for name in settings
        }
    return changed_settings(
        spark, {name: settings[name] for name in settings if originals[name] is None}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in the order given.

    This lets small jobs use cores that a large job leaves idle. A failure is raised only after all actions finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
