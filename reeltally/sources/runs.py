"""Marker files that record which run wrote a table, so that an interrupted run can resume."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from reeltally.sources.filesystem import StoragePath

_RUN_MARKER_FILE = "_RUN"


def read_completed_run_id(spark: SparkSession, table_path: str) -> str | None:
    """Return the ID of the run that finished writing the table, or None if no ID is recorded."""
    marker = StoragePath(spark, f"{table_path}/{_RUN_MARKER_FILE}")
    return (marker.read_text() or None) if marker.exists() else None


def write_once(
    spark: SparkSession,
    table_path: str,
    run_id: str | None,
    write_fn: Callable[[], None],
) -> bool:
    """Call `write_fn` unless run `run_id` has already written the table, and return whether it was called.

    The old marker is cleared before the table is modified, and the new one is written only after the write
    completes. Without a `run_id` the table is always written.
    """
    previous_run_id = read_completed_run_id(spark, table_path)
    if run_id is not None and previous_run_id == run_id:
        return False
    if previous_run_id is not None:
        StoragePath(spark, f"{table_path}/{_RUN_MARKER_FILE}").write_text()
    write_fn()
    if run_id is not None:
        StoragePath(spark, f"{table_path}/{_RUN_MARKER_FILE}").write_text(run_id)
    return True
