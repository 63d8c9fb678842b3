"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from reeltally.session import changed_settings
from reeltally.sources.filesystem import StoragePath, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, a cached DataFrame keeps the session's full shuffle partition count, however small it is.
_COALESCE_CACHED_PARTITIONS_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("passing_folders")
_table_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_shipped_app_ids: set[str] = set()
_ship_library_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        folder = TemporaryFolder(spark, tempfile.gettempdir(), "reeltally").location
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named subfolder of the shared folder that is deleted when the application ends."""
    return _create_temp_folder(spark, label).location


@contextmanager
def passing_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, including those created via `run_concurrently`."""
    folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Write `rows` to a scratch table with the given Parquet `options` and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss and gives the planner accurate size statistics.
    """
    return _write_and_reload(
        rows, _create_temp_folder(rows.sparkSession, label), options
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute()`, then delete the intermediate scratch folders it created."""
    folder = _create_temp_folder(spark, label)
    with passing_scratch():
        return _write_and_reload(compute(), folder, {})


def drop_materialized(*tables: DataFrame | None) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        if table is not None:
            _table_folders.pop(table).remove()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[None]:
    """Persist `rows` on executor disks for the duration of the block, so that all its actions share one computation.

    Unlike `materialize`, this preserves the lineage, so lost partitions are recomputed.
    """
    with changed_settings(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_SETTINGS):
        rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        rows.unpersist()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application.

    Skipped if the package was imported from an archive, since `--py-files` has then already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{TemporaryFolder(spark, get_shared_folder(spark), 'library').location}/{package_dir.name}-workers.zip"
        StoragePath(spark, zip_path).write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark), label)
    _scoped_temp_folders.get([]).append(folder)
    return folder


def _write_and_reload(
    rows: DataFrame, folder: TemporaryFolder, options: dict[str, str]
) -> DataFrame:
    path = f"{folder.location}/rows"
    rows.write.options(**options).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_folders[materialized_df] = folder
    return materialized_df
