"""Plain Parquet tables with crash-safe replacement of individual data files."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from reeltally.session import get_shuffle_partitions
from reeltally.sources.filesystem import StoragePath
from reeltally.sources.sinks import (
    rebalance_for_write,
    write_partitioned_without_shuffle,
    write_table,
)
from reeltally.sources.tables import read_parquet


def overwrite_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned table at `path` with `df` and return it read back from storage."""
    write_table(df, path)
    return read_parquet(df.sparkSession, path, df.schema)


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table that supports one writer at a time.

    `exchange` writes replacement files once, to `<path>.staged`, then marks the commit as pending. The remaining
    steps are renames, which are safe to retry after a failure. Replaced files are moved to `<path>.retired`, and
    their retention is left to the table's owner.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str | None = None

    def read(self) -> DataFrame:
        if self._pending().exists():
            raise RuntimeError(
                f"A merge into {self.path} has not finished; run it again before reading the table."
            )
        return read_parquet(self.spark, self.path, self.schema)

    def file_of_row(self) -> Column:
        """Return the table-relative file path of each row from `read`. Filtering on it prunes the other files."""
        return substring_index("_metadata.file_path", "/", -self._depth)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` for writing if the table is partitioned."""
        return (
            rebalance_for_write(df, self.partition_column)
            if self.partition_column
            else df
        )

    def overwrite(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the table with `df`, which must not read from it. This supersedes any pending commit."""
        self._write(df if arranged else self.arrange(df), self.path)
        if self._pending().exists():
            self._close_exchange()

    def exchange(self, files: Sequence[str], df: DataFrame) -> None:
        """Replace `files`, given as paths from `file_of_row`, with the rows of `df`, which may read from them."""
        self._write(df.select(*self.schema.names), self._staged)
        manifest = StoragePath(self.spark, f"{self._staged}/_FILES")
        manifest.write_text(json.dumps(list(files)))
        manifest.rename(f"{self._staged}/_PENDING")
        self.finish_exchange()

    def finish_exchange(self) -> None:
        """Complete the renames of a pending commit, if there is one."""
        if not self._pending().exists():
            return
        for staged_file in StoragePath(
            self.spark, f"{self._staged}{'/*' * self._depth}.parquet"
        ).matches():
            self._move(
                "/".join(staged_file.split("/")[-self._depth :]),
                self._staged,
                self.path,
            )
        for replaced_file in json.loads(self._pending().read_text()):
            self._move(replaced_file, self.path, f"{self.path}.retired")
        self._close_exchange()

    @property
    def _staged(self) -> str:
        return f"{self.path}.staged"

    @property
    def _depth(self) -> int:
        return 2 if self.partition_column else 1

    def _write(self, df: DataFrame, path: str) -> None:
        if self.partition_column:
            write_partitioned_without_shuffle(df, path, self.partition_column)
        else:
            write_table(df, path)

    def _move(self, relative_path: str, source_dir: str, target_dir: str) -> None:
        source_file = StoragePath(self.spark, f"{source_dir}/{relative_path}")
        if source_file.exists():
            StoragePath(
                self.spark, f"{target_dir}/{relative_path}".rpartition("/")[0]
            ).make_folder()
            source_file.rename(f"{target_dir}/{relative_path}")

    def _pending(self) -> StoragePath:
        return StoragePath(self.spark, f"{self._staged}/_PENDING")

    def _close_exchange(self) -> None:
        self._pending().rename(f"{self._staged}/_CLOSED")


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table bucketed by `keys`, so that a join on them shuffles only the other side.

    Spark reads bucketing metadata only from its catalog, so the directory is registered as an external table just
    long enough to write it or to plan a read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    def overwrite(self, df: DataFrame) -> None:
        num_buckets = get_shuffle_partitions(self.spark)
        self.overwrite_arranged(df.repartition(num_buckets, *self.keys), num_buckets)

    def overwrite_arranged(self, df: DataFrame, num_buckets: int) -> None:
        """Like `overwrite` but without a shuffle, for a `df` that already has one partition per bucket."""
        table_name = _generate_temp_table_name()
        writer = df.write.bucketBy(num_buckets, *self.keys)
        writer.saveAsTable(
            table_name,
            "parquet",
            "overwrite",
            path=StoragePath(self.spark, self.path).absolute(),
        )
        self.spark.sql(f"DROP TABLE {table_name}")
        StoragePath(self.spark, f"{self.path}/_BUCKETS").write_text(str(num_buckets))

    def read(self) -> DataFrame:
        """Read the table, falling back to plain Parquet if it was written without bucketing."""
        metadata_file = StoragePath(self.spark, f"{self.path}/_BUCKETS")
        if not metadata_file.exists():
            return read_parquet(self.spark, self.path, self.schema)
        table_name = _generate_temp_table_name()
        num_buckets = int(metadata_file.read_text())
        location = (
            StoragePath(self.spark, self.path)
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def _generate_temp_table_name() -> str:
    return f"reeltally_{uuid.uuid4().hex}"
