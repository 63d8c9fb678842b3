"""Parquet writers. Each overwrites its target directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter

from reeltally.sources.filesystem import StoragePath, TemporaryFolder

MAX_ROWS_PER_FILE = 50_000_000


def write_table(df: DataFrame, path: str) -> None:
    """Write an unpartitioned table of any size."""
    _build_overwrite_writer(df).parquet(path)


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance by `partition_column`, sending each rare value to one task and splitting skewed values across many.

    Without this, a partitioned write produces a small file for every task and value.
    """
    return df.hint("rebalance", partition_column)


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write a table of any size, partitioned by `partition_column`."""
    write_partitioned_without_shuffle(
        rebalance_for_write(df, partition_column), path, partition_column
    )


def write_partitioned_without_shuffle(
    df: DataFrame, path: str, partition_column: str
) -> None:
    """Like `write_partitioned` but without a shuffle, for data already clustered by `partition_column`."""
    _build_overwrite_writer(df).option("partitionOverwriteMode", "static").partitionBy(
        partition_column
    ).parquet(path)


def write_single_file(
    df: DataFrame, path: str, sort_cols: Sequence[Column | str]
) -> None:
    """Write a result of bounded size, such as a top-N ranking, as one sorted file.

    Only the final rows are shuffled to one task; `coalesce(1)` would run the upstream work there too. A new version
    is staged and then renamed over the old file, so the result is never missing for a reader or after a crash.
    """
    spark = df.sparkSession
    sorted_df = df.repartition(1).sortWithinPartitions(*sort_cols)
    existing_paths = StoragePath(spark, f"{path}/[^_.]*").matches()
    if len(existing_paths) != 1 or not existing_paths[0].endswith(".parquet"):
        write_table(sorted_df, path)
        return
    staging_dir = TemporaryFolder(spark, path, "_next")
    try:
        write_table(sorted_df, staging_dir.location)
        (staged_file,) = StoragePath(
            spark, f"{staging_dir.location}/*.parquet"
        ).matches()
        StoragePath(spark, staged_file).rename_over(existing_paths[0])
    finally:
        staging_dir.remove()


def _build_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
