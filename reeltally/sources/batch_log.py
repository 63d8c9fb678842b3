"""An append-only table for `foreachBatch` sinks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from reeltally.sources.filesystem import StoragePath
from reeltally.sources.schemas import build_schema
from reeltally.sources.sinks import write_table
from reeltally.sources.tables import create_empty_df, read_parquet


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by `batch_no`. Appends are idempotent: a retried batch overwrites its partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write `df` as a batch and return it read back from storage."""
        partition_path = f"{self.path}/batch_no={batch_no}"
        write_table(df.select(*self.schema.names), partition_path)
        return read_parquet(self.spark, partition_path, self.schema)

    def read(self) -> DataFrame:
        """Read all batches, including the `batch_no` partition column."""
        schema = build_schema(self.schema, batch_no=LongType())
        if not StoragePath(self.spark, self.path).exists():
            return create_empty_df(self.spark, schema)
        return read_parquet(self.spark, self.path, schema)
