"""Parquet readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reeltally.sources.schemas import RAW_TABLE_SCHEMAS


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table; any partition columns take their type and position from `schema`."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the raw tables, stored as `<data_dir>/<table_name>.parquet`."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from `folder`; `options` such as `maxBytesPerTrigger` limit the input rate."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
