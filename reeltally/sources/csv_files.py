"""Permissive CSV readers: a malformed field becomes null without invalidating its row or failing the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructType

from reeltally.functions.fields import parse_field
from reeltally.sources.schemas import build_schema

# Doubled quotes are the only escape sequence within a line; by default Spark would treat backslashes and NUL
# characters specially. Spark fails on a line with more than maxColumns fields.
CSV_FILE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": "\n",
    "mode": "PERMISSIVE",
    "maxColumns": str(1 << 20),
    "recursiveFileLookup": "true",
}


def to_string_schema(schema: StructType) -> StructType:
    """Return `schema` with every column typed as a string.

    Fields are read as strings and cast afterwards, because Spark's own conversion accepts `4f` and full-width
    digits as numbers and raises an exception internally for every malformed field.
    """
    return build_schema(**dict.fromkeys(schema.names, StringType()))


def cast_columns(schema: StructType) -> list[Column]:
    """Cast the string columns named in `schema` to their declared types."""
    return [
        parse_field(col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    line_end: str | None = None,
) -> DataFrame:
    """Read CSV files or directories, matching columns by position and skipping headers and blank lines.

    Unless `line_end` is given, LF, CR and CRLF are all treated as line separators.
    """
    raw_df = (
        spark.read.schema(to_string_schema(schema))
        .options(**CSV_FILE_OPTIONS)
        .csv(paths, lineSep=line_end)
    )
    return raw_df.select(*cast_columns(schema))


def stream_csv(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Like `read_csv`, but stream files as they land in `folder` and add each row's source `file_path`."""
    raw_df = (
        spark.readStream.schema(to_string_schema(schema))
        .options(**CSV_FILE_OPTIONS, **options)
        .csv(folder)
    )
    return raw_df.select(*cast_columns(schema), "_metadata.file_path")
