"""Detect CSV lines that do not match their declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import NumericType, StructType

from reeltally.functions.fields import parse_field
from reeltally.plans.bronze import DATA_LINE_SQL, LINE_FIELDS_SQL
from reeltally.quality.findings import union_table_findings
from reeltally.sources import schemas
from reeltally.sources.line_archive import filter_data_lines
from reeltally.sources.stored import overwrite_and_reload
from reeltally.sources.tables import read_raw
from reeltally.workspace import create_scratch_folder

# Patterns for trivially valid fields, by type. Lines made up entirely of these can skip parsing.
_SIMPLE_FIELD_PATTERNS = {
    "long": "[0-9]{0,18}+",
    "double": r"(?:[0-9]++\.?+[0-9]*+)?+",
    "string": '(?:"[^"]*+"|[^,"]*+)',
}
_DELIMITED_FIELD_PATTERN = ',((?:"[^"]*+")*+[^,]*+)'


def find_malformed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the archived CSV lines that do not match `schema`, with the error type in `fault`."""
    simple_line_pattern = ",".join(
        _SIMPLE_FIELD_PATTERNS[field.dataType.typeName()] for field in schema
    )
    lines_to_parse = filter_data_lines(lines).filter(
        ~col("raw_line").rlike(rf"\A{simple_line_pattern}\z")
    )

    fields = regexp_extract_all(
        concat(lit(","), "raw_line"), lit(_DELIMITED_FIELD_PATTERN)
    )
    error = when(size(fields) < len(schema), "too_few_fields").when(
        size(fields) > len(schema), "too_many_fields"
    )
    for index, field in enumerate(schema):
        if isinstance(field.dataType, NumericType):
            text = regexp_replace(get(fields, index), '^"(.*)"$', "$1")
            error = error.when(
                (text != "") & parse_field(text, field.dataType).isNull(), "bad_number"
            )
    return lines_to_parse.withColumn("fault", error).filter(col("fault").isNotNull())


def malformed_csv_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine malformed CSV lines whose errors a permissive read would turn into nulls."""
    malformed_lines = union_table_findings(
        movie_lines=find_malformed_lines(
            read_raw(spark, data_dir, "movie_lines"), schemas.MOVIES_SCHEMA
        ),
        rating_lines=find_malformed_lines(
            read_raw(spark, data_dir, "rating_lines"), schemas.RATINGS_SCHEMA
        ),
    )
    return overwrite_and_reload(
        malformed_lines, out or create_scratch_folder(spark, "quarantine")
    )


MALFORMED_CSV_LINES_SQL = f"""
WITH lines AS (
    SELECT 'movie_lines' AS table_name, 3 AS needed, * FROM movie_lines
    UNION ALL SELECT 'rating_lines', 4, * FROM rating_lines
),
split AS (SELECT *, {LINE_FIELDS_SQL} FROM lines WHERE {DATA_LINE_SQL})
SELECT table_name, file_name, line_no, raw_line,
       CASE WHEN len(texts) < needed THEN 'too_few_fields' WHEN len(texts) > needed THEN 'too_many_fields'
            WHEN needed = 3 AND list_count([wholes[1]]) < list_count([texts[1]]) THEN 'bad_number'
            WHEN needed = 4 AND list_count([wholes[1], wholes[2], decimals[3], wholes[4]]) < list_count(texts)
            THEN 'bad_number' END AS fault
FROM split WHERE fault IS NOT NULL"""
