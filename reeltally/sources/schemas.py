"""Explicit schemas. Skipping schema inference saves a pass over the data and preserves partition column types."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def build_schema(base: StructType | None = None, **columns: DataType) -> StructType:
    """Build a schema with the columns of `base`, followed by the given nullable columns."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


MOVIES_SCHEMA = build_schema(
    movie_id=LongType(), title=StringType(), genres=StringType()
)
RATINGS_SCHEMA = build_schema(
    user_id=LongType(), movie_id=LongType(), rating=DoubleType(), epoch_s=LongType()
)
MOVIE_UPDATES_SCHEMA = build_schema(MOVIES_SCHEMA, arrived_at=TimestampNTZType())
RATING_FEED_SCHEMA = build_schema(RATINGS_SCHEMA, arrived_at=TimestampNTZType())
LINES_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), raw_line=StringType()
)

SILVER_MOVIES_SCHEMA = build_schema(MOVIES_SCHEMA, annee_sortie=IntegerType())
SILVER_RATINGS_SCHEMA = build_schema(RATINGS_SCHEMA, date_notation=TimestampType())

RAW_TABLE_SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "movie_updates": MOVIE_UPDATES_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
}
