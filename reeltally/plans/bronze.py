"""Bronze layer: the movie and rating CSV exports, typed but not cleaned."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally.plans.inputs import CLEANING_SQL
from reeltally.session import run_concurrently
from reeltally.sources import schemas
from reeltally.sources.csv_files import read_csv
from reeltally.sources.filesystem import StoragePath
from reeltally.sources.line_archive import (
    LINE_END,
    MOVIES_HEADER,
    RATINGS_HEADER,
    restore_csv_files,
)
from reeltally.sources.tables import read_raw
from reeltally.workspace import create_scratch_folder


@dataclass(frozen=True)
class Bronze:
    """A folder of CSV exports, stored as files or subfolders prefixed with `movies` or `ratings`."""

    spark: SparkSession
    folder: str
    line_end: str | None = None

    @classmethod
    def for_archive(cls, spark: SparkSession) -> "Bronze":
        """Create an empty scratch folder to restore archived exports into."""
        return cls(spark, create_scratch_folder(spark, "bronze"), LINE_END)

    @classmethod
    def from_archive(cls, spark: SparkSession, data_dir: str) -> "Bronze":
        """Restore both exports from the raw line tables in `data_dir` into a scratch folder."""
        bronze = cls.for_archive(spark)
        run_concurrently(
            spark,
            lambda: bronze.restore_ratings(data_dir),
            lambda: bronze.restore_movies(data_dir),
        )
        return bronze

    def movies(self) -> DataFrame:
        return self._read("movies", schemas.MOVIES_SCHEMA)

    def ratings(self) -> DataFrame:
        return self._read("ratings", schemas.RATINGS_SCHEMA)

    def restore_movies(self, data_dir: str) -> None:
        restore_csv_files(
            read_raw(self.spark, data_dir, "movie_lines"),
            f"{self.folder}/movies",
            MOVIES_HEADER,
        )

    def restore_ratings(self, data_dir: str) -> None:
        restore_csv_files(
            read_raw(self.spark, data_dir, "rating_lines"),
            f"{self.folder}/ratings",
            RATINGS_HEADER,
        )

    def _read(self, prefix: str, schema: StructType) -> DataFrame:
        paths = StoragePath(self.spark, f"{self.folder}/{prefix}*").matches()
        if not paths:
            raise FileNotFoundError(
                f"No file or folder in {self.folder} has a name that begins with {prefix}."
            )
        return read_csv(self.spark, paths, schema, self.line_end)


def bronze_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the film CSV files with their declared schema, one row per line."""
    bronze = Bronze.for_archive(spark)
    bronze.restore_movies(data_dir)
    return bronze.movies()


def bronze_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating CSV files with their declared schema, one row per line."""
    bronze = Bronze.for_archive(spark)
    bronze.restore_ratings(data_dir)
    return bronze.ratings()


DATA_LINE_SQL = r"line_no <> 1 AND regexp_matches(raw_line, '[^\x09-\x0D\x20]')"
LINE_FIELDS_SQL = r"""
list_transform(
    regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
) AS texts,
list_transform(texts, lambda f: TRY_CAST(regexp_extract(f, '^[+-]?\d+$') AS BIGINT)) AS wholes,
list_transform(
    texts, lambda f: TRY_CAST(regexp_extract(f, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
) AS decimals"""

BRONZE_MOVIES_CSV_SQL = f"""
SELECT wholes[1] AS movie_id, texts[2] AS title, texts[3] AS genres
FROM (SELECT {LINE_FIELDS_SQL} FROM movie_lines WHERE {DATA_LINE_SQL})"""

BRONZE_RATINGS_CSV_SQL = f"""
SELECT wholes[1] AS user_id, wholes[2] AS movie_id, decimals[3] AS rating, wholes[4] AS epoch_s
FROM (SELECT {LINE_FIELDS_SQL} FROM rating_lines WHERE {DATA_LINE_SQL})"""

CLEAN_EXPORTS_SQL = f"""
WITH raw_movies AS ({BRONZE_MOVIES_CSV_SQL}), raw_ratings AS ({BRONZE_RATINGS_CSV_SQL}), {CLEANING_SQL}"""
