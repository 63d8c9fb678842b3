"""The Silver layer: cleaned movies and ratings, stored as Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import run_concurrently
from reeltally.sources import schemas
from reeltally.sources.filesystem import StoragePath
from reeltally.sources.runs import write_once
from reeltally.sources.stored import StoredTable
from reeltally.workspace import create_scratch_folder


@dataclass(frozen=True)
class Silver:
    """A directory containing the `movies` table and the `ratings` table, which is partitioned by `rating`."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Silver":
        """Create an empty Silver layer in a scratch directory."""
        return cls(spark, create_scratch_folder(spark, "silver"))

    @property
    def films_table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/movies", schemas.SILVER_MOVIES_SCHEMA
        )

    @property
    def votes_table(self) -> StoredTable:
        return StoredTable(
            self.spark,
            f"{self.folder}/ratings",
            schemas.SILVER_RATINGS_SCHEMA,
            partition_column="rating",
        )

    def exists(self) -> bool:
        return all(
            StoragePath(self.spark, table.path).exists()
            for table in (self.votes_table, self.films_table)
        )

    def films(self) -> DataFrame:
        return self.films_table.read()

    def votes(self) -> DataFrame:
        return self.votes_table.read()

    def write_films(self, movies: DataFrame, run_id: str | None = None) -> None:
        write_once(
            self.spark,
            self.films_table.path,
            run_id,
            lambda: self.films_table.overwrite(movies),
        )

    def write_votes(self, ratings: DataFrame, run_id: str | None = None) -> None:
        write_once(
            self.spark,
            self.votes_table.path,
            run_id,
            lambda: self.votes_table.overwrite(ratings),
        )

    def write(
        self, movies: DataFrame, ratings: DataFrame, run_id: str | None = None
    ) -> None:
        """Overwrite both tables, skipping any that run `run_id` has already written."""
        run_concurrently(
            self.spark,
            lambda: self.write_votes(ratings, run_id),
            lambda: self.write_films(movies, run_id),
        )
