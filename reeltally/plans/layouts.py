"""Partition layouts for the ratings, and reports on how much partition pruning saves on filtered reads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    lit,
    md5,
    regexp_replace,
    substring,
)
from pyspark.sql.types import IntegerType, StringType

from reeltally.functions.films import release_decade
from reeltally.functions.votes import LIKE_THRESHOLD, mean_rating
from reeltally.operators.skew import join_dimension
from reeltally.operators.totals import (
    add_totals,
    explode_distinct_genres,
    aggregate_votes,
)
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    load_clean_movies,
    load_clean_ratings,
)
from reeltally.plans.sizing import limit_task_size
from reeltally.sources.schemas import (
    RATINGS_SCHEMA,
    SILVER_RATINGS_SCHEMA,
    build_schema,
)
from reeltally.sources.silver import Silver
from reeltally.sources.sinks import write_partitioned
from reeltally.sources.tables import read_parquet
from reeltally.workspace import create_scratch_folder

RATINGS_BY_DECADE_SCHEMA = build_schema(SILVER_RATINGS_SCHEMA, decade=IntegerType())
RATINGS_BY_GENRE_SCHEMA = build_schema(
    RATINGS_SCHEMA,
    annee_sortie=IntegerType(),
    genre=StringType(),
    genre_folder=StringType(),
)


def build_pruning_report(
    silver: Silver, min_rating: float = LIKE_THRESHOLD
) -> DataFrame:
    """Count the rows, partitions and files read by a full ratings scan and by one with `rating >= min_rating`."""

    def compute_scan_metrics(read_kind: str, ratings: DataFrame) -> DataFrame:
        return _get_source_files(ratings).select(
            lit(read_kind).alias("read_kind"),
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            count_distinct("rating").alias("partitions_read"),
            count("*").alias("files_read"),
        )

    ratings = silver.votes()
    return compute_scan_metrics("full", ratings).unionByName(
        compute_scan_metrics("filtered", ratings.filter(col("rating") >= min_rating))
    )


def compute_partition_sizes(silver: Silver) -> DataFrame:
    """Compute row, file and byte counts per rating partition, and the share of rows at or above each rating."""
    partition_stats = (
        _get_source_files(silver.votes())
        .groupBy("rating")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("file_size").alias("byte_count"),
        )
    )
    cumulative_window = Window.orderBy(desc("rating"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("row_count").over(cumulative_window) / F.sum("row_count").over(
        total_window
    )
    return partition_stats.select(
        "rating", "row_count", share.alias("share_at_least"), "file_count", "byte_count"
    )


def _get_source_files(ratings: DataFrame) -> DataFrame:
    """Return one row per file that contributes rows. `inputFiles()` would also list files in pruned partitions."""
    files = ratings.select("rating", "_metadata.file_path", "_metadata.file_size")
    return files.groupBy(*files.columns).agg(count("*").alias("row_count"))


def write_by_decade(movies: DataFrame, ratings: DataFrame, path: str) -> None:
    """Write all ratings partitioned by release decade, which is null if the movie or its release year is missing."""
    decades = movies.select("movie_id", release_decade().alias("decade"))
    write_partitioned(
        join_dimension(ratings, decades, ["movie_id"], "left"), path, "decade"
    )


def read_by_decade(spark: SparkSession, path: str) -> DataFrame:
    """Read the ratings written by `write_by_decade`. Filtering on `decade` prunes partitions."""
    return read_parquet(spark, path, RATINGS_BY_DECADE_SCHEMA)


def write_by_genre(movies: DataFrame, ratings: DataFrame, path: str) -> None:
    """Write the ratings of known movies partitioned by genre, with one row per rating and genre."""
    genres = explode_distinct_genres(movies).select(
        "movie_id", "annee_sortie", "genre", _genre_partition_value(col("genre"))
    )
    write_partitioned(
        join_dimension(ratings, genres, ["movie_id"]).select(
            *RATINGS_BY_GENRE_SCHEMA.names
        ),
        path,
        "genre_folder",
    )


def read_by_genre(
    spark: SparkSession, path: str, genre: str | None = None
) -> DataFrame:
    """Read the ratings written by `write_by_genre`. If `genre` is given, scan only its partition."""
    ratings = read_parquet(spark, path, RATINGS_BY_GENRE_SCHEMA)
    if genre is not None:
        ratings = ratings.filter(
            col("genre_folder") == _genre_partition_value(lit(genre))
        )
    return ratings.select("genre", *RATINGS_SCHEMA.names, "annee_sortie")


def _genre_partition_value(genre: Column) -> Column:
    """Build a partition value that is safe on any file system and unique per genre label.

    The original label is kept as a data column because, as a partition value, an empty label would be read back as
    null and labels that differ only in case could share a directory.
    """
    slug = substring(regexp_replace(genre, "[^A-Za-z0-9]+", "_"), 1, 40)
    return concat(slug, lit("-"), md5(genre)).alias("genre_folder")


def _load_silver_partitioned_by_rating(spark: SparkSession, data_dir: str) -> Silver:
    silver = Silver(spark, data_dir)
    if not silver.exists():
        silver = Silver.temporary(spark)
        silver.write_votes(load_clean_ratings(spark, data_dir))
    return silver


def silver_pruned_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a full scan of the Silver ratings with a partition-pruned scan of the high ratings."""
    return build_pruning_report(_load_silver_partitioned_by_rating(spark, data_dir))


def silver_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each partition of the Silver ratings table."""
    return compute_partition_sizes(_load_silver_partitioned_by_rating(spark, data_dir))


def silver_by_release_decade(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the ratings partitioned by release decade and return summary statistics per partition."""
    path = out or create_scratch_folder(spark, "votes-by-decade")
    write_by_decade(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir), path
    )
    movie_totals = aggregate_votes(read_by_decade(spark, path), "decade", "movie_id")
    decade_totals = add_totals(movie_totals, "decade", rated_movies=count("*"))
    return decade_totals.select(
        "decade", "votes", "rated_movies", mean_rating().alias("mean_rating")
    )


def votes_by_genre_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the ratings partitioned by genre and return the stored table."""
    path = out or create_scratch_folder(spark, "votes-by-genre")
    with limit_task_size(spark, data_dir):
        write_by_genre(
            load_clean_movies(spark, data_dir),
            load_clean_ratings(spark, data_dir),
            path,
        )
    return read_by_genre(spark, path)


SILVER_BY_RELEASE_DECADE_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT annee_sortie // 10 * 10 AS decade, count(*) AS votes, count(DISTINCT movie_id) AS rated_movies,
       avg(rating) AS mean_rating
FROM votes LEFT JOIN films USING (movie_id) GROUP BY decade"""

VOTES_BY_GENRE_TABLE_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT genre, user_id, movie_id, rating, epoch_s, annee_sortie FROM votes JOIN film_genres USING (movie_id)"""
