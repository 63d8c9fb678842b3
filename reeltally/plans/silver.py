"""Silver layer: jobs that clean the raw data and write the movies and ratings tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from reeltally.functions.votes import is_like
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    load_clean_movies,
    load_clean_ratings,
)
from reeltally.sources.silver import Silver


def load_silver(spark: SparkSession, data_dir: str) -> Silver:
    """Return the Silver layer at `data_dir`, or build one in a scratch directory if `data_dir` holds raw tables."""
    silver = Silver(spark, data_dir)
    if not silver.exists():
        silver = Silver.temporary(spark)
        silver.write(
            load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
        )
    return silver


def compute_summary_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings, rated movies and likes in a single pass, returning one row."""
    movie_counts = ratings.groupBy("movie_id").agg(
        count("*").alias("votes"), count_if(is_like()).alias("high_votes")
    )
    return movie_counts.agg(
        F.sum("votes").alias("votes"),
        count("*").alias("rated_movies"),
        F.sum("high_votes").alias("high_votes"),
    ).fillna(0)


def silver_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the movies, write them to Silver and return the stored table."""
    silver = Silver.temporary(spark)
    silver.write_films(load_clean_movies(spark, data_dir))
    return silver.films()


def silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ratings, write them to Silver partitioned by rating and return the stored table."""
    silver = Silver.temporary(spark)
    silver.write_votes(load_clean_ratings(spark, data_dir))
    return silver.votes()


def silver_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned ratings, distinct rated movies and high ratings."""
    return compute_summary_counts(load_clean_ratings(spark, data_dir))


SILVER_MOVIES_SQL = f"{CLEAN_INPUTS_SQL} SELECT * FROM films"

SILVER_RATINGS_SQL = f"{CLEAN_INPUTS_SQL} SELECT * FROM votes"

SILVER_SUMMARY_COUNTS_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT count(*) AS votes, count(DISTINCT movie_id) AS rated_movies, count(*) FILTER (rating >= 4.0) AS high_votes
FROM votes"""
