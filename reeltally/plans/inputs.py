"""Loaders for cleaned job inputs.

A job's `data_dir` is a directory of raw Parquet tables, which are cleaned on read. Jobs that need only movies and
ratings also accept a Silver directory, whose tables are read as is.

The `_SQL` constants, here and next to each job, are equivalent DuckDB queries over the raw tables. They serve as
readable reference implementations, and the tests compare the Spark output against them.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.votes import VOTE_KEY, is_like
from reeltally.operators.cleaning import clean_films, clean_votes
from reeltally.plans.sizing import limit_task_size
from reeltally.sources.silver import Silver
from reeltally.sources.tables import read_raw
from reeltally.workspace import materialize


def load_clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned movies."""
    silver = Silver(spark, data_dir)
    return (
        silver.films()
        if silver.exists()
        else clean_films(read_raw(spark, data_dir, "movies"))
    )


def load_raw_ratings(
    spark: SparkSession, data_dir: str, with_feed: bool = False
) -> DataFrame:
    """Load the raw ratings, including those from the later rating feed if `with_feed` is set."""
    ratings = read_raw(spark, data_dir, "ratings")
    return (
        ratings.unionByName(read_raw(spark, data_dir, "rating_feed").drop("arrived_at"))
        if with_feed
        else ratings
    )


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned ratings."""
    silver = Silver(spark, data_dir)
    return (
        silver.votes()
        if silver.exists()
        else clean_votes(load_raw_ratings(spark, data_dir))
    )


def load_materialized_ratings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the rating keys plus `columns`, materialized so that repeated reads do not rerun the cleaning."""
    return _materialize_ratings(
        load_clean_ratings(spark, data_dir).select(*VOTE_KEY, *columns), data_dir
    )


def load_materialized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keys of likes, as in `load_materialized_ratings`. In Silver, only high-rating partitions are scanned."""
    return _materialize_ratings(
        load_clean_ratings(spark, data_dir).filter(is_like()).select(*VOTE_KEY),
        data_dir,
    )


def _materialize_ratings(ratings: DataFrame, data_dir: str) -> DataFrame:
    if Silver(ratings.sparkSession, data_dir).exists():
        return ratings
    with limit_task_size(ratings.sparkSession, data_dir):
        return materialize(ratings, "votes")


VALID_RATING_SQL = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5.0"
)
VALID_FILM_SQL = "movie_id IS NOT NULL AND title <> ''"
DATED_SQL = "epoch_s BETWEEN -62135596800 AND 253402300799"
RELEASE_YEAR_SQL = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"
ROUNDED_MEAN_SQL = "floor((200 * sum(rating::DECIMAL(18, 9)) + count(rating)) / (2 * count(rating))) / 100"

# Common table expressions that clean two tables named raw_movies and raw_ratings.
CLEANING_SQL = f"""
votes AS (
    SELECT user_id, movie_id, rating, epoch_s,
           CASE WHEN {DATED_SQL} THEN make_timestamp(epoch_s * 1000000) END AS date_notation
    FROM raw_ratings WHERE {VALID_RATING_SQL}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating) = 1
),
films AS (
    SELECT movie_id, title, genres, {RELEASE_YEAR_SQL} AS annee_sortie
    FROM raw_movies WHERE {VALID_FILM_SQL}
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres NULLS LAST) = 1
),
likes AS (SELECT user_id, movie_id FROM votes WHERE rating >= 4.0),
dated_votes AS (
    SELECT *, year(date_notation)::INTEGER AS vote_year, date_trunc('month', date_notation)::DATE AS month_start
    FROM votes WHERE date_notation IS NOT NULL
),
film_pieces AS (SELECT *, unnest(string_split(genres, '|')) AS genre FROM films),
film_genres AS (SELECT DISTINCT * FROM film_pieces),
movie_totals AS (
    SELECT movie_id, count(*) AS votes, sum(rating) AS rating_sum, sum(rating) / count(*) AS mean_rating,
           {ROUNDED_MEAN_SQL} AS rounded_mean
    FROM votes GROUP BY movie_id
)"""

CLEAN_INPUTS_SQL = (
    f"WITH raw_movies AS (FROM movies), raw_ratings AS (FROM ratings), {CLEANING_SQL}"
)
CLEAN_FEED_SQL = f"WITH raw_movies AS (FROM movies), raw_ratings AS (FROM rating_feed), {CLEANING_SQL}"
CLEAN_INPUTS_WITH_FEED_SQL = f"""
WITH raw_movies AS (FROM movies), raw_ratings AS (FROM ratings UNION ALL BY NAME FROM rating_feed), {CLEANING_SQL}"""
