"""Validation and deduplication of raw data to one row per film and one vote per user and film.

Invalid rows are excluded first, so they never supersede a valid row. Deduplication selects by value with an
aggregate, so the result is independent of row order and duplicates are combined before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    struct,
    when,
)

from reeltally.functions.films import is_valid_film, release_year
from reeltally.functions.latest import latest_rating
from reeltally.functions.utc import vote_timestamp
from reeltally.functions.votes import VOTE_KEY, is_valid_rating
from reeltally.operators.ranking import top_k_per_group


def clean_votes(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and film (lowest on ties), with its timestamp as `date_notation`."""
    return _deduplicate_votes(ratings.filter(is_valid_rating())).drop("raw_rows")


def clean_films(movies: DataFrame) -> DataFrame:
    """Return one valid row per `movie_id`, with the release year parsed from the title as `annee_sortie`."""
    return _deduplicate_films(movies.filter(is_valid_film())).drop("raw_rows")


def tallied_votes(ratings: DataFrame) -> DataFrame:
    """Like `clean_votes`, with a `raw_rows` count per vote. Invalid rows are grouped into one row with null ids."""
    null_if_invalid = {
        name: when(is_valid_rating(), col(name)) for name in [*VOTE_KEY, "rating"]
    }
    return _deduplicate_votes(ratings.withColumns(null_if_invalid))


def tallied_films(movies: DataFrame) -> DataFrame:
    """Like `clean_films`, with a `raw_rows` count per film. Invalid rows are grouped into one row with a null id."""
    return _deduplicate_films(
        movies.withColumn("movie_id", when(is_valid_film(), col("movie_id")))
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Return one valid catalogue row per `movie_id` and `arrived_at`."""
    return _deduplicate_listings(
        listings.filter(is_valid_film()), "movie_id", "arrived_at"
    ).drop("raw_rows")


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return each film's latest valid row by `arrived_at` (null is earliest), breaking ties as in `clean_films`."""
    order = [desc_nulls_last("arrived_at"), asc("title"), asc_nulls_last("genres")]
    return top_k_per_group(
        listings.filter(is_valid_film()), ["movie_id"], order, 1
    ).drop("place")


def _deduplicate_votes(ratings: DataFrame) -> DataFrame:
    votes = ratings.groupBy(*VOTE_KEY).agg(
        latest_rating().alias("rating"),
        F.max("epoch_s").alias("epoch_s"),
        count("*").alias("raw_rows"),
    )
    return votes.withColumn("date_notation", vote_timestamp())


def _deduplicate_films(movies: DataFrame) -> DataFrame:
    return _deduplicate_listings(movies, "movie_id").withColumn(
        "annee_sortie", release_year()
    )


def _deduplicate_listings(movies: DataFrame, *keys: str) -> DataFrame:
    """Keep the first row per key, ordered by title and then genres, with null genres last."""
    sort_key = struct("title", col("genres").isNull().alias("lacks_genres"), "genres")
    deduplicated = movies.groupBy(*keys).agg(
        F.min(sort_key).alias("chosen"), count("*").alias("raw_rows")
    )
    return deduplicated.select(*keys, "chosen.title", "chosen.genres", "raw_rows")
