"""Aggregation of votes into totals: rows with `votes` and `rating_sum`.

Unlike means, totals can be added and subtracted. Reports therefore pre-aggregate votes into totals before
joining titles or exploding genres, so those steps process one row per film instead of one per vote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode

from reeltally.functions.films import distinct_genres, split_genres
from reeltally.functions.votes import is_like
from reeltally.operators.skew import join_dimension


def aggregate_votes(
    votes: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate `votes` into totals per key, with any extra named aggregates."""
    return _aggregate(
        votes, keys, votes=count("*"), rating_sum=F.sum("rating"), **extra_aggs
    )


def add_totals(
    totals: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Sum `totals` per key, with any extra named aggregates."""
    return _aggregate(
        totals, keys, votes=F.sum("votes"), rating_sum=F.sum("rating_sum"), **extra_aggs
    )


def get_rated_film_totals(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the films that have votes, with their totals."""
    return films.join(aggregate_votes(votes, "movie_id"), "movie_id")


def get_all_film_totals(
    films: DataFrame, votes: DataFrame, **extra_counts: Column
) -> DataFrame:
    """Return every film with its totals and any extra named counts, filled with zero for films without votes."""
    joined = films.join(
        aggregate_votes(votes, "movie_id", **extra_counts), "movie_id", "left"
    )
    return joined.fillna(0, ["votes", "rating_sum", *extra_counts])


def explode_distinct_genres(films: DataFrame) -> DataFrame:
    """Explode `genres` into one row per distinct `genre`."""
    return films.withColumn("genre", explode(distinct_genres()))


def explode_raw_genres(films: DataFrame) -> DataFrame:
    """Explode `genres` into one row per `genre` as written, keeping duplicates."""
    return films.withColumn("genre", explode(split_genres()))


def explode_votes_by_genre(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Return one row per vote and genre of its film, for metrics that need user-level detail."""
    return join_dimension(
        votes, explode_distinct_genres(films).select("movie_id", "genre"), ["movie_id"]
    )


def aggregate_by_user_genre(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute totals and `likes` per user and genre."""
    return aggregate_votes(
        explode_votes_by_genre(films, votes),
        "user_id",
        "genre",
        likes=count_if(is_like()),
    )


def _aggregate(
    df: DataFrame, keys: tuple[Column | str, ...], /, **aggregates: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
