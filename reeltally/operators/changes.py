"""Change detection between an incoming batch and the stored films and votes.

An incoming row is a change only if it supersedes the stored row, so applying batches is idempotent and
order-independent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, equal_null, lit, struct, when

from reeltally.functions.latest import latest_rating
from reeltally.functions.utc import vote_timestamp
from reeltally.functions.votes import VOTE_KEY, is_valid_rating
from reeltally.operators.cleaning import latest_listings
from reeltally.operators.key_filter import KeyFilter
from reeltally.sources.schemas import RATINGS_SCHEMA


def resolve_vote_upserts(
    stored_votes: DataFrame, ratings: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Merge raw `ratings` with `stored_votes` into one vote per user and film, with `old_rating` and a `changed` flag.

    `stored_votes` must contain all stored votes for the incoming keys, and may include superseded rows. `old_rating`
    is null for a new key. `extra_aggs` adds named aggregates over each key's rows.
    """
    merged = (
        ratings.filter(is_valid_rating())
        .select(*RATINGS_SCHEMA.names)
        .unionByName(
            stored_votes.withColumn("old", lit(True)), allowMissingColumns=True
        )
        .groupBy(*VOTE_KEY)
        .agg(
            latest_rating().alias("rating"),
            F.max("epoch_s").alias("epoch_s"),
            latest_rating("if(old, rating, NULL)").alias("old_rating"),
            F.max(when(col("old"), col("epoch_s"))).alias("old_epoch_s"),
            *(expr.alias(name) for name, expr in extra_aggs.items()),
        )
    )
    is_unchanged = equal_null("rating", "old_rating") & equal_null(
        "epoch_s", "old_epoch_s"
    )
    return merged.withColumns(
        {"date_notation": vote_timestamp(), "changed": ~is_unchanged}
    ).drop("old_epoch_s")


def compute_totals_delta(changes: DataFrame) -> DataFrame:
    """Compute the delta to each film's totals from changed votes, subtracting any replaced `old_rating`."""
    return changes.groupBy("movie_id").agg(
        count_if(col("old_rating").isNull()).alias("votes"),
        F.sum(col("rating") - coalesce("old_rating", lit(0.0))).alias("rating_sum"),
    )


def resolve_film_upserts(
    stored_films: DataFrame, movie_updates: DataFrame
) -> DataFrame:
    """Return the listings in raw `movie_updates` that insert or update a film, with the stored row as `old`.

    `stored_films` has one row per film with `arrived_at`, which is null for a film that was never updated.
    """
    fields = ["title", "genres", "arrived_at"]
    candidates = KeyFilter(movie_updates, ["movie_id"]).maybe_present(stored_films)
    latest = latest_listings(
        candidates.select("movie_id", *fields).unionByName(
            movie_updates.select("movie_id", *fields)
        )
    )
    joined = latest.join(
        candidates.select("movie_id", struct("*").alias("old")), "movie_id", "left"
    )
    return joined.filter(
        struct(*fields) != struct(*(f"old.{field}" for field in fields))
    )
