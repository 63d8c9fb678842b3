"""Per-user statistics: rating activity, genre preferences and abuse detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from reeltally.functions.utc import DAY_S, time_bucket
from reeltally.functions.votes import is_like, mean_rating
from reeltally.operators.ranking import top_k_per_group
from reeltally.operators.skew import join_dimension
from reeltally.operators.totals import aggregate_by_user_genre, aggregate_votes
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    load_clean_movies,
    load_clean_ratings,
    load_materialized_ratings,
)
from reeltally.plans.sizing import in_bounded_tasks
from reeltally.sources.schemas import RATINGS_SCHEMA
from reeltally.sources.stored import overwrite_and_reload
from reeltally.workspace import create_scratch_folder

_MINUTE_S = 60
_SAMPLE_RESOLUTION = 1_000_000


def build_user_profiles(votes: DataFrame) -> DataFrame:
    """Aggregate votes per user. `peer_mean` is other users' mean rating of the same films, for use as a baseline."""
    peer_mean = try_divide(col("rating_sum") - col("rating"), col("votes") - 1)
    return (
        join_dimension(votes, aggregate_votes(votes, "movie_id"), ["movie_id"])
        .groupBy("user_id")
        .agg(
            count("*").alias("votes"),
            count_if(is_like()).alias("high_votes"),
            avg("rating").alias("mean_rating"),
            stddev_samp("rating").alias("rating_stddev"),
            F.min("epoch_s").alias("first_epoch_s"),
            F.max("epoch_s").alias("last_epoch_s"),
            avg(peer_mean).alias("peer_mean"),
        )
    )


def rank_favourite_genres(
    films: DataFrame, votes: DataFrame, top_k: int = 3
) -> DataFrame:
    """Return each user's top genres by like count, breaking ties by higher mean rating."""
    liked = (
        aggregate_by_user_genre(films, votes)
        .filter(col("likes") > 0)
        .withColumn("mean_rating", mean_rating())
    )
    ranked = top_k_per_group(
        liked, ["user_id"], [desc("likes"), desc("mean_rating"), "genre"], top_k
    )
    return ranked.select("user_id", "place", "genre", "likes", "votes", "mean_rating")


def _with_votes_per_minute(votes: DataFrame) -> DataFrame:
    """Count `votes` per user, second and rating, and add the user's rolling 60-second count as `in_minute`.

    The window is partitioned by user and day to bound the partition size. Each day's last minute is duplicated into
    the next day, where it contributes only to the rolling count.
    """
    second_of_day = pmod("epoch_s", lit(DAY_S))
    day_offset = col("ahead")
    per_second = (
        votes.withColumn(
            "ahead",
            explode(
                when(second_of_day > DAY_S - _MINUTE_S, lit([0, 1])).otherwise(lit([0]))
            ),
        )
        .withColumns(
            {
                "day": time_bucket(DAY_S) + day_offset,
                "second": second_of_day - day_offset * DAY_S,
            }
        )
        .groupBy("user_id", "day", "second", "rating")
        .agg(count_if(day_offset == 0).alias("votes"), count("epoch_s").alias("timed"))
    )
    minute_window = (
        Window.partitionBy("user_id", "day")
        .orderBy("second")
        .rangeBetween(1 - _MINUTE_S, 0)
    )
    return per_second.withColumn("in_minute", F.sum("timed").over(minute_window))


def find_suspicious_users(
    votes: DataFrame, min_votes: int = 20, per_minute_threshold: int = 15
) -> DataFrame:
    """Return users with at least `min_votes` who reach the vote rate threshold or always give the same rating."""
    user_stats = (
        _with_votes_per_minute(votes)
        .groupBy("user_id")
        .agg(
            F.sum("votes").alias("votes"),
            count_distinct("rating").alias("distinct_ratings"),
            F.max("in_minute").alias("peak_per_minute"),
        )
    )
    flags = {
        "too_fast": col("peak_per_minute") >= per_minute_threshold,
        "constant": col("distinct_ratings") == 1,
    }
    return user_stats.withColumns(flags).filter(
        (col("votes") >= min_votes) & (col("too_fast") | col("constant"))
    )


def sample_users(
    votes: DataFrame, fraction: float = 0.1, salt: str = "small"
) -> DataFrame:
    """Return all votes from a `fraction` of the users. A different `salt` selects a different sample.

    Sampling hashes the user id, so it is deterministic and Spark applies the filter at the scan.
    """
    hash_bucket = pmod(xxhash64(lit(salt), "user_id"), lit(_SAMPLE_RESOLUTION))
    return votes.filter(hash_bucket < round(fraction * _SAMPLE_RESOLUTION))


@in_bounded_tasks
def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's activity and rating bias."""
    return build_user_profiles(
        load_materialized_ratings(spark, data_dir, "rating", "epoch_s")
    )


@in_bounded_tasks
def user_favourite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's three favourite genres."""
    return rank_favourite_genres(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def suspect_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspected bot accounts that could distort the rankings."""
    return find_suspicious_users(load_clean_ratings(spark, data_dir))


def user_sample_edition(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the full vote history of a 10% sample of users, for quick analyses."""
    sampled_votes = sample_users(load_clean_ratings(spark, data_dir)).select(
        *RATINGS_SCHEMA.names
    )
    return overwrite_and_reload(
        sampled_votes, out or create_scratch_folder(spark, "edition")
    )


USER_PROFILES_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT user_id, count(*) AS votes, count(*) FILTER (rating >= 4.0) AS high_votes, avg(rating) AS mean_rating,
       stddev_samp(rating) AS rating_stddev, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s,
       avg((t.rating_sum - rating) / nullif(t.votes - 1, 0)) AS peer_mean
FROM votes JOIN movie_totals t USING (movie_id) GROUP BY user_id"""

USER_FAVOURITE_GENRES_SQL = f"""{CLEAN_INPUTS_SQL},
tastes AS (
    SELECT user_id, genre, count(*) FILTER (rating >= 4.0) AS likes, count(*) AS votes,
           sum(rating) / count(*) AS mean_rating
    FROM votes JOIN film_genres USING (movie_id) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY likes DESC, mean_rating DESC, genre)::INTEGER AS place,
       genre, likes, votes, mean_rating
FROM tastes WHERE likes > 0 QUALIFY place <= 3"""

SUSPECT_RATERS_SQL = f"""{CLEAN_INPUTS_SQL},
paced AS (
    SELECT *, count(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s::HUGEINT RANGE 59 PRECEDING) AS in_minute
    FROM votes
)
SELECT user_id, count(*) AS votes, count(DISTINCT rating) AS distinct_ratings, max(in_minute) AS peak_per_minute,
       peak_per_minute >= 15 AS too_fast, distinct_ratings = 1 AS constant
FROM paced GROUP BY user_id HAVING count(*) >= 20 AND (too_fast OR constant)"""
