"""Monitor the rating feed for arrival latency and drift from the historical distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, count_if, lit, when

from reeltally.functions.utc import DAY_S, HOUR_S, MICROS_PER_SECOND, delay_micros
from reeltally.functions.votes import is_valid_rating, mean_rating
from reeltally.operators.cleaning import clean_votes
from reeltally.operators.totals import (
    add_totals,
    explode_distinct_genres,
    aggregate_votes,
)
from reeltally.plans.inputs import (
    CLEAN_FEED_SQL,
    CLEAN_INPUTS_SQL,
    DATED_SQL,
    VALID_RATING_SQL,
    load_clean_movies,
    load_clean_ratings,
)
from reeltally.sources.tables import read_raw

_STAR_BUCKETS = {f"up_to_{stars}": stars for stars in range(1, 6)}


def compute_daily_delays(feed: DataFrame) -> DataFrame:
    """Count `feed` rows per arrival day, split into invalid, undated and latency buckets."""
    delay = delay_micros()
    buckets = {
        "invalid": ~is_valid_rating(),
        "undated": delay.isNull(),
        "ahead_of_time": delay < 0,
        "within_hour": delay <= HOUR_S * MICROS_PER_SECOND,
        "within_day": delay <= DAY_S * MICROS_PER_SECOND,
        "late": lit(True),
    }
    first_matching_bucket = coalesce(
        *(when(condition, name) for name, condition in buckets.items())
    )
    return (
        feed.select(
            col("arrived_at").cast("date").alias("arrival_day"),
            first_matching_bucket.alias("class"),
        )
        .groupBy("arrival_day")
        .agg(
            count("*").alias("row_count"),
            *(count_if(col("class") == name).alias(name) for name in buckets),
        )
    )


def compute_drift_by_genre(
    films: DataFrame, old_votes: DataFrame, new_votes: DataFrame
) -> DataFrame:
    """Measure rating drift for each genre that has both old and new votes.

    `distance` is the total variation distance between the two distributions, with ratings rounded up to whole stars.
    """

    def compute_distribution(votes: DataFrame, prefix: str) -> DataFrame:
        counts = {
            name: count_if(ceil("rating") == stars)
            for name, stars in _STAR_BUCKETS.items()
        }
        per_film = films.join(aggregate_votes(votes, "movie_id", **counts), "movie_id")
        return add_totals(
            explode_distinct_genres(per_film),
            "genre",
            **{name: F.sum(name) for name in counts},
        ).select(
            "genre",
            col("votes").alias(f"{prefix}_votes"),
            mean_rating().alias(f"{prefix}_mean"),
            *((col(name) / col("votes")).alias(f"{prefix}_{name}") for name in counts),
        )

    distance = (
        sum(F.abs(col(f"new_{name}") - col(f"old_{name}")) for name in _STAR_BUCKETS)
        / 2
    )
    joined = compute_distribution(old_votes, "old").join(
        compute_distribution(new_votes, "new"), "genre"
    )
    return joined.select(
        "genre",
        "old_votes",
        "new_votes",
        "old_mean",
        "new_mean",
        distance.alias("distance"),
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed latency, which indicates how long a live report must wait for late data."""
    return compute_daily_delays(read_raw(spark, data_dir, "rating_feed"))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed and historical rating distributions per genre to detect upstream changes early."""
    new_votes = clean_votes(read_raw(spark, data_dir, "rating_feed"))
    return compute_drift_by_genre(
        load_clean_movies(spark, data_dir),
        load_clean_ratings(spark, data_dir),
        new_votes,
    )


FEED_DELAYS_SQL = f"""
WITH delays AS (
    SELECT arrived_at::DATE AS arrival_day, coalesce({VALID_RATING_SQL}, false) AS valid,
           CASE WHEN valid AND {DATED_SQL} THEN epoch_us(arrived_at) - epoch_s * 1000000 END AS micros
    FROM rating_feed
)
SELECT arrival_day, count(*) AS row_count, count(*) FILTER (NOT valid) AS invalid,
       count(*) FILTER (valid AND micros IS NULL) AS undated, count(*) FILTER (micros < 0) AS ahead_of_time,
       count(*) FILTER (micros BETWEEN 0 AND 3600000000) AS within_hour,
       count(*) FILTER (micros BETWEEN 3600000001 AND 86400000000) AS within_day,
       count(*) FILTER (micros > 86400000000) AS late
FROM delays GROUP BY arrival_day"""

STAR_MIX_SQL = """
SELECT genre, count(*) AS n, avg(rating) AS mean, histogram(ceil(rating)::INTEGER) AS stars
FROM votes JOIN film_genres USING (movie_id) GROUP BY genre"""

RATING_DRIFT_SQL = f"""
WITH a AS ({CLEAN_INPUTS_SQL} {STAR_MIX_SQL}), b AS ({CLEAN_FEED_SQL} {STAR_MIX_SQL})
SELECT genre, a.n AS old_votes, b.n AS new_votes, a.mean AS old_mean, b.mean AS new_mean,
       list_sum([abs(coalesce(b.stars[s], 0) / b.n - coalesce(a.stars[s], 0) / a.n) FOR s IN [1, 2, 3, 4, 5]]) / 2
           AS distance
FROM a JOIN b USING (genre)"""
