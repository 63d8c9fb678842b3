"""Per-film statistics: mean rating, spread, popularity and trends over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lag,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from reeltally.functions.utc import has_valid_epoch, vote_date
from reeltally.functions.votes import VOTE_KEY, is_like, mean_rating, rounded_mean
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.ranking import number_rows
from reeltally.operators.skew import find_heavy_keys
from reeltally.operators.totals import add_totals, get_all_film_totals, aggregate_votes
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    load_clean_movies,
    load_clean_ratings,
)


def compute_rating_stats(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute vote counts and the exact and rounded mean rating for every film, including unrated ones."""
    return get_all_film_totals(films, votes, high_votes=count_if(is_like())).select(
        "movie_id",
        "title",
        "votes",
        "high_votes",
        mean_rating().alias("mean_rating"),
        rounded_mean().alias("note_moyenne"),
    )


def compute_rating_spread(votes: DataFrame, min_votes: int = 10) -> DataFrame:
    """Compute the exact quartiles, mode and sample standard deviation of each film's ratings.

    All are derived from the film's histogram, which has one row per rating value regardless of the vote count.
    """
    film_window = Window.partitionBy("movie_id")
    rating = col("rating")
    frequency = col("frequency")
    vote_count = col("votes")
    histogram = (
        votes.groupBy("movie_id", "rating")
        .agg(count("*").alias("frequency"))
        .withColumns(
            {
                "up_to_here": F.sum(frequency).over(film_window.orderBy("rating")),
                "votes": F.sum(frequency).over(film_window),
                "rating_sum": F.sum(rating * frequency).over(film_window),
            }
        )
    )

    def quantile(fraction: float) -> Column:
        position = fraction * (vote_count - 1)
        lower, upper = (
            F.min(when(col("up_to_here") > round_fn(position), rating))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    return (
        histogram.filter(vote_count >= min_votes)
        .groupBy("movie_id", "votes")
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median_rating"),
            quantile(0.75).alias("q3"),
            F.min(struct(-frequency, rating))["rating"].alias("mode_rating"),
            sqrt(
                try_divide(
                    F.sum(frequency * (rating - mean_rating()) ** 2), vote_count - 1
                )
            ).alias("rating_stddev"),
        )
    )


def compute_popularity_deciles(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Bucket films into deciles by descending vote count and compute the cumulative share of votes."""
    vote_counts = get_all_film_totals(films, votes).select("movie_id", "votes")
    ranked_films, film_count = number_rows(
        vote_counts, [desc("votes"), "movie_id"], "position"
    )
    decile = (
        call_function("div", (col("position") - 1) * 10, lit(max(film_count, 1))) + 1
    )
    deciles = ranked_films.groupBy(decile.cast("int").alias("decile")).agg(
        count("*").alias("films"),
        F.sum("votes").alias("votes"),
        F.min("votes").alias("min_votes"),
    )
    cumulative_window = Window.orderBy("decile")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum("votes").over(cumulative_window), F.sum("votes").over(unbounded_window)
    )
    return deciles.withColumn("cumulative_share", share)


def aggregate_ratings_by_film_age(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute vote count, film count and mean rating by the film's age in years at the time of the vote."""
    yearly_totals = aggregate_votes(
        votes.filter(has_valid_epoch()),
        "movie_id",
        year(vote_date()).alias("vote_year"),
    )
    with_release_year = yearly_totals.join(
        films.filter(col("annee_sortie").isNotNull()), "movie_id"
    )
    age_totals = add_totals(
        with_release_year,
        (col("vote_year") - col("annee_sortie")).alias("age_years"),
        films=count("*"),
    )
    return age_totals.select(
        "age_years", "votes", "films", mean_rating().alias("mean_rating")
    )


def compute_running_means(votes: DataFrame, window_size: int = 50) -> DataFrame:
    """Compute the film's running count, running mean and `window_size`-vote rolling mean at each timestamped vote."""

    def rolling_sum(window: WindowSpec) -> dict[str, Column]:
        cumulative_sum = F.sum("rating").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            "recent_sum": cumulative_sum
            - lag(cumulative_sum, window_size, 0.0).over(window)
        }

    timestamped_votes = votes.filter(col("epoch_s").isNotNull()).select(
        *VOTE_KEY, "rating", "epoch_s"
    )
    running_totals = (
        OrderedGroups.of(
            timestamped_votes,
            find_heavy_keys(timestamped_votes, ["movie_id"], VOTE_KEY),
            ["epoch_s", "user_id"],
        )
        .nearby(window_size - 1, rolling_sum)
        .running_sum(votes=lit(1), rating_sum=col("rating"))
    )
    return running_totals.rows.select(
        "movie_id",
        "user_id",
        "epoch_s",
        col("votes").alias("vote_no"),
        mean_rating().alias("running_mean"),
        (col("recent_sum") / least("votes", lit(window_size))).alias("recent_mean"),
    )


def detect_vote_bursts(
    votes: DataFrame, min_votes: int = 20, lookback_days: int = 30, factor: int = 10
) -> DataFrame:
    """Find days when a film's vote count reaches both `min_votes` and `factor` times its baseline.

    The baseline is the film's daily average over the preceding `lookback_days` days.
    """
    daily_totals = aggregate_votes(
        votes.filter(has_valid_epoch()), "movie_id", vote_date().alias("vote_day")
    )
    daily_totals = daily_totals.withColumn("day_no", unix_date("vote_day"))
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy("day_no")
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily_totals.select(
        "movie_id",
        "vote_day",
        "votes",
        mean_rating().alias("mean_rating"),
        coalesce(F.sum("votes").over(lookback_window), lit(0)).alias("prior_votes"),
        (
            F.sum("rating_sum").over(lookback_window)
            / F.sum("votes").over(lookback_window)
        ).alias("prior_mean"),
    )
    is_spike = col("votes") * lookback_days >= col("prior_votes") * factor
    return with_baseline.filter((col("votes") >= min_votes) & is_spike)


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vote count and mean rating of every film in the catalogue."""
    return compute_rating_stats(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each film's rating quartiles, mode and standard deviation to identify polarizing films."""
    return compute_rating_spread(load_clean_ratings(spark, data_dir))


def popularity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the long tail as the cumulative share of votes by popularity decile."""
    return compute_popularity_deciles(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def rating_by_movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vote count and mean rating by film age."""
    return aggregate_ratings_by_film_age(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def movie_running_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each film's cumulative and rolling mean rating after every vote."""
    return compute_running_means(load_clean_ratings(spark, data_dir))


def vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a film's daily vote count, which suggest coordinated voting."""
    return detect_vote_bursts(load_clean_ratings(spark, data_dir))


MOVIE_RATING_STATS_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT movie_id, title, coalesce(votes, 0) AS votes, coalesce(high_votes, 0) AS high_votes, mean_rating,
       rounded_mean AS note_moyenne
FROM films LEFT JOIN movie_totals USING (movie_id)
LEFT JOIN (SELECT movie_id, count(*) AS high_votes FROM likes GROUP BY movie_id) USING (movie_id)"""

MOVIE_RATING_SPREAD_SQL = f"""{CLEAN_INPUTS_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY movie_id, rating) AS frequency FROM votes)
SELECT movie_id, count(*) AS votes, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median_rating,
       quantile_cont(rating, 0.75) AS q3, first(rating ORDER BY frequency DESC, rating) AS mode_rating,
       stddev_samp(rating) AS rating_stddev
FROM counted GROUP BY movie_id HAVING count(*) >= 10"""

POPULARITY_DECILES_SQL = f"""{CLEAN_INPUTS_SQL},
placed AS (
    SELECT coalesce(votes, 0) AS n,
           (10 * (row_number() OVER (ORDER BY n DESC, movie_id) - 1) // count(*) OVER () + 1)::INTEGER AS decile
    FROM films LEFT JOIN movie_totals USING (movie_id)
)
SELECT decile, count(*) AS films, sum(n)::BIGINT AS votes, min(n) AS min_votes,
       sum(sum(n)) OVER (ORDER BY decile) / nullif(sum(sum(n)) OVER (), 0) AS cumulative_share
FROM placed GROUP BY decile"""

RATING_BY_MOVIE_AGE_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT vote_year - annee_sortie AS age_years, count(*) AS votes, count(DISTINCT movie_id) AS films,
       avg(rating) AS mean_rating
FROM dated_votes JOIN films USING (movie_id) WHERE annee_sortie IS NOT NULL GROUP BY age_years"""

MOVIE_RUNNING_MEAN_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT movie_id, user_id, epoch_s, row_number() OVER w AS vote_no, avg(rating) OVER w AS running_mean,
       avg(rating) OVER (w ROWS 49 PRECEDING) AS recent_mean
FROM votes WHERE epoch_s IS NOT NULL WINDOW w AS (PARTITION BY movie_id ORDER BY epoch_s, user_id)"""

VOTE_BURSTS_SQL = f"""{CLEAN_INPUTS_SQL},
busy AS (
    SELECT movie_id, date_notation::DATE AS vote_day, count(*) AS votes, avg(rating) AS mean_rating
    FROM dated_votes GROUP BY ALL HAVING count(*) >= 20
)
SELECT busy.*, count(p.rating) AS prior_votes, avg(p.rating) AS prior_mean
FROM busy LEFT JOIN dated_votes p ON p.movie_id = busy.movie_id AND vote_day - p.date_notation::DATE BETWEEN 1 AND 30
GROUP BY ALL HAVING 3 * busy.votes >= count(p.rating)"""
