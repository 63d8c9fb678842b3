"""The overall movie chart, excluding votes from suspected bots and vote bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from reeltally.analytics.films import VOTE_BURSTS_SQL, detect_vote_bursts
from reeltally.analytics.users import SUSPECT_RATERS_SQL, find_suspicious_users
from reeltally.functions.utc import vote_date
from reeltally.functions.votes import rounded_mean
from reeltally.operators.ranking import top_k_overall
from reeltally.operators.skew import join_dimension
from reeltally.plans.gold import CHART_MIN_VOTES, CHART_SIZE, rounded_mean_sort_order
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    ROUNDED_MEAN_SQL,
    load_clean_movies,
    load_materialized_ratings,
)
from reeltally.session import run_concurrently
from reeltally.workspace import materialize


def flag_suspicious_votes(votes: DataFrame) -> DataFrame:
    """Add a `doubtful` flag to the materialized `votes`, true for votes from a suspicious user or in a vote burst."""
    suspicious_users, bursts = run_concurrently(
        votes.sparkSession,
        lambda: materialize(
            find_suspicious_users(votes).select("user_id", lit(True).alias("by_robot")),
            "suspects",
        ),
        lambda: materialize(
            detect_vote_bursts(votes).select(
                "movie_id", "vote_day", lit(True).alias("in_burst")
            ),
            "bursts",
        ),
    )
    flagged = join_dimension(votes, suspicious_users, ["user_id"], "left").withColumn(
        "vote_day", vote_date()
    )
    flagged = join_dimension(flagged, bursts, ["movie_id", "vote_day"], "left")
    return flagged.select(
        *votes.columns, coalesce("by_robot", "in_burst", lit(False)).alias("doubtful")
    )


def build_trusted_chart(
    films: DataFrame,
    votes: DataFrame,
    top_k: int = CHART_SIZE,
    min_votes: int = CHART_MIN_VOTES,
) -> DataFrame:
    """Rank the top films by their unflagged votes, and report the count and mean of their flagged votes."""
    trusted_rating, flagged_rating = (
        when(col("doubtful") == flag, col("rating")) for flag in (False, True)
    )
    totals = (
        flag_suspicious_votes(votes)
        .groupBy("movie_id")
        .agg(
            count(trusted_rating).alias("votes"),
            F.sum(trusted_rating).alias("rating_sum"),
            count(flagged_rating).alias("doubtful_votes"),
            avg(flagged_rating).alias("doubtful_mean"),
        )
    )
    qualified = films.join(totals.filter(col("votes") >= min_votes), "movie_id")
    return top_k_overall(qualified, rounded_mean_sort_order(), top_k).select(
        "place",
        "movie_id",
        "title",
        "votes",
        rounded_mean().alias("mean_rating"),
        "doubtful_votes",
        "doubtful_mean",
    )


def trusted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 top-rated films, excluding votes from suspicious users and single-day vote bursts."""
    return build_trusted_chart(
        load_clean_movies(spark, data_dir),
        load_materialized_ratings(spark, data_dir, "rating", "epoch_s"),
    )


TRUSTED_TOP_MOVIES_SQL = f"""{CLEAN_INPUTS_SQL},
by_day AS (SELECT user_id, movie_id, rating, date_notation::DATE AS vote_day FROM votes),
trusted AS (
    FROM by_day ANTI JOIN ({SUSPECT_RATERS_SQL}) USING (user_id)
    ANTI JOIN ({VOTE_BURSTS_SQL}) USING (movie_id, vote_day)
),
kept AS (SELECT movie_id, count(*) AS n, {ROUNDED_MEAN_SQL} AS mean_rating FROM trusted GROUP BY movie_id),
doubtful AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean FROM (FROM by_day EXCEPT FROM trusted) GROUP BY ALL)
SELECT row_number() OVER (ORDER BY mean_rating DESC, k.n DESC, movie_id)::INTEGER AS place, movie_id, title,
       k.n AS votes, mean_rating, coalesce(d.n, 0) AS doubtful_votes, d.mean AS doubtful_mean
FROM films JOIN kept k USING (movie_id) LEFT JOIN doubtful d USING (movie_id) WHERE k.n >= 50 QUALIFY place <= 20"""
