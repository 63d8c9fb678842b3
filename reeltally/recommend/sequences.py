"""Film-to-film transitions in users' rating histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead

from reeltally.functions.votes import VOTE_KEY
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.ranking import top_k_per_group
from reeltally.operators.skew import find_heavy_keys
from reeltally.plans.inputs import CLEAN_INPUTS_SQL, load_clean_ratings


def build_movie_transitions(votes: DataFrame) -> DataFrame:
    """Return one (`movie_id`, `next_movie_id`) row for each pair of consecutive votes by the same user."""
    events = votes.filter(col("epoch_s").isNotNull()).select(*VOTE_KEY, "epoch_s")
    histories = OrderedGroups.of(
        events, find_heavy_keys(events, ["user_id"], VOTE_KEY), ["epoch_s", "movie_id"]
    )
    transitions = histories.nearby(
        1, lambda window: {"next_movie_id": lead("movie_id").over(window)}
    ).rows
    return transitions.filter(col("next_movie_id").isNotNull()).select(
        "movie_id", "next_movie_id"
    )


def rank_next_movies(votes: DataFrame, top_k: int = 3, min_users: int = 3) -> DataFrame:
    """For each film, return the `top_k` films most often rated next, with their `share` of its outgoing transitions."""
    pairs = (
        build_movie_transitions(votes)
        .groupBy("movie_id", "next_movie_id")
        .agg(count("*").alias("users"))
    )
    outgoing_totals = pairs.groupBy("movie_id").agg(F.sum("users").alias("departures"))
    frequent_pairs = pairs.filter(col("users") >= min_users)
    return (
        top_k_per_group(
            frequent_pairs, ["movie_id"], [desc("users"), "next_movie_id"], top_k
        )
        .join(outgoing_totals, "movie_id")
        .select(
            "movie_id",
            "place",
            "next_movie_id",
            "users",
            (col("users") / col("departures")).alias("share"),
        )
    )


def next_movie_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each film, list the three films that users most often rate next."""
    return rank_next_movies(load_clean_ratings(spark, data_dir))


NEXT_MOVIE_TRANSITIONS_SQL = f"""{CLEAN_INPUTS_SQL},
steps AS (
    SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY epoch_s, movie_id) AS next_movie_id
    FROM votes WHERE epoch_s IS NOT NULL QUALIFY next_movie_id IS NOT NULL
)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, next_movie_id)::INTEGER AS place,
       next_movie_id, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM steps GROUP BY movie_id, next_movie_id QUALIFY place <= 3 AND users >= 3"""
