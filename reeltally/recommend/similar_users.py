"""Jaccard similarity self-join on users' rated movies, using prefix filtering to avoid an all-pairs comparison.

With each history sorted by ascending movie frequency, two similar users must share movies in their prefixes.
Only the prefixes are joined, so popular movies are rarely join keys, and no qualifying pair is missed.
See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reeltally.functions.votes import VOTE_KEY
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.skew import find_heavy_keys, join_dimension
from reeltally.plans.inputs import CLEAN_INPUTS_SQL, load_materialized_ratings
from reeltally.workspace import materialize

# Prefixes are extended so that a pair must share this many prefix movies, which prunes nearly all chance matches.
_MEETINGS = 3
_USERS_PER_CELL = 1_000
_FLOAT_SLACK = 1e-6


def find_similar_users(
    votes: DataFrame, min_votes: int = 10, min_overlap: float = 0.6
) -> DataFrame:
    """Return user pairs with at least `min_votes` ratings each and a Jaccard similarity of at least `min_overlap`."""
    history_sizes = (
        votes.groupBy("user_id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_votes)
    )
    histories = materialize(
        join_dimension(votes.select(*VOTE_KEY), history_sizes, ["user_id"]), "histories"
    )
    candidates = _generate_candidate_pairs(
        histories, min_overlap, min(_MEETINGS, math.ceil(min_overlap * min_votes))
    )
    candidates = materialize(candidates, "pairs")

    to_verify = join_dimension(
        histories.withColumnRenamed("user_id", "short_user"), candidates, ["short_user"]
    )
    common_movies = to_verify.join(
        histories.select(col("user_id").alias("long_user"), "movie_id"),
        ["long_user", "movie_id"],
    )
    pair_counts = common_movies.groupBy("short_user", "long_user", "both_sizes").agg(
        count("*").alias("common_movies")
    )
    return pair_counts.select(
        least("short_user", "long_user").alias("user_a"),
        greatest("short_user", "long_user").alias("user_b"),
        "common_movies",
        (col("common_movies") / (col("both_sizes") - col("common_movies"))).alias(
            "overlap"
        ),
    ).filter(col("overlap") >= min_overlap)


def _generate_candidate_pairs(
    histories: DataFrame, min_overlap: float, min_matches: int
) -> DataFrame:
    """Return user pairs that share `min_matches` movies early enough in both histories to still reach `min_overlap`."""

    def can_reach(suffix_size_col: str, required_matches: Column) -> Column:
        return col(suffix_size_col) + min_matches >= required_matches - _FLOAT_SLACK

    min_common_fraction = min_overlap / (1 + min_overlap)
    ranked = _rank_by_rarity(histories).filter(col("film_users") > 1)
    prefixes = materialize(
        ranked.filter(can_reach("after", min_overlap * col("size"))), "fronts"
    )
    short_prefixes = prefixes.filter(
        can_reach("after", 2 * min_common_fraction * col("size"))
    )

    combined_size = col("short_size") + col("long_size")
    return (
        _join_prefixes(short_prefixes, prefixes)
        .filter(array("short_size", "short_user") < array("long_size", "long_user"))
        .filter(col("short_size") >= min_overlap * col("long_size") - _FLOAT_SLACK)
        .filter(can_reach("short_after", min_common_fraction * combined_size))
        .filter(can_reach("long_after", min_common_fraction * combined_size))
        .groupBy("short_user", "long_user", combined_size.alias("both_sizes"))
        .count()
        .filter(col("count") >= min_matches)
        .drop("count")
    )


def _rank_by_rarity(histories: DataFrame) -> DataFrame:
    """Rank each user's movies by ascending frequency and add `after`, the number of movies ranked after each one."""
    popularity = histories.groupBy("movie_id").agg(count("*").alias("film_users"))
    heavy_keys = find_heavy_keys(histories, ["user_id"], VOTE_KEY)
    ordered = OrderedGroups.of(
        join_dimension(histories, popularity, ["movie_id"]),
        heavy_keys,
        ["film_users", "movie_id"],
    )
    return ordered.running_sum(position=lit(1)).rows.withColumn(
        "after", col("size") - col("position")
    )


def _join_prefixes(short_prefixes: DataFrame, long_prefixes: DataFrame) -> DataFrame:
    """Join the prefixes on `movie_id`, salting skewed keys to spread them across tasks."""
    salt_counts = short_prefixes.groupBy("movie_id").agg(
        ceil(count("*") / _USERS_PER_CELL).alias("cells")
    )

    def build_salted_side(side: str, prefixes: DataFrame, salt: Column) -> DataFrame:
        side_cols = [
            col("user_id").alias(f"{side}_user"),
            *(col(c).alias(f"{side}_{c}") for c in ("size", "after")),
        ]
        return join_dimension(prefixes, salt_counts, ["movie_id"]).select(
            "movie_id", salt.alias("cell"), *side_cols
        )

    short_df = build_salted_side(
        "short", short_prefixes, pmod(xxhash64("user_id"), "cells")
    )
    long_df = build_salted_side(
        "long", long_prefixes, explode(sequence(lit(0), col("cells") - 1))
    )
    return short_df.join(long_df.hint("merge"), ["movie_id", "cell"])


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with a Jaccard similarity of at least 0.6, which suggests similar taste or duplicate accounts."""
    return find_similar_users(load_materialized_ratings(spark, data_dir))


APPROX_SIMILAR_USERS_SQL = f"""{CLEAN_INPUTS_SQL},
regulars AS (SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS n FROM votes QUALIFY n >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_movies, count(*) / (a.n + b.n - count(*)) AS overlap
FROM regulars a JOIN regulars b USING (movie_id) WHERE a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n HAVING overlap >= 0.6"""
