"""Exact distinct user counts for many overlapping groups of films."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, count, expr

from reeltally.operators.skew import join_dimension
from reeltally.workspace import materialize

_WORD_BITS = 64


def count_distinct_users(votes: DataFrame, film_groups: DataFrame) -> DataFrame:
    """Count, per `group_no` in `film_groups`, the distinct `users` who voted on any `movie_id` in the group.

    A plain distinct count would shuffle one row per user and group. Encoding group membership as a bitmask
    packs 64 groups into each row.
    """
    bit_positions = film_groups.selectExpr(
        "movie_id",
        f"group_no div {_WORD_BITS} AS word",
        f"group_no % {_WORD_BITS} AS bit",
    )
    masks = bit_positions.groupBy("movie_id", "word").agg(
        expr("bit_or(shiftleft(1L, int(bit))) AS mask")
    )
    return (
        join_dimension(votes, materialize(masks, "masks"), ["movie_id"])
        .groupBy("user_id", "word")
        .agg(bit_or("mask").alias("mask"))
        .selectExpr("word", "mask", f"explode(sequence(0, {_WORD_BITS - 1})) AS bit")
        .filter("bit_get(mask, bit) = 1")
        .groupBy(expr(f"word * {_WORD_BITS} + bit AS group_no"))
        .agg(count("*").alias("users"))
    )
