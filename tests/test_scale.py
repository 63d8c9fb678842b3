"""Measure shuffle volume, retained data and per-task load of jobs on small tables."""

import time
import tracemalloc
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import col, lit, pmod, xxhash64
from reeltally.operators.skew import HEAVY_KEY_ROWS_SETTING
from reeltally.recommend.by_genre import recommend_by_favourite_genre
from reeltally.recommend.network import compute_debiased_scores
from reeltally.workspace import materialize
from tests.support import create_isolated_session, measure_task_totals


def generate_random_ratings(spark, users: int, films: int, per_user: int):
    user = col("id") % users
    movie = pmod(xxhash64("id"), lit(films))
    pairs_df = (
        spark.range(users * per_user)
        .select(user.alias("user_id"), xxhash64(movie).alias("movie_id"))
        .distinct()
    )
    pair_hash = xxhash64("user_id", "movie_id", lit(1))
    columns = {
        "rating": (pmod(pair_hash, lit(10)) + 1) / 2,
        "epoch_s": pmod(pair_hash, lit(9_999_991)),
    }
    return materialize(pairs_df.withColumns(columns), "votes")


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_genre_recommendations_shuffle_only_likes_and_ratings_of_top_ranked_movies(
    spark,
):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    )
    ratings_df = generate_random_ratings(session, users=2_000, films=3_000, per_user=50)
    movies_df = session.range(3_000).selectExpr(
        "xxhash64(id) AS movie_id", "'A' AS genres"
    )
    metrics = measure_task_totals(
        session, lambda: recommend_by_favourite_genre(movies_df, ratings_df).toArrow()
    )
    assert metrics["rows_shuffled"] < ratings_df.count()


def test_debiased_scores_shuffle_volume_does_not_grow_with_partition_count(spark):
    def count_shuffled_rows(partitions_per_core: int) -> int:
        num_partitions = partitions_per_core * spark.sparkContext.defaultParallelism
        session = create_isolated_session(
            spark,
            {
                HEAVY_KEY_ROWS_SETTING: "200",
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        )
        ratings_df = generate_random_ratings(session, users=200, films=200, per_user=80)
        return measure_task_totals(
            session, lambda: compute_debiased_scores(ratings_df, iterations=3).toArrow()
        )["rows_shuffled"]

    assert count_shuffled_rows(8) < 1.1 * count_shuffled_rows(1)
