"""Test the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from reeltally.functions.votes import is_like
from reeltally.operators.cleaning import clean_votes
from reeltally.operators.skew import join_dimension
from reeltally.operators.totals import get_rated_film_totals
from reeltally.plans.gold import genre_stats, top_movies, top_movies_per_genre
from reeltally.plans.layouts import (
    read_by_decade,
    read_by_genre,
    write_by_decade,
    write_by_genre,
)
from reeltally.plans.silver import load_silver
from reeltally.sources.silver import Silver
from reeltally.sources.tables import read_raw
from tests.support import get_final_plan, create_isolated_session

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def silver(spark, tiny_dir):
    return load_silver(spark, tiny_dir)


@pytest.fixture
def rated(silver):
    return get_rated_film_totals(silver.films(), silver.votes())


def executes_before(plan: str, upstream: str, downstream: str) -> bool:
    """Return whether the first `upstream` match runs before `downstream`. Plans print the final operator first."""
    return plan.index(upstream) > plan.index(downstream)


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, tiny_dir
):
    plan = get_final_plan(
        clean_votes(read_raw(spark, tiny_dir, "ratings")).drop("date_notation")
    )
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert plan.count("Exchange") == 1 and executes_before(
        plan, "partial_max", "Exchange"
    )
    assert "Sort" not in plan


def test_rating_filter_prunes_partitions(silver):
    plan = get_final_plan(silver.votes().filter(is_like()).select("movie_id"))
    assert re.search(r"PartitionFilters: \[.*rating#\d+ >= 4.0", plan)


def test_top_movies_prunes_columns_and_avoids_global_sort(rated):
    plan = get_final_plan(top_movies(rated))
    assert "ReadSchema: struct<movie_id:bigint>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_ratings_are_aggregated_per_movie_before_exploding_genres(rated):
    assert executes_before(
        get_final_plan(genre_stats(rated)), "partial_count(1)", "Generate explode"
    )


def test_top_movies_per_genre_applies_partial_limit_before_shuffle(rated):
    plan = get_final_plan(top_movies_per_genre(rated))
    assert executes_before(
        plan, "row_number(), 5, Partial", "Exchange hashpartitioning(genre"
    )


def test_movies_are_broadcast_only_below_threshold(spark, silver, rated):
    no_broadcast_silver = Silver(
        create_isolated_session(spark, NO_BROADCAST_SETTINGS), silver.folder
    )
    assert "BroadcastHashJoin" in get_final_plan(rated)
    assert "Broadcast" not in get_final_plan(
        get_rated_film_totals(no_broadcast_silver.films(), no_broadcast_silver.votes())
    )


def test_join_dimension_splits_heavy_key_across_tasks_after_aggregation(spark):
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    facts_df = create_isolated_session(
        spark, {**NO_BROADCAST_SETTINGS, **skew_settings}
    ).range(600_000, numPartitions=16)
    facts_df = facts_df.withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    )
    joined_df = join_dimension(facts_df, facts_df.groupBy("key").count(), ["key"])
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("id"), F.max("count")
    )
    assert max(stats.rows for stats in partition_stats_df.collect()) < 60_000


def test_reading_one_decade_or_genre_prunes_partitions(spark, silver, tmp_path):
    write_by_decade(silver.films(), silver.votes(), f"{tmp_path}/decades")
    write_by_genre(silver.films(), silver.votes(), f"{tmp_path}/genres")
    genre = read_by_genre(spark, f"{tmp_path}/genres").first().genre
    decade_df = (
        read_by_decade(spark, f"{tmp_path}/decades")
        .filter("decade = 1990")
        .select("movie_id")
    )
    genre_df = read_by_genre(spark, f"{tmp_path}/genres", genre)
    assert re.search(
        r"PartitionFilters: \[.*decade#\d+ = 1990", get_final_plan(decade_df)
    )
    assert re.search(
        r"PartitionFilters: \[.*genre_folder#\d+ = ", get_final_plan(genre_df)
    )
    assert {row.genre for row in genre_df.collect()} == {genre}
