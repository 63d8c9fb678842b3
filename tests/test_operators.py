"""Test skew-resistant operators against naive or brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    lag,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    when,
)
from reeltally.operators import key_filter
from reeltally.operators.audiences import count_distinct_users
from reeltally.operators.graphs import connected_components
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.ranking import number_rows, number_rows_per_group
from reeltally.operators.skew import find_heavy_keys
from reeltally.recommend import similar_users
from reeltally.recommend.liked_together import mine_frequent_itemsets
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    create_isolated_session,
)

RATINGS_DDL = "user_id long, movie_id long, rating double"


def generate_skewed_ratings(seed: int) -> list[tuple]:
    """Generate random ratings, plus one movie rated by every user and one user who rated every movie."""
    rng = random.Random(seed)
    pairs = {(rng.randrange(60), rng.randrange(25)) for _ in range(350)}
    pairs |= {(user, 0) for user in range(200)} | {(0, movie) for movie in range(200)}
    return [(user, movie, rng.randrange(1, 11) / 2) for user, movie in sorted(pairs)]


def group_ratings_by_user(ratings: list[tuple]) -> dict[int, dict[int, float]]:
    by_user = defaultdict(dict)
    for user, movie, rating in ratings:
        by_user[user][movie] = rating
    return by_user


@pytest.fixture
def uncoalesced(spark):
    return create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


def test_row_numbers_are_contiguous_across_range_partitions(uncoalesced):
    df = uncoalesced.range(5_000, numPartitions=5).select(
        (col("id") % 7 * (col("id") % 3)).alias("value")
    )
    numbered_df, row_count = number_rows(df, [desc("value")], "position")
    positions, values = zip(
        *collect_sorted_rows(numbered_df.select("position", "value"))
    )
    assert len(numbered_df.inputFiles()) > 1
    assert row_count == 5_000 and list(positions) == list(range(1, 5_001))
    assert list(values) == sorted(values, reverse=True)


def test_number_rows_per_group_matches_window_row_number(uncoalesced):
    df = uncoalesced.range(3_000).withColumn("group", least(col("id") % 10, lit(3)))
    expected_rank = row_number().over(Window.partitionBy("group").orderBy(desc("id")))
    numbered_df = number_rows_per_group(df, "group", [desc("id")], "rank")
    assert_same_rows(
        numbered_df.select("id", "rank"), df.select("id", expected_rank.alias("rank"))
    )


def test_sampling_detects_heavy_key_with_one_third_of_rows(spark):
    df = spark.range(600_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    )
    for heavy_keys in (
        find_heavy_keys(df, ["key"]),
        find_heavy_keys(df, ["key"], unique=["id"]),
    ):
        assert collect_sorted_rows(
            df.filter(heavy_keys.contains_row()).select("key").distinct()
        ) == [(-1,)]


@pytest.mark.parametrize("reach", [1, 60])
def test_windows_over_split_groups_match_native_windows(splitting_spark, reach):
    ratings_df = create_df(splitting_spark, generate_skewed_ratings(1), RATINGS_DDL)
    heavy_keys = find_heavy_keys(ratings_df, ["movie_id"])
    assert heavy_keys.hashes

    def build_lag_lead_columns(window):
        return {
            "back": lag("rating", reach).over(window),
            "ahead": lead("user_id", reach).over(window),
        }

    sparse_value = when(col("user_id") % 70 == 5, col("user_id"))
    groups = OrderedGroups.of(ratings_df, heavy_keys, ["user_id"]).nearby(
        reach, build_lag_lead_columns
    )
    groups = groups.running_sum(total=col("rating")).earlier_max(best=sparse_value)
    movie_window = Window.partitionBy("movie_id").orderBy("user_id")
    preceding_window = movie_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = ratings_df.withColumns(
        {
            **build_lag_lead_columns(movie_window),
            "total": F.sum("rating").over(movie_window),
            "best": F.max(sparse_value).over(preceding_window),
        }
    )
    assert_same_rows(groups.rows.select(*expected_df.columns), expected_df)


_WEIGHTS = st.dictionaries(
    st.integers(-3, 6), st.sampled_from([0.5, 1.0, 4.5]), min_size=1
)


def test_key_filter_splits_table_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 512)
    df = spark.range(100_000)
    probe_df = spark.range(1_000).selectExpr("int(id) AS id")
    id_filter = key_filter.KeyFilter(probe_df, ["id"])
    candidate_rows = collect_sorted_rows(id_filter.maybe_present(df))
    rejected_rows = collect_sorted_rows(id_filter.surely_absent(df))
    assert (
        candidate_rows[:1_000] == collect_sorted_rows(probe_df)
        and len(candidate_rows) < 1_200
    )
    assert sorted(candidate_rows + rejected_rows) == collect_sorted_rows(df)


def test_key_filter_skips_broadcast_above_max_probe_rows(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_PROBE_ROWS", 9)
    df = spark.range(100)
    id_filter = key_filter.KeyFilter(spark.range(10), ["id"])
    assert "Broadcast" not in get_final_plan(id_filter.maybe_present(df))
    assert (
        id_filter.maybe_present(df).count() == 100
        and id_filter.surely_absent(df).isEmpty()
    )


def test_count_distinct_users_matches_native_count_distinct(spark):
    rng = random.Random(7)
    ratings_df = create_df(spark, generate_skewed_ratings(7), RATINGS_DDL)
    members = [
        (movie, group) for group in range(192) for movie in rng.sample(range(30), 3)
    ]
    members = create_df(spark, members, "movie_id long, group_no long")
    expected_df = (
        ratings_df.join(members, "movie_id")
        .groupBy("group_no")
        .agg(count_distinct("user_id").alias("users"))
    )
    assert_same_rows(count_distinct_users(ratings_df, members), expected_df)


def test_connected_components_handles_long_chains(spark):
    ids = random.Random(3).sample(range(-1_000, 1_000), 400)
    chains = [ids[:300], sorted(ids[300:399]), ids[399:]]
    edges_df = create_df(
        spark,
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "node long, other long",
    )
    labelled_df = connected_components(
        create_df(spark, [(node,) for node in ids], "node long"), edges_df
    )
    components_df = labelled_df.groupBy("label").agg(sort_array(collect_list("node")))
    assert sorted(members for _, members in components_df.collect()) == sorted(
        map(sorted, chains)
    )


def test_frequent_itemsets_match_brute_force_counts(splitting_spark):
    rng = random.Random(5)
    likes = [
        (user, movie, 5.0)
        for user in range(40)
        for movie in range(-2, 11)
        if rng.random() < 0.7
    ]
    support = defaultdict(int)
    for user_ratings in group_ratings_by_user(likes).values():
        for size in range(2, len(user_ratings) + 1):
            for subset in combinations(sorted(user_ratings), size):
                support[subset] += 1
    expected = sorted(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in support.items()
        if count >= 10
    )
    assert max(size for _, size, _ in expected) >= 5
    assert (
        collect_sorted_rows(
            mine_frequent_itemsets(create_df(splitting_spark, likes, RATINGS_DDL))
        )
        == expected
    )


@pytest.mark.parametrize("min_overlap", [0.3, 0.6])
def test_similar_users_match_brute_force_jaccard(
    splitting_spark, monkeypatch, min_overlap
):
    monkeypatch.setattr(similar_users, "_USERS_PER_CELL", 5)
    rng = random.Random(6)
    user_movies = {
        user: set(rng.sample(range(24), rng.randrange(8, 20))) for user in range(80)
    }
    similarities = {
        (a, b, len(user_movies[a] & user_movies[b])): len(
            user_movies[a] & user_movies[b]
        )
        / len(user_movies[a] | user_movies[b])
        for a, b in combinations(
            [user for user in user_movies if len(user_movies[user]) >= 10], 2
        )
    }
    ratings_df = create_df(
        splitting_spark,
        [(user, movie, 3.0) for user in user_movies for movie in user_movies[user]],
        RATINGS_DDL,
    )
    expected = sorted(
        (*pair, jaccard)
        for pair, jaccard in similarities.items()
        if jaccard >= min_overlap
    )
    assert (
        collect_sorted_rows(
            similar_users.find_similar_users(ratings_df, min_overlap=min_overlap)
        )
        == expected
    )
