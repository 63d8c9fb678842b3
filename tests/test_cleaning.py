import math
import random

import pytest
from pyspark.sql import functions as F

from reeltally.functions.films import split_genres, release_year
from reeltally.functions.utc import FIRST_EPOCH_S, LAST_EPOCH_S, MICROS_PER_SECOND
from reeltally.functions.votes import rounded_mean
from reeltally.operators.cleaning import (
    clean_films,
    clean_votes,
    tallied_films,
    tallied_votes,
)
from reeltally.quality.raw_rows import find_rejected_ratings
from reeltally.sources.schemas import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    SILVER_MOVIES_SCHEMA,
    SILVER_RATINGS_SCHEMA,
)
from reeltally.sources.tables import read_raw
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    create_isolated_session,
)


def test_movies_require_id_and_title_and_are_deduplicated(spark):
    movies = [
        (1, "Tin Harbour (1995)", "Fable|Heist"),
        (1, "Tin Harbour (1995)", "Fable|Heist"),
        (2, "Undated", "Fable"),
        (3, "", "Heist"),
        (4, None, "Heist"),
        (None, "No Id", "Heist"),
        (5, " ", None),
    ]
    movies_df = clean_films(create_df(spark, movies, MOVIES_SCHEMA))
    assert movies_df.schema.simpleString() == SILVER_MOVIES_SCHEMA.simpleString()
    assert collect_sorted_rows(movies_df) == [
        (1, "Tin Harbour (1995)", "Fable|Heist", 1995),
        (2, "Undated", "Fable", None),
        (5, " ", None, None),
    ]


def test_ratings_require_both_ids_and_value_in_range(spark):
    invalid_ratings = [
        (1, movie_id, rating, 9)
        for movie_id, rating in enumerate([6.0, 0.2, math.nan, None], 10)
    ]
    ratings = [
        (1, 1, 4.0, 7),
        (1, 1, 4.0, 7),
        (1, 2, 0.5, None),
        (1, 3, 5.0, 8),
        (2, None, 3.5, 9),
        (None, 2, 3.5, 9),
    ]
    ratings_df = clean_votes(
        create_df(spark, ratings + invalid_ratings, RATINGS_SCHEMA)
    )
    assert ratings_df.schema.simpleString() == SILVER_RATINGS_SCHEMA.simpleString()
    assert collect_sorted_rows(ratings_df) == [
        (1, 1, 4.0, 7, 7_000_000),
        (1, 2, 0.5, None, None),
        (1, 3, 5.0, 8, 8_000_000),
    ]


def test_invalid_duplicate_does_not_supersede_valid_row(spark):
    movies_df = clean_films(
        create_df(spark, [(1, "", "A"), (1, "Kept (1995)", None)], MOVIES_SCHEMA)
    )
    ratings_df = clean_votes(
        create_df(spark, [(1, 1, 9.0, 200), (1, 1, 3.0, 100)], RATINGS_SCHEMA)
    )
    assert collect_sorted_rows(movies_df.select("title")) == [("Kept (1995)",)]
    assert collect_sorted_rows(ratings_df.select("rating")) == [(3.0,)]


@pytest.mark.parametrize("partitions", [1, 8, 64])
def test_deduplication_is_independent_of_row_order_and_partition_count(
    spark, partitions
):
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": str(partitions)}
    )
    ratings = [
        (1, 1, 1.0, None),
        (1, 1, 2.0, -5),
        (1, 1, 4.0, 9),
        (1, 1, 3.5, 9),
        (2, 1, 3.0, None),
        (2, 1, 2.5, None),
    ]
    movies = [(1, "b", "A"), (1, "B", None), (1, "B", "Z"), (1, "B", "Y")]
    for rows in (ratings, movies):
        random.Random(partitions).shuffle(rows)
    ratings_df = clean_votes(create_df(session, ratings, RATINGS_SCHEMA)).drop(
        "date_notation"
    )
    assert collect_sorted_rows(ratings_df) == [(1, 1, 3.5, 9), (2, 1, 2.5, None)]
    assert collect_sorted_rows(
        clean_films(create_df(session, movies, MOVIES_SCHEMA))
    ) == [(1, "B", "Y", None)]


def test_deduplication_keeps_latest_then_lowest_rating_without_precision_loss(spark):
    rng = random.Random(0)
    boundary_timestamps = [
        -(2**63) + 1,
        -(2**57),
        0,
        1_700_000_000,
        2**53,
        2**57,
        2**63 - 2,
    ]
    rating_values = [
        0.5,
        math.nextafter(0.5, 1),
        3.3,
        math.nextafter(4, 0),
        4.0,
        math.nextafter(4, 5),
        4.25,
        5.0,
    ]
    ratings, expected = [], []
    for user_id in range(3_000):
        base_ts = rng.choice(boundary_timestamps)
        timestamps = [
            None,
            base_ts - 1,
            base_ts,
            base_ts,
            base_ts + 1,
            rng.choice(boundary_timestamps),
        ]
        rows = [
            (
                user_id,
                1,
                rng.choice([*rating_values, rng.uniform(0.5, 5)]),
                rng.choice(timestamps),
            )
            for _ in range(3)
        ]
        ratings += rows
        expected.append(
            max(
                rows, key=lambda row: (-math.inf if row[3] is None else row[3], -row[2])
            )
        )
    assert (
        collect_sorted_rows(
            clean_votes(create_df(spark, ratings, RATINGS_SCHEMA).repartition(3)).drop(
                "date_notation"
            )
        )
        == expected
    )


def test_cleaning_is_idempotent(spark, awkward_dir):
    movies_df = clean_films(read_raw(spark, awkward_dir, "movies"))
    ratings_df = clean_votes(read_raw(spark, awkward_dir, "ratings"))
    assert_same_rows(clean_films(movies_df), movies_df)
    assert_same_rows(clean_votes(ratings_df), ratings_df)


def test_union_of_clean_and_rejected_rows_equals_input(spark, awkward_dir):
    raw_df = read_raw(spark, awkward_dir, "ratings")
    assert_same_rows(
        clean_votes(raw_df)
        .drop("date_notation")
        .union(find_rejected_ratings(raw_df).drop("reason")),
        raw_df,
    )


@pytest.mark.parametrize(
    "table, tally, clean",
    [("movies", tallied_films, clean_films), ("ratings", tallied_votes, clean_votes)],
)
def test_raw_row_counts_reconcile_with_input(spark, awkward_dir, table, tally, clean):
    raw_df = read_raw(spark, awkward_dir, table)
    assert tally(raw_df).agg(F.sum("raw_rows")).first()[0] == raw_df.count()
    assert_same_rows(
        tally(raw_df).filter("movie_id IS NOT NULL").drop("raw_rows"), clean(raw_df)
    )


def test_release_year_extracts_first_four_ascii_digits_in_parentheses(spark):
    expected = {
        "a (1995) b (2001)": 1995,
        "(500) c (2009)": 2009,
        "d (199)": None,
        "e (2006–2008)": None,
        "f (１９９９)": None,
        "g 1999": None,
        None: None,
    }
    titles_df = create_df(spark, [(title,) for title in expected], "title string")
    assert dict(titles_df.select("title", release_year()).collect()) == expected


def test_split_genres_preserves_empty_and_duplicate_labels(spark):
    expected = {
        "A||B|": ["A", "", "B", ""],
        "": [""],
        "A|B|A": ["A", "B", "A"],
        None: None,
    }
    genres_df = create_df(spark, [(text,) for text in expected], "genres string")
    assert dict(genres_df.select("genres", split_genres()).collect()) == expected


def test_rating_timestamps_are_exact_during_dst_overlap_and_null_when_out_of_range(
    spark,
):
    paris_session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "Europe/Paris"}
    )
    in_range = [FIRST_EPOCH_S, 1_130_632_200, 1_130_635_800, LAST_EPOCH_S]
    out_of_range = [FIRST_EPOCH_S - 1, LAST_EPOCH_S + 1]
    ratings_df = clean_votes(
        create_df(
            paris_session,
            [(1, epoch_s, 3.0, epoch_s) for epoch_s in in_range + out_of_range],
            RATINGS_SCHEMA,
        )
    )
    expected = {
        epoch_s: epoch_s * MICROS_PER_SECOND for epoch_s in in_range
    } | dict.fromkeys(out_of_range)
    assert (
        dict(collect_sorted_rows(ratings_df.select("epoch_s", "date_notation")))
        == expected
    )


def test_means_round_half_up_despite_floating_point_error(spark):
    totals = [(200, 601.0), (200, 600.9999999999999), (200, 600.9), (0, 0.0)]
    totals_df = create_df(spark, totals, "votes long, rating_sum double")
    assert [row[0] for row in totals_df.select(rounded_mean()).collect()] == [
        3.01,
        3.01,
        3.0,
        None,
    ]
