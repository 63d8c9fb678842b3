"""Compare estimates with exact results, including on tables large enough to exceed sketch capacity."""

import math

import pytest
from pyspark.sql.functions import col, when

from reeltally.analytics import estimates
from reeltally.analytics.users import sample_users, user_sample_edition
from reeltally.plans.inputs import CLEAN_INPUTS_SQL, load_clean_ratings
from reeltally.sources.schemas import MOVIES_SCHEMA
from tests.support import create_df, collect_sorted_rows, run_sql


def run_exact_query(sql, data_dir):
    return collect_sorted_rows(run_sql(f"{CLEAN_INPUTS_SQL} {sql}", data_dir))


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_audience_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = run_exact_query(
        """SELECT genre, coalesce(vote_year::VARCHAR, 'all'), count(*), count(DISTINCT user_id)
           FROM dated_votes JOIN film_genres USING (movie_id) GROUP BY genre, ROLLUP (vote_year)""",
        data_dir,
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates.approx_genre_audience(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3] and abs(actual[3] - expected[3]) <= max(
            2, 0.05 * expected[3]
        )


def test_fan_overlap_error_is_within_five_percent_of_union_size(spark, data_dir):
    fans = dict(
        run_exact_query(
            "SELECT genre, list(user_id) FROM likes JOIN film_genres USING (movie_id) GROUP BY 1",
            data_dir,
        )
    )
    pairs = collect_sorted_rows(estimates.approx_genre_overlap(spark, data_dir))
    assert [pair[:2] for pair in pairs] == [(a, b) for a in fans for b in fans if a < b]
    for a, b, approx_intersection, approx_union in pairs:
        union = {*fans[a]} | {*fans[b]}
        intersection = {*fans[a]} & {*fans[b]}
        assert 0 <= approx_intersection <= approx_union
        assert max(
            abs(approx_union - len(union)), abs(approx_intersection - len(intersection))
        ) <= max(3, 0.05 * len(union))


def test_fan_overlap_is_accurate_for_millions_of_users(spark):
    movies_df = create_df(
        spark,
        [(0, "Only A", "A"), (1, "Both", "A|B"), (2, "Only B", "B")],
        MOVIES_SCHEMA,
    )
    ratings_df = spark.range(3_000_000).selectExpr(
        "id AS user_id", "id % 3 AS movie_id", "5.0D AS rating"
    )
    ((_, _, approx_intersection, approx_union),) = collect_sorted_rows(
        estimates.estimate_fan_overlap(movies_df, ratings_df)
    )
    assert (approx_intersection, approx_union) == pytest.approx(
        (1_000_000, 3_000_000), abs=0.05 * 3_000_000
    )


def test_quantiles_are_input_values_within_rank_error_bound(spark, data_dir):
    values = {
        "votes_per_movie": run_exact_query(
            "SELECT count(*) FROM votes GROUP BY movie_id", data_dir
        ),
        "votes_per_user": run_exact_query(
            "SELECT count(*) FROM votes GROUP BY user_id", data_dir
        ),
        "epoch_s": run_exact_query(
            "SELECT epoch_s FROM votes WHERE epoch_s IS NOT NULL", data_dir
        ),
    }
    quantiles = collect_sorted_rows(
        estimates.approx_activity_quantiles(spark, data_dir)
    )
    assert len(quantiles) == len(values) * len(estimates.PERCENTS)
    for measure, percent, population, estimate in quantiles:
        ranks = [
            rank
            for rank, (value,) in enumerate(values[measure], 1)
            if value == estimate
        ]
        assert population == len(values[measure])
        assert (
            min(abs(rank - percent * population / 100) for rank in ranks)
            <= 0.001 * population + 1
        )


def test_quantiles_are_accurate_for_millions_of_values(spark):
    ratings_df = spark.range(2_000_000).selectExpr(
        "id % 9 AS user_id", "id % 7 AS movie_id", "id * 7 % 2000000 AS epoch_s"
    )
    for row in (
        estimates.estimate_activity_quantiles(ratings_df)
        .filter("measure = 'epoch_s'")
        .collect()
    ):
        assert row.estimate == pytest.approx(row.percent * 20_000, abs=2_000)


def test_detects_heavy_hitters_in_long_tail_distribution(spark):
    bucket = col("id") % 10_000
    movie_id_expr = (
        when(bucket < 3_000, -1)
        .when(bucket < 3_050, -2)
        .when(bucket < 3_089, -3)
        .otherwise(col("id"))
    )
    heavy_hitters = collect_sorted_rows(
        estimates.find_heavy_hitter_movies(
            spark.range(2_000_000).select(movie_id_expr.alias("movie_id"))
        )
    )
    assert [(movie_id, total) for movie_id, _, total in heavy_hitters] == [
        (-2, 2_000_000),
        (-1, 2_000_000),
    ]
    assert [row_count for _, row_count, _ in heavy_hitters] == pytest.approx(
        [10_000, 600_000], abs=2_000
    )


def test_user_sample_contains_full_histories_for_ten_percent_of_users(spark, small_dir):
    ratings = run_exact_query(
        "SELECT user_id, movie_id, rating, epoch_s FROM votes", small_dir
    )
    sampled_ratings = collect_sorted_rows(user_sample_edition(spark, small_dir))
    all_users, sampled_users = (
        {row[0] for row in rows} for rows in (ratings, sampled_ratings)
    )
    assert sampled_ratings == [
        rating for rating in ratings if rating[0] in sampled_users
    ]
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )
    assert (
        collect_sorted_rows(
            sample_users(load_clean_ratings(spark, small_dir).repartition(3)).drop(
                "date_notation"
            )
        )
        == sampled_ratings
    )
