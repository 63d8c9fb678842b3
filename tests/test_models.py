"""Evaluate ML models on held-out ratings and labels."""

import logging
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from reeltally.models.clustering import taste_segments
from reeltally.models.genre_labels import genre_suggestions
from reeltally.operators.skew import HEAVY_KEY_ROWS_SETTING
from reeltally.plans.inputs import CLEAN_INPUTS_SQL
from reeltally.session import run_concurrently
from reeltally.sources.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    create_isolated_session,
    write_tables,
)

SPLIT_SQL = """
SELECT user_id, movie_id, rating, count(*) OVER (PARTITION BY user_id) >= 5
       AND row_number() OVER (PARTITION BY user_id ORDER BY epoch_s DESC NULLS LAST, movie_id DESC) = 1 AS held
FROM votes"""
LARGE_ID = 2**40


def table(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"{CLEAN_INPUTS_SQL} {sql}", data_dir).to_pandas()


def get_user_movie_pairs(ratings: pd.DataFrame) -> set[tuple]:
    return set(zip(ratings.user_id, ratings.movie_id))


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean(skipna=False)))


def two_cluster_ratings(spark):
    """Generate ratings of 5.0 where user and movie indices share parity, else 1.0. IDs require 64 bits."""
    rng = random.Random(1)
    rows = [
        (
            LARGE_ID * user,
            LARGE_ID * movie,
            5.0 if (user + movie) % 2 == 0 else 1.0,
            rng.randrange(10**7),
        )
        for user in range(120)
        for movie in {0, *rng.sample(range(40), 14)}
    ]
    return create_df(spark, rows, RATINGS_SCHEMA)


@pytest.fixture(scope="module")
def split(small_dir):
    ratings = table(SPLIT_SQL, small_dir)
    return ratings[~ratings.held], ratings[ratings.held]


@pytest.fixture(params=["50000", "200"], ids=["whole ids", "split ids"])
def either_spark(request, spark):
    return create_isolated_session(spark, {HEAVY_KEY_ROWS_SETTING: request.param})


@pytest.fixture
def reported(caplog):
    """Return a callable that gets the arguments of the latest reeltally log record."""
    caplog.set_level(logging.INFO, "reeltally")
    return lambda: [
        record for record in caplog.records if record.name.startswith("reeltally")
    ][-1].args


def collect_matrix(vectors_df) -> pd.DataFrame:
    return pd.DataFrame.from_dict(
        dict(vectors_df.collect()), orient="index"
    ).sort_index()


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, small_dir
):
    rated_genres = table(
        "SELECT user_id, movie_id, genre FROM votes JOIN film_genres USING (movie_id)",
        small_dir,
    )
    rating_counts = rated_genres.groupby("user_id").movie_id.nunique()
    result = (
        taste_segments(spark, small_dir).toPandas().set_index("user_id").sort_index()
    )
    assert result.votes.to_dict() == rating_counts[
        rating_counts >= 20
    ].to_dict() and set(result.segment) == set(range(8))

    profiles = pd.crosstab(
        rated_genres.user_id, rated_genres.genre, normalize="index"
    ).loc[result.index]
    centroids = profiles.groupby(result.segment).mean().to_numpy()
    squared_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    squared_errors = squared_distances[np.arange(len(result)), result.segment]
    assert (
        squared_errors.sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95


def test_genre_suggestions_outperform_most_frequent_genre_baseline(spark, small_dir):
    movies = table(
        "FROM films LEFT JOIN movie_totals USING (movie_id) ORDER BY movie_id",
        small_dir,
    )
    labels = defaultdict(
        set,
        movies.set_index("movie_id").genres.dropna().str.split("|").map(set).to_dict(),
    )
    is_held_out = (movies.index + 1) % 5 == 0
    train_genre_counts = Counter(
        genre for movie in movies.movie_id[~is_held_out] for genre in labels[movie]
    )
    result = genre_suggestions(spark, small_dir).toPandas()

    assert sorted(result.movie_id) == list(
        movies.movie_id[(is_held_out | movies.genres.isna()) & (movies.votes >= 10)]
    )
    assert set(result.suggested_genre) <= set(train_genre_counts)
    num_correct = sum(
        row.suggested_genre in labels[row.movie_id] for row in result.itertuples()
    )
    assert num_correct >= 1.5 * sum(
        train_genre_counts.most_common(1)[0][0] in labels[movie]
        for movie in result.movie_id
    )


@pytest.fixture(scope="module")
def with_other_answers(tiny_dir, tmp_path_factory):
    """Return directories for three versions of the clean tables: original, altered held-out ratings, altered held-out genres."""

    def write_dataset(rating_expr="rating", genres_expr="genres"):
        ratings_sql = f"SELECT user_id, movie_id, {rating_expr}, epoch_s FROM ({SPLIT_SQL}) NATURAL JOIN votes"
        movies_sql = f"SELECT movie_id, title, if(rank() OVER (ORDER BY movie_id) % 5 = 0, {genres_expr}, genres) FROM films"
        queries = {"ratings": ratings_sql, "movies": movies_sql}
        rows = {
            name: collect_sorted_rows(run_sql(f"{CLEAN_INPUTS_SQL} {sql}", tiny_dir))
            for name, sql in queries.items()
        }
        return write_tables(tmp_path_factory.mktemp("answers"), **rows)

    return {
        "true": write_dataset(),
        "ratings": write_dataset("if(held, 5.5 - rating, rating)"),
        "genres": write_dataset(genres_expr="'X'"),
    }


@pytest.mark.parametrize("job, changed", [(genre_suggestions, "genres")])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, with_other_answers, job, changed
):
    runs = (partial(job, spark, with_other_answers[name]) for name in ("true", changed))
    assert_same_rows(
        *(
            result_df.drop("rating", "liked")
            for result_df in run_concurrently(spark, *runs)
        )
    )
