"""Genre prediction for unlabelled movies, using raters and title words as features."""

import logging

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    size,
    when,
)

from reeltally.functions.films import distinct_genres
from reeltally.models.holdout import Split
from reeltally.operators.ranking import score_desc, number_rows, top_k_per_group
from reeltally.operators.skew import join_dimension
from reeltally.operators.totals import explode_distinct_genres
from reeltally.plans.inputs import load_clean_movies, load_materialized_ratings
from reeltally.plans.sizing import in_bounded_tasks
from reeltally.session import run_concurrently
from reeltally.workspace import materialize

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5

# Pseudo-count added to the denominator to down-weight features that occur in few labelled movies.
_FEATURE_SMOOTHING = 3


def suggest_genres(
    movies: DataFrame, ratings: DataFrame, min_ratings: int = 10
) -> DataFrame:
    """Predict a `suggested_genre` for each movie with null genres and at least `min_ratings` ratings.

    Both inputs should be materialized. For each feature, compute the share of each genre among the labelled movies
    with that feature. A genre's score is its mean share over the movie's raters plus its maximum share over the
    title words. Movies with no known features fall back to the most common genre.
    """
    labels = explode_distinct_genres(movies).select(
        "movie_id", "genre", (1 / size(distinct_genres())).alias("film_part")
    )
    rating_counts = (
        ratings.groupBy("movie_id")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= min_ratings)
    )
    unlabelled = materialize(
        rating_counts.join(movies.filter(col("genres").isNull()), "movie_id", "semi"),
        "unlabelled",
    )

    rater_features = ratings.select("movie_id", col("user_id").alias("clue"))
    words = array_distinct(regexp_extract_all(lower("title"), lit(r"\p{L}+"), 0))
    title_features = movies.select("movie_id", explode(words).alias("clue"))
    rater_scores = _compute_genre_shares(rater_features, labels, unlabelled).agg(
        F.sum(col("share") / col("votes")).alias("score")
    )
    title_scores = _compute_genre_shares(title_features, labels, unlabelled).agg(
        F.max("share").alias("score")
    )
    scores = (
        rater_scores.union(title_scores)
        .groupBy("movie_id", "genre")
        .agg(F.sum("score").alias("score"))
    )
    top_genres = top_k_per_group(
        scores, ["movie_id"], [score_desc("score"), "genre"], 1
    )

    most_common_genre = (
        labels.groupBy("genre")
        .count()
        .orderBy(desc("count"), "genre")
        .select("genre")
        .limit(1)
        .scalar()
    )
    suggested_genre = coalesce("genre", most_common_genre).alias("suggested_genre")
    return unlabelled.join(top_genres, "movie_id", "left").select(
        "movie_id", "votes", suggested_genre
    )


def _compute_genre_shares(
    features: DataFrame, labels: DataFrame, unlabelled: DataFrame
) -> GroupedData:
    """Compute the smoothed genre `share` for each feature of the `unlabelled` movies, grouped by movie and genre."""
    feature_genre_counts = (
        join_dimension(features, labels, ["movie_id"])
        .groupBy("clue", "genre")
        .agg(count("*").alias("films"), F.sum("film_part").alias("part"))
    )
    labelled_movie_count = F.sum("part").over(Window.partitionBy("clue"))
    shares = feature_genre_counts.select(
        "clue",
        "genre",
        (col("films") / (labelled_movie_count + _FEATURE_SMOOTHING)).alias("share"),
    )
    return join_dimension(
        join_dimension(features, unlabelled, ["movie_id"]), shares, ["clue"]
    ).groupBy("movie_id", "genre")


def hold_out_genres(movies: DataFrame, every_nth: int = HOLD_OUT_EVERY) -> Split:
    """Hold out every nth movie by id. Return all movies with the held-out genres nulled, and the held-out originals."""
    numbered = number_rows(movies, ["movie_id"], "position").rows
    is_held_out = col("position") % every_nth == 0
    training = numbered.withColumn("genres", when(~is_held_out, col("genres")))
    return Split(
        training.drop("position"), numbered.filter(is_held_out).drop("position")
    )


def accuracy(suggestions: DataFrame, held_out: DataFrame) -> float | None:
    """Return the fraction of suggestions for labelled `held_out` movies that match one of the movie's genres."""
    is_correct = array_contains(distinct_genres(), col("suggested_genre"))
    return (
        suggestions.join(held_out, "movie_id")
        .agg(avg(is_correct.cast("int")))
        .first()[0]
    )


@in_bounded_tasks
def genre_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest genres for unlabelled movies and a 20% holdout set, and log the holdout accuracy."""
    (training, held_out), ratings = run_concurrently(
        spark,
        lambda: hold_out_genres(load_clean_movies(spark, data_dir)),
        lambda: load_materialized_ratings(spark, data_dir),
    )
    suggestions = materialize(suggest_genres(training, ratings), "suggestions")
    log.info(
        "Share of right suggestions among the held-out films: %s",
        accuracy(suggestions, held_out),
    )
    return suggestions
