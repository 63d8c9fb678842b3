"""Recommendations from a user's favourite genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from reeltally.functions.votes import is_like, mean_rating
from reeltally.operators.ranking import number_rows_per_group, top_k_per_group
from reeltally.operators.totals import (
    explode_distinct_genres,
    get_rated_film_totals,
    aggregate_by_user_genre,
)
from reeltally.operators.unseen import first_unseen
from reeltally.plans.gold import (
    GROUP_RANKING_MIN_VOTES,
    GROUP_CHART_SIZE,
    exact_mean_sort_order,
)
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    load_clean_movies,
    load_materialized_ratings,
)
from reeltally.plans.sizing import in_bounded_tasks
from reeltally.session import run_concurrently
from reeltally.workspace import materialize


def recommend_by_favourite_genre(
    films: DataFrame,
    votes: DataFrame,
    top_k: int = GROUP_CHART_SIZE,
    min_votes: int = GROUP_RANKING_MIN_VOTES,
) -> DataFrame:
    """For each user, return the `top_k` highest-rated films they have not rated in their most-liked genre."""
    genre_likes = aggregate_by_user_genre(films, votes.filter(is_like()))
    favourites = top_k_per_group(
        genre_likes, ["user_id"], [desc("likes"), "genre"], 1
    ).select("user_id", "genre")
    candidates = explode_distinct_genres(
        get_rated_film_totals(films.select("movie_id", "genres"), votes).filter(
            col("votes") >= min_votes
        )
    )
    user_genres, genre_rankings = run_concurrently(
        votes.sparkSession,
        lambda: materialize(favourites, "favourite-genres"),
        lambda: number_rows_per_group(
            candidates.drop("genres"), "genre", exact_mean_sort_order(), "rank"
        ),
    )
    return first_unseen(user_genres, genre_rankings, votes, "genre", top_k).select(
        "user_id", "place", "genre", "movie_id", mean_rating().alias("mean_rating")
    )


@in_bounded_tasks
def genre_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five top-rated unseen films from each user's favourite genre."""
    return recommend_by_favourite_genre(
        load_clean_movies(spark, data_dir),
        load_materialized_ratings(spark, data_dir, "rating"),
    )


GENRE_RECOMMENDATIONS_SQL = f"""{CLEAN_INPUTS_SQL},
favourites AS (
    SELECT user_id, genre FROM likes JOIN film_genres USING (movie_id) GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
),
candidates AS (FROM film_genres JOIN movie_totals USING (movie_id) WHERE votes >= 10)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY mean_rating DESC, c.votes DESC, movie_id)::INTEGER AS place,
       genre, movie_id, mean_rating
FROM favourites JOIN candidates c USING (genre) ANTI JOIN votes USING (user_id, movie_id) QUALIFY place <= 5"""
