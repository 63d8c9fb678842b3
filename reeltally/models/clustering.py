"""User segmentation by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
)

from reeltally.functions.films import distinct_genres
from reeltally.operators.ranking import number_rows
from reeltally.operators.skew import join_dimension, choose_partition_count
from reeltally.plans.inputs import load_clean_movies, load_clean_ratings
from reeltally.plans.sizing import in_bounded_tasks
from reeltally.workspace import materialize


def cluster_users(
    users: DataFrame,
    features_col: str,
    num_segments: int,
    iterations: int,
    seed: int = 0,
) -> DataFrame:
    """Cluster users with k-means, replacing the array column `features_col` with a zero-based `segment`.

    The segment count is capped at the number of distinct feature arrays. Rows are ordered deterministically first,
    because centroid initialization depends on row order.
    """
    num_segments = users.select(features_col).distinct().limit(num_segments).count()
    if num_segments < 2:
        return users.drop(features_col).withColumn("segment", lit(0))
    user_features = users.repartition(
        choose_partition_count(users.sparkSession, users.count()), "user_id"
    ).sortWithinPartitions("user_id")
    user_features = user_features.withColumn(
        features_col, array_to_vector(features_col)
    )
    kmeans = KMeans(
        k=num_segments,
        initSteps=3,
        maxIter=iterations,
        seed=seed,
        featuresCol=features_col,
        predictionCol="segment",
    )
    return kmeans.fit(user_features).transform(user_features).drop(features_col)


def build_genre_profiles(
    movies: DataFrame, ratings: DataFrame, min_ratings: int = 20
) -> DataFrame:
    """Build a genre distribution (`profile`) for each user with at least `min_ratings` on movies that have genres."""
    movie_genres = movies.select(
        "movie_id", posexplode(distinct_genres()).alias("label_no", "genre")
    )
    genre_indices, num_genres = number_rows(
        movie_genres.select("genre").distinct(), ["genre"], "axis"
    )
    user_genre_counts = (
        join_dimension(
            ratings,
            materialize(
                movie_genres.join(genre_indices, "genre").drop("genre"), "film-axes"
            ),
            ["movie_id"],
        )
        .groupBy("user_id", "axis")
        .agg(
            count("*").alias("mentions"), count_if(col("label_no") == 0).alias("votes")
        )
    )
    users = user_genre_counts.groupBy("user_id").agg(
        F.sum("votes").alias("votes"),
        F.sum("mentions").alias("all_mentions"),
        map_from_entries(collect_list(struct("axis", "mentions"))).alias("mentions"),
    )
    profile = transform(
        sequence(lit(1), lit(num_genres)),
        lambda genre_index: coalesce(col("mentions")[genre_index], lit(0))
        / col("all_mentions"),
    )
    return users.filter(col("votes") >= min_ratings).select(
        "user_id", "votes", profile.alias("profile")
    )


def segment_users_by_genre(
    movies: DataFrame, ratings: DataFrame, num_segments: int = 8, min_ratings: int = 20
) -> DataFrame:
    """Cluster active users by genre distribution and return each user's rating count and segment."""
    profiles = materialize(
        build_genre_profiles(movies, ratings, min_ratings), "profiles"
    )
    return cluster_users(profiles, "profile", num_segments, iterations=30)


@in_bounded_tasks
def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by the genre distribution of the movies they rate."""
    return segment_users_by_genre(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )
