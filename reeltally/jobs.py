"""Registry of jobs that run on a directory of raw tables. Each takes `(spark, data_dir)` and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import (
    activity,
    charts,
    estimates,
    films,
    genres,
    trusted,
    users,
)
from reeltally.models import (
    clustering,
    genre_labels,
    likes,
    ratings,
    recommender,
    tuning,
)
from reeltally.plans import (
    bronze,
    catalog_history,
    gold,
    layouts,
    medallion,
    refresh,
    silver,
    upserts,
)
from reeltally.quality import audit, catalog, csv_lines, feed, raw_rows
from reeltally.recommend import (
    by_genre,
    liked_together,
    neighbours,
    network,
    sequences,
    similar_users,
)
from reeltally.streaming import change_log, event_time, ingest, listings, live_gold
from reeltally.workspace import materialize_with_cleanup

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        medallion.medallion_run,
        medallion.bronze_to_silver,
        medallion.medallion_restart,
        gold.silver_to_gold,
        gold.gold_top_movies,
        gold.gold_genre_stats,
        gold.gold_top_movies_per_genre,
        bronze.bronze_movies_csv,
        bronze.bronze_ratings_csv,
        silver.silver_movies,
        silver.silver_ratings,
        silver.silver_summary_counts,
        layouts.silver_pruned_read,
        layouts.votes_by_genre_table,
        layouts.silver_partition_sizes,
        layouts.silver_by_release_decade,
        raw_rows.cleaning_report,
        raw_rows.rejected_ratings,
        raw_rows.raw_column_profile,
        raw_rows.conflicting_ratings,
        csv_lines.malformed_csv_lines,
        catalog.orphan_ratings,
        catalog.catalog_coverage,
        catalog.duplicate_titles,
        catalog.merged_title_ratings,
        catalog.genre_label_variants,
        feed.feed_delays,
        feed.rating_drift,
        audit.silver_audit,
        upserts.silver_ratings_upsert,
        upserts.silver_movies_upsert,
        upserts.silver_without_suspects,
        catalog_history.movie_version_history,
        catalog_history.feed_with_catalog_as_of,
        refresh.genre_stats_refresh,
        films.movie_rating_stats,
        films.movie_rating_spread,
        films.popularity_deciles,
        films.rating_by_movie_age,
        films.movie_running_mean,
        films.vote_bursts,
        genres.movie_genre_rows,
        genres.genre_rating_histogram,
        genres.genre_decade_totals,
        genres.genre_year_trend,
        genres.genre_pair_stats,
        charts.chart_movements,
        charts.weighted_movie_ranking,
        charts.top_movies_per_decade,
        charts.year_end_charts,
        charts.trending_movies,
        trusted.trusted_top_movies,
        activity.monthly_activity,
        activity.cohort_retention,
        activity.rating_sessions,
        users.user_profiles,
        users.user_favourite_genres,
        users.suspect_raters,
        users.user_sample_edition,
        estimates.approx_genre_audience,
        estimates.approx_genre_overlap,
        estimates.approx_activity_quantiles,
        estimates.approx_hot_movies,
        sequences.next_movie_transitions,
        by_genre.genre_recommendations,
        neighbours.similar_movies,
        neighbours.neighbour_recommendations,
        liked_together.liked_together_rules,
        liked_together.frequent_liked_sets,
        network.debiased_movie_scores,
        network.movie_walk_rank,
        network.rating_graph_components,
        network.movie_communities,
        similar_users.approx_similar_users,
        ratings.rating_prediction,
        recommender.learned_recommendations,
        recommender.latent_similar_movies,
        likes.like_probability,
        clustering.taste_segments,
        genre_labels.genre_suggestions,
        tuning.recommender_tuning,
        ingest.stream_csv_ingest,
        ingest.stream_silver_ratings,
        live_gold.stream_genre_stats,
        live_gold.stream_top_movies_per_genre,
        event_time.stream_hourly_activity,
        event_time.stream_trending_movies,
        event_time.stream_rating_sessions,
        change_log.stream_rating_changes,
        listings.stream_listing_response,
    )
}


def run_job(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a job, materialize its result and delete intermediate tables so they don't accumulate in a long session."""
    return materialize_with_cleanup(spark, lambda: JOBS[name](spark, data_dir), name)


def accepts_output_dir(job: Job) -> bool:
    """Return whether the job accepts an `out` directory for its output, which otherwise goes to scratch space."""
    return "out" in inspect.signature(job).parameters


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query from the job's module. Approximate and ML jobs have none."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)
