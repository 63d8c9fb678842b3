"""In-place upserts of incoming batches into the Silver tables, without reprocessing the raw history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import TimestampNTZType

from reeltally.analytics.users import SUSPECT_RATERS_SQL, find_suspicious_users
from reeltally.functions.films import release_year
from reeltally.functions.votes import VOTE_KEY, is_valid_rating
from reeltally.operators.changes import resolve_vote_upserts, resolve_film_upserts
from reeltally.operators.key_filter import KeyFilter
from reeltally.operators.skew import join_dimension
from reeltally.plans.catalog_history import LISTINGS_SQL
from reeltally.plans.inputs import (
    CLEAN_INPUTS_SQL,
    CLEAN_INPUTS_WITH_FEED_SQL,
    RELEASE_YEAR_SQL,
    load_clean_movies,
    load_clean_ratings,
)
from reeltally.sources.deliveries import split_into_deliveries
from reeltally.sources.schemas import RATINGS_SCHEMA, SILVER_MOVIES_SCHEMA, build_schema
from reeltally.sources.silver import Silver
from reeltally.sources.stored import StoredTable
from reeltally.sources.tables import read_raw
from reeltally.workspace import computed_once, materialize

# Upserted movies keep their update's arrival time, so an older, out-of-order update cannot overwrite them.
UPDATED_MOVIES_SCHEMA = build_schema(
    SILVER_MOVIES_SCHEMA, arrived_at=TimestampNTZType()
)


def merge_ratings(silver: Silver, ratings: DataFrame) -> DataFrame:
    """Upsert raw `ratings` into Silver and return the changed rows with their `old_rating`.

    The batch is read once and new ratings are appended. Only files containing a superseded rating are rewritten,
    once each, and their other rows are copied without a shuffle. An interrupted merge is completed by the next one.
    """
    table = silver.votes_table
    existing_df = _read_with_file_paths(table)
    valid_df = ratings.filter(is_valid_rating()).select(*RATINGS_SCHEMA.names)
    with computed_once(valid_df), KeyFilter(
        valid_df, VOTE_KEY
    ).built_once() as key_filter:
        resolved_df = materialize(
            resolve_vote_upserts(
                key_filter.maybe_present(existing_df), valid_df, file=F.max("file")
            ),
            "contested",
        )
        changes = resolved_df.filter("changed")
        affected_files = _collect_file_paths(changes)
        in_affected_files = col("file").isin(affected_files)
        unmatched_df = key_filter.surely_absent(existing_df.filter(in_affected_files))
        merged_df = resolved_df.filter(in_affected_files | col("changed")).select(
            *existing_df.columns
        )
        table.exchange(
            affected_files, unmatched_df.unionByName(table.arrange(merged_df))
        )
    return changes.drop("changed", "file")


def remove_users(silver: Silver, users: DataFrame) -> None:
    """Delete all ratings by `users` from Silver, rewriting only the affected files."""
    table = silver.votes_table
    existing_df = _read_with_file_paths(table)
    users = materialize(users.select("user_id").distinct(), "removed-users")
    user_filter = KeyFilter(users, ["user_id"])
    affected_files = _collect_file_paths(
        join_dimension(
            user_filter.maybe_present(existing_df), users, ["user_id"], "semi"
        )
    )
    affected_df = existing_df.filter(col("file").isin(affected_files))
    false_positives = join_dimension(
        user_filter.maybe_present(affected_df), users, ["user_id"], "anti"
    )
    table.exchange(
        affected_files,
        user_filter.surely_absent(affected_df).unionByName(
            table.arrange(false_positives)
        ),
    )


def merge_movie_updates(silver: Silver, movie_updates: DataFrame) -> DataFrame:
    """Upsert raw `movie_updates` into Silver and return all movies with their change type in `change`."""
    table = replace(silver.films_table, schema=UPDATED_MOVIES_SCHEMA)
    existing_df = _read_with_file_paths(table)
    changes = materialize(
        resolve_film_upserts(existing_df, movie_updates), "film-changes"
    )
    if not changes.isEmpty():
        affected_files = _collect_file_paths(changes.select("old.file"))
        unmatched_df = (
            existing_df.filter(col("file").isin(affected_files))
            .drop("file")
            .join(changes, "movie_id", "anti")
        )
        table.exchange(
            affected_files,
            unmatched_df.unionByName(
                changes.drop("old").withColumn("annee_sortie", release_year())
            ),
        )

    is_updated = (col("title") != col("old.title")) | ~col("genres").eqNullSafe(
        col("old.genres")
    )
    change_type = when(col("old").isNull(), "inserted").when(is_updated, "updated")
    change_types_df = changes.select("movie_id", change_type.alias("change"))
    return (
        silver.films()
        .join(change_types_df, "movie_id", "left")
        .fillna({"change": "unchanged"})
    )


def _read_with_file_paths(table: StoredTable) -> DataFrame:
    """Complete any interrupted file replacement, then read the table with each row's source path in `file`."""
    table.finish_exchange()
    return table.read().withColumn("file", table.file_of_row())


def _collect_file_paths(df: DataFrame) -> list[str]:
    return [file for (file,) in df.select("file").dropna().distinct().collect()]


def silver_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver ratings table, upsert the rating feed in two batches and return the stored table."""
    silver = Silver.temporary(spark)
    silver.write_votes(load_clean_ratings(spark, data_dir))
    for batch in split_into_deliveries(read_raw(spark, data_dir, "rating_feed"), 2):
        merge_ratings(silver, batch)
    return silver.votes()


def silver_movies_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver movies table, upsert the movie updates and return each movie with its change type."""
    silver = Silver.temporary(spark)
    silver.write_films(load_clean_movies(spark, data_dir))
    return merge_movie_updates(silver, read_raw(spark, data_dir, "movie_updates"))


def silver_without_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver ratings table, delete the ratings of suspected bot accounts and return the rest."""
    silver = Silver.temporary(spark)
    silver.write_votes(load_clean_ratings(spark, data_dir))
    remove_users(silver, find_suspicious_users(silver.votes()))
    return silver.votes()


SILVER_WITHOUT_SUSPECTS_SQL = (
    f"{CLEAN_INPUTS_SQL} FROM votes ANTI JOIN ({SUSPECT_RATERS_SQL}) USING (user_id)"
)

SILVER_RATINGS_UPSERT_SQL = f"{CLEAN_INPUTS_WITH_FEED_SQL} SELECT * FROM votes"

SILVER_MOVIES_UPSERT_SQL = f"""
WITH {LISTINGS_SQL},
original AS (SELECT movie_id, title AS old_title, genres AS old_genres FROM listings WHERE arrived_at IS NULL)
SELECT movie_id, title, genres, {RELEASE_YEAR_SQL} AS annee_sortie,
       CASE WHEN old_title IS NULL THEN 'inserted'
            WHEN title = old_title AND genres IS NOT DISTINCT FROM old_genres THEN 'unchanged'
            ELSE 'updated' END AS change
FROM latest_listings LEFT JOIN original USING (movie_id)"""
