"""Incremental refresh of per-movie and per-genre totals, without re-aggregating all ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DoubleType, LongType, StringType

from reeltally.functions.votes import VOTE_KEY, is_valid_rating
from reeltally.operators.changes import (
    compute_totals_delta,
    resolve_vote_upserts,
    resolve_film_upserts,
)
from reeltally.operators.cleaning import clean_votes, latest_listings
from reeltally.operators.totals import aggregate_votes
from reeltally.plans.catalog_history import LISTINGS_SQL
from reeltally.plans.gold import (
    ANALYSES_SQL,
    GENRE_STATS,
    Gold,
    format_genre_stats,
    aggregate_genre_totals,
)
from reeltally.plans.inputs import CLEANING_SQL, load_clean_movies, load_clean_ratings
from reeltally.sources.incremental import IncrementalTable, make_sum_combiner
from reeltally.sources.schemas import MOVIE_UPDATES_SCHEMA, RATINGS_SCHEMA, build_schema
from reeltally.sources.stored import BucketedTable
from reeltally.sources.tables import read_raw
from reeltally.workspace import create_scratch_folder

INITIAL_BATCH = 0

LEDGER_RATINGS_SCHEMA = build_schema(RATINGS_SCHEMA, old_rating=DoubleType())
MOVIE_TOTALS_SCHEMA = build_schema(
    movie_id=LongType(), votes=LongType(), rating_sum=DoubleType()
)
GENRE_TOTALS_SCHEMA = build_schema(
    genre=StringType(), votes=LongType(), rating_sum=DoubleType()
)


def _with_null_old_rating(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("old_rating", lit(None).cast("double"))


class IncrementalGenreTotals:
    """Per-genre totals stored in `folder`, updated incrementally for rating upserts and movie genre changes.

    Existing ratings are bucketed by user and movie, so a batch of any size can be joined to them without
    shuffling them. The genre totals are written last and mark a batch as committed. An interrupted batch can be
    retried, and reapplying a committed batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        make_bucketed_table = partial(BucketedTable, keys=VOTE_KEY)
        self._votes = IncrementalTable(
            spark,
            f"{folder}/votes",
            LEDGER_RATINGS_SCHEMA,
            lambda df: _with_null_old_rating(clean_votes(df)),
            make_bucketed_table,
        )
        self._films = IncrementalTable(
            spark, f"{folder}/films", MOVIE_UPDATES_SCHEMA, latest_listings
        )
        self._film_totals = IncrementalTable(
            spark,
            f"{folder}/film_totals",
            MOVIE_TOTALS_SCHEMA,
            make_sum_combiner("movie_id"),
        )
        self._totals = IncrementalTable(
            spark,
            f"{folder}/genre_totals",
            GENRE_TOTALS_SCHEMA,
            make_sum_combiner("genre"),
        )

    def is_open(self) -> bool:
        return self._totals.last_batch() is not None

    def open_with(self, movies: DataFrame, ratings: DataFrame) -> None:
        """Commit cleaned `movies` and `ratings`, with their totals, as the initial load."""
        movies = self._films.commit(
            INITIAL_BATCH,
            movies.withColumn("arrived_at", lit(None).cast("timestamp_ntz")),
        )
        ratings = self._votes.commit(INITIAL_BATCH, _with_null_old_rating(ratings))
        movie_totals = self._film_totals.commit(
            INITIAL_BATCH, aggregate_votes(ratings, "movie_id")
        )
        self._totals.commit(
            INITIAL_BATCH, aggregate_genre_totals(movies.join(movie_totals, "movie_id"))
        )

    def apply_ratings(self, ratings: DataFrame) -> None:
        """Upsert a batch of raw `ratings` and apply the resulting deltas to the totals."""
        batch_id = self._next_batch(untouched=[self._films])
        incoming_keys = (
            ratings.filter(is_valid_rating())
            .select(*VOTE_KEY)
            .distinct()
            .hint("shuffle_hash")
        )
        matched_ratings = (
            self._votes.uncombined(before=batch_id)
            .drop("old_rating")
            .join(incoming_keys, VOTE_KEY, "semi")
        )
        changes = self._votes.commit(
            batch_id, resolve_vote_upserts(matched_ratings, ratings).filter("changed")
        )
        movie_deltas = self._film_totals.commit(batch_id, compute_totals_delta(changes))
        self._totals.commit(
            batch_id,
            aggregate_genre_totals(self._films.read().join(movie_deltas, "movie_id")),
        )

    def apply_movie_updates(self, movie_updates: DataFrame) -> None:
        """Move each updated movie's totals from its old genres to its new ones, without reading any ratings."""
        batch_id = self._next_batch(untouched=[self._votes, self._film_totals])
        changes = resolve_film_upserts(self._films.read(before=batch_id), movie_updates)
        changes_with_totals = changes.join(self._film_totals.uncombined(), "movie_id")
        genre_deltas = array(
            struct("genres", "votes", "rating_sum"),
            struct(
                "old.genres",
                (-col("votes")).alias("votes"),
                (-col("rating_sum")).alias("rating_sum"),
            ),
        )
        self._films.commit(batch_id, changes)
        self._totals.commit(
            batch_id,
            aggregate_genre_totals(changes_with_totals.select(inline(genre_deltas))),
        )

    def publish(self, gold: Gold) -> None:
        """Overwrite the genre statistics in `gold` with the current values."""
        gold.write(
            GENRE_STATS,
            format_genre_stats(self._totals.read().filter(col("votes") > 0)),
        )

    def _next_batch(self, untouched: list[IncrementalTable]) -> int:
        """Return the next batch ID, raising if a table in `untouched` holds an interrupted batch.

        The new batch does not write to those tables, so it could not overwrite the partial commit.
        """
        if not self.is_open():
            raise RuntimeError(
                "The ledger needs an opening stock before it can take deliveries."
            )
        batch_id = self._totals.last_batch() + 1
        for table in untouched:
            if table.last_batch() == batch_id:
                raise RuntimeError(
                    f"A delivery to {table.path} was stopped; apply it again first."
                )
        return batch_id


def genre_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the genre statistics, then refresh them incrementally from the rating feed and movie updates."""
    genre_totals = IncrementalGenreTotals(spark, create_scratch_folder(spark, "ledger"))
    gold = Gold.temporary(spark)
    genre_totals.open_with(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )
    genre_totals.publish(gold)
    genre_totals.apply_ratings(read_raw(spark, data_dir, "rating_feed"))
    genre_totals.apply_movie_updates(read_raw(spark, data_dir, "movie_updates"))
    genre_totals.publish(gold)
    return gold.read(GENRE_STATS)


GENRE_STATS_REFRESH_SQL = f"""
WITH {LISTINGS_SQL}, raw_movies AS (FROM latest_listings),
raw_ratings AS (FROM ratings UNION ALL BY NAME FROM rating_feed), {CLEANING_SQL}, {ANALYSES_SQL}
SELECT * FROM genre_stats"""
