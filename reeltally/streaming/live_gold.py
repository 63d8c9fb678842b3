"""Gold tables that are republished after every micro-batch of ratings, from incrementally updated totals."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.votes import VOTE_KEY
from reeltally.operators.changes import compute_totals_delta
from reeltally.operators.totals import aggregate_votes
from reeltally.plans.gold import (
    ANALYSES_SQL,
    GENRE_STATS,
    TOP_MOVIES_PER_GENRE,
    Gold,
    format_genre_stats,
    aggregate_genre_totals,
    top_movies_per_genre,
)
from reeltally.plans.inputs import (
    CLEAN_FEED_SQL,
    CLEAN_INPUTS_WITH_FEED_SQL,
    load_clean_movies,
    load_clean_ratings,
)
from reeltally.plans.refresh import MOVIE_TOTALS_SCHEMA, GENRE_TOTALS_SCHEMA
from reeltally.plans.sizing import limit_task_size
from reeltally.sources.incremental import IncrementalTable, make_sum_combiner
from reeltally.sources.runs import write_once
from reeltally.sources.schemas import RATINGS_SCHEMA, SILVER_MOVIES_SCHEMA
from reeltally.sources.stored import BucketedTable
from reeltally.sources.tables import create_empty_df
from reeltally.streaming.job import StreamJob
from reeltally.streaming.replay import replay_rating_feed
from reeltally.streaming.standing import reconcile_with_snapshot, track_rating_updates
from reeltally.workspace import materialize, passing_scratch, create_scratch_folder

_INITIAL_LOAD_RUN_ID = "opening-stock"


class _LiveGold(StreamJob):
    """Base class for Gold jobs. The first start stores and aggregates a snapshot of cleaned `films` and optional `votes`.

    Votes are bucketed by user and movie, so a batch can look up the ones it replaces without shuffling the snapshot.
    Movies are bucketed by ID, so they are not shuffled either.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        films: DataFrame,
        votes: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.gold = Gold(spark, f"{folder}/gold")
        self._films = BucketedTable(
            spark, f"{folder}/films", SILVER_MOVIES_SCHEMA, ["movie_id"]
        )
        self._votes = BucketedTable(
            spark, f"{folder}/opening_votes", RATINGS_SCHEMA, VOTE_KEY
        )
        self._opening_stock = films, (
            create_empty_df(spark, RATINGS_SCHEMA)
            if votes is None
            else votes.select(*RATINGS_SCHEMA.names)
        )

    def take_stock(self) -> None:
        """Load the initial movies and votes and publish the result, unless a previous run already did."""
        movies, votes = self._opening_stock

        def store_votes() -> None:
            self._votes.overwrite(votes)
            self.add_totals(aggregate_votes(self._votes.read(), "movie_id"), 0)

        write_once(
            self.spark,
            self._films.path,
            _INITIAL_LOAD_RUN_ID,
            lambda: self._films.overwrite(movies),
        )
        write_once(self.spark, self._votes.path, _INITIAL_LOAD_RUN_ID, store_votes)

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        self.take_stock()
        return (
            track_rating_updates(ratings)
            .writeStream.outputMode("update")
            .foreachBatch(self.process_batch)
        )

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch from `track_rating_updates` to the totals and publish the result."""
        snapshot = self._votes.read()
        changes = (
            reconcile_with_snapshot(batch_df, snapshot)
            if snapshot.inputFiles()
            else batch_df
        )
        self.add_totals(compute_totals_delta(changes), batch_id + 1)

    @abstractmethod
    def add_totals(self, deltas: DataFrame, step: int) -> None:
        """Add per-movie `deltas` to the totals and publish. The initial load is `step` 0; retrying a step overwrites it."""


class LiveGenreStats(_LiveGold):
    """Maintains the genre statistics in `gold`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        films: DataFrame,
        votes: DataFrame | None = None,
    ):
        super().__init__(spark, folder, films, votes)
        self._totals = IncrementalTable(
            spark,
            f"{folder}/genre_totals",
            GENRE_TOTALS_SCHEMA,
            make_sum_combiner("genre"),
        )

    def add_totals(self, deltas: DataFrame, step: int) -> None:
        """Materialize `deltas` first: state is committed only if the batch is fully consumed, which a join may not do."""
        with passing_scratch():
            deltas = materialize(deltas, "moved-totals")
            self._totals.commit(
                step,
                aggregate_genre_totals(self._films.read().join(deltas, "movie_id")),
            )
        self.gold.write(GENRE_STATS, format_genre_stats(self._totals.read()))

    def result(self) -> DataFrame:
        return self.gold.read(GENRE_STATS)


class LiveGenreRankings(_LiveGold):
    """Maintains the top five movies per genre in `gold`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        films: DataFrame,
        votes: DataFrame | None = None,
    ):
        super().__init__(spark, folder, films, votes)
        self._totals = IncrementalTable(
            spark,
            f"{folder}/film_totals",
            MOVIE_TOTALS_SCHEMA,
            make_sum_combiner("movie_id"),
        )

    def add_totals(self, deltas: DataFrame, step: int) -> None:
        self._totals.commit(step, deltas)
        rated_movies = self._films.read().join(self._totals.read(), "movie_id")
        self.gold.write(TOP_MOVIES_PER_GENRE, top_movies_per_genre(rated_movies))

    def result(self) -> DataFrame:
        return self.gold.read(TOP_MOVIES_PER_GENRE)


def stream_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the vote count and mean rating per genre from the rating stream."""
    job = LiveGenreStats(
        spark,
        create_scratch_folder(spark, "live-stats"),
        load_clean_movies(spark, data_dir),
    )
    return replay_rating_feed(job, data_dir)


def stream_top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five movies per genre, applying the rating stream on top of the stored votes."""
    movies = load_clean_movies(spark, data_dir)
    votes = load_clean_ratings(spark, data_dir)
    job = LiveGenreRankings(
        spark, create_scratch_folder(spark, "live-charts"), movies, votes
    )
    with limit_task_size(spark, data_dir):
        job.take_stock()
    return replay_rating_feed(job, data_dir).drop("annee_sortie")


STREAM_GENRE_STATS_SQL = f"{CLEAN_FEED_SQL}, {ANALYSES_SQL} SELECT * FROM genre_stats"

STREAM_TOP_MOVIES_PER_GENRE_SQL = f"""{CLEAN_INPUTS_WITH_FEED_SQL}, {ANALYSES_SQL}
SELECT * EXCLUDE (annee_sortie) FROM top_movies_per_genre"""
