"""Gold layer: the three published analyses, each written as a single sorted Parquet file in its own directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from reeltally.functions.votes import mean_rating, rounded_mean
from reeltally.operators.ranking import top_k_per_group
from reeltally.operators.totals import (
    add_totals,
    explode_raw_genres,
    get_rated_film_totals,
)
from reeltally.plans.inputs import CLEAN_INPUTS_SQL, ROUNDED_MEAN_SQL
from reeltally.plans.silver import load_silver
from reeltally.session import run_concurrently
from reeltally.sources.runs import write_once
from reeltally.sources.silver import Silver
from reeltally.sources.sinks import write_single_file
from reeltally.workspace import create_scratch_folder

# Size and minimum vote count of each ranking. The minimum stops a single five-star vote from ranking a movie first.
CHART_SIZE = 20
CHART_MIN_VOTES = 50
GROUP_CHART_SIZE = 5
GROUP_RANKING_MIN_VOTES = 10


def rounded_mean_sort_order() -> list[Column]:
    """Return the sort order for the overall ranking: rounded mean, then vote count, then movie ID."""
    return [rounded_mean().desc(), desc("votes"), asc("movie_id")]


def exact_mean_sort_order() -> list[Column]:
    """Return the sort order for per-group rankings: unrounded mean, then vote count, then movie ID."""
    return [mean_rating().desc(), desc("votes"), asc("movie_id")]


def top_movies(
    rated: DataFrame, places: int = CHART_SIZE, min_votes: int = CHART_MIN_VOTES
) -> DataFrame:
    """Return the top-rated movies from the per-movie totals in `rated`."""
    top_df = (
        rated.filter(col("votes") >= min_votes)
        .orderBy(*rounded_mean_sort_order())
        .limit(places)
    )
    return top_df.select(
        "movie_id",
        "title",
        col("votes").alias("nombre_votes"),
        rounded_mean().alias("note_moyenne"),
    )


def aggregate_genre_totals(rated: DataFrame) -> DataFrame:
    """Aggregate per-movie totals by genre. Each rating counts once per genre label of its movie."""
    return add_totals(explode_raw_genres(rated), "genre")


def format_genre_stats(totals: DataFrame) -> DataFrame:
    """Convert per-genre totals to the published schema."""
    return totals.select(
        "genre",
        col("votes").alias("total_notes"),
        rounded_mean().alias("note_moyenne_genre"),
    )


def genre_stats(rated: DataFrame) -> DataFrame:
    """Compute the vote count and mean rating per genre. The mean is over individual ratings, not over movies."""
    return format_genre_stats(aggregate_genre_totals(rated))


def top_movies_per_genre(
    rated: DataFrame,
    places: int = GROUP_CHART_SIZE,
    min_votes: int = GROUP_RANKING_MIN_VOTES,
) -> DataFrame:
    """Return the top-rated movies in each genre, with their rank in `rang`."""
    candidates = explode_raw_genres(rated.filter(col("votes") >= min_votes))
    return top_k_per_group(
        candidates, ["genre"], exact_mean_sort_order(), places, "rang"
    ).select(
        "genre",
        "rang",
        "movie_id",
        "title",
        rounded_mean().alias("note_moyenne"),
        col("votes").alias("nombre_votes"),
        "annee_sortie",
    )


@dataclass(frozen=True)
class Analysis:
    """Definition of a Gold table: its directory name, its transformation of per-movie totals and its sort order."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]]


TOP_MOVIES = Analysis(
    "analyse_1",
    top_movies,
    lambda: [desc("note_moyenne"), desc("nombre_votes"), asc("movie_id")],
)
GENRE_STATS = Analysis(
    "analyse_2",
    genre_stats,
    lambda: [desc("total_notes"), desc("note_moyenne_genre"), asc("genre")],
)
TOP_MOVIES_PER_GENRE = Analysis(
    "analyse_3", top_movies_per_genre, lambda: [asc("genre"), asc("rang")]
)
ANALYSES = (TOP_MOVIES, GENRE_STATS, TOP_MOVIES_PER_GENRE)

_OVERVIEW_COLUMN_MAPPING = {
    "nombre_votes": "votes",
    "total_notes": "votes",
    "note_moyenne": "mean_rating",
    "note_moyenne_genre": "mean_rating",
}


@dataclass(frozen=True)
class Gold:
    """Gold layer with one subdirectory per analysis. Results are small: at most a few rows per genre label."""

    spark: SparkSession
    folder: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Gold":
        """Create an empty Gold layer in a scratch directory."""
        return cls(spark, create_scratch_folder(spark, "gold"))

    def path(self, analysis: Analysis) -> str:
        return f"{self.folder}/{analysis.name}"

    def read(self, analysis: Analysis) -> DataFrame:
        return self.spark.read.parquet(self.path(analysis))

    def write(
        self, analysis: Analysis, result: DataFrame, run_id: str | None = None
    ) -> None:
        path = self.path(analysis)
        write_once(
            self.spark,
            path,
            run_id,
            lambda: write_single_file(result, path, analysis.order()),
        )

    def publish(
        self,
        silver: Silver,
        analyses: Sequence[Analysis] = ANALYSES,
        run_id: str | None = None,
        on_published: Callable[[Analysis], None] | None = None,
    ) -> None:
        """Compute and write `analyses` from a single scan of the Silver ratings, calling `on_published` after each.

        The analyses share cached totals with one row per movie; the ratings themselves are not cached. The
        first analysis populates the cache, and the rest then run concurrently.
        """
        rated = get_rated_film_totals(silver.films(), silver.votes())

        def publish_analysis(analysis: Analysis) -> None:
            self.write(analysis, analysis.compute(rated), run_id)
            if on_published:
                on_published(analysis)

        first, *remaining = analyses
        should_cache = remaining and not (
            rated.storageLevel.useMemory or rated.storageLevel.useDisk
        )
        if should_cache:
            rated.persist()
        try:
            publish_analysis(first)
            run_concurrently(
                self.spark,
                *(partial(publish_analysis, analysis) for analysis in remaining),
            )
        finally:
            if should_cache:
                rated.unpersist()

    def overview(self) -> DataFrame:
        """Union all stored results. `place` is the 1-based position of a row in its file."""
        results = (
            self.read(analysis)
            .withColumns(
                {
                    "result": lit(analysis.name),
                    "place": (col("_metadata.row_index") + 1).cast("int"),
                }
            )
            .withColumnsRenamed(_OVERVIEW_COLUMN_MAPPING)
            for analysis in ANALYSES
        )
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
        )
        return combined.select(
            "result",
            "place",
            "genre",
            "rang",
            "movie_id",
            "title",
            "votes",
            "mean_rating",
        )


def _build_gold(spark: SparkSession, data_dir: str, *analyses: Analysis) -> Gold:
    gold = Gold.temporary(spark)
    gold.publish(load_silver(spark, data_dir), analyses)
    return gold


def gold_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 20 top-rated movies among those with at least 50 votes."""
    return _build_gold(spark, data_dir, TOP_MOVIES).read(TOP_MOVIES)


def gold_genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vote count and mean rating of every genre."""
    return _build_gold(spark, data_dir, GENRE_STATS).read(GENRE_STATS)


def gold_top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five top-rated movies per genre among those with at least 10 votes."""
    return _build_gold(spark, data_dir, TOP_MOVIES_PER_GENRE).read(TOP_MOVIES_PER_GENRE)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three analyses from the Silver layer and return them as one DataFrame."""
    return _build_gold(spark, data_dir, *ANALYSES).overview()


# Common table expressions for the three analyses and their overview, on top of the cleaned inputs.
ANALYSES_SQL = f"""
top_movies AS (
    SELECT movie_id, title, votes AS nombre_votes, rounded_mean AS note_moyenne
    FROM films JOIN movie_totals USING (movie_id) WHERE votes >= 50
    ORDER BY rounded_mean DESC, votes DESC, movie_id LIMIT 20
),
genre_stats AS (
    SELECT genre, count(*) AS total_notes, {ROUNDED_MEAN_SQL} AS note_moyenne_genre
    FROM votes JOIN film_pieces USING (movie_id) GROUP BY genre
),
top_movies_per_genre AS (
    SELECT genre,
           row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, votes DESC, movie_id)::INTEGER AS rang,
           movie_id, title, rounded_mean AS note_moyenne, votes AS nombre_votes, annee_sortie
    FROM film_pieces JOIN movie_totals USING (movie_id) WHERE votes >= 10 QUALIFY rang <= 5
),
overview AS (
    SELECT 'analyse_1' AS result,
           row_number() OVER (ORDER BY note_moyenne DESC, nombre_votes DESC, movie_id)::INTEGER AS place,
           NULL AS genre, NULL AS rang, movie_id, title, nombre_votes AS votes, note_moyenne AS mean_rating
    FROM top_movies
    UNION ALL
    SELECT 'analyse_2', row_number() OVER (ORDER BY total_notes DESC, note_moyenne_genre DESC, genre)::INTEGER,
           genre, NULL, NULL, NULL, total_notes, note_moyenne_genre
    FROM genre_stats
    UNION ALL
    SELECT 'analyse_3', row_number() OVER (ORDER BY genre, rang)::INTEGER,
           genre, rang, movie_id, title, nombre_votes, note_moyenne
    FROM top_movies_per_genre
)"""

GOLD_TOP_MOVIES_SQL = f"{CLEAN_INPUTS_SQL}, {ANALYSES_SQL} SELECT * FROM top_movies"

GOLD_GENRE_STATS_SQL = f"{CLEAN_INPUTS_SQL}, {ANALYSES_SQL} SELECT * FROM genre_stats"

GOLD_TOP_MOVIES_PER_GENRE_SQL = (
    f"{CLEAN_INPUTS_SQL}, {ANALYSES_SQL} SELECT * FROM top_movies_per_genre"
)

SILVER_TO_GOLD_SQL = f"{CLEAN_INPUTS_SQL}, {ANALYSES_SQL} SELECT * FROM overview"
