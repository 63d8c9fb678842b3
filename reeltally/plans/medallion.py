"""End-to-end batch pipeline: CSV exports to Silver, then Silver to Gold."""

import logging
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reeltally.operators.cleaning import clean_votes, tallied_films, tallied_votes
from reeltally.plans.bronze import CLEAN_EXPORTS_SQL, Bronze
from reeltally.plans.gold import ANALYSES_SQL, Analysis, Gold
from reeltally.plans.inputs import (
    CLEAN_INPUTS_WITH_FEED_SQL,
    load_clean_movies,
    load_raw_ratings,
)
from reeltally.plans.layouts import build_pruning_report
from reeltally.session import run_concurrently
from reeltally.sources.runs import write_once
from reeltally.sources.silver import Silver
from reeltally.sources.stored import StoredTable
from reeltally.workspace import create_scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A run's published results, per-table row counts and metrics for a full and a filtered Silver scan."""

    results: DataFrame
    row_counts: list[Row]
    reads: list[Row]


def ingest(bronze: Bronze, silver: Silver, run_id: str | None = None) -> DataFrame:
    """Clean both exports into Silver, scanning each once, and return the raw and clean row counts per table."""
    ratings = tallied_votes(bronze.ratings())
    movies = tallied_films(bronze.movies())
    raw_rating_count, raw_movie_count = run_concurrently(
        silver.spark,
        lambda: _write_and_count_raw_rows(ratings, silver.votes_table, run_id),
        lambda: _write_and_count_raw_rows(movies, silver.films_table, run_id),
    )
    movie_counts = _compute_row_counts(
        "movies", raw_movie_count, silver.films(), "annee_sortie"
    )
    return movie_counts.unionByName(
        _compute_row_counts(
            "ratings", raw_rating_count, silver.votes(), "date_notation"
        )
    )


def _write_and_count_raw_rows(
    counted_df: DataFrame, table: StoredTable, run_id: str | None
) -> int:
    """Write the valid rows of `counted_df` to `table` and return the raw row count.

    The `raw_rows` counts are summed in the write tasks, whose metrics Spark records exactly once. A metric
    observed at the scan would double-count rows recomputed after an executor is lost.
    """
    observation = Observation()
    raw_rows_sum = F.sum("raw_rows").alias("raw_rows")
    valid_df = (
        table.arrange(counted_df)
        .observe(observation, raw_rows_sum)
        .filter(col("movie_id").isNotNull())
        .drop("raw_rows")
    )
    written = write_once(
        table.spark,
        table.path,
        run_id,
        lambda: table.overwrite(valid_df, arranged=True),
    )
    return (observation.get if written else counted_df.agg(raw_rows_sum).first())[
        "raw_rows"
    ] or 0


def _compute_row_counts(
    table_name: str, raw_row_count: int, clean_df: DataFrame, derived_column: str
) -> DataFrame:
    return clean_df.select(
        lit(table_name).alias("table_name"),
        lit(raw_row_count).cast("long").alias("raw_rows"),
        count("*").alias("clean_rows"),
        count(derived_column).alias("derived_rows"),
    )


def run_medallion(
    spark: SparkSession,
    input_dir: str,
    silver_dir: str,
    gold_dir: str,
    run_id: str | None = None,
) -> RunReport:
    """Build Silver and Gold from the CSV exports in `input_dir`, overwriting existing output.

    An interrupted run is always safe to retry. A retry with the same `run_id` skips the tables already
    written, so new input requires a new ID.
    """
    silver = Silver(spark, silver_dir)
    gold = Gold(spark, gold_dir)
    counts = ingest(Bronze(spark, input_dir), silver, run_id)
    _, row_counts, scan_metrics = run_concurrently(
        spark,
        lambda: gold.publish(silver, run_id=run_id),
        counts.collect,
        build_pruning_report(silver).collect,
    )
    for row in row_counts:
        log.info(
            "%s: %d raw rows, %d clean rows",
            row.table_name,
            row.raw_rows,
            row.clean_rows,
        )
    for row in scan_metrics:
        log.info(
            "%s read of the votes: %d rows from %d files",
            row.read_kind,
            row.row_count,
            row.files_read,
        )
    return RunReport(gold.overview(), row_counts, scan_metrics)


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on the archived CSV exports and return the three Gold results."""
    input_dir = Bronze.from_archive(spark, data_dir).folder
    return run_medallion(
        spark,
        input_dir,
        create_scratch_folder(spark, "silver"),
        create_scratch_folder(spark, "gold"),
    ).results


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archived CSV exports into Silver and return the raw and clean row counts."""
    return ingest(Bronze.from_archive(spark, data_dir), Silver.temporary(spark))


class _SimulatedFailure(Exception):
    """Injected failure that interrupts a run to test recovery."""


def _simulate_failure(published: Analysis) -> None:
    raise _SimulatedFailure(f"Stopped after {published.name}.")


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: rebuild existing output with more ratings, fail between Gold writes, then retry."""
    silver = Silver.temporary(spark)
    gold = Gold.temporary(spark)

    def run_pipeline(
        run_id: str, with_feed: bool, inject_failure: bool = False
    ) -> None:
        silver.write(
            load_clean_movies(spark, data_dir),
            clean_votes(load_raw_ratings(spark, data_dir, with_feed)),
            run_id,
        )
        gold.publish(
            silver,
            run_id=run_id,
            on_published=_simulate_failure if inject_failure else None,
        )

    run_pipeline("history", with_feed=False)
    with suppress(_SimulatedFailure):
        run_pipeline("history-and-feed", with_feed=True, inject_failure=True)
    run_pipeline("history-and-feed", with_feed=True)
    return gold.overview()


MEDALLION_RUN_SQL = f"{CLEAN_EXPORTS_SQL}, {ANALYSES_SQL} SELECT * FROM overview"

MEDALLION_RESTART_SQL = (
    f"{CLEAN_INPUTS_WITH_FEED_SQL}, {ANALYSES_SQL} SELECT * FROM overview"
)

BRONZE_TO_SILVER_SQL = f"""{CLEAN_EXPORTS_SQL}
SELECT 'movies' AS table_name, (SELECT count(*) FROM raw_movies) AS raw_rows, count(*) AS clean_rows,
       count(annee_sortie) AS derived_rows
FROM films
UNION ALL
SELECT 'ratings', (SELECT count(*) FROM raw_ratings), count(*), count(date_notation) FROM votes"""
