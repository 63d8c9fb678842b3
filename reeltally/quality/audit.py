"""Validation of the Silver tables against their data contract, for example after upserts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from reeltally.functions.films import is_valid_film, release_year
from reeltally.functions.utc import vote_timestamp
from reeltally.functions.votes import VOTE_KEY, is_valid_rating
from reeltally.plans.inputs import CLEAN_INPUTS_SQL
from reeltally.plans.silver import load_silver
from reeltally.quality.findings import union_table_findings
from reeltally.sources.silver import Silver

# Rows that fail these checks cause incorrect results. The other checks flag rows that some reports exclude.
BLOCKING_CHECKS = ("invalid_row", "repeated_key", "wrong_derived_value")


def audit(silver: Silver) -> DataFrame:
    """Return the `failed_rows` count and `blocking` flag for each table and `check_name`."""
    findings = union_table_findings(
        movies=_audit_movies(silver.films()),
        ratings=_audit_ratings(silver.votes(), silver.films()),
    )
    return findings.withColumn("blocking", col("check_name").isin(*BLOCKING_CHECKS))


def _audit_movies(movies: DataFrame) -> DataFrame:
    failures = _count_failures_per_key(
        movies,
        ["movie_id"],
        invalid_row=~is_valid_film(),
        wrong_derived_value=~release_year().eqNullSafe(col("annee_sortie")),
        no_year=col("annee_sortie").isNull(),
        no_genres=col("genres").isNull(),
    )
    return _unpivot_check_counts(failures.drop("movie_id"))


def _audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    failures = _count_failures_per_key(
        ratings,
        VOTE_KEY,
        invalid_row=~is_valid_rating(),
        wrong_derived_value=~vote_timestamp().eqNullSafe(col("date_notation")),
        no_date=col("date_notation").isNull(),
        off_step=col("rating") % 0.5 != 0,
        unknown_film=lit(True),
    )
    failures_per_movie = failures.groupBy("movie_id").agg(
        *_sum_columns(failures.drop(*VOTE_KEY))
    )
    known_movies = movies.select("movie_id", lit(True).alias("known")).distinct()
    check_counts = failures_per_movie.join(known_movies, "movie_id", "left").withColumn(
        "unknown_film", when(col("known").isNull(), col("unknown_film"))
    )
    return _unpivot_check_counts(check_counts.drop("movie_id", "known"))


def _count_failures_per_key(
    df: DataFrame, keys: list[str], **checks: Column
) -> DataFrame:
    counts = (
        count_if(failure_condition).alias(name)
        for name, failure_condition in checks.items()
    )
    return df.groupBy(*keys).agg((count("*") - 1).alias("repeated_key"), *counts)


def _sum_columns(counts: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in counts.columns]


def _unpivot_check_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.agg(*_sum_columns(counts))
        .fillna(0)
        .unpivot([], counts.columns, "check_name", "failed_rows")
    )


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check Silver for data contract violations and count the rows that some reports must exclude."""
    return audit(load_silver(spark, data_dir))


SILVER_AUDIT_SQL = f"""{CLEAN_INPUTS_SQL}
SELECT table_name, unnest({list(BLOCKING_CHECKS)}) AS check_name, 0::BIGINT AS failed_rows, true AS blocking
FROM (VALUES ('movies'), ('ratings')) tables(table_name)
UNION ALL SELECT 'movies', 'no_year', count(*), false FROM films WHERE annee_sortie IS NULL
UNION ALL SELECT 'movies', 'no_genres', count(*), false FROM films WHERE genres IS NULL
UNION ALL SELECT 'ratings', 'no_date', count(*), false FROM votes WHERE date_notation IS NULL
UNION ALL SELECT 'ratings', 'off_step', count(*), false FROM votes WHERE rating * 2 <> floor(rating * 2)
UNION ALL SELECT 'ratings', 'unknown_film', count(*), false FROM votes ANTI JOIN films USING (movie_id)"""
