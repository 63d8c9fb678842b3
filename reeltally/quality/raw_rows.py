"""Profile the raw tables and audit the rows that cleaning removes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from reeltally.functions.films import film_rejection_reason
from reeltally.functions.latest import latest_rating
from reeltally.functions.votes import VOTE_KEY, is_valid_rating, rating_rejection_reason
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.skew import find_heavy_keys
from reeltally.plans.inputs import VALID_RATING_SQL, load_raw_ratings
from reeltally.plans.sizing import in_bounded_tasks
from reeltally.quality.findings import union_table_findings
from reeltally.sources import schemas
from reeltally.sources.stored import overwrite_and_reload
from reeltally.sources.tables import read_raw
from reeltally.workspace import create_scratch_folder

MOVIE_REJECT_REASONS = ("missing_id", "missing_title")
RATING_REJECT_REASONS = (
    "missing_user",
    "missing_movie",
    "missing_rating",
    "out_of_range",
)


def count_cleaning_outcomes(
    raw: DataFrame, keys: Sequence[str], reason: Column, reasons: Sequence[str]
) -> DataFrame:
    """Count the `raw` rows rejected for each of `reasons`, kept, and dropped as duplicates, including zero counts."""
    groups = raw.groupBy(reason.alias("fault"), *keys).agg(count("*").alias("size"))
    is_valid = col("fault").isNull()
    counts = groups.agg(
        *(
            F.sum(when(col("fault") == name, col("size"))).alias(name)
            for name in reasons
        ),
        count_if(is_valid).alias("kept"),
        F.sum(when(is_valid, col("size") - 1)).alias("duplicate"),
    )
    return counts.fillna(0).unpivot([], counts.columns, "outcome", "row_count")


def find_rejected_ratings(
    ratings: DataFrame, position: Column | None = None
) -> DataFrame:
    """Return the raw rating rows rejected as invalid or duplicate, with the `reason`.

    `position` is the row's index in its file. If given, it lets many identical rows be split evenly across tasks.
    """
    invalid = ratings.filter(~is_valid_rating()).withColumn(
        "reason", rating_rejection_reason()
    )
    valid = ratings.filter(is_valid_rating()).withColumn(
        "position", lit(0) if position is None else position
    )
    sort_order = [desc_nulls_last("epoch_s"), "rating", "position"]
    latest_first = OrderedGroups.of(valid, find_heavy_keys(valid, VOTE_KEY), sort_order)
    duplicates = latest_first.running_sum(copy_no=lit(1)).rows.filter(
        col("copy_no") > 1
    )
    return invalid.unionByName(
        duplicates.select(*ratings.columns, lit("duplicate").alias("reason"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count and count of its most frequent value.

    All columns are profiled in a single scan, each in its original data type.
    """
    names = df.columns
    grouped_column_index = coalesce(
        *(when(grouping(name) == 0, index) for index, name in enumerate(names))
    )
    counts = df.groupingSets([[name] for name in names], *names).agg(
        grouped_column_index.alias("_column"), count("*").alias("_rows")
    )

    def build_profile(index: int, name: str) -> Column:
        row_count = when(col("_column") == index, col("_rows")).otherwise(0)
        is_not_null = col(name).isNotNull()
        return struct(
            lit(name).alias("column_name"),
            F.sum(row_count).alias("row_count"),
            F.sum(when(~is_not_null, row_count)).alias("null_count"),
            count(name).alias("distinct_count"),
            F.max(when(is_not_null, row_count)).alias("top_count"),
        )

    profiles = counts.agg(
        array(*(build_profile(index, name) for index, name in enumerate(names))).alias(
            "profiles"
        )
    )
    return profiles.select(inline("profiles")).fillna(0)


def find_conflicting_ratings(ratings: DataFrame) -> DataFrame:
    """Return user-film pairs with conflicting valid ratings, along with the earliest rating and the retained one."""
    reversed_epoch_sql = "-1 - epoch_s"
    pairs = (
        ratings.filter(is_valid_rating())
        .groupBy(*VOTE_KEY)
        .agg(
            count("*").alias("row_count"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            latest_rating(seconds=reversed_epoch_sql).alias("first_rating"),
            latest_rating().alias("kept_rating"),
        )
    )
    return pairs.filter(col("min_rating") < col("max_rating"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw rows each cleaning rule removes and how many are kept."""
    return union_table_findings(
        movies=count_cleaning_outcomes(
            read_raw(spark, data_dir, "movies"),
            ["movie_id"],
            film_rejection_reason(),
            MOVIE_REJECT_REASONS,
        ),
        ratings=count_cleaning_outcomes(
            load_raw_ratings(spark, data_dir),
            VOTE_KEY,
            rating_rejection_reason(),
            RATING_REJECT_REASONS,
        ),
    )


def rejected_ratings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quarantine the rating rows that cleaning removes, each with its rejection reason."""
    rejected = find_rejected_ratings(
        load_raw_ratings(spark, data_dir), position=col("_metadata.row_index")
    )
    return overwrite_and_reload(
        rejected, out or create_scratch_folder(spark, "quarantine")
    )


@in_bounded_tasks
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw movies and ratings tables for nulls, cardinality and skew."""
    return union_table_findings(
        **{
            table: profile_columns(read_raw(spark, data_dir, table))
            for table in ("movies", "ratings")
        }
    )


@in_bounded_tasks
def conflicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user-film pairs whose rating depends on which row deduplication keeps."""
    return find_conflicting_ratings(load_raw_ratings(spark, data_dir))


RATING_OUTCOMES_SQL = f"""
SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user' WHEN movie_id IS NULL THEN 'missing_movie'
               WHEN rating IS NULL THEN 'missing_rating' WHEN rating NOT BETWEEN 0.5 AND 5.0 THEN 'out_of_range'
               WHEN row_number() OVER best_first = 1 THEN 'kept' ELSE 'duplicate' END AS outcome
FROM ratings
WINDOW best_first AS (PARTITION BY user_id, movie_id, {VALID_RATING_SQL} ORDER BY epoch_s DESC NULLS LAST, rating)"""

CLEANING_REPORT_SQL = f"""
WITH judged AS (
    SELECT 'movies' AS table_name,
           CASE WHEN movie_id IS NULL THEN 'missing_id' WHEN coalesce(title, '') = '' THEN 'missing_title'
                WHEN row_number() OVER (PARTITION BY movie_id, title <> '') = 1 THEN 'kept'
                ELSE 'duplicate' END AS outcome
    FROM movies
    UNION ALL SELECT 'ratings', outcome FROM ({RATING_OUTCOMES_SQL})
),
outcomes AS (
    SELECT 'movies' AS table_name, unnest({[*MOVIE_REJECT_REASONS, "kept", "duplicate"]}) AS outcome
    UNION ALL SELECT 'ratings', unnest({[*RATING_REJECT_REASONS, "kept", "duplicate"]})
)
SELECT table_name, outcome, count(judged.outcome) AS row_count
FROM outcomes LEFT JOIN judged USING (table_name, outcome) GROUP BY ALL"""

REJECTED_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, epoch_s, outcome AS reason FROM ({RATING_OUTCOMES_SQL}) WHERE outcome <> 'kept'"""

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS top_count
    FROM {table}"""
    for table in ("movies", "ratings")
    for column in schemas.RAW_TABLE_SCHEMAS[table].names
)

CONFLICTING_RATINGS_SQL = f"""
SELECT user_id, movie_id, count(*) AS row_count, min(rating) AS min_rating, max(rating) AS max_rating,
       first(rating ORDER BY epoch_s NULLS LAST, rating) AS first_rating,
       first(rating ORDER BY epoch_s DESC NULLS LAST, rating) AS kept_rating
FROM ratings WHERE {VALID_RATING_SQL} GROUP BY user_id, movie_id HAVING count(DISTINCT rating) > 1"""
