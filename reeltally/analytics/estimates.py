"""Approximate aggregates using sketches: bounded-size summaries that are built per task and merged losslessly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sequence,
    spark_partition_id,
    year,
)

from reeltally.functions.utc import has_valid_epoch, vote_date
from reeltally.functions.votes import is_like
from reeltally.operators.ranking import number_rows
from reeltally.operators.totals import explode_votes_by_genre
from reeltally.plans.inputs import (
    load_clean_movies,
    load_clean_ratings,
    load_materialized_ratings,
)
from reeltally.sources.stored import overwrite_and_reload
from reeltally.sources.tables import read_raw
from reeltally.workspace import create_scratch_folder

PERCENTS = (10, 25, 50, 75, 90, 99)

# HyperLogLog sketches of 2**n registers: 8 KB with 0.8% standard error, and 32 KB with 0.4%.
AUDIENCE_SKETCH_BITS = 14
FAN_SKETCH_BITS = 16
# A KLL sketch of this size has a normalized rank error below 0.03%.
QUANTILE_SKETCH_SIZE = 16_384
# A frequent-items sketch of this size has a count error below 0.03% of the total rows.
TRACKED_ITEMS = 10_000

_MERGE_GROUPS = 256


def _merge_salt() -> Column:
    """Return a salt key for two-stage aggregation, so that no single task merges every partial sketch."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def build_audience_sketches(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Compute the exact vote count and a HyperLogLog sketch of user ids per genre and year."""
    dated_votes = votes.filter(has_valid_epoch()).withColumn(
        "vote_year", year(vote_date())
    )
    return (
        explode_votes_by_genre(films, dated_votes)
        .groupBy("genre", "vote_year")
        .agg(
            count("*").alias("votes"),
            hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Return vote counts and approximate distinct users per genre and year, with an `all` years rollup per genre."""
    merged = sketches.groupingSets(
        [["genre", "vote_year"], ["genre"]], "genre", "vote_year"
    ).agg(
        F.sum("votes").alias("votes"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )
    period = coalesce(col("vote_year").cast("string"), lit("all"))
    return merged.select(
        "genre", period.alias("period"), "votes", least("users", "votes").alias("users")
    )


def estimate_fan_overlap(films: DataFrame, votes: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of the fan sets for each pair of genres that have fans.

    The self-join runs on one sketch per genre, so it produces only one sketch pair per output row.
    """
    sketches = (
        explode_votes_by_genre(films, votes.filter(is_like()))
        .groupBy("genre", _merge_salt())
        .agg(hll_sketch_agg("user_id", FAN_SKETCH_BITS).alias("sketch"))
        .groupBy("genre")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )
    indexed_sketches = number_rows(sketches, ["genre"], "number").rows
    sketches_b = indexed_sketches.toDF("genre_b", "sketch_b", "number_b").filter(
        col("number_b") > 1
    )
    pairs = sketches_b.withColumn(
        "number_a", explode(sequence(lit(1), col("number_b") - 1))
    ).join(indexed_sketches.toDF("genre_a", "sketch_a", "number_a"), "number_a")
    fans_a = hll_sketch_estimate("sketch_a")
    fans_b = hll_sketch_estimate("sketch_b")
    union_size = greatest(
        hll_sketch_estimate(hll_union("sketch_a", "sketch_b")), fans_a, fans_b
    )
    intersection_size = greatest(fans_a + fans_b - union_size, lit(0))
    return pairs.select(
        "genre_a",
        "genre_b",
        intersection_size.alias("shared_fans"),
        union_size.alias("either_fans"),
    )


def estimate_activity_quantiles(
    votes: DataFrame, percentiles: tuple[int, ...] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of votes per film, votes per user and vote timestamps."""
    values = (
        votes.groupBy("movie_id")
        .count()
        .select(lit("votes_per_movie").alias("measure"), col("count").alias("value"))
        .union(votes.groupBy("user_id").count().select(lit("votes_per_user"), "count"))
        .union(votes.select(lit("epoch_s"), "epoch_s"))
    )
    sketches = (
        values.filter(col("value").isNotNull())
        .groupBy("measure", _merge_salt())
        .agg(kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("measure")
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return sketches.select(
        "measure",
        kll_sketch_get_n_bigint("sketch").alias("population"),
        inline(
            arrays_zip(
                lit(list(percentiles)).alias("percent"), estimates.alias("estimate")
            )
        ),
    ).select("measure", "percent", "population", "estimate")


def find_heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find movie ids that account for at least `min_share` of the raw rows, in one scan and without shuffling ids.

    The threshold is set 10% below `min_share` to allow for sketch error.
    """
    threshold = 0.9 * min_share
    sketch = call_function(
        "approx_top_k_accumulate", col("movie_id"), lit(TRACKED_ITEMS)
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(TRACKED_ITEMS))
    most_frequent = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(1 / threshold) + 1)
    )
    return (
        ratings.filter(col("movie_id").isNotNull())
        .groupBy(_merge_salt())
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(
            lit(True)
        )  # Unlike a global aggregate, this skips the sketch merge on empty input.
        .agg(F.sum("rows").alias("total_rows"), merged.alias("sketch"))
        .select(inline(most_frequent).alias("movie_id", "row_estimate"), "total_rows")
        .filter(col("row_estimate") >= threshold * col("total_rows"))
    )


def approx_genre_audience(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a user sketch per genre and year, then estimate yearly and all-time distinct users from the sketches."""
    sketches = build_audience_sketches(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )
    return estimate_distinct_users(
        overwrite_and_reload(sketches, out or create_scratch_folder(spark, "sketches"))
    )


def approx_genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many fans each pair of genres shares."""
    return estimate_fan_overlap(
        load_clean_movies(spark, data_dir), load_clean_ratings(spark, data_dir)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of film activity, user activity and vote timestamps to help tune thresholds."""
    return estimate_activity_quantiles(
        load_materialized_ratings(spark, data_dir, "epoch_s")
    )


def approx_hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the films that account for at least 0.5 percent of the raw rating rows."""
    return find_heavy_hitter_movies(read_raw(spark, data_dir, "ratings"))
