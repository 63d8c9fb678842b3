"""Rating activity in the first 24 hours after a movie's listing is created or updated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lag,
    lit,
    stack,
    try_divide,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from reeltally.functions.films import is_valid_film
from reeltally.functions.utc import DAY_S, MICROS_PER_SECOND, arrival_timestamp
from reeltally.functions.votes import is_valid_rating
from reeltally.operators.key_filter import KeyFilter
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.skew import find_heavy_keys
from reeltally.plans.inputs import VALID_FILM_SQL, VALID_RATING_SQL
from reeltally.sources.batch_log import BatchLog
from reeltally.sources.incremental import IncrementalTable, make_max_combiner
from reeltally.sources.schemas import RATINGS_SCHEMA, build_schema
from reeltally.sources.tables import read_raw
from reeltally.streaming.job import StreamJob
from reeltally.streaming.replay import replay
from reeltally.workspace import passing_scratch, create_scratch_folder

RESPONSE_WINDOW_MICROS = DAY_S * MICROS_PER_SECOND

# Valid rows from both streams; `micros` is the arrival time, and `listed_at` is set for listings only.
ARRIVALS_SCHEMA = build_schema(
    RATINGS_SCHEMA, listed_at=TimestampNTZType(), micros=LongType()
)
RESPONSES_SCHEMA = build_schema(
    movie_id=LongType(),
    listed_at=TimestampNTZType(),
    events=LongType(),
    rating_sum=DoubleType(),
)


def compute_first_day_response(arrivals: DataFrame) -> DataFrame:
    """Count and sum the distinct ratings that arrive in the 24 hours after each listing in `arrivals`.

    An interval join would pair every listing of a popular movie with a full day of its ratings. This uses a sweep
    line instead: each rating emits the boundaries of the interval of listing times it counts toward, and a running
    sum per movie, ordered by time, gives the total for each listing.
    """
    listings = arrivals.filter(col("listed_at").isNotNull()).select(
        "movie_id", "listed_at", "micros"
    )
    ratings = KeyFilter(listings, ["movie_id"]).maybe_present(
        arrivals.filter(col("listed_at").isNull())
    )
    timeline = OrderedGroups.of(
        listings.distinct()
        .unionByName(_build_interval_boundaries(ratings), allowMissingColumns=True)
        .fillna(0, ["step", "rating"]),
        find_heavy_keys(arrivals, ["movie_id"]),
        ["micros", col("listed_at").isNull()],
    )
    totals = timeline.running_sum(
        events=col("step"), rating_sum=col("step") * col("rating")
    ).rows
    return totals.filter(col("listed_at").isNotNull())


def _build_interval_boundaries(ratings: DataFrame) -> DataFrame:
    """Emit a `step` of +1 at `begin` and -1 at `last` for each listing-time interval (begin, last] a rating counts toward.

    A rating's deliveries on the same day form one interval, and each interval starts no earlier than the previous
    one ends, so a redelivered rating is never double-counted.
    """
    daily_ranges = ratings.groupBy(
        *RATINGS_SCHEMA.names, floor(col("micros") / RESPONSE_WINDOW_MICROS)
    ).agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
    previous_end = lag("last").over(
        Window.partitionBy(*RATINGS_SCHEMA.names).orderBy("last")
    )
    intervals = daily_ranges.withColumn(
        "begin", greatest(col("first") - RESPONSE_WINDOW_MICROS, previous_end)
    )
    boundaries = stack(lit(2), "begin", lit(1), "last", lit(-1))
    return intervals.select("movie_id", "rating", boundaries.alias("micros", "step"))


class ListingResponse(StreamJob):
    """Maintains the `responses` table from the catalogue update and rating streams.

    Each batch recomputes only the listings it can affect, using the stored arrivals within a day of them. Either
    stream may lag the other by any amount.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.responses = IncrementalTable(
            spark,
            f"{folder}/responses",
            RESPONSES_SCHEMA,
            make_max_combiner("movie_id", "listed_at"),
        )
        self._arrivals = BatchLog(spark, f"{folder}/arrivals", ARRIVALS_SCHEMA)

    def writer(self, movie_updates: DataFrame, feed: DataFrame) -> DataStreamWriter:
        listings = movie_updates.filter(is_valid_film()).withColumn(
            "listed_at", col("arrived_at")
        )
        combined = feed.filter(is_valid_rating()).unionByName(
            listings, allowMissingColumns=True
        )
        arrivals = combined.withColumn(
            "micros", unix_micros(arrival_timestamp())
        ).select(*ARRIVALS_SCHEMA.names)
        return arrivals.writeStream.foreachBatch(self.process_batch)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        min_micros, max_micros = (
            self._arrivals.append(batch_id, batch_df)
            .agg(F.min("micros"), F.max("micros"))
            .first()
        )
        if min_micros is None:
            return
        arrivals = self._arrivals.read().filter(
            col("micros").between(
                min_micros - RESPONSE_WINDOW_MICROS, max_micros + RESPONSE_WINDOW_MICROS
            )
        )
        with passing_scratch():
            self.responses.commit(
                batch_id,
                compute_first_day_response(arrivals).filter(
                    col("micros") <= max_micros
                ),
            )

    def result(self) -> DataFrame:
        mean_rating = try_divide("rating_sum", "events").alias("mean_rating")
        return self.responses.read().select(
            "movie_id", "listed_at", "events", mean_rating
        )


def stream_listing_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's first-day rating count and mean from the catalogue and rating streams."""
    feeds = [
        read_raw(spark, data_dir, "movie_updates"),
        read_raw(spark, data_dir, "rating_feed"),
    ]
    return replay(
        ListingResponse(spark, create_scratch_folder(spark, "listings")), feeds
    )


STREAM_LISTING_RESPONSE_SQL = f"""
WITH matches AS (
    SELECT DISTINCT l.movie_id, l.arrived_at AS listed_at, user_id, rating, epoch_s
    FROM (FROM movie_updates WHERE {VALID_FILM_SQL}) l LEFT JOIN (FROM rating_feed WHERE {VALID_RATING_SQL}) r
    ON r.movie_id = l.movie_id AND r.arrived_at >= l.arrived_at AND r.arrived_at < l.arrived_at + INTERVAL 24 HOUR
)
SELECT movie_id, listed_at, count(rating) AS events, avg(rating) AS mean_rating FROM matches GROUP BY ALL"""
