"""A change data capture (CDC) log of current ratings, which lets downstream aggregates retract old values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from reeltally.functions.votes import (
    VOTE_KEY,
    is_valid_rating,
    vote_precedence,
    extract_rating,
)
from reeltally.operators.ordered import OrderedGroups
from reeltally.operators.skew import find_heavy_keys
from reeltally.plans.inputs import VALID_RATING_SQL
from reeltally.sources.batch_log import BatchLog
from reeltally.sources.schemas import RATINGS_SCHEMA, build_schema
from reeltally.streaming.job import StreamJob
from reeltally.streaming.replay import replay_rating_feed
from reeltally.streaming.standing import track_rating_updates
from reeltally.workspace import materialize, passing_scratch, create_scratch_folder

_CHANGE_KEY_SCHEMA = build_schema(
    user_id=LongType(), movie_id=LongType(), arrived_at=TimestampNTZType()
)
RATING_CHANGES_SCHEMA = build_schema(
    _CHANGE_KEY_SCHEMA, old_rating=DoubleType(), new_rating=DoubleType()
)


def detect_rating_changes(ratings: DataFrame) -> DataFrame:
    """Return changes to the current rating from valid, materialized `ratings`; null `arrived_at` marks prior state."""
    candidates = ratings.groupBy(*_CHANGE_KEY_SCHEMA.names).agg(
        F.max(vote_precedence()).alias("offer")
    )
    incoming = col("offer")
    current = col("standing")
    timeline = OrderedGroups.of(
        candidates, find_heavy_keys(ratings, VOTE_KEY), ["arrived_at"]
    ).earlier_max(standing=incoming)
    is_change = current.isNull() | (
        (incoming > current) & (extract_rating(incoming) != extract_rating(current))
    )
    changes = timeline.rows.filter(col("arrived_at").isNotNull() & is_change)
    return changes.select(
        *_CHANGE_KEY_SCHEMA.names,
        extract_rating(current).alias("old_rating"),
        extract_rating(incoming).alias("new_rating"),
    )


class RatingChangeLog(StreamJob):
    """Appends to `log` whenever the current rating for a (user, movie) pair is inserted or changes value.

    Batches must be processed in `arrived_at` order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.log = BatchLog(spark, f"{folder}/log", RATING_CHANGES_SCHEMA)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        prior_state = (
            track_rating_updates(feed)
            .select(*VOTE_KEY, "old_rating", "old_epoch_s")
            .toDF(*RATINGS_SCHEMA.names)
        )
        valid_ratings = feed.unionByName(prior_state, allowMissingColumns=True).filter(
            is_valid_rating()
        )
        return valid_ratings.writeStream.outputMode("update").foreachBatch(
            self.process_batch
        )

    def process_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with passing_scratch():
            self.log.append(
                batch_no, detect_rating_changes(materialize(batch_df, "offers"))
            )

    def result(self) -> DataFrame:
        """Return the net change per user, movie and arrival timestamp, even when a timestamp spans multiple batches."""
        net_changes = (
            self.log.read()
            .groupBy(*_CHANGE_KEY_SCHEMA.names)
            .agg(
                min_by("old_rating", "batch_no").alias("old_rating"),
                max_by("new_rating", "batch_no").alias("new_rating"),
            )
        )
        return net_changes.filter(~col("new_rating").eqNullSafe(col("old_rating")))


def stream_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every new or updated rating in the rating stream."""
    return replay_rating_feed(
        RatingChangeLog(spark, create_scratch_folder(spark, "changes")), data_dir
    )


STREAM_RATING_CHANGES_SQL = f"""
WITH standing AS (
    SELECT DISTINCT user_id, movie_id, arrived_at,
           arg_max(rating, (epoch_s IS NOT NULL, epoch_s, -rating))
               OVER (PARTITION BY user_id, movie_id ORDER BY arrived_at) AS new_rating
    FROM rating_feed WHERE {VALID_RATING_SQL}
)
SELECT user_id, movie_id, arrived_at,
       lag(new_rating) OVER (PARTITION BY user_id, movie_id ORDER BY arrived_at) AS old_rating, new_rating
FROM standing QUALIFY old_rating IS DISTINCT FROM new_rating"""
