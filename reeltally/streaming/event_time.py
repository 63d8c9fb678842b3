"""Event-time aggregations of rating activity. The jobs persist events in tables instead of the streaming state store."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, TimestampType

from reeltally.analytics.activity import SESSION_GAP_S, SESSIONS_SQL
from reeltally.functions.utc import DAY_S, HOUR_S, time_bucket
from reeltally.functions.votes import is_like
from reeltally.operators.ranking import top_k_per_group
from reeltally.plans.inputs import DATED_SQL, VALID_RATING_SQL
from reeltally.session import run_concurrently
from reeltally.sources.incremental import (
    IncrementalTable,
    make_max_combiner,
    make_sum_combiner,
)
from reeltally.sources.schemas import build_schema
from reeltally.streaming.events import EVENT_KEY, EventLog, deduplicate_events
from reeltally.streaming.job import StreamJob
from reeltally.streaming.replay import replay_rating_feed
from reeltally.workspace import passing_scratch, create_scratch_folder

_EVENT_TOTAL_FIELDS = {"events": LongType(), "rating_sum": DoubleType()}
HOURLY_COUNTS_SCHEMA = build_schema(
    hour_start=TimestampType(),
    **_EVENT_TOTAL_FIELDS,
    high_events=LongType(),
    late_events=LongType(),
)
PERIOD_TOP_MOVIES_SCHEMA = build_schema(
    period_start=TimestampType(), movie_id=LongType(), **_EVENT_TOTAL_FIELDS
)
SESSION_TOTALS_SCHEMA = build_schema(
    user_id=LongType(),
    start_epoch_s=LongType(),
    end_epoch_s=LongType(),
    **_EVENT_TOTAL_FIELDS,
)

# Late events are sparse and spread over years, so daily partitions would be nearly empty.
_LATE_PARTITION_PERIOD_S = 365 * DAY_S
_WINDOW_SLIDE_S = 6 * HOUR_S


def _mean_event_rating() -> Column:
    return try_divide("rating_sum", "events").alias("mean_rating")


class _EventJob(StreamJob):
    """Base class for jobs that store on-time events in the `timely` event log."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.timely = EventLog(spark, f"{folder}/timely")

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.writeStream.foreachBatch(self.process_batch)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with passing_scratch():
            self._take_in(deduplicate_events(batch_df), batch_id)

    @abstractmethod
    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        """Update the job's tables with the output of `deduplicate_events` for one micro-batch."""


class HourlyActivity(_EventJob):
    """Maintains hourly event counts in the `hours` table, counting late events separately.

    A late event is reclassified as on time if a later batch contains an on-time delivery of it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.late = EventLog(spark, f"{folder}/late", _LATE_PARTITION_PERIOD_S)
        self.hours = IncrementalTable(
            spark,
            f"{folder}/hours",
            HOURLY_COUNTS_SCHEMA,
            make_sum_combiner("hour_start"),
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        late_events = events.filter(~col("on_time"))
        new_on_time, new_late = run_concurrently(
            self.spark,
            lambda: self.timely.add(batch_id, events.filter("on_time")),
            lambda: self.late.add(
                batch_id,
                late_events.join(
                    self.timely.known(batch_id, late_events), EVENT_KEY, "anti"
                ),
            ),
        )
        changes = new_on_time.withColumn("late", lit(0)).unionByName(
            new_late.withColumn("late", lit(1))
        )
        changes = changes.unionByName(
            self.late.known(batch_id, new_on_time).withColumn("late", lit(-1))
        )
        on_time = col("late") == 0
        hourly_deltas = changes.groupBy(
            timestamp_seconds(time_bucket(HOUR_S) * HOUR_S).alias("hour_start")
        ).agg(
            count_if(on_time).alias("events"),
            F.sum(when(on_time, col("rating"))).alias("rating_sum"),
            count_if(on_time & is_like()).alias("high_events"),
            F.sum("late").alias("late_events"),
        )
        self.hours.commit(batch_id, hourly_deltas)

    def result(self) -> DataFrame:
        return self.hours.read().select(
            "hour_start", "events", "high_events", _mean_event_rating(), "late_events"
        )


class TrendingMovies(_EventJob):
    """Maintains the most-rated movies per 24-hour window, sliding every six hours.

    Each batch recomputes the windows that overlap the days of its new events. Counts never decrease, so the latest
    top movies outrank any rows previously stored for the same window.
    """

    def __init__(
        self, spark: SparkSession, folder: str, top_k: int = 10, min_events: int = 10
    ):
        super().__init__(spark, folder)
        self._places, self._min_events = top_k, min_events
        max_combiner = make_max_combiner("period_start", "movie_id")
        self._leaders = IncrementalTable(
            spark,
            f"{folder}/leaders",
            PERIOD_TOP_MOVIES_SCHEMA,
            lambda df: self._chart(max_combiner(df)),
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        days = self.timely.periods_of(
            self.timely.add(batch_id, events.filter("on_time"))
        )
        slides_per_day = DAY_S // _WINDOW_SLIDE_S
        window_starts = {
            day * slides_per_day + offset
            for day in days
            for offset in range(1 - slides_per_day, slides_per_day)
        }
        counts = (
            self.timely.read({day + offset for day in days for offset in (-1, 0, 1)})
            .groupBy(time_bucket(_WINDOW_SLIDE_S).alias("step"), "movie_id")
            .agg(count("*").alias("events"), F.sum("rating").alias("rating_sum"))
            .withColumn(
                "step", explode(sequence(col("step") - slides_per_day + 1, "step"))
            )
            .filter(col("step").isin(window_starts))
            .transform(make_sum_combiner("step", "movie_id"))
            .withColumn(
                "period_start", timestamp_seconds(col("step") * _WINDOW_SLIDE_S)
            )
        )
        self._leaders.commit(batch_id, self._chart(counts))

    def result(self) -> DataFrame:
        return self._chart(self._leaders.read()).select(
            "period_start", "place", "movie_id", "events", _mean_event_rating()
        )

    def _chart(self, counts: DataFrame) -> DataFrame:
        eligible = counts.filter(col("events") >= self._min_events)
        return top_k_per_group(
            eligible, ["period_start"], [desc("events"), "movie_id"], self._places
        )


class LiveSessions(_EventJob):
    """Maintains all user sessions, including open ones, in `sittings`; a delayed event can merge two sessions.

    Each batch sessionizes only its new events. Partial sessions are combined on read and when stored batches are merged.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_s: int = SESSION_GAP_S):
        super().__init__(spark, folder)
        self._gap_s = gap_s
        self.sittings = IncrementalTable(
            spark, f"{folder}/sittings", SESSION_TOTALS_SCHEMA, self._joined
        )

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        """Sessionize new events, pre-aggregating to limit skew: a user's events in a gap-sized bucket share a session."""
        buckets = self.timely.add(batch_id, events.filter("on_time")).groupBy(
            "user_id", time_bucket(self._gap_s + 1)
        )
        partial_sessions = buckets.agg(
            F.min("epoch_s").alias("start_epoch_s"),
            F.max("epoch_s").alias("end_epoch_s"),
            count("*").alias("events"),
            F.sum("rating").alias("rating_sum"),
        )
        self.sittings.commit(batch_id, self._joined(partial_sessions))

    def result(self) -> DataFrame:
        return self.sittings.read().select(
            "user_id", "start_epoch_s", "end_epoch_s", "events", _mean_event_rating()
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("start_epoch_s")
        max_previous_end = F.max("end_epoch_s").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = partial_sessions.withColumn(
            "opens", col("start_epoch_s") - max_previous_end > self._gap_s
        )
        sessionized = flagged.withColumn("sitting", count_if("opens").over(user_window))
        return sessionized.groupBy("user_id", "sitting").agg(
            F.min("start_epoch_s").alias("start_epoch_s"),
            F.max("end_epoch_s").alias("end_epoch_s"),
            *(F.sum(name).alias(name) for name in _EVENT_TOTAL_FIELDS),
        )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating stream events per hour, reporting those more than a day late separately."""
    return replay_rating_feed(
        HourlyActivity(spark, create_scratch_folder(spark, "hourly")), data_dir
    )


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rating stream's ten most-rated movies per 24-hour window, sliding every six hours."""
    return replay_rating_feed(
        TrendingMovies(spark, create_scratch_folder(spark, "trending")), data_dir
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the rating stream, including sessions that are still open when it ends."""
    return replay_rating_feed(
        LiveSessions(spark, create_scratch_folder(spark, "sessions")), data_dir
    )


EVENTS_SQL = f"""
rating_events AS (
    SELECT user_id, movie_id, rating, epoch_s, make_timestamp(epoch_s * 1000000) AS event_time,
           min(arrived_at) <= event_time + INTERVAL 24 HOUR AS on_time
    FROM rating_feed WHERE {VALID_RATING_SQL} AND {DATED_SQL} GROUP BY user_id, movie_id, rating, epoch_s
)"""

STREAM_HOURLY_ACTIVITY_SQL = f"""
WITH {EVENTS_SQL}
SELECT date_trunc('hour', event_time) AS hour_start, count(*) FILTER (on_time) AS events,
       count(*) FILTER (on_time AND rating >= 4.0) AS high_events, avg(rating) FILTER (on_time) AS mean_rating,
       count(*) FILTER (NOT on_time) AS late_events
FROM rating_events GROUP BY hour_start"""

STREAM_TRENDING_MOVIES_SQL = f"""
WITH {EVENTS_SQL},
counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, event_time) - to_hours(back) AS period_start, movie_id, count(*) AS n,
           avg(rating) AS mean_rating
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM rating_events WHERE on_time) GROUP BY ALL HAVING n >= 10
)
SELECT period_start, row_number() OVER (PARTITION BY period_start ORDER BY n DESC, movie_id)::INTEGER AS place,
       movie_id, n AS events, mean_rating
FROM counts QUALIFY place <= 10"""

STREAM_RATING_SESSIONS_SQL = f"""
WITH {EVENTS_SQL}, timed_ratings AS (FROM rating_events WHERE on_time)
SELECT user_id, start_epoch_s, end_epoch_s, votes AS events, mean_rating FROM ({SESSIONS_SQL})"""
