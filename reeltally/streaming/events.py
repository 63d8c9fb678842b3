"""Event deduplication that is independent of delivery order.

An event is a distinct valid rating row with a valid timestamp, and may be delivered more than once. It is late
if none of its deliveries arrives within 24 hours of its event time. Lateness depends only on the data, so there
is no watermark and no row is ever dropped because of which batch it arrived in.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or
from pyspark.sql.types import LongType

from reeltally.functions.utc import (
    DAY_S,
    MICROS_PER_SECOND,
    delay_micros,
    has_valid_epoch,
    time_bucket,
)
from reeltally.functions.votes import is_valid_rating
from reeltally.sources.incremental import IncrementalTable
from reeltally.sources.schemas import RATINGS_SCHEMA, build_schema
from reeltally.sources.stored import StoredTable
from reeltally.workspace import materialize

LATE_AFTER_S = DAY_S
EVENT_KEY = RATINGS_SCHEMA.names


def deduplicate_events(batch_df: DataFrame) -> DataFrame:
    """Materialize a batch's distinct valid events, setting `on_time` if any of an event's deliveries was on time."""
    on_time = bool_or(delay_micros() <= LATE_AFTER_S * MICROS_PER_SECOND).alias(
        "on_time"
    )
    return materialize(
        batch_df.filter(is_valid_rating() & has_valid_epoch())
        .groupBy(*EVENT_KEY)
        .agg(on_time),
        "delivered-events",
    )


class EventLog:
    """Deduplicated events, partitioned by a `period` of `period_s` seconds. A batch reads only the partitions it needs."""

    def __init__(self, spark: SparkSession, path: str, period_s: int = DAY_S):
        self._period = time_bucket(period_s)
        table_factory = partial(StoredTable, partition_column="period")
        self._table = IncrementalTable(
            spark,
            path,
            build_schema(RATINGS_SCHEMA, period=LongType()),
            lambda df: df,
            table_factory,
        )

    def add(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Store and return the events not seen in an earlier batch. `events` must already be distinct."""
        new_events = events.join(self.known(batch_id, events), EVENT_KEY, "anti")
        return self._table.commit(
            batch_id, new_events.withColumn("period", self._period)
        )

    def known(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Return the subset of `events` stored before batch `batch_id`."""
        return self.read(self.periods_of(events), before=batch_id).join(
            events, EVENT_KEY, "semi"
        )

    def periods_of(self, events: DataFrame) -> list[int]:
        """Collect the distinct periods of `events`. The valid timestamp range bounds the size of the result."""
        return [
            period for (period,) in events.select(self._period).distinct().collect()
        ]

    def read(self, periods: Collection[int], before: int | None = None) -> DataFrame:
        periods_sql = ", ".join(map(str, periods)) or "NULL"
        return self._table.uncombined(before).filter(f"period IN ({periods_sql})")
