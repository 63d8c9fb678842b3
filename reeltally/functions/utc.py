"""UTC date and time expressions for `epoch_s` and `arrived_at`, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
    year,
)

HOUR_S = 3_600
DAY_S = 24 * HOUR_S
MICROS_PER_SECOND = 1_000_000

# The supported range: the first second of year 1 through the last second of year 9999.
FIRST_EPOCH_S = -62_135_596_800
LAST_EPOCH_S = 253_402_300_799


def has_valid_epoch() -> Column:
    """Check that `epoch_s` is in the supported range. Timestamps given in milliseconds fall outside it."""
    return col("epoch_s").between(FIRST_EPOCH_S, LAST_EPOCH_S)


def vote_timestamp() -> Column:
    """Convert `epoch_s` to a timestamp, or null if it is out of range."""
    return when(has_valid_epoch(), timestamp_seconds("epoch_s"))


def vote_date() -> Column:
    """Convert `epoch_s` to a UTC date, or null if it is out of range."""
    return when(
        has_valid_epoch(),
        date_from_unix_date(floor(col("epoch_s") / DAY_S).cast("int")),
    )


def vote_month() -> Column:
    """Truncate `vote_date` to the first day of the month."""
    return trunc(vote_date(), "month")


def calendar_months_between(start_date: Column, end_date: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def time_bucket(bucket_seconds: int) -> Column:
    """Return the bucket index `floor(epoch_s / bucket_seconds)`, exact for every 64-bit value."""
    truncated_quotient = call_function("div", col("epoch_s"), lit(bucket_seconds))
    return truncated_quotient - (col("epoch_s") % bucket_seconds < 0).cast("long")


def arrival_timestamp() -> Column:
    """Convert `arrived_at`, a timezone-naive UTC value, to a timestamp."""
    since_epoch = col("arrived_at") - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(18, 6)"))


def delay_micros() -> Column:
    """Return the delay from event time to arrival in microseconds, or null if `epoch_s` is out of range."""
    return unix_micros(arrival_timestamp()) - unix_micros(vote_timestamp())
