"""Split a recorded feed into deliveries (batches by arrival time) for replay through incremental jobs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_seconds

from reeltally.functions.utc import arrival_timestamp


def assign_delivery_number(num_batches: int, *feeds: DataFrame) -> Column:
    """Return a zero-based batch number that splits `feeds` by arrival time into `num_batches` of similar size.

    Rows with the same arrival timestamp are assigned to the same batch.
    """
    arrival_s = unix_seconds(arrival_timestamp())
    arrivals = reduce(
        DataFrame.union, (feed.select(arrival_s.alias("second")) for feed in feeds)
    )
    bounds = (
        arrivals.agg(
            percentile_approx(
                "second", [i / num_batches for i in range(num_batches)], 100
            )
        ).first()[0]
        or []
    )
    return sum(((arrival_s > bound).cast("int") for bound in bounds[1:]), lit(0))


def split_into_deliveries(feed: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split `feed` into `num_batches` DataFrames, in arrival order."""
    batch_no = assign_delivery_number(num_batches, feed)
    return [feed.filter(batch_no == i) for i in range(num_batches)]
