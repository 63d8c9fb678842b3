"""Where a row lies in the task that holds it."""

from pyspark.sql import Column
from pyspark.sql.functions import monotonically_increasing_id


def row_in_partition() -> Column:
    """A row's number within its partition, from 0: the lower 33 bits of `monotonically_increasing_id`."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
