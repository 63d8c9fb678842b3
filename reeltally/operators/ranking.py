"""Ranking and row numbering without sorting a large table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from reeltally.functions.positions import row_in_partition
from reeltally.workspace import materialize

SortOrder = Sequence[Column | str]


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def score_desc(score_col: str) -> Column:
    """Return a descending sort key for a score, rounded to nine decimals so floating-point error does not break ties.

    Avoids Spark's `round`, which converts every double to a string first.
    """
    return floor(col(score_col) * 1e9 + 0.5).desc()


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `output_col`.

    The filter directly follows the window, so Spark limits each group to `k` rows per task before the
    shuffle. Large groups therefore cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def top_k_overall(
    df: DataFrame, order: SortOrder, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the first `k` rows, numbered from 1 in `output_col`. Only these go through the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order)))
    )


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> NumberedRows:
    """Assign consecutive row numbers starting at 1, in parallel.

    Each task sorts and numbers one range partition, offset by the row counts of the preceding partitions.
    Range boundaries are sampled, so the partitions are materialized before they are counted. Tied rows may
    be split across ranges by their source partition id.
    """
    partitioned = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            row_in_partition().alias("_row"),
        )
    )
    partitioned = materialize(partitioned, "ranges")
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=1,
        )
    )
    row_number = lit(offsets)[col("_range")] + col("_row")
    return NumberedRows(
        partitioned.select(*df.columns, row_number.alias(output_col)),
        sum(sizes.values()),
    )


def number_rows_per_group(
    df: DataFrame, key: str, order: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, for groups that are too large for a single task."""
    numbered = number_rows(df, [key, *order], output_col).rows
    offsets = materialize(
        numbered.groupBy(key).agg(F.min(output_col).alias("_start")), "group-starts"
    )
    return (
        numbered.join(offsets, key)
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )
