"""Detection of heavy (skewed) keys, partition sizing and skew-tolerant joins."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, desc, greatest, xxhash64

from reeltally.session import get_shuffle_partitions
from reeltally.workspace import materialize

HEAVY_KEY_ROWS_SETTING = "spark.reeltally.heavyKeyMinRows"
DEFAULT_HEAVY_KEY_ROWS = 50_000

# Enough samples to estimate the row count of the smallest heavy key to within about 10%.
_SAMPLED_ROWS_PER_HEAVY_KEY = 500


@dataclass(frozen=True)
class HeavyKeys:
    """Hashes of the skewed keys: those with more than `task_rows` rows, the target row count per task."""

    columns: Sequence[str]
    hashes: Sequence[int]
    task_rows: int

    def contains_row(self) -> Column:
        return xxhash64(*self.columns).isin(*self.hashes)


def get_rows_per_task(spark: SparkSession, row_count: int) -> int:
    """Return the rows per task for an evenly distributed table, with the heavy key threshold as a lower bound."""
    min_rows = int(spark.conf.get(HEAVY_KEY_ROWS_SETTING, str(DEFAULT_HEAVY_KEY_ROWS)))
    return max(min_rows, row_count // get_shuffle_partitions(spark))


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Choose a partition count for a stage AQE cannot coalesce: the shuffle setting, or fewer for small inputs."""
    required_partitions = math.ceil(row_count / get_rows_per_task(spark, row_count))
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, required_partitions),
    )


def choose_coarse_partition_count(
    spark: SparkSession, row_count: int, max_rows: int
) -> int:
    """Choose the fewest partitions that keep the cores busy and hold at most `max_rows` rows each.

    Intended for stages whose shuffle volume grows with the partition count.
    """
    parallelism = max(
        1,
        min(
            spark.sparkContext.defaultParallelism,
            row_count // get_rows_per_task(spark, 0),
        ),
    )
    return parallelism * max(1, math.ceil(row_count / max_rows / parallelism))


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], unique: Sequence[str] = ()
) -> HeavyKeys:
    """Estimate which keys are heavy from a sample. Their number cannot exceed the shuffle partition count.

    The estimate only affects partitioning, never results. If `unique` lists columns that form a unique key, sampling
    uses a hash filter, which Spark pushes down to the scan, ahead of any deduplication by those columns.
    """
    spark = df.sparkSession
    sample_interval = max(1, get_rows_per_task(spark, 0) // _SAMPLED_ROWS_PER_HEAVY_KEY)
    sample = (
        df.filter(xxhash64(*unique) % sample_interval == 0)
        if unique
        else df.sample(1 / sample_interval, seed=0)
    )
    key_sizes = (
        sample.select(xxhash64(*keys).alias("hash"))
        .rollup("hash")
        .agg((count("*") * sample_interval).alias("size"))
    )
    top_sizes = dict(
        key_sizes.orderBy(desc("size"), "hash")
        .limit(get_shuffle_partitions(spark) + 1)
        .collect()
    )
    task_rows = get_rows_per_task(spark, top_sizes.pop(None, 0))
    return HeavyKeys(
        keys,
        [key_hash for key_hash, size in top_sizes.items() if size > task_rows],
        task_rows,
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `facts` to a `dimension` with few rows per key.

    Spark broadcasts the dimension only if it is under the session's broadcast threshold. Otherwise it shuffles,
    and adaptive query execution (AQE) splits skewed partitions across tasks. That requires both sides to come
    directly from a shuffle, which is not the case for a dimension just grouped by the join key. Wrapping the key
    in a no-op expression forces a separate shuffle on that side.
    """
    return facts.join(
        dimension.withColumns({key: greatest(key, key) for key in keys}),
        list(keys),
        how,
    )


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add named per-group aggregates to the materialized `df`, even if one group is nearly the whole table.

    A window would process each group in a single task. Instead, the aggregates are materialized and joined back,
    so the planner knows their size and can broadcast them when small, avoiding a shuffle of `df`.
    """
    group_aggs = df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_dimension(df, materialize(group_aggs, "group-figures"), [key]).select(
        *df.columns, *aggregates
    )
