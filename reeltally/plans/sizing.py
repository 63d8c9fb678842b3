"""Dividing a job over the votes into tasks of a fixed size, so that more votes make more tasks and not larger ones.

A vote takes about 8 bytes in Parquet, and 100 or more in a hash table or a sort, once for each of its genres. Spark's
usual task sizes are meant for wider rows, and would let a task take gigabytes.
"""

import math
import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import (
    SHUFFLE_PARTITIONS_SETTING,
    changed_settings,
    get_shuffle_partitions,
)
from reeltally.sources.filesystem import StoragePath
from reeltally.sources.silver import Silver
from reeltally.workspace import materialize_with_cleanup

BYTES_PER_TASK = 8 << 20

# Shuffled votes take about this many times their size in Parquet.
_SHUFFLED_SIZE_FACTOR = 2
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
# Spark adds a task under this size to its neighbour, however large that gets, so it must stay well below a full task.
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def limit_task_size(spark: SparkSession, data_dir: str) -> AbstractContextManager[None]:
    """Within the block, tasks read about `BYTES_PER_TASK` at most, however large the ratings in `data_dir` are.

    A session that divides its work more finely already keeps its sizes.
    """
    silver = Silver(spark, data_dir)
    ratings = StoragePath(
        spark,
        silver.votes_table.path if silver.exists() else f"{data_dir}/ratings.parquet",
    )
    tables = (
        [ratings]
        if ratings.exists()
        else [StoragePath(spark, location) for location in ratings.matches()]
    )
    partitions = math.ceil(
        _SHUFFLED_SIZE_FACTOR * sum(table.size() for table in tables) / BYTES_PER_TASK
    )
    return changed_settings(
        spark,
        {
            **{
                name: str(min(_parse_size_bytes(spark.conf.get(name)), BYTES_PER_TASK))
                for name in _TASK_SIZE_SETTINGS
            },
            _MIN_PARTITION_SIZE_SETTING: str(
                min(
                    _parse_size_bytes(spark.conf.get(_MIN_PARTITION_SIZE_SETTING)),
                    BYTES_PER_TASK // 8,
                )
            ),
            SHUFFLE_PARTITIONS_SETTING: str(
                max(get_shuffle_partitions(spark), partitions)
            ),
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        },
    )


def in_bounded_tasks(
    job: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    """Make `job` run under `bounded_tasks`. Its result is stored, as a lazy one would be computed after the block."""

    @wraps(job)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        with limit_task_size(spark, data_dir):
            return materialize_with_cleanup(
                spark, lambda: job(spark, data_dir), job.__name__
            )

    return run


def _parse_size_bytes(size: str) -> int:
    """The value of a size setting such as "64MB"."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)
