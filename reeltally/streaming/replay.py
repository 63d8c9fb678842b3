"""Helpers for replaying recorded feeds through a streaming job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from reeltally.operators.skew import choose_partition_count
from reeltally.session import SHUFFLE_PARTITIONS_SETTING, changed_settings
from reeltally.sources.deliveries import assign_delivery_number
from reeltally.sources.filesystem import StoragePath
from reeltally.sources.sinks import write_partitioned_without_shuffle
from reeltally.sources.tables import read_raw, stream_parquet
from reeltally.streaming.job import StreamJob
from reeltally.workspace import create_scratch_folder


def replay(
    job: StreamJob, feeds: Sequence[DataFrame], deliveries: int = 3
) -> DataFrame:
    """Replay `feeds` as files in `arrived_at` order, one delivery at a time, and return the job's result.

    The job stops after each delivery and resumes from its checkpoint for the next, as a scheduled job does.
    """
    spark = job.spark
    delivery_number = assign_delivery_number(deliveries, *feeds)
    folders = [create_scratch_folder(spark, "replay") for _ in feeds]
    streams = []
    for feed, folder in zip(feeds, folders):
        write_partitioned_without_shuffle(
            feed.withColumn("delivery", delivery_number),
            f"{folder}/waiting",
            "delivery",
        )
        StoragePath(spark, f"{folder}/landed").make_folder()
        streams.append(stream_parquet(spark, f"{folder}/landed", feed.schema))

    state_partitions = choose_partition_count(
        spark, sum(feed.count() for feed in feeds)
    )
    for delivery in range(deliveries):
        for folder in folders:
            staging_path = StoragePath(spark, f"{folder}/waiting/delivery={delivery}")
            if staging_path.exists():
                staging_path.rename(f"{folder}/landed/{delivery}")
        with changed_settings(
            spark, {SHUFFLE_PARTITIONS_SETTING: str(state_partitions)}
        ):
            query = job.start(*streams)
        query.awaitTermination()
    return job.result()


def replay_rating_feed(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the raw table `rating_feed` through `job`."""
    return replay(job, [read_raw(job.spark, data_dir, "rating_feed")])
