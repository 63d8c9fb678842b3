"""Base class for streaming jobs, providing a folder for checkpoints and results, and two trigger modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reeltally.session import default_settings

# RocksDB keeps state on disk rather than on the heap, and changelog checkpointing uploads only what changed.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A source-agnostic streaming job that resumes from its checkpoint when restarted with the same `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every`, such as "5 minutes", or with `availableNow` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
        )
        with default_settings(self.spark, STREAMING_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(*streams).awaitTermination()
