"""Streaming ingestion of ratings: CSV files into Parquet, and the feed into a table of current votes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType

from reeltally.functions.votes import (
    is_valid_rating,
    mean_rating,
    rating_rejection_reason,
)
from reeltally.operators.cleaning import clean_votes
from reeltally.operators.totals import add_totals, aggregate_votes
from reeltally.plans.bronze import DATA_LINE_SQL, LINE_FIELDS_SQL
from reeltally.plans.inputs import CLEAN_FEED_SQL, VALID_RATING_SQL
from reeltally.sources.batch_log import BatchLog
from reeltally.sources.csv_files import stream_csv
from reeltally.sources.incremental import IncrementalTable
from reeltally.sources.line_archive import (
    LINE_END,
    RATINGS_HEADER,
    restore_csv_files,
    with_archived_file_name,
)
from reeltally.sources.schemas import (
    RATINGS_SCHEMA,
    SILVER_RATINGS_SCHEMA,
    build_schema,
)
from reeltally.sources.stored import StoredTable
from reeltally.sources.tables import read_raw
from reeltally.streaming.job import StreamJob
from reeltally.streaming.replay import replay_rating_feed
from reeltally.workspace import create_scratch_folder

INGESTED_RATINGS_SCHEMA = build_schema(RATINGS_SCHEMA, file_path=StringType())


class CsvIngest(StreamJob):
    """Appends valid rows from `stream_csv` to the `valid` table and invalid rows to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.valid = BatchLog(spark, f"{folder}/valid", INGESTED_RATINGS_SCHEMA)
        self.quarantine = BatchLog(
            spark,
            f"{folder}/quarantine",
            build_schema(INGESTED_RATINGS_SCHEMA, reason=StringType()),
        )

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        return ratings.writeStream.foreachBatch(self.process_batch)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            self.valid.append(batch_id, batch_df.filter(is_valid_rating()))
            self.quarantine.append(
                batch_id,
                batch_df.filter(~is_valid_rating()).withColumn(
                    "reason", rating_rejection_reason()
                ),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return _aggregate_ingest_stats(self.file_totals(), "file_path")

    def file_totals(self) -> DataFrame:
        """Return the totals of the stored valid rows and the `rejected_rows` count for each `file_path`."""
        rejected_counts = (
            self.quarantine.read()
            .groupBy("file_path")
            .agg(count("*").alias("rejected_rows"))
        )
        return (
            aggregate_votes(self.valid.read(), "file_path")
            .join(rejected_counts, "file_path", "full")
            .fillna(0)
        )


def _aggregate_ingest_stats(file_totals: DataFrame, key: str) -> DataFrame:
    return add_totals(file_totals, key, rejected_rows=F.sum("rejected_rows")).select(
        key,
        col("votes").alias("valid_rows"),
        "rejected_rows",
        mean_rating().alias("mean_rating"),
    )


class LiveRatings(StreamJob):
    """Upserts rating rows into the Silver table `votes`.

    Precedence among rows for the same user and movie depends only on their values, so upserts neither read nor rewrite
    the table, and late data is always accepted. Superseded rows are hidden immediately and dropped at compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        table_factory = partial(StoredTable, partition_column="rating")
        self.votes = IncrementalTable(
            spark, f"{folder}/votes", SILVER_RATINGS_SCHEMA, clean_votes, table_factory
        )

    def writer(self, ratings: DataFrame) -> DataStreamWriter:
        return ratings.writeStream.foreachBatch(self.process_batch)

    def process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.votes.commit(batch_id, clean_votes(batch_df))

    def result(self) -> DataFrame:
        return self.votes.read()


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first archived rating file, stop, resume with the rest, and return per-file ingestion statistics."""
    job = CsvIngest(spark, create_scratch_folder(spark, "ingest"))
    landing_dir = create_scratch_folder(spark, "landing")
    lines = read_raw(spark, data_dir, "rating_lines")
    in_first_file = col("file_name") == lines.agg(F.min("file_name")).first()[0]
    for delivery, file_filter in enumerate([in_first_file, ~in_first_file]):
        restore_csv_files(
            lines.filter(file_filter),
            f"{landing_dir}/{delivery}",
            RATINGS_HEADER,
            by_file=True,
        )
        job.catch_up(stream_csv(spark, landing_dir, RATINGS_SCHEMA, lineSep=LINE_END))
    return _aggregate_ingest_stats(
        with_archived_file_name(job.file_totals(), lines), "file_name"
    )


def stream_silver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating stream into a Silver table of current votes, then compact and return the table."""
    job = LiveRatings(spark, create_scratch_folder(spark, "live-votes"))
    replay_rating_feed(job, data_dir)
    job.votes.compact()
    return job.result()


STREAM_CSV_INGEST_SQL = f"""
WITH parsed AS (
    SELECT file_name, wholes[1] AS user_id, wholes[2] AS movie_id, decimals[3] AS rating
    FROM (SELECT file_name, {LINE_FIELDS_SQL} FROM rating_lines WHERE {DATA_LINE_SQL})
)
SELECT file_name, count(*) FILTER ({VALID_RATING_SQL}) AS valid_rows, count(*) - valid_rows AS rejected_rows,
       avg(rating) FILTER ({VALID_RATING_SQL}) AS mean_rating
FROM parsed GROUP BY file_name"""

STREAM_SILVER_RATINGS_SQL = f"{CLEAN_FEED_SQL} SELECT * FROM votes"
