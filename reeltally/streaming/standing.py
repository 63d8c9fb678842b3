"""Keyed-state lookup of the votes a batch may replace, at a cost independent of history size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    current_timestamp,
    greatest,
    struct,
    when,
)

from reeltally.functions.votes import (
    VOTE_KEY,
    is_valid_rating,
    vote_precedence,
    extract_rating,
)
from reeltally.sources.schemas import RATINGS_SCHEMA
from reeltally.workspace import ship_library

_DEDUP_SORT_KEYS = [
    *((key, "ascending") for key in VOTE_KEY),
    ("epoch_s", "descending"),
    ("rating", "ascending"),
]


def track_rating_updates(ratings: DataFrame) -> DataFrame:
    """Emit the new and previous vote for each (user, movie) key with a valid row in a batch of raw `ratings`.

    Use with the update output mode. The output has the rating columns plus `old_rating` and `old_epoch_s`, which are
    null for a new key. A vote can be updated at any time, so no watermark can evict its state. State is stored in
    RocksDB, where a batch reads only its own keys. It holds each key's highest-precedence candidates from every batch,
    tagged with the batch timestamp, which stays the same when a batch is retried.
    """
    ship_library(ratings.sparkSession)
    candidates = (
        ratings.filter(is_valid_rating())
        .select(*RATINGS_SCHEMA.names)
        .mapInArrow(_deduplicate_arrow_batches, RATINGS_SCHEMA)
    )
    timestamped = candidates.withColumns(
        {"offer": vote_precedence(), "batch": current_timestamp()}
    )
    state = timestamped.groupBy(*VOTE_KEY).agg(
        collect_set(struct("offer", "batch")).alias("offers")
    )
    new_vote = array_max("offers")["offer"]
    old_vote = array_max(
        F.filter("offers", lambda x: x["batch"] != current_timestamp())
    )["offer"]
    return _select_new_and_old_ratings(state, new_vote, old_vote)


def reconcile_with_snapshot(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Adjust a batch from `track_rating_updates` as if the stream had started with the cleaned votes in `snapshot`.

    This keeps the snapshot out of the streaming state, which a job must reload on every restart.
    """
    joined = updates.join(
        snapshot.select(*VOTE_KEY, vote_precedence().alias("stocked")), VOTE_KEY, "left"
    )
    old_stream_vote = when(
        col("old_rating").isNotNull(), vote_precedence("old_rating", "old_epoch_s")
    )
    return _select_new_and_old_ratings(
        joined,
        greatest(vote_precedence(), "stocked"),
        greatest(old_stream_vote, "stocked"),
    )


def _select_new_and_old_ratings(
    df: DataFrame, new_vote: Column, old_vote: Column
) -> DataFrame:
    votes = df.select(
        *VOTE_KEY,
        extract_rating(new_vote),
        new_vote["epoch_s"],
        extract_rating(old_vote),
        old_vote["epoch_s"]
    )
    return votes.toDF(*RATINGS_SCHEMA.names, "old_rating", "old_epoch_s")


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the highest-precedence row per key in each Arrow batch, to limit state growth during bursts of updates.

    This avoids `groupBy` because the streaming query cannot chain two aggregations.
    """
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by(_DEDUP_SORT_KEYS)
        user_ids, movie_ids = (sorted_batch[key].to_numpy() for key in VOTE_KEY)
        yield sorted_batch.filter(
            np.append(
                True,
                (user_ids[1:] != user_ids[:-1]) | (movie_ids[1:] != movie_ids[:-1]),
            )
        )
