"""Iterative message passing on the bipartite graph of users and films, with votes as edges."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, when

from reeltally.functions.votes import VOTE_KEY
from reeltally.operators.skew import find_heavy_keys, choose_coarse_partition_count
from reeltally.session import SHUFFLE_PARTITIONS_SETTING, changed_settings
from reeltally.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 5
_SHARDS_PER_PARTITION = 4
_MAX_LINKS_PER_PARTITION = 10_000_000


@dataclass(frozen=True)
class _PartitionedEdges:
    """Cached edges, partitioned and sorted by the keys used to join node values to them."""

    links: DataFrame
    join_keys: list[str]
    target: str
    shards_of_value: Column | None

    def send(self, node_values: DataFrame, update_expr: Column) -> DataFrame:
        if self.shards_of_value is not None:
            node_values = node_values.withColumn("shard", explode(self.shards_of_value))
        return (
            self.links.join(node_values.hint("merge"), self.join_keys)
            .groupBy(self.target)
            .agg(update_expr.alias("value"))
        )


def run_alternating_updates(
    links: DataFrame,
    film_values: DataFrame,
    user_update: Column,
    film_update: Column,
    iterations: int,
) -> DataFrame:
    """Run `iterations` rounds that update each user from their films, then each film from its users.

    `links` is a materialized edge table with `user_id` and `movie_id`; `film_values` and the result have `movie_id`
    and `value`. Each update is an aggregate over a node's edges, where `value` is the neighbour's value.

    Edges are shuffled once per direction. After that only values are shuffled, following map-side aggregation.
    Each partition emits one row per target node, so a few large partitions are used to limit shuffle volume.
    """
    spark = links.sparkSession
    partitions = choose_coarse_partition_count(
        spark, links.count(), _MAX_LINKS_PER_PARTITION
    )
    with (
        changed_settings(spark, {SHUFFLE_PARTITIONS_SETTING: str(partitions)}),
        _partition_edges(links, "movie_id", "user_id", partitions) as to_users,
        _partition_edges(links, "user_id", "movie_id", partitions) as to_films,
    ):
        for iteration in range(1, iterations + 1):
            film_values = to_films.send(
                to_users.send(film_values, user_update), film_update
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                film_values = materialize(film_values, "film-values")
    return film_values


@contextmanager
def _partition_edges(
    links: DataFrame, source: str, target: str, partitions: int
) -> Iterator[_PartitionedEdges]:
    """Partition edges by `source`. A skewed node's edges are salted, and its value is replicated to every shard."""
    heavy_keys = find_heavy_keys(links, [source], VOTE_KEY)
    join_keys, shard_ids = [source], None
    if heavy_keys.hashes:
        shard_count = when(
            heavy_keys.contains_row(), partitions * _SHARDS_PER_PARTITION
        ).otherwise(1)
        links = links.withColumn("shard", pmod(F.hash(target), shard_count))
        join_keys = [source, "shard"]
        shard_ids = sequence(lit(0), shard_count - 1)
    cached_edges = (
        links.repartition(partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield _PartitionedEdges(cached_edges, join_keys, target, shard_ids)
    finally:
        cached_edges.unpersist()
