"""Connected components and label propagation on edge tables with the columns `node` and `other`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    mode,
    size,
    xxhash64,
)

from reeltally.operators.skew import join_dimension
from reeltally.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a component `label` to `nodes`, shared by two nodes if and only if a path of `edges` connects them.

    Each step contracts the graph by merging every node into the lowest-ordered node of its neighbourhood,
    itself included. After the first step, nodes are ordered by a per-step hash. This removes a constant
    fraction of the nodes on average, so even a long path takes a logarithmic number of steps.
    """
    merge_maps: list[DataFrame] = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        merge_map = _find_merge_targets(edges, step=len(merge_maps))
        merge_maps.append(merge_map)
        for endpoint in ("node", "other"):
            edges = (
                join_dimension(edges, merge_map.toDF(endpoint, "label"), [endpoint])
                .withColumn(endpoint, col("label"))
                .drop("label")
            )
        edges = _simplify_edges(edges)

    labels = nodes.withColumn("label", col("node"))
    while len(merge_maps) > 1:
        last_map = merge_maps.pop()
        merge_maps.append(
            materialize(_relabel_nodes(merge_maps.pop(), last_map), "merges")
        )
    return _relabel_nodes(labels, merge_maps[0]) if merge_maps else labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    canonical_edges = edges.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return materialize(
        canonical_edges.filter(col("node") != col("other")).distinct(), "edges"
    )


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    endpoints = edges.select(
        explode(array("node", "other")).alias("end"),
        array("node", "other").alias("ends"),
    )
    neighbourhoods = endpoints.select(
        col("end").alias("node"), explode("ends").alias("member")
    )
    sort_key = xxhash64("member", lit(step)) if step else col("member")
    return materialize(
        neighbourhoods.groupBy("node").agg(min_by("member", sort_key).alias("label")),
        "merges",
    )


def _relabel_nodes(labels: DataFrame, merge_map: DataFrame) -> DataFrame:
    joined = join_dimension(labels, merge_map.toDF("label", "next"), ["label"], "left")
    return joined.withColumn("label", coalesce("next", "label")).select(*labels.columns)


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Repeatedly assign each node the most frequent label among itself and its neighbours (smallest on ties).

    `edges` must contain both directions and only a few edges per node. The result has `node`, `degree` and `label`.
    Adjacency lists are rebuilt from the message senders, so each iteration needs one shuffle and no join.
    """
    state = edges.groupBy("node").agg(collect_list("other").alias("others"))
    state = state.select(
        "node",
        array_append("others", col("node")).alias("circle"),
        col("node").alias("label"),
    )
    for iteration in range(1, iterations + 1):
        state = (
            state.select(
                col("node").alias("sender"), "label", explode("circle").alias("node")
            )
            .repartition("node")
            .groupBy("node")
            .agg(
                collect_list("sender").alias("circle"),
                mode("label", deterministic=True).alias("label"),
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = materialize(state, "labels")
    return state.select(
        "node", (size("circle") - 1).cast("long").alias("degree"), "label"
    )
