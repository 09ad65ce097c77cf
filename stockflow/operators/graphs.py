"""Graph algorithms as iterative joins. Each iteration is materialized to keep query plans small."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.changelog import union_all
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.session import materialize, scratch

# This many edges take 16 MB, which fits in any task's memory.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with its `component`: the lowest reachable node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node
    into its lowest-hash neighbour, leaving at most a constant fraction of the nodes. Long chains
    thus take O(log n) iterations, and high-degree nodes only go through aggregations and equi-joins.
    Once at most `max_edges_per_task` edges remain, a single task labels them. Nodes are integers.
    """
    with scratch(edges.sparkSession) as checkpoint:
        edges = checkpoint(
            edges.select(F.col("a").cast("long"), F.col("b").cast("long"))
        )
        merge_maps = []
        while edges.count() > max_edges_per_task:
            merge_map = checkpoint(
                _find_min_hash_neighbour(edges, seed=len(merge_maps))
            )
            merge_maps.append(merge_map)
            for endpoint in "ab":
                edges = edges.join(
                    merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint
                )
            endpoints = ("new_a", "new_b")
            contracted = edges.select(
                F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
            )
            edges = checkpoint(contracted.filter("a < b").distinct())

        labels = edges.coalesce(1).mapInArrow(
            _label_remaining_components, "node long, label long"
        )
        if not merge_maps:
            return materialize(labels.toDF("node", "component"))
        for merge_map in reversed(merge_maps):
            propagated = merge_map.join(
                labels.toDF("merged_into", "label"), "merged_into", "left"
            )
            labels = propagated.select(
                "node", F.coalesce("label", "merged_into").alias("label")
            )
        labels = checkpoint(labels)
        component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
        return materialize(
            labels.join(prepare_for_skew_join(component_ids), "label").select(
                "node", "component"
            )
        )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the lowest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        labelled = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch(list(labelled), names=["node", "label"])


def _find_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("nearby")
        )
        .groupBy("node")
        .agg(F.min_by("nearby", hash_node("nearby")).alias("merged_into"))
    )


def nearest_origins(
    origins: DataFrame, hub_edges: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    """Run a multi-source breadth-first search from `origins`, separately per `graph_keys` value.

    Nodes are connected through hubs: `hub_edges` contains `node`, `hub` and `is_sender`, and one
    hop goes from any sender of a hub to any of its receivers. Joining through the hub avoids
    enumerating those pairs. Returns each reachable `node` with its `hops` and its nearest `origin`,
    breaking ties by the lowest origin.
    """
    node_keys = [*graph_keys, "node"]
    hub_keys = [*graph_keys, "hub"]
    senders = hub_edges.filter("is_sender")
    receivers = hub_edges.filter("NOT is_sender")
    min_origin = F.min("origin").alias("origin")

    frontier = origins.select(*node_keys, F.col("node").alias("origin"))
    layers = []
    for hops in count():
        layers.append(frontier.withColumn("hops", F.lit(hops)))
        reached_hubs = (
            senders.join(frontier, node_keys).groupBy(hub_keys).agg(min_origin)
        )
        reached_nodes = (
            receivers.join(reached_hubs, hub_keys).groupBy(node_keys).agg(min_origin)
        )
        frontier = materialize(
            reached_nodes.join(union_all(layers), node_keys, "left_anti")
        )
        if frontier.isEmpty():
            return union_all(layers)
