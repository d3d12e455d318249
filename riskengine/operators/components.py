"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.executors import ship_package
from riskengine.operators.joins import join_dimension
from riskengine.sources.scratch import ScratchScope, materialize, materialize_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with its `component`, a member's ID.

    Each pass maps every node to the lowest-hash node among itself and its neighbours. The graph
    shrinks by a constant factor per pass, so even a long chain takes few passes, and a high-degree
    node's neighbours are only aggregated, never collected or cross joined. Once the contracted graph
    has at most `edges_per_task` edges, a single task runs the remaining passes in memory.
    """
    with ScratchScope(edges.sparkSession) as scope:
        levels = []
        for seed in count():
            levels.append(materialize(_select_leaders(edges, seed)))
            edges = _relabel_nodes(edges, "src", levels[-1], spread_by="dst")
            edges = _relabel_nodes(edges, "dst", levels[-1], spread_by="src")
            edges, edge_count = materialize_with_count(
                edges.filter("src != dst").distinct()
            )
            if edge_count <= edges_per_task:
                break
        if edge_count:
            levels.append(_resolve_final_leaders(edges))
        # Resolve labels from the smallest level up, so the largest level is joined only once.
        labels = levels.pop()
        while levels:
            labels = _relabel_nodes(levels.pop(), "leader", labels, spread_by="node")
        return scope.keep(labels.toDF("node", "component"))


def local_connected_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for an in-memory graph with IDs 0, 1, ..."""
    parent = np.arange(node_count)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_candidate(endpoint_col: str):
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint_col).alias("hash"),
            F.col(endpoint_col).alias("node"),
        )

    return (
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            F.least(build_candidate("src"), build_candidate("dst")).alias("winner"),
        )
        .groupBy("node")
        .agg(F.min("winner")["node"].alias("leader"))
    )


def _resolve_final_leaders(edges: DataFrame) -> DataFrame:
    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        src, dst = pa.Table.from_batches(list(batches)).columns
        endpoints = pa.concat_arrays(src.chunks + dst.chunks).dictionary_encode()
        nodes = endpoints.dictionary
        roots = local_connected_components(
            len(nodes), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "leader": nodes.take(roots)})

    ship_package(edges.sparkSession)
    node_type = edges.schema["src"].dataType.simpleString()
    return (
        edges.select("src", "dst")
        .coalesce(1)
        .mapInArrow(resolve_partition, f"node {node_type}, leader {node_type}")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, leaders: DataFrame, spread_by: str
) -> DataFrame:
    joined_df = join_dimension(
        df, leaders.toDF(node_col, "_new"), [node_col], [spread_by]
    )
    return joined_df.withColumn(node_col, F.coalesce("_new", node_col)).select(
        df.columns
    )
