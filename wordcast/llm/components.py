"""Connected components of an edge list, computed by iterative graph contraction.

In each round, every task finds the local components of bounded batches of edges and labels each
with its minimum node id. Local components that share a node are connected in the next, smaller
graph. Edges are never grouped by node, so large components and high-degree nodes stay distributed
across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, monotonically_increasing_id, xxhash64

from wordcast.llm.batches import Columns, map_batches
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize, release

EDGES_PER_TASK = 500_000


def new_node_ids() -> Column:
    """Generate unique ids, randomly ordered for fast convergence. Materialize them before use."""
    return xxhash64(monotonically_increasing_id())


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node connected to each node 0 to `n_nodes - 1` by the edges `src, dst`."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node, component` for the edges `a, b`, labeling components by their minimum node."""
    labels_by_round = []
    edges = materialize(input_edges.select("a", "b"))
    n_edges = edges.count()
    while n_edges or not labels_by_round:
        coalesced_edges = edges.coalesce(n_edges // edges_per_task + 1)
        local_labels = materialize(
            map_batches(
                coalesced_edges,
                "node long, part long",
                partial(_contract_edges, edges_per_task),
            )
        )
        labels = materialize(
            local_labels.groupBy("node").agg(F.min("part").alias("component"))
        )
        labels_by_round.append(labels)
        release(edges)
        n_edges = 0
        if local_labels.count() > labels.count():
            conflicts = skew_safe_join(local_labels, labels, ["node"]).where(
                "part != component"
            )
            edges = materialize(
                conflicts.selectExpr("part AS a", "component AS b").distinct()
            )
            n_edges = edges.count()
        release(local_labels)

    components = labels_by_round.pop()
    for labels in reversed(labels_by_round):
        next_labels = components
        joined = skew_safe_join(
            labels, next_labels.toDF("part", "merged"), {"component": "part"}, "left"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(merged, component) AS component")
        )
        release(labels, next_labels)
    return components


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column by joining on `node`. An isolated node is its own component."""
    labeled = skew_safe_join(nodes, connected_components(edges), ["node"], "left")
    return labeled.withColumn("component", coalesce("component", "node"))


def with_component_min(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Replace `value_col` in each row of `nodes` with its minimum over the node's component."""
    values = nodes.select("node", value_col)
    labeled = materialize(skew_safe_join(connected_components(edges), values, ["node"]))
    min_by_component = labeled.groupBy("component").agg(F.min(value_col).alias("least"))
    min_by_node = skew_safe_join(labeled, min_by_component, ["component"]).select(
        "node", "least"
    )
    joined = skew_safe_join(nodes, min_by_node, ["node"], "left")
    return joined.withColumn(value_col, coalesce("least", value_col)).drop("least")


def _contract_edges(limit: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        edges = np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], axis=1)
        for start in range(0, len(edges), limit):
            buffer.append(edges[start : start + limit])
            if sum(map(len, buffer)) >= limit:
                yield _parts(np.concatenate(buffer))
                buffer = []
    if buffer:
        yield _parts(np.concatenate(buffer))


def _parts(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    return nodes, nodes[find_local_roots(len(nodes), endpoints[0::2], endpoints[1::2])]
