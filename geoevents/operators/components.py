"""Connected components for graphs whose node IDs sort by location, such as grid cells."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.workers import register_pickle_by_value
from geoevents.workspace import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that the edges (`a`, `b`) connect to another with its `component`'s minimum node ID.

    Edges are range-partitioned into bounded-size partitions, and each task computes its local
    components. Nodes shared between partitions link those components, forming a smaller graph that
    is solved recursively. Neighboring nodes mostly share a partition, so a few passes suffice for any
    path length, and neither a high-degree node nor a giant component ever has to fit in one task.
    """
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    distinct_edges, metrics = materialize_with_metrics(
        canonical_edges.where("a != b").distinct()
    )
    num_partitions = max(math.ceil(metrics["row_count"] / LINKS_PER_TASK), 1)
    node_type = distinct_edges.schema["a"].dataType.simpleString()
    local_components = materialize(
        distinct_edges.repartitionByRange(num_partitions, "a", "b").mapInPandas(
            _merge_partition_components, f"node {node_type}, component {node_type}"
        )
    )
    if num_partitions == 1:
        return local_components

    min_labels = materialize(
        local_components.groupBy("node").agg(F.min("component").alias("home"))
    )
    contracted_edges = local_components.join(min_labels, "node").selectExpr(
        "home AS a", "component AS b"
    )
    merged = connected_components(contracted_edges).withColumnRenamed("node", "home")
    return materialize(
        min_labels.join(merged, "home", "left").selectExpr(
            "node", "coalesce(component, home) AS component"
        )
    )


def with_components(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each row's node. An isolated node is its own component."""
    components = connected_components(edges).withColumnRenamed("node", node)
    return rows.join(components, node, "left").withColumn(
        "component", F.coalesce("component", node)
    )


def compute_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list and the minimum node ID in each one's component."""
    endpoints, nodes = pd.factorize(np.concatenate([a, b]), sort=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _merge_partition_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    if frames := list(batches):
        edges = pd.concat(frames)
        nodes, components = compute_local_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pd.DataFrame({"node": nodes, "component": components})
