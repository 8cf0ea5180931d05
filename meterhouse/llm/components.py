"""Distributed and task-local connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from meterhouse.llm.groups import (
    aggregate_salted_groups,
    join_aggregates,
    store,
    with_salt,
)

EDGE_SCHEMA = "left bigint, right bigint"


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a forest (fewer edges than nodes) with the same connected components."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[roots[non_root_mask]], nodes[non_root_mask]


def _materialize_oriented_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    return store(oriented_edges.where("high <> low").distinct(), "links")


def _with_parent(
    edges: DataFrame, parents: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    renamed_parents = parents.withColumnsRenamed(
        {"node": join_key, "parent": f"{join_key}_parent"}
    )
    return join_aggregates(
        with_salt(edges, salt_col), renamed_parents, [join_key], "left"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the `left`-`right` edges with `component`, its smallest reachable node.

    The smallest node of each component has no row. In each iteration a node takes its smallest
    neighbour as its parent; edges to parents are shortcut to grandparents and all other edges are
    redirected to the parents, until only star graphs remain (Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components"). The edge count never grows, long paths halve in
    each iteration, and salting spreads the neighbours of a high-degree node across all tasks.
    """
    edges = _materialize_oriented_edges(edges, "left", "right")
    while True:
        neighbours = edges.union(edges.select("low", "high")).toDF("node", "neighbour")
        unconverged_nodes = aggregate_salted_groups(
            with_salt(neighbours, "neighbour"),
            ["node"],
            having="degree > 1 AND parent < node",
            parent=F.min("neighbour"),
            degree=count("*"),
        ).drop("degree")
        if unconverged_nodes.isEmpty():
            return edges.toDF("node", "component")
        edges = _with_parent(
            _with_parent(edges, unconverged_nodes, "high", "low"),
            unconverged_nodes,
            "low",
            "high",
        )
        redirected_edges = edges.selectExpr(
            "IF(high_parent <> low, high_parent, high) AS one_end",
            "coalesce(low_parent, low) AS other_end",
        )
        edges = _materialize_oriented_edges(redirected_edges, "one_end", "other_end")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component` by joining on `node`; an isolated node is its own component."""
    joined_df = df.join(components, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))
