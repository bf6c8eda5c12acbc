"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from meterline.functions.values import ColumnOrName
from meterline.operators.combining import broadcast_if_small
from meterline.sources.workspace import MaterializedResult, materialize


def spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Return a minimal edge set that connects each node to the smallest node in its component.

    Edges are the columns of a two-row array. Tasks apply this to their local results, so a group
    of near-duplicates emits one edge per member rather than one per pair.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parents]])[:, nodes != nodes[parents]]


def _orient_edge(src: ColumnOrName, dst: ColumnOrName) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("low")]


def find_component_roots(input_edges: DataFrame) -> MaterializedResult:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has columns ``left`` and ``right``. In each iteration, a node takes its smallest
    neighbour as its parent. The edge to the parent is redirected to the grandparent, and every
    other edge moves to the parents of its endpoints (based on Liu and Tarjan, 2019). The edge count
    never grows, and each iteration halves the length of a chain.
    """
    edges = materialize(input_edges.select(*_orient_edge("left", "right"))).rows
    while True:
        edges = edges.where(col("node") != col("low"))
        parents = materialize(edges.groupBy("node").agg(F.min("low").alias("root")))
        if not parents.size:
            return parents
        lookup = broadcast_if_small(*parents)
        with_parents = edges.join(lookup, "node").join(
            lookup.toDF("low", "above"), "low", "left"
        )
        is_parent_edge = col("low") == col("root")
        src = when(is_parent_edge, col("node")).otherwise(col("root"))
        moved = (~is_parent_edge | col("above").isNotNull()).alias("moved")
        edges = materialize(
            with_parents.select(*_orient_edge(src, coalesce("above", "low")), moved)
        ).rows
        if edges.where("moved").isEmpty():
            return parents


def label_components(members: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add ``root``, ``component_id`` and ``group_size`` to each row based on its ``node``.

    Rows with the same node or connected nodes form a component, identified by its smallest
    ``id_column`` value. A row with a null node is a singleton component.
    """
    with_roots = members.join(
        broadcast_if_small(*find_component_roots(edges)), "node", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    components = with_roots.groupBy("root").agg(
        F.min(id_column).alias("component_id"), count("*").alias("group_size")
    )
    non_singletons = materialize(components.where(col("group_size") > 1))
    return with_roots.join(
        broadcast_if_small(*non_singletons), "root", "left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", id_column),
            "group_size": coalesce("group_size", lit(1)),
        }
    )
