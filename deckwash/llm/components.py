"""Distributed connected components for graphs of any size.

Each iteration contracts the edges in every partition into stars, then hooks both endpoints of
every edge to their minimum parent, which doubles the distance covered along a chain. To limit
skew, edges of high-degree nodes are combined before each shuffle and range-partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, least

from deckwash.llm.tables import skew_safe_left_join, store
from deckwash.workspace import release_scratch_tables

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node id reachable from it.

    ``edges`` has two long columns. Direction, self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    pairs = edges.toDF("a", "b").filter("a != b")
    graph = store(
        pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS component"
        ).distinct()
    )
    while True:
        num_partitions = math.ceil(graph.count() / edges_per_task)
        fits_one_task = num_partitions <= 1
        partitioned = (
            graph.coalesce(1)
            if fits_one_task
            else graph.repartitionByRange(num_partitions, "component", "node")
        )
        stars = store(partitioned.mapInArrow(_contract_edges, graph.schema))
        release_scratch_tables(graph)
        if fits_one_task:
            return stars
        parents = store(
            stars.groupBy("node").agg(F.min("component").alias("component"))
        )
        hooked = store(_hook_to_min_parent(stars, parents))
        if hooked.filter("moved").isEmpty():
            release_scratch_tables(stars, hooked)
            return parents
        graph = store(hooked.drop("moved").filter("node != component").distinct())
        release_scratch_tables(stars, parents, hooked)


def local_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in ``[0, num_nodes)`` with the smallest node id in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs with the same connectivity."""
    arrays = [np.array([col.to_numpy() for col in batch.columns]) for batch in batches]
    if arrays:
        nodes, inverse = np.unique(np.hstack(arrays).ravel(), return_inverse=True)
        roots = nodes[local_component_labels(*inverse.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "component": roots[roots != nodes]}
        )


def _hook_to_min_parent(stars: DataFrame, parents: DataFrame) -> DataFrame:
    """Link both endpoints of each edge to the smaller of their parents."""
    edges = skew_safe_left_join(stars, parents.toDF("node", "of_node"), "node")
    edges = skew_safe_left_join(
        edges, parents.toDF("component", "of_component"), "component"
    )
    min_parent = least("of_node", "of_component")
    return edges.select(
        explode(array("node", "component")).alias("node"),
        min_parent.alias("component"),
        (min_parent != F.col("component")).alias("moved"),
    )
