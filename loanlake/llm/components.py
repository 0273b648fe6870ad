"""Distributed connected components of an edge list. No component has to fit in a single task.

Two steps alternate, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
each node's outgoing edges are co-located and reduced to one, then pointer jumping redirects every
edge to its target's parent. Each task also contracts the other edges in its partition, which
eliminates most iterations. The number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from loanlake.llm.scratch import Stage
from loanlake.llm.skew import salted_join

_EDGE_BATCH_SIZE = 1_000_000


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (left, right) pair in place. ``roots`` maps each index to the smallest in its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in (0, 1) for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(node_indices, 2))
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "component_id": nodes[roots][is_non_root]}
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges so every node points to its smallest locally reachable node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += batch.num_rows
            if n_edges >= _EDGE_BATCH_SIZE:
                yield _to_star_edges(buffer)
                buffer, n_edges = [], 0
        if n_edges:
            yield _to_star_edges(buffer)

    return edges.mapInArrow(contract_partition, "node long, component_id long")


def _jump_pointers(edges: DataFrame) -> DataFrame:
    """Redirect every edge to the smallest node that its target points to."""
    parents = edges.groupBy("node").agg(F.min("component_id").alias("onward"))
    parents = parents.withColumnRenamed("node", "component_id")
    joined = salted_join(edges, parents, ["component_id"], "node", "left")
    return joined.select(
        "node", coalesce("onward", "component_id").alias("component_id")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether each node has at most one outgoing edge, pointing directly to a root."""
    endpoints = edges.selectExpr("stack(2, node, 1, component_id, 0) AS (node, leaves)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("ends"), F.max("leaves").alias("leaves")
    )
    return degrees.filter("leaves = 1 AND ends > 1").count() == 0


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Map each non-root ``node`` to its ``component_id``, the smallest id in its component.

    ``edges`` has two non-null id columns. Direction, duplicate edges and self-loops are ignored.
    """
    edges = _contract_edges(
        edges.select(*(col(name).cast("long") for name in edges.columns))
    )
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions(
            "node", "component_id"
        )
        edges = stage(_contract_edges(partitioned), "components")
        if _has_converged(edges):
            return edges
        edges = _jump_pointers(edges)
