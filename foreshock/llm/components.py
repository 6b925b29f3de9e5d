"""Distributed connected components for graphs of any size with 64-bit integer node IDs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from foreshock.llm.tasks import rebatch_by_key
from foreshock.operators.joins import lookup
from foreshock.sources.workspace import materialize

EDGE_SCHEMA = "node bigint, parent bigint"


def union_sets(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` in place. ``labels`` maps each index to its set's minimum."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    labels = np.arange(len(nodes))
    union_sets(labels, node_indices[: len(left)], node_indices[len(left) :])
    has_parent = labels != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[labels[has_parent]]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node except each component's smallest, which is the component ID.

    ``edges`` holds undirected ``(node, parent)`` pairs. Local edge contraction and pointer jumping (replacing each
    parent with the grandparent) alternate until the graph is a star forest. The edge count never grows and path
    lengths halve in each iteration. A node has at most one parent per batch, and the centres of large stars are
    salted, so no task receives a whole component.
    """
    forest = _contract_edges(
        edges.select("node", "parent").mapInArrow(
            _build_star_edges_per_batch, EDGE_SCHEMA
        )
    )
    while not _is_star_forest(forest):
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined = lookup(forest, grandparents, ["parent"], ["node"])
        forest = _contract_edges(
            joined.select("node", coalesce("grandparent", "parent").alias("parent"))
        )
    return forest.withColumnRenamed("parent", "component")


def _build_star_edges_per_batch(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[pa.RecordBatch]:
    return (
        build_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())
        for batch in batches
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    sorted_edges = edges.repartition("node").sortWithinPartitions("node")
    return materialize(
        sorted_edges.mapInArrow(
            lambda batches: _build_star_edges_per_batch(
                rebatch_by_key(batches, "node")
            ),
            EDGE_SCHEMA,
        )
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = forest.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return degrees.filter("has_parent AND links > 1").count() == 0
