"""Topological sort for graphs whose nodes are already mostly in order, such as log events.

Nodes are integers, partitioned into *blocks* of consecutive ids. Each task traverses all paths within a block, so Spark
runs another pass only when a delay propagates across a block boundary, and only over the affected blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from foreshock.functions.numeric import truncating_div
from foreshock.operators.joins import LookupTable, lookup, union_all
from foreshock.session import block_size
from foreshock.sources.workspace import materialize

BEHIND_ALL = 2**63 - 1


class Edge(NamedTuple):
    """A directed edge from ``before`` to ``node``. ``given`` is the current label of ``before``, if known."""

    node: int
    before: int
    given: int | None


def find_delayed_nodes(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``anchor``, ``depth`` and ``cyclic`` for each node that depends on a later node.

    ``edges`` is a materialized table in which ``before`` precedes ``node``. A node's anchor is its highest-numbered
    ancestor, and its depth is the length of the longest path from that anchor. Treating every other node as its own
    anchor at depth 0, sorting by anchor, depth and node gives a topological order. A node is ``cyclic`` if it is on a
    cycle or is delayed by one; only edges between such nodes may point backward in that order.

    An already ordered chain of any length needs no extra pass, and a delayed chain needs one pass per block. No pass
    collects a whole graph or all of a node's successors in one task.
    """
    seeded_edges = edges.withColumn("given", col("before"))
    anchors = LookupTable(
        _propagate_labels(seeded_edges, _last_ancestors).withColumnRenamed(
            "label", "anchor"
        )
    )
    source_anchors = anchors.join_to(
        edges.selectExpr("node AS successor", "before AS node"), ["node"], ["successor"]
    )
    candidate_edges = source_anchors.selectExpr(
        "successor AS node",
        "node AS before",
        "coalesce(anchor, node) AS offer",
        "if(anchor IS NULL, 0L, NULL) AS given",
    )
    same_anchor_edges = anchors.join_to(
        candidate_edges, ["node"], ["before"], "inner"
    ).filter("anchor = offer")
    depths = _propagate_labels(
        materialize(same_anchor_edges.select(*Edge._fields)), _longest_paths
    )
    return anchors.rows.join(depths, "node", "left").selectExpr(
        "node",
        "anchor",
        f"coalesce(label, {BEHIND_ALL}) AS depth",
        "label IS NULL AS cyclic",
    )


def _propagate_labels(
    edges: DataFrame, solver: Callable[[Sequence[Edge]], dict[int, int]]
) -> DataFrame:
    """Run ``solver`` per block until convergence and return each ``node`` with its ``label``. Labels never decrease."""

    def solve_block(block: pa.Table) -> pa.Table:
        block_labels = solver(
            list(map(Edge, *(block[name].to_pylist() for name in Edge._fields)))
        )
        return pa.table(
            {
                "node": pa.array(block_labels.keys(), pa.int64()),
                "label": pa.array(block_labels.values(), pa.int64()),
            }
        )

    def compute_labels(df: DataFrame) -> DataFrame:
        return (
            df.select("block", *Edge._fields)
            .groupBy("block")
            .applyInArrow(solve_block, "node long, label long")
        )

    def with_source_labels(
        df: DataFrame, node_labels: DataFrame, how: str
    ) -> DataFrame:
        return lookup(
            df,
            node_labels.withColumnRenamed("node", "before"),
            ["before"],
            ["node"],
            how=how,
        )

    block_width = block_size(edges.sparkSession)
    block_edges = edges.withColumn("block", truncating_div("node", block_width))
    cross_block_edges = block_edges.filter(
        col("block") != truncating_div("before", block_width)
    )
    labels = changed_labels = materialize(compute_labels(block_edges))
    while (
        active_blocks := LookupTable(
            with_source_labels(cross_block_edges, changed_labels, "inner")
            .select("block")
            .distinct()
        )
    ).count:
        active_edges = with_source_labels(
            active_blocks.join_to(block_edges, ["block"], ["node"], "semi"),
            labels,
            "left",
        )
        new_labels = compute_labels(
            active_edges.withColumn("given", coalesce("label", "given"))
        )
        combined = union_all(labels.withColumn("known", col("label")), new_labels)
        merged = materialize(
            combined.groupBy("node").agg(
                F.max("label").alias("label"), F.max("known").alias("known")
            )
        )
        labels = merged.drop("known")
        changed_labels = merged.filter("NOT label <=> known").drop("known")
    return labels


def _successors(edges: Sequence[Edge]) -> dict[int, list[int]]:
    successors = defaultdict(list)
    for edge in edges:
        successors[edge.before].append(edge.node)
    return successors


def _last_ancestors(edges: Sequence[Edge]) -> dict[int, int]:
    """Propagate each known ancestor to the nodes it delays, in descending order so that each node is labelled once."""
    successors, anchors = _successors(edges), {}
    for edge in sorted(edges, key=lambda edge: -edge.given):
        stack = [edge.node]
        while stack:
            if (node := stack.pop()) <= edge.given and node not in anchors:
                anchors[node] = edge.given
                stack += successors[node]
    return anchors


def _longest_paths(edges: Sequence[Edge]) -> dict[int, int]:
    """Compute depths with Kahn's algorithm, omitting nodes with unresolved predecessors, such as those on a cycle."""
    pending_edges = [edge for edge in edges if edge.given is None]
    successors = _successors(pending_edges)
    in_degree = Counter(edge.node for edge in pending_edges)
    depths = Counter()
    for edge in edges:
        depths[edge.node] = max(depths[edge.node], (edge.given or 0) + 1)
    resolved = [node for node in depths if not in_degree[node]]
    for predecessor in resolved:
        for node in successors[predecessor]:
            depths[node] = max(depths[node], depths[predecessor] + 1)
            in_degree[node] -= 1
            if not in_degree[node]:
                resolved.append(node)
    return {node: depths[node] for node in resolved}
