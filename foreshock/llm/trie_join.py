"""Self-join 64-bit fingerprints within a Hamming distance by traversing a binary trie against itself.

A *node pair* represents the cross product of the fingerprints under two nodes. The traversal accumulates the number of
bits in which the two nodes' prefixes differ, and prunes the pair once that count exceeds the error budget.

The budget grows with depth. Arrange ``d + 1`` equal blocks of bits in a ring: if two fingerprints differ in at most
``d`` bits, there is a starting block from which the first ``n`` blocks contain fewer than ``n`` of those bits, for
every ``n`` (the pigeonring principle; Qin and Xiao, 2018). There is therefore one trie per starting block, allowing no
errors in its first block, one in its first two, and so on. Pruning starts at the root and causes no false negatives.

Spark traverses the upper levels as (node pair, fingerprint) rows until each pair is small enough for one task. Tasks
then traverse the remaining levels in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    concat,
    concat_ws,
    count,
    explode,
    getbit,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    when,
)

from foreshock.llm.components import EDGE_SCHEMA, build_star_edges, union_sets
from foreshock.llm.tasks import rebatch_by_key
from foreshock.operators.joins import LookupTable, union_all
from foreshock.sources.workspace import materialize

FINGERPRINT_BITS = 64
FINGERPRINTS_PER_TASK = 2**17
LEVELS_PER_PASS = 3
FRONTIER_PAIRS = 2**17

# The side of a node pair that a fingerprint belongs to. BOTH means the node is paired with itself.
LEFT, RIGHT, BOTH = 1, 2, 3


@dataclass(frozen=True)
class BlockLayout:
    """Splits a fingerprint into equal-width blocks. Any remainder bits stay at the end of every path."""

    distance: int

    @property
    def width(self) -> int:
        return FINGERPRINT_BITS // (self.distance + 1)

    def budget(self, depth: int) -> int:
        """Return the number of mismatches allowed in the first ``depth`` bits of two paths."""
        return min(max(depth - 1, 0) // self.width, self.distance)

    def paths(self, fingerprint: Column) -> list[Column]:
        """Return the fingerprint's path in each trie by rotating its blocks."""
        ring_length = self.width * (self.distance + 1)
        remainder_mask = (1 << FINGERPRINT_BITS - ring_length) - 1
        ring_bits = fingerprint.bitwiseAND(~remainder_mask)
        remainder_bits = fingerprint.bitwiseAND(remainder_mask)
        return [fingerprint] + [
            shiftleft(ring_bits, shift)
            .bitwiseOR(
                shiftrightunsigned(ring_bits, ring_length - shift).bitwiseAND(
                    ~remainder_mask
                )
            )
            .bitwiseOR(remainder_bits)
            for shift in range(self.width, ring_length, self.width)
        ]


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return ``(node, parent)`` edges that span the connected components of the near-duplicate graph.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Each task emits at most one edge per
    input fingerprint, regardless of how many matching pairs it finds. Every node pair sent to a task covers at most
    ``fingerprints_per_task`` fingerprints.
    """
    if not 0 <= distance < FINGERPRINT_BITS or fingerprints_per_task < 2:
        raise ValueError(
            f"distance must be from 0 to {FINGERPRINT_BITS - 1}, and a task must take two fingerprints or more"
        )
    if distance == 0:
        return fingerprints.sparkSession.createDataFrame([], EDGE_SCHEMA)
    layout = BlockLayout(distance)

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _traverse_in_memory(pairs, layout)
            for pairs in rebatch_by_key(batches, "pair")
        )

    members = _traverse_upper_levels(
        fingerprints, layout, fingerprints_per_task
    ).select("pair", "side", "path", "fingerprint")
    return (
        members.repartition("pair")
        .sortWithinPartitions("pair")
        .mapInArrow(traverse_partition, EDGE_SCHEMA)
    )


def _traverse_upper_levels(
    fingerprints: DataFrame, layout: BlockLayout, fingerprints_per_task: int
) -> DataFrame:
    """Split node pairs until each fits in one task, and return the fingerprints under each unpruned pair."""
    depth = layout.width
    paths = fingerprints.select(
        "fingerprint", posexplode(array(*layout.paths(col("fingerprint"))))
    )
    members = paths.toDF("fingerprint", "trie", "path").select(
        concat_ws(
            ":", "trie", shiftrightunsigned("path", FINGERPRINT_BITS - depth), lit("")
        ).alias("pair"),
        lit(BOTH).alias("side"),
        lit(0).alias("errors"),
        "path",
        "fingerprint",
    )
    ready_members = []
    while True:
        pair_sizes = members.groupBy("pair").agg(
            count("*").alias("size"), bit_or("side").alias("sides")
        )
        oversized_pairs = LookupTable(
            pair_sizes.filter(col("size") > fingerprints_per_task).drop("size"),
            row_bytes=128,
        )
        if not oversized_pairs.count:
            return union_all(*ready_members, members)
        flagged = oversized_pairs.join_to(members, ["pair"], ["path"])
        ready_members.append(flagged.filter(col("sides").isNull()))
        members = flagged.filter(col("sides") == BOTH)
        for _ in range(min(LEVELS_PER_PASS, FINGERPRINT_BITS - depth)):
            depth += 1
            members = _expand_child_pairs(members, depth).filter(
                col("errors") <= layout.budget(depth)
            )
        members = materialize(members)


def _expand_child_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Explode each fingerprint into its two child pairs: one where the next bit matches and one where it differs."""
    bit = getbit("path", lit(FINGERPRINT_BITS - depth)).cast("int")
    differs = col("differs")
    side = col("side")
    new_side = when((side == BOTH) & (differs == 1), LEFT + bit).otherwise(side)
    left_bit = when(new_side == RIGHT, bit.bitwiseXOR(differs)).otherwise(bit)
    return members.withColumn("differs", explode(array(lit(0), lit(1)))).select(
        concat("pair", (2 * left_bit + differs).cast("string")).alias("pair"),
        new_side.alias("side"),
        (col("errors") + differs).alias("errors"),
        "path",
        "fingerprint",
    )


class _TrieNodes:
    """Path-compressed tries over ranges of sorted, distinct paths. Root nodes are stored first.

    Each node covers the paths from ``first`` to ``last``. ``free`` masks the bits after their common prefix, and is 0
    for a leaf. The children of an internal node are ``child`` and ``child + 1``.
    """

    def __init__(self, paths: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        levels, num_nodes = [], 0
        while len(first):
            num_nodes += len(first)
            suffix_mask = paths[first] ^ paths[last]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask != 0
            levels.append(
                (first, last, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            branch_bit = (suffix_mask[is_internal] >> 1) + 1
            low, high = first, last
            while (high - low > 1).any():
                mid = (low + high) // 2
                is_set = paths[mid] & branch_bit != 0
                low = np.where(is_set, low, mid)
                high = np.where(is_set, mid, high)
            first = np.stack([first, high], axis=1).ravel()
            last = np.stack([low, last], axis=1).ravel()
        self.first, self.last, self.free, self.child = map(np.concatenate, zip(*levels))
        self.path = paths[self.first]

    def child_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the shallower node of each pair, producing three child pairs for a self-pair and two otherwise."""
        swap = self.free[right] > self.free[left]
        expanded = np.where(swap, right, left)
        other = np.where(swap, left, right)
        first_child = self.child[expanded]
        is_self_pair = expanded == other
        partners = [
            np.where(is_self_pair, first_child, other),
            np.where(is_self_pair, first_child + 1, other),
            first_child[is_self_pair] + 1,
        ]
        return np.concatenate(
            [first_child, first_child + 1, first_child[is_self_pair]]
        ), np.concatenate(partners)

    def sets(self, labels: np.ndarray) -> np.ndarray:
        """Return the component label shared by all paths under each node, or -1 if their labels differ."""
        run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        return np.where(
            run_ids[self.first] == run_ids[self.last], labels[self.first], -1
        )


def _traverse_in_memory(members: pa.Table, layout: BlockLayout) -> pa.RecordBatch:
    """Traverse node pairs depth-first in batches of bounded size and return their spanning edges."""
    pair_ids = pc.dictionary_encode(members["pair"].combine_chunks()).indices.to_numpy()
    root_keys = 4 * pair_ids.astype(np.int64) + members["side"].to_numpy()
    paths = members["path"].to_numpy().view(np.uint64)
    order = np.lexsort((paths, root_keys))
    roots, first, sizes = np.unique(
        root_keys[order], return_index=True, return_counts=True
    )
    nodes = _TrieNodes(paths[order], first, first + sizes - 1)
    self_paired_roots = np.flatnonzero(roots % 4 == BOTH)
    left_roots = np.flatnonzero(
        (roots[:-1] % 4 == LEFT) & (np.diff(roots) == RIGHT - LEFT)
    )

    budget = np.array(
        [
            layout.budget(FINGERPRINT_BITS - suffix_length)
            for suffix_length in range(FINGERPRINT_BITS + 1)
        ],
        np.uint8,
    )
    labels = np.arange(len(order))
    components = nodes.sets(labels)
    stack = [
        (
            np.concatenate([self_paired_roots, left_roots]),
            np.concatenate([self_paired_roots, left_roots + 1]),
        )
    ]
    while stack:
        left, right = stack.pop()
        suffix_mask = nodes.free[left] | nodes.free[right]
        errors = np.bitwise_count((nodes.path[left] ^ nodes.path[right]) & ~suffix_mask)
        is_candidate = errors <= budget[np.bitwise_count(suffix_mask)]
        # Prune pairs whose fingerprints are already all in the same connected component.
        is_candidate &= (components[left] != components[right]) | (components[left] < 0)
        if (is_match := is_candidate & (suffix_mask == 0)).any():
            union_sets(
                labels, nodes.first[left[is_match]], nodes.first[right[is_match]]
            )
            components = nodes.sets(labels)
        left, right = nodes.child_pairs(
            left[is_candidate & ~is_match], right[is_candidate & ~is_match]
        )
        batch_starts = range(0, len(left), FRONTIER_PAIRS)
        stack += [
            (
                left[start : start + FRONTIER_PAIRS],
                right[start : start + FRONTIER_PAIRS],
            )
            for start in batch_starts
        ]
    fingerprints = members["fingerprint"].to_numpy()[order]
    return build_star_edges(fingerprints, fingerprints[labels])
