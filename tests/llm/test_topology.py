from __future__ import annotations

import random
from unittest.mock import patch

import pytest

from foreshock.llm import topology
from foreshock.llm.topology import BEHIND_ALL, find_delayed_nodes
from tests.comparing import assert_same_rows
from tests.llm.corpus import frame

EDGES_SCHEMA = "node bigint, before bigint"


def reference_delays(edges: list[tuple[int, int]]) -> list[tuple]:
    """Compute the expected delays by enumerating each node's ancestors at every path length.

    A path with at least as many edges as the graph has nodes must contain a cycle.
    """
    nodes = {endpoint for edge in edges for endpoint in edge}
    delays = []
    for node in nodes:
        ancestors_by_depth = [{node}]
        for _ in range(2 * len(nodes)):
            ancestors_by_depth.append(
                {parent for child, parent in edges if child in ancestors_by_depth[-1]}
            )
        anchor = max(set().union(*ancestors_by_depth[1:]), default=-1)
        if anchor >= node:
            depth = max(
                length
                for length, ancestors in enumerate(ancestors_by_depth)
                if anchor in ancestors
            )
            delays.append(
                (
                    node,
                    anchor,
                    BEHIND_ALL if depth >= len(nodes) else depth,
                    depth >= len(nodes),
                )
            )
    return delays


@pytest.mark.parametrize("session", ["small", "as_if_large"])
def test_delays_match_reference_for_single_and_multiple_blocks(request, session):
    rng = random.Random(1)
    rank = {node: node + rng.uniform(-9, 9) for node in range(60)}
    pairs = [
        (node, min(59, node + rng.randint(1, 6)))
        for node in rng.choices(range(59), k=90)
    ]
    edges = [tuple(sorted(pair, key=rank.get, reverse=True)) for pair in pairs]
    # Add a self-loop, a cycle spanning two blocks, and two dependents of that cycle: one delayed, one already in order.
    edges += [(61, 61), (63, 66), (66, 63), (62, 63), (70, 66)]
    actual = find_delayed_nodes(
        frame(request.getfixturevalue(session), EDGES_SCHEMA, edges)
    ).collect()
    assert_same_rows(actual, reference_delays(edges))
    assert {row.node for row in actual if row.cyclic} == {61, 62, 63, 66}


def test_materialization_count_is_independent_of_backward_chain_length(small):
    call_counts = []
    for last in (1, 5000):
        with patch.object(
            topology, "materialize", side_effect=topology.materialize
        ) as materialize_spy:
            actual = find_delayed_nodes(
                frame(small, EDGES_SCHEMA, [(node, node + 1) for node in range(last)])
            ).collect()
        assert sorted(actual) == [
            (node, last, last - node, False) for node in range(last)
        ]
        call_counts.append(materialize_spy.call_count)
    assert call_counts[0] == call_counts[1]
