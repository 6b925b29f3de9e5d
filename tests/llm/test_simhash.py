from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from foreshock.llm import queries
from foreshock.llm.components import connected_components
from foreshock.llm.simhash import drop_near_duplicates, near_duplicate_groups
from foreshock.llm.trie_join import find_spanning_edges
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    frame,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def reference_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def brute_force_near_pairs(
    hashes: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left in hashes
        for right in hashes
        if 0 < ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_connected_components(brute_force_near_pairs(set(fingerprints), 4))
    members = defaultdict(list)
    for row, fp in zip(rows, fingerprints):
        members[roots.get(fp, fp)] += [] if row[0] is None else [row[0]]
    return [
        (row[0], fp, min(members[roots.get(fp, fp)], default=None))
        for row, fp in zip(rows, fingerprints)
    ]


def test_recorded_corpus_matches_all_pairs_search(default_spark, corpus_dir):
    groups_df = queries.simhash_groups(default_spark, corpus_dir).drop("representative")
    assert (
        groups_df.schema.simpleString()
        == "struct<doc_id:bigint,fingerprint:string,component_id:bigint>"
    )
    expected = reference_groups(recorded(corpus_dir, "documents"))
    assert_same_rows(
        groups_df.collect(),
        [(doc_id, f"{fp:016x}", group) for doc_id, fp, group in expected],
    )


@pytest.mark.parametrize(
    ("distance", "task_fingerprints"),
    [(0, 999), (1, 999), (3, 999), (4, 999), (4, 24), (9, 99)],
)
def test_trie_join_components_match_all_pairs_search(
    small, distance, task_fingerprints
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(120):
        # About half of the pairs share one prefix to create skew. Each pair is within one bit of the threshold.
        fp = rng.getrandbits(rng.choice([48, 64]))
        flipped_bits = rng.sample(range(64), max(1, distance + rng.randint(-1, 1)))
        fingerprints |= {
            fp - 2**63,
            (fp ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
        }
    edges = find_spanning_edges(
        frame(small, "fingerprint bigint", zip(fingerprints)),
        distance,
        task_fingerprints,
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        brute_force_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_edge_count_is_linear_in_size(small):
    fingerprints = {1 << i | 1 << j for i in range(63) for j in range(63)}
    edges = find_spanning_edges(
        frame(small, "fingerprint bigint", zip(fingerprints)), 4
    ).collect()
    assert reference_connected_components(edges) == dict.fromkeys(fingerprints, 1)
    assert len(edges) <= 5 * len(fingerprints)


def test_connected_components_on_long_chains_and_large_stars(as_if_large):
    nodes = random.Random(1).sample(range(-5000, 5000), 900)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *[(9999, node) for node in nodes[400:]],
        (7000, 7000),
    ]
    actual = connected_components(
        frame(as_if_large, "node bigint, parent bigint", edges * 2)
    ).collect()
    assert_same_rows(
        actual,
        [
            pair
            for pair in reference_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )


def test_handles_edge_cases_and_large_duplicate_group(as_if_large):
    text = generate_prose(1, 3000)
    rows = (
        edge_case_documents()
        + [(doc_id, text + " more" * (doc_id % 3)) for doc_id in range(60)]
        + [(None, text)]
    )
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(as_if_large, rows))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        reference_groups(rows),
    )


def test_keeps_one_row_per_group_with_map_side_deduplication(small, capsys):
    input_df = with_conflicting_columns(
        documents(small, [*edge_case_documents(), (905, generate_prose(905, 80), "de")])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    deduplicated_df.explain()
    assert re.search("WindowGroupLimit.*Partial", capsys.readouterr().out)
    expected = [
        (901, "en"),
        (904, "en"),
        (905, "de"),
        (906, None),
        (906, None),
        (None, "de"),
        (909, "nl"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "lang").collect(), expected)


def test_empty_input(small):
    assert near_duplicate_groups(documents(small, [])).collect() == []
