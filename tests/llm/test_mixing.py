from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
from xxhash import xxh64_intdigest

from foreshock.llm import queries
from foreshock.llm.mixing import Mixture, cyclic_weights, pivot
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    frame,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)


def reference_word_count(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: (sizes.total() - sum(capped.values()))
            * weight
            / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := {
                source: 3.0 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped | targets
        capped |= over_cap


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += reference_word_count(text)
    targets = reference_targets(sizes)
    by_source = defaultdict(list)
    expected = [
        (row[0], reference_word_count(row[1]), sizes[row[3]], targets[row[3]])
        for row in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in plan], expected
    )
    for row in plan:
        by_source[row.source].append(row)
        assert row.taken == row.copies * row.size <= 3 * row.size
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
    for source, source_rows in by_source.items():
        max_size = max(row.size * count for row, count in Counter(source_rows).items())
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max_size / 2 + 1e-6
        )


def spark_hash(*values: int | bytes) -> int:
    """Reproduce Spark's ``xxhash64``, in which each value's hash seeds the next."""
    hashed = 42
    for value in values:
        data = (
            value.to_bytes(8, "little", signed=True)
            if isinstance(value, int)
            else value
        )
        hashed = xxh64_intdigest(data, hashed)
    return hashed - (hashed >> 63 << 64)


def reference_copy_counts(
    rows: list[tuple], target: float, leaf_documents: int, fan_in: int
) -> dict[int, int]:
    """Compute the copy counts of one source's documents by recursive pivotal sampling, using exact fractions."""
    seed = bytes(4)
    sizes = {doc_id: reference_word_count(text) for doc_id, text, _, _ in rows}
    keys = {
        doc: (doc, spark_hash(text.encode()), spark_hash(source.encode()))
        for doc, text, _, source in rows
    }
    sort_keys = {doc: spark_hash(seed, *key) for doc, key in keys.items()}
    num_leaves = -(-len(rows) // leaf_documents)
    base_copies, extra_copy_prob = divmod(Fraction(target) / sum(sizes.values()), 1)
    mass = {doc: extra_copy_prob * sizes[doc] for doc in sizes}

    def sample_subtree(level: int, node: int) -> list[int]:
        if level:
            candidates = [
                doc
                for child in range(fan_in)
                for doc in sample_subtree(level - 1, node * fan_in + child)
            ]
        else:
            candidates = [
                doc
                for doc, key in keys.items()
                if spark_hash(seed, b"leaf", *key) % num_leaves == node
            ]
        undecided = []
        for curr in sorted(candidates, key=sort_keys.get):
            for prev in undecided:
                gain = min(sizes[prev] - mass[prev], mass[curr])
                loss = min(sizes[curr] - mass[curr], mass[prev])
                draw = Fraction(
                    spark_hash(sort_keys[curr], level.to_bytes(4, "little")) % 2**64
                    >> 11,
                    2**53,
                )
                delta = gain if draw < loss / (gain + loss) else -loss
                mass[prev], mass[curr] = mass[prev] + delta, mass[curr] - delta
            undecided = [
                doc for doc in (*undecided, curr) if 0 < mass[doc] < sizes[doc]
            ]
        return undecided

    sample_subtree(
        next(level for level in range(num_leaves) if fan_in**level >= num_leaves), 0
    )
    return {doc: base_copies + (2 * mass[doc] >= sizes[doc]) for doc in sizes}


def test_copy_counts_match_sequential_tree_traversal(small):
    rows = [(i, generate_prose(i, 20 + i), "en", "aaabbc"[i % 6]) for i in range(240)]
    docs_df = documents(small, rows)
    sizes = Counter()
    expected = {}
    for _, text, _, source in rows:
        sizes[source] += reference_word_count(text)
    for source, target in reference_targets(sizes).items():
        expected |= reference_copy_counts(
            [row for row in rows if row[3] == source], target, 8, 4
        )
    plan_df = Mixture(
        docs_df, cyclic_weights(docs_df, (5, 2, 1)), leaf_documents=8, fan_in=4
    ).plan()
    assert dict(plan_df.select("doc_id", "copies").collect()) == expected


def test_recorded_corpus_meets_its_targets(default_spark, corpus_dir):
    plan_df = queries.source_mixture(default_spark, corpus_dir)
    assert plan_df.schema.simpleString().startswith(
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    )
    assert_meets_targets(plan_df.collect(), recorded(corpus_dir, "documents"))


def test_pivotal_sampling_preserves_total_and_inclusion_probabilities():
    rng = random.Random(1)
    probabilities = [0.2, 0.9, 0.5, 0.0, 0.35, 1.0, 0.7]
    masses = [10, 3, 100, 5, 7, 2, 7]
    outcomes = np.array(
        [
            pivot(probabilities, masses, [rng.random() for _ in probabilities])
            for _ in range(20_000)
        ]
    )
    np.testing.assert_allclose(outcomes @ masses, np.dot(probabilities, masses))
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.015)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1


def test_deep_tree_with_edge_case_rows_is_independent_of_partitioning(
    small, as_if_large
):
    sources = ["hot", "hot", "é", "😀", "￿", None]
    rows = (
        [(i, generate_prose(i, 200 + i), "en", sources[i % 6]) for i in range(600)]
        + edge_case_documents()
        + [(1, "", "en", "blank")]
    )
    mixtures = []
    for spark, input_rows in ((small, rows), (as_if_large, rows[::-1])):
        docs_df = with_conflicting_columns(documents(spark, input_rows))
        mixtures.append(
            Mixture(
                docs_df, cyclic_weights(docs_df, (5, 2, 1)), leaf_documents=8, fan_in=4
            )
        )
    plan = mixtures[0].plan().collect()
    assert_meets_targets(plan, rows)
    assert_same_rows(mixtures[1].plan().collect(), plan)
    mix_df = mixtures[1].documents()
    assert mix_df.columns == docs_df.columns
    assert_same_rows(
        mix_df.select("doc_id", "source").collect(),
        [row[:2] for row in plan for _ in range(row.copies)],
    )


def test_excludes_unweighted_sources_and_caps_copies_regardless_of_volume(small):
    docs_df = documents(
        small,
        [
            (1, "a b", "en", "wanted"),
            (2, "c d e", "en", "unlisted"),
            (3, "f", "en", "refused"),
        ],
    )
    weights_df = frame(
        small,
        "source string, weight double",
        [("wanted", 1.0), ("refused", None), ("absent", 9.0)],
    )
    assert_same_rows(
        Mixture(docs_df, weights_df, volume=10)
        .plan()
        .select("doc_id", "copies")
        .collect(),
        [(1, 3), (2, 0), (3, 0)],
    )


def test_empty_input(small):
    assert queries.standard_mixture(documents(small, [])).plan().collect() == []
