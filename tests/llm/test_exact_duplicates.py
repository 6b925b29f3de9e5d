"""Test deduplication by progressive refinement against a reference that groups full texts in a dictionary."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from foreshock.llm import queries
from foreshock.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
    normalise_text,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def folded(text: str | None) -> bytes:
    return (text or "").encode().lower()


def reference_deduplicate(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[folded(text)].append(doc_id)
    keep_ids = {
        text: max((id_ for id_ in ids if id_ is not None), default=None)
        for text, ids in groups.items()
    }
    return [
        (id_, keep_ids[text], len(ids), id_ == keep_ids[text])
        for text, ids in groups.items()
        for id_ in ids
    ]


def edge_case_corpus() -> list[tuple]:
    long_text = generate_prose(1, 20_000)
    texts = [
        long_text + "a",
        long_text + "A",
        long_text + "b",
        "Été",
        "éTé",
        "ÉTé",
        "K",
        "K",
        "k",
        "a b",
        "a  b",
        "İ",
        "i̇",
    ]
    hot_key_rows = [
        (1000 + i, "Same Text" if i % 2 else "same text") for i in range(200)
    ]
    return [
        *enumerate(texts),
        *hot_key_rows,
        *edge_case_documents(),
        (None, "no id"),
        (None, "NO ID"),
        (None, "k"),
    ]


@pytest.mark.parametrize("options", [{}, {"prefix_chars": 1, "bitmap_cells": 1}])
def test_duplicate_groups_match_full_text_grouping(as_if_large, options):
    rows = edge_case_corpus()
    result_df = find_exact_duplicates(documents(as_if_large, rows), **options)
    assert_same_rows(
        result_df.select(RESULT_COLUMNS).collect(), reference_deduplicate(rows)
    )


def test_hashes_only_texts_sharing_length_and_prefix(small):
    prefix = "x" * 64
    texts = [
        "alone in length",
        "same length A",
        "Same length B",
        prefix + "1",
        prefix + "2",
        prefix.upper() + "2",
    ]
    result_df = find_exact_duplicates(documents(small, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert result_df.select("hashed", "group_size").collect() == [
        *[(False, 1)] * 3,
        (True, 1),
        (True, 2),
        (True, 2),
    ]


def test_normalisation_lowercases_only_ascii_letters(small):
    texts = [
        f"Z{chr(code_point)}" for code_point in (*range(0x600), 0x1E9E, 0x2126, 0x10400)
    ]
    actual = (
        documents(small, enumerate(texts))
        .orderBy("doc_id")
        .select(normalise_text("text"))
        .collect()
    )
    assert [row[0].encode() for row in actual] == list(map(folded, texts))


def test_keeps_one_row_per_group_and_preserves_columns(as_if_large):
    rows = edge_case_corpus()
    docs_df = with_conflicting_columns(documents(as_if_large, rows))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = deduplicated_df.collect()
    assert sorted(folded(row.text) for row in actual) == sorted(
        {folded(row[1]) for row in rows}
    )
    assert {row.doc_id for row in actual} == {
        expected_row[1] for expected_row in reference_deduplicate(rows)
    }


def test_deduplication_hashes_once_and_breaks_ties_independently_of_row_order(small):
    rows = [(7, "Same"), (7, "sAME"), (7, "same"), (3, "SAME"), (1, "another")]
    forward_df, reversed_df = (
        drop_exact_duplicates(documents(small, input_rows))
        for input_rows in (rows, rows[::-1])
    )
    assert (
        forward_df._jdf.queryExecution().optimizedPlan().toString().count("sha2(") == 1
    )
    actual = sorted(forward_df.collect())
    assert [row.doc_id for row in actual] == [1, 7] and actual == sorted(
        reversed_df.collect()
    )


def test_handles_conflicting_columns_and_empty_input(small):
    rows = [(1, "a"), (2, "A")]
    actual = find_exact_duplicates(
        with_conflicting_columns(documents(small, rows))
    ).collect()
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in actual],
        reference_deduplicate(rows),
    )
    assert all(
        actual[0][name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name not in RESULT_COLUMNS
    )
    assert find_exact_duplicates(documents(small, [])).collect() == []
    assert drop_exact_duplicates(documents(small, [])).collect() == []


def test_query_matches_reference_on_recorded_corpus(default_spark, corpus_dir):
    rows = recorded(corpus_dir, "documents")
    digests = {doc_id: sha256(folded(text)).hexdigest() for doc_id, text, *_ in rows}
    actual = queries.exact_copies(default_spark, corpus_dir).collect()
    assert_same_rows(
        [row[:5] for row in actual],
        [(*row, digests[row[0]]) for row in reference_deduplicate(rows)],
    )
    assert 0 < sum(row.hashed for row in actual) < len(rows) / 4
