from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreshock.llm import queries
from foreshock.llm.decontamination import drop_contaminated, find_contamination, winnow
from foreshock.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    frame,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_search(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Match every word window of every benchmark item against every position in every document."""
    items_by_window = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for i in range(max(len(words) - 9, bool(words))):
            items_by_window[words[i : i + 10]].add(item_id)
    results = []
    widths = set(map(len, items_by_window))
    for doc_id, text, *_ in rows:
        words, hit_positions, matched_ids = reference_tokenize(text), set(), set()
        for width in widths:
            for i in (
                i
                for i in range(len(words) - width + 1)
                if words[i : i + width] in items_by_window
            ):
                hit_positions.update(range(i, i + width))
                matched_ids |= items_by_window[words[i : i + width]]
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids - {None}))
        )
    return results


def benchmark(spark, items):
    return frame(spark, SCHEMAS["benchmark"], items)


def test_recorded_corpus_matches_brute_force_search(default_spark, corpus_dir):
    result_df = queries.benchmark_contamination(default_spark, corpus_dir).drop("spans")
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_search(
            recorded(corpus_dir, "documents"), recorded(corpus_dir, "benchmark")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(result_df.collect(), expected)


WORDS = st.sampled_from([b"a", b"b", b"c"])


@settings(deadline=None, database=None)
@given(
    st.lists(WORDS),
    st.lists(WORDS, min_size=10, max_size=10),
    st.lists(WORDS),
    st.integers(1, 12),
)
def test_shared_window_always_yields_shared_fingerprint(
    prefix, window, suffix, gram_words
):
    [(fingerprint, *_)] = winnow(window, [10], gram_words)
    assert fingerprint in [
        entry[0] for entry in winnow(prefix + window + suffix, [10], gram_words)
    ]


def test_winnowing_keeps_under_a_third_of_ngrams():
    assert len(winnow(generate_prose(1, 9000).encode().split(), [10], 5)) < 3000


@pytest.mark.parametrize("gram_words", [2, 5])
def test_handles_edge_case_rows_short_items_and_ties(as_if_large, gram_words):
    rng = random.Random(gram_words)

    def generate_repetitive_text(num_words: int) -> str:
        return " ".join(rng.choices(["la", "LA,", "di", "É"], k=num_words))

    items = [
        (i, generate_repetitive_text(length))
        for i, length in enumerate([7, 8, 9, 10, 11, 30, 30, 60])
    ]
    items += [
        (8, None),
        (9, "?!"),
        (10, "😀"),
        (None, generate_prose(908, 12)),
        (11, generate_prose(904, 60_000)[-90:]),
        items[5],
        (12, "la " * 40),
    ]
    rows = (
        edge_case_documents()
        + [(i, generate_repetitive_text(10 * i)) for i in range(40)]
        + [(50, "la " * 500)]
    )
    docs_df = documents(as_if_large, rows)
    items_df = benchmark(as_if_large, items)
    df = find_contamination(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(items_df),
        gram_words=gram_words,
    )
    assert_same_rows(
        df.select("doc_id", "n_words", "n_hit", "item_ids").collect(),
        brute_force_search(rows, items),
    )


def test_extends_hits_to_full_spans_and_drops_only_contaminated_documents(small):
    passage = generate_prose(1, 30).split()
    rows = [
        (1, " ".join(["x", "y", *passage[3:25], "z", *passage[:10]])),
        (2, " ".join(passage[:9])),
        (None, None),
    ]
    docs_df = with_conflicting_columns(documents(small, rows * 2))
    items_df = benchmark(small, [(7, " ".join(passage))])
    spans = {
        row.doc_id: row.spans for row in find_contamination(docs_df, items_df).collect()
    }
    assert spans == {1: [(2, 24), (25, 35)], 2: [], None: []}
    assert_same_rows(
        drop_contaminated(docs_df, items_df).collect(),
        docs_df.filter("NOT doc_id <=> 1").collect(),
    )


def test_empty_tables(small):
    assert (
        find_contamination(documents(small, []), benchmark(small, [(1, "a")])).collect()
        == []
    )
    [row] = (
        find_contamination(documents(small, [(1, "a b")]), benchmark(small, []))
        .drop("key")
        .collect()
    )
    assert row == (1, 2, 0, [], [], False)
