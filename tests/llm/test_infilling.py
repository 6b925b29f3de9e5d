"""Test fill-in-the-middle against a reference implementation that splits decoded text with a regular expression."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreshock.llm import queries
from foreshock.llm.infilling import UNITS, Sentinels, fill_in_middle, restore_text
from foreshock.llm.tasks import iter_binary_chunks
from foreshock.llm.unit_marks import UnitIndex, as_words
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)

PATTERNS = {"token": "[A-Za-z]+|[^A-Za-z]", "character": "(?s)."}
RESULT_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

# Characters adjacent to the ASCII letter ranges, and characters whose UTF-8 bytes match letters except for the high bit.
EDGE_CASE_CHARS = "azAZ@[`{ 0\x00\x7fÁáÚ€ᚁ😀"


def reference_infill(
    doc_id: int | None, text: str | None, unit: str = "token", seed: int = 1
) -> tuple:
    text = text or ""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    units = re.findall(PATTERNS[unit], text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 20:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("unit", UNITS)
@given(
    texts=st.lists(
        st.text(EDGE_CASE_CHARS, max_size=40) | st.text(max_size=9), min_size=2
    ),
    limit=st.integers(1, 200),
)
@settings(deadline=None)
def test_rank_and_select_find_every_unit(unit, texts, limit):
    seen = []
    for row_slice, data, offsets in iter_binary_chunks(
        pa.array([text.encode() for text in texts])[1:], limit
    ):
        seen += texts[1:][row_slice]
        sizes = [
            len(match.encode())
            for text in texts[1:][row_slice]
            for match in re.findall(PATTERNS[unit], text)
        ]
        ends, index = np.array([0, *accumulate(sizes)]), UnitIndex(
            UNITS[unit](as_words(data)), offsets
        )
        assert index.select(np.arange(len(ends))).tolist() == ends.tolist()
        positions = np.arange(len(data) + 1)
        assert index.rank(positions).tolist() == [
            sum(ends[1:] <= position) for position in positions
        ]
    assert seen == texts[1:]


@pytest.mark.parametrize("unit", UNITS)
def test_edge_case_texts_match_reference_and_round_trip(as_if_large, unit):
    texts = [
        "word",
        "a",
        EDGE_CASE_CHARS,
        "has <S> in it",
        "<<P<S<M",
        "P>S>M>",
        "<M<>S><",
        "\n\n",
        "😀" * 9,
        generate_prose(1, 30),
    ]
    rows = [
        (doc_id, texts[doc_id % len(texts)]) for doc_id in range(-20, 300)
    ] + edge_case_documents()
    rows.append((2**63 - 1, generate_prose(2, 150_000)))
    transformed_df = fill_in_middle(documents(as_if_large, rows), unit, seed=7)
    expected = [
        (*reference_infill(*row[:2], unit, seed=7), row[1] or "") for row in rows
    ]
    assert_same_rows(
        transformed_df.select(*RESULT_COLUMNS, restore_text()).collect(), expected
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"} and any(
        row[4] == 0 for row in expected
    )


def test_custom_sentinels_and_percentages(small):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<｜hole｜>")
    docs_df = documents(small, [(1, "def f(x): return <P>é"), (2, "a <｜hole｜> b")])
    transformed_df = fill_in_middle(
        docs_df, transformed_percent=100, spm_percent=100, sentinels=sentinels
    )
    actual = (
        transformed_df.withColumn("back", restore_text(sentinels=sentinels))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.form for row in actual] == ["spm", "plain"] and actual[
        0
    ].output.startswith("<|fim_suffix|>")
    assert all(row.back == row.text for row in actual)
    for invalid_kwargs in ({"prefix": "<S>"}, {"middle": "MM"}):
        with pytest.raises(ValueError, match="sentinels"):
            Sentinels(**invalid_kwargs)


def test_handles_conflicting_columns_and_empty_input(small):
    (row,) = fill_in_middle(
        with_conflicting_columns(documents(small, [(3, "one two three")]))
    ).collect()
    assert tuple(row[name] for name in RESULT_COLUMNS) == reference_infill(
        3, "one two three"
    )
    assert all(
        row[name] == "extra"
        for name in CONFLICTING_COLUMNS
        if name not in RESULT_COLUMNS
    )
    assert fill_in_middle(documents(small, [])).collect() == []


def test_query_matches_reference_on_recorded_corpus_without_shuffle(
    default_spark, corpus_dir
):
    def hash_text(text: str | None) -> str:
        return sha256((text or "").encode()).hexdigest()

    expected = [
        (reference_infill(doc_id, text), text)
        for doc_id, text, *_ in recorded(corpus_dir, "documents")
    ]
    result_df = queries.infilling_examples(default_spark, corpus_dir)
    assert_same_rows(
        result_df.collect(),
        [(*row[:-1], hash_text(row[-1]), hash_text(text)) for row, text in expected],
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
