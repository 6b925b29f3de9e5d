"""Tests for request log queries that cannot be expressed in plain SQL."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from foreshock.operators.navigation import expected_requests_left
from foreshock.operators.replies import sample_links
from foreshock.operators.requests import cap_sessions
from foreshock.sources.tables import load
from tests.comparing import assert_same_rows

REQUESTS_SQL = (
    "SELECT DISTINCT session_id, seq, series_id, state, html FROM request_log"
)


def extract_ints_after_key(html: str | None, key: str) -> list[int | None]:
    raw_values = [
        re.match(r'[^"?&>]*', html[match.end() :])[0]
        for match in re.finditer(key, html or "")
    ]
    numbers = [
        int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else math.inf
        for text in raw_values
    ]
    return [number if -(2**31) <= number < 2**31 else None for number in numbers]


def test_sampled_links_come_from_response_html(odd):
    html_by_request = {
        (row.session_id, row.seq): row.html
        for row in odd.sql(REQUESTS_SQL).itertuples()
    }
    samples = odd.rows("pick_item_and_page")
    assert sorted(sample[:2] for sample in samples) == sorted(html_by_request)
    for (
        session_id,
        seq,
        item_links,
        page_links,
        item_pick,
        item_id,
        page_pick,
        page,
    ) in samples:
        items, pages = (
            extract_ints_after_key(html_by_request[session_id, seq], key)
            for key in ("itemId=", "&page=")
        )
        assert (item_links, page_links) == (len(items), len(pages))
        assert (item_pick, item_id) in (list(enumerate(items, start=1)) or [(None, -1)])
        assert (page_pick, page) in (list(enumerate(pages[:2], start=1)) or [(None, 0)])


def test_link_sampling_is_uniform(recorded):
    samples = recorded.frame("pick_item_and_page")
    for link_counts, sampled_positions in (
        (samples.item_links, samples.item_pick),
        (samples.page_links.clip(upper=2), samples.page_pick),
    ):
        for link_count, draws in sampled_positions[link_counts > 0].groupby(
            link_counts
        ):
            expected_count = len(draws) / link_count
            assert all(
                abs((draws == position).sum() - expected_count)
                <= 5 * math.sqrt(expected_count) + 3
                for position in range(1, link_count + 1)
            )


def test_link_sampling_does_not_depend_on_partitioning(spark, odd):
    repartitioned_df = load(spark, odd.data_dir, "request_log").repartition(5)
    assert_same_rows(
        sample_links(repartitioned_df).collect(), odd.rows("pick_item_and_page")
    )


@pytest.mark.parametrize("tables", ["odd", "recorded"])
def test_expected_requests_satisfy_markov_chain_equations(request, tables):
    results = request.getfixturevalue(tables)
    states = {
        (row.session_id, row.seq, row.series_id): row.state
        for row in results.sql(REQUESTS_SQL).itertuples()
    }
    transition_counts = defaultdict(Counter)
    for (session_id, seq, series_id), state in states.items():
        transition_counts[series_id, state][
            states.get((session_id, seq + 1, series_id))
        ] += 1

    rows = results.rows("expected_requests_left")
    expected = []
    solution = {row[:2]: row[4] for row in rows}
    for (series_id, state), next_counts in transition_counts.items():
        expected_remaining = (
            sum(
                count * solution.get((series_id, next_state), 0)
                for next_state, count in next_counts.items()
            )
            / next_counts.total()
        )
        expected.append(
            (
                series_id,
                state,
                next_counts.total(),
                next_counts[None],
                1 + expected_remaining,
            )
        )
    assert_same_rows(rows, expected)


def test_expected_requests_handles_long_sessions_with_many_or_few_states(default_spark):
    steps_df = default_spark.range(50_000).selectExpr(
        "id AS seq", "timestamp_seconds(id) AS ts"
    )
    log_df = steps_df.selectExpr(
        "*",
        "stack(2, 'line', 'line', seq, 'loop', 'loop', seq % 2) AS (session_id, series_id, state)",
    )
    expected = [("line", state, 50_000.0 - state) for state in range(50_000)] + [
        ("loop", 0, 50_000.0),
        ("loop", 1, 49_999.0),
    ]
    assert_same_rows(
        expected_requests_left(log_df)
        .select("series_id", "state", "expected_requests")
        .collect(),
        expected,
    )


def test_step_cap_is_configurable(spark):
    rows = [("s", seq, 1, 5) for seq in (9, 2, 2, 4)]
    log_df = spark.createDataFrame(rows, ["session_id", "seq", "state", "elapsed_ms"])
    assert_same_rows(
        cap_sessions(log_df, cap=2).collect(),
        [("s", 2, 1, 1, 5, 1), ("s", 4, 2, 1, 5, 1)],
    )
