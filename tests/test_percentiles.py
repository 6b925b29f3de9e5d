"""Check that approximate percentiles are values from their group, with a rank error of at most 0.5%."""

from __future__ import annotations

import pytest

from foreshock.plans.messages_sql import VALID_RESPONSES
from foreshock.plans.requests_sql import REQUESTS

LATENCY_QUERIES = {
    "latency_percentiles": f"""
        SELECT series_id, width_s, floor(epoch / width_s)::BIGINT * width_s AS window_start, response_ms AS ms
        FROM (SELECT *, unnest([60, 3600]) AS width_s FROM {VALID_RESPONSES})""",
    "state_latency_percentiles": f"SELECT state, elapsed_ms AS ms FROM {REQUESTS} WHERE elapsed_ms IS NOT NULL",
}


@pytest.mark.parametrize("tables", ["odd", "recorded"])
@pytest.mark.parametrize("name", LATENCY_QUERIES)
def test_approx_percentiles_are_within_rank_error_bounds(request, name, tables):
    results = request.getfixturevalue(tables)
    latencies = results.sql(LATENCY_QUERIES[name])
    group_keys = list(latencies.columns[:-1])
    groups = dict(list(latencies.groupby(group_keys).ms))
    rows = results.table(name).to_pylist()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[tuple(row[key] for key in group_keys)]
        assert (
            row["requests"] == len(values)
            and row.get("max_ms", values.max()) == values.max()
        )
        estimates = {
            int(column[1:3]) / 100: value
            for column, value in row.items()
            if column.startswith("p")
        }
        assert sorted(estimates.values()) == list(estimates.values())
        for quantile, value in estimates.items():
            assert (values == value).any()
            assert (values <= value).mean() >= quantile - 0.005 and (
                values < value
            ).mean() <= quantile + 0.005
