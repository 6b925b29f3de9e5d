"""Check that each query with a reference SQL implementation returns the same rows as that reference."""

from __future__ import annotations

import pytest

from foreshock.plans.catalogue import QUERIES, get_reference_sql
from tests.comparing import assert_same_table, run_sql


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request: pytest.FixtureRequest) -> None:
    for item in request.session.items:
        if item.module is request.module:
            request.getfixturevalue(item.callspec.params["tables"]).start(
                item.callspec.params["name"]
            )


@pytest.mark.parametrize("tables", ["odd", "recorded"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(
    request: pytest.FixtureRequest, name: str, tables: str
) -> None:
    results = request.getfixturevalue(tables)
    expected = run_sql(get_reference_sql(name), results.data_dir)
    assert expected.num_rows > 0
    assert_same_table(results.table(name), expected)
