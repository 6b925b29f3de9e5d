"""Schema contract tests for each query's column names, data types and unique key."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

ENTRIES = (
    Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .replace("\n    ", " ")
    .splitlines()[1:]
)
EXPECTED_COLUMNS = {
    name: columns.split(", ")
    for name, columns in (entry.split(": ") for entry in ENTRIES)
}


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request: pytest.FixtureRequest, odd) -> None:
    odd.start(
        *[
            item.callspec.params["name"]
            for item in request.session.items
            if item.module is request.module
        ]
    )


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_result_has_expected_schema_and_unique_key(odd, name):
    result = odd.table(name)
    columns = [
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(result.schema)
    ]
    assert columns == [column.lstrip("*") for column in EXPECTED_COLUMNS[name]]
    key_columns = [
        column[1:].split()[0]
        for column in EXPECTED_COLUMNS[name]
        if column.startswith("*")
    ]
    assert result.group_by(key_columns).aggregate([]).num_rows == result.num_rows > 0
