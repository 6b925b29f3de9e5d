"""Helpers for comparing Spark results with the results of reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from foreshock.sources.tables import SCHEMAS, table_path

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    return (
        (0,)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _close(left: object, right: object) -> bool:
    if left == right:
        return True
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_close, left, right))
    both_doubles = isinstance(left, float) and isinstance(right, float)
    return both_doubles and math.isclose(
        left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
    )


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles within ``TOLERANCE``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual, expected)
            if not _close(left, right)
        ),
        None,
    )
    assert (
        len(actual) == len(expected) and mismatch is None
    ), f"{len(actual)} rows for {len(expected)}: {mismatch}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not _is_float_or_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _is_float_or_list(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _type_family(data_type: pa.DataType) -> tuple[bool, ...]:
    """Return flags identifying the type's family, so that types differing only in width compare equal."""
    checks = (
        pa.types.is_floating,
        pa.types.is_boolean,
        pa.types.is_string,
        pa.types.is_timestamp,
        pa.types.is_list,
    )
    return tuple(check(data_type) for check in checks)


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert _type_family(actual.type) == _type_family(
        expected.type
    ), f"{name}: {actual.type} for {expected.type}"
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            actual.value_lengths(), expected.value_lengths(), f"length of {name}"
        )
        _assert_same_values(actual.flatten(), expected.flatten(), f"elements of {name}")
    elif pa.types.is_floating(actual.type):
        left, right = (
            values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            for values in (actual, expected)
        )
        np.testing.assert_allclose(
            left, right, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
        )
    elif not actual.equals(expected.cast(actual.type)):
        pairs = enumerate(zip(actual.to_pylist(), expected.to_pylist()))
        raise AssertionError(
            f"{name}: {next(pair for pair in pairs if pair[1][0] != pair[1][1])}"
        )
