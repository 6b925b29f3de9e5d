"""Check that the corpus queries expressible in plain SQL return the same rows as their reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from foreshock.llm import queries, queries_sql
from foreshock.sources.tables import table_path
from tests.comparing import assert_same_table


@pytest.mark.parametrize(
    "name", ["benchmark_search", "infilling_examples", "exact_copies"]
)
def test_query_matches_reference_sql(default_spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(corpus_dir, table)).create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert expected.num_rows > 0
    result_df = getattr(queries, name)(default_spark, corpus_dir)
    assert_same_table(
        result_df.select(result_df.columns[: expected.num_columns]).toArrow(), expected
    )
