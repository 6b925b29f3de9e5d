"""Query results shared between tests."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from foreshock.plans.catalogue import QUERIES
from tests.comparing import run_sql


class QueryResultCache:
    """Cache query results for a data directory. Queries this small are latency-bound, so they run concurrently."""

    def __init__(
        self, spark: SparkSession, data_dir: str, pool: ThreadPoolExecutor
    ) -> None:
        self.data_dir = data_dir
        self._spark = spark
        self._pool = pool
        self._runs: dict[str, Future] = {}

    def start(self, *names: str) -> None:
        for name in names:
            if name not in self._runs:
                self._runs[name] = self._pool.submit(self._run, name)

    def table(self, name: str) -> pa.Table:
        self.start(name)
        return self._runs[name].result()

    def frame(self, name: str) -> pd.DataFrame:
        return self.table(name).to_pandas()

    def rows(self, name: str) -> list[tuple]:
        return [tuple(row.values()) for row in self.table(name).to_pylist()]

    def sql(self, statement: str) -> pd.DataFrame:
        return run_sql(statement, self.data_dir).to_pandas()

    def _run(self, name: str) -> pa.Table:
        return QUERIES[name](self._spark, self.data_dir).toArrow()
