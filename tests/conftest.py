from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from foreshock.session import (
    BATCH_BYTES_SETTING,
    BLOCK_SIZE_SETTING,
    BROADCAST_SETTING,
    ID_BLOCK_SIZE_SETTING,
    build_session,
)
from foreshock.sources.folders import Folder
from foreshock.streaming.replay import SLICES_SETTING
from tests import made_up
from tests.inboxes import Inbox
from tests.results import QueryResultCache

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # As on a cluster, the Python workers cannot import the package from the working directory.
    "spark.executorEnv.PYTHONSAFEPATH": "1",
}


@pytest.fixture(scope="session")
def default_spark() -> SparkSession:
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark(default_spark: SparkSession) -> SparkSession:
    """Return a session in which small inputs span many blocks, trigger skew handling and take several micro-batches."""
    session = default_spark.newSession()
    session.conf.set(BLOCK_SIZE_SETTING, "16")
    session.conf.set(ID_BLOCK_SIZE_SETTING, "16")
    session.conf.set(SLICES_SETTING, "3")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def pool() -> Iterator[ThreadPoolExecutor]:
    executor = ThreadPoolExecutor(6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def odd(
    spark: SparkSession, odd_dir: str, pool: ThreadPoolExecutor
) -> QueryResultCache:
    """Return cached query results for the small synthetic edge-case tables."""
    return QueryResultCache(spark, odd_dir, pool)


@pytest.fixture(scope="session")
def recorded(default_spark: SparkSession, pool: ThreadPoolExecutor) -> QueryResultCache:
    """Return cached query results for the recorded tables."""
    return QueryResultCache(
        default_spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"), pool
    )


@pytest.fixture
def responses(tmp_path) -> Inbox:
    return Inbox(tmp_path / "responses", "response_msgs")


@pytest.fixture
def stats(tmp_path) -> Inbox:
    return Inbox(tmp_path / "stats", "stats_msgs")


@pytest.fixture
def job_dir(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def file_by_file(default_spark):
    session = default_spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    return session


@pytest.fixture(scope="session")
def without_broadcasts(default_spark: SparkSession) -> SparkSession:
    """Return a session with broadcast joins disabled, simulating a fleet whose lookup tables are all too large."""
    session = default_spark.newSession()
    for name in (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(name, "-1")
    session.conf.set(BLOCK_SIZE_SETTING, "16")
    return session


class CrashInjector:
    """Injects a failure at a chosen point in a job to simulate losing its node."""

    @contextmanager
    def before_writing(self, path_suffix: str) -> Iterator[None]:
        """Inject and expect a failure just before a write is committed to a directory ending in ``path_suffix``."""
        original_adopt = Folder.adopt

        def adopt_or_fail(target: Folder, source: str, name: str) -> None:
            if target.path.endswith(path_suffix):
                raise OSError("crash made up for the test")
            original_adopt(target, source, name)

        with patch.object(Folder, "adopt", adopt_or_fail), pytest.raises(
            Exception, match="crash made up for the test"
        ):
            yield


@pytest.fixture
def crash() -> CrashInjector:
    return CrashInjector()
