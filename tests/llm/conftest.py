from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foreshock.session import BLOCK_SIZE_SETTING, BROADCAST_SETTING


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small(default_spark: SparkSession) -> SparkSession:
    """Return a low-parallelism session for small inputs."""
    session = default_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
    return session


@pytest.fixture(scope="session")
def as_if_large(default_spark: SparkSession) -> SparkSession:
    """Return a session that simulates a large corpus: no broadcast joins, salted keys and many Arrow batches."""
    session = default_spark.newSession()
    settings = {
        BROADCAST_SETTING: "-1",
        BLOCK_SIZE_SETTING: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
