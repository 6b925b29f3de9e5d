"""Spark session configuration and helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BLOCK_SIZE_SETTING = "spark.foreshock.blockSize"
DEFAULT_BLOCK_SIZE = 8192

ID_BLOCK_SIZE_SETTING = "spark.foreshock.idBlockSize"
BLOCKS_PER_ID_BLOCK = 128

BROADCAST_SETTING = "spark.foreshock.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

BATCH_BYTES_SETTING = "spark.foreshock.batchBytes"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow and compress well, so window functions can take seconds even on a small shuffle partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A training micro-batch uses over 300 generated classes; the default cache size of 100 recompiles them each time.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("foreshock").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small writes don't block one another."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def block_size(spark: SparkSession) -> int:
    """Return how many consecutive positions of a series a task processes together. Does not affect results."""
    return int(spark.conf.get(BLOCK_SIZE_SETTING, str(DEFAULT_BLOCK_SIZE)))


def id_block_size(spark: SparkSession) -> int:
    """Return the equivalent of :func:`block_size` for IDs from a global counter, which are sparse within a series."""
    return int(
        spark.conf.get(
            ID_BLOCK_SIZE_SETTING, str(BLOCKS_PER_ID_BLOCK * block_size(spark))
        )
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast. Does not affect results."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_max_batch_bytes(spark: SparkSession) -> int | None:
    """Return the maximum bytes a micro-batch reads from one folder, or ``None`` if unlimited (the default).

    Remaining files are deferred to the next micro-batch.
    """
    limit = spark.conf.get(BATCH_BYTES_SETTING, None)
    return None if limit is None else int(limit)
