"""Schemas and readers for the monitoring tables. A *series* is one server."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from foreshock.session import get_max_batch_bytes

MESSAGE_SCHEMA = "msg_id bigint, series_id string, arrived_at timestamp, payload string"

# This library's publishers add a sender ID and a per-series sequence number so that duplicates can be detected.
SEQUENCED_MESSAGE_SCHEMA = f"{MESSAGE_SCHEMA}, sender string, seq bigint"

SCHEMAS = {
    "response_msgs": MESSAGE_SCHEMA,
    "stats_msgs": MESSAGE_SCHEMA,
    "feed_lines": "line_id bigint, series_id string, phase string, payload string",
    "sensor_rows": (
        "reading_id bigint, series_id string, phase string, sequence_id bigint, reset_flag boolean, "
        "epoch bigint, cpu double, mem double"
    ),
    "detector_log": (
        "series_id string, model int, epoch bigint, cpu double, forecast array<double>, "
        "scores array<double>, violations bigint, mean_ms bigint"
    ),
    "fault_injections": (
        "injection_id bigint, series_id string, kind string, start_epoch bigint, end_epoch bigint, "
        "executed boolean"
    ),
    "request_log": (
        "session_id string, seq bigint, series_id string, thread_id bigint, ts timestamp, state bigint, "
        "url string, elapsed_ms bigint, html string, at_end boolean"
    ),
    "page_states": "state bigint, state_name string, activity string",
    "training_logs": "line_id bigint, series_id string, model int, line string",
    "sweep_reports": "report_id bigint, series_id string, model int, body string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file or folder, partitioned or not, using the schema of ``table_name``."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
    return spark.read.schema(SCHEMAS[table_name]).parquet(path).selectExpr(*columns)


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that recursively discovers new files in a folder.

    If ``spark.foreshock.batchBytes`` is set, a backlog is split into several micro-batches, oldest file first. Streams
    other than the aggregator then require each series' files to have been written sequentially, in record order.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    max_bytes = get_max_batch_bytes(spark)
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def stream_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the Parquet files under ``path`` using the schema of ``table_name``."""
    return build_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(path)


def with_ingestion_time(df: DataFrame) -> DataFrame:
    """Add the source file's modification time as ``intake_at``, which enables latency tracking in streaming jobs."""
    return df.selectExpr("*", "_metadata.file_modification_time AS intake_at")


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table from a folder that contains one ``<table_name>.parquet`` per table."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing. A large input is not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
