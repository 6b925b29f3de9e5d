"""Jobs that ingest raw text into typed tables and track rejected or skipped input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from foreshock.operators.detectors import DETECTOR_KEYS
from foreshock.operators.ordering import number_records
from foreshock.operators.readings import RECORDING_KEYS, filter_by_phase
from foreshock.operators.training_progress import parse_log_records
from foreshock.sources import feed, sweep_reports, training_logs
from foreshock.sources.folders import VersionedFolder
from foreshock.sources.messages import RESPONSES, STATS, VALID, Topic
from foreshock.sources.partitioned import SEGMENT_MESSAGES, PartitionedTopic
from foreshock.sources.storage import replace_tables
from foreshock.sources.tables import read_table, repartition_if_small
from foreshock.sources.workspace import materialize


def _parse_topic(topic: Topic, messages: DataFrame, output_dir: str) -> DataFrame:
    """Parse messages and write the ``verdict=valid`` and ``verdict=rejected`` partitions in a single pass."""
    is_valid = col("status") == VALID
    parsed = topic.parse(messages).withColumns(
        {
            "payload": when(~is_valid, col("payload")),
            "verdict": when(is_valid, VALID).otherwise("rejected"),
        }
    )
    spark = messages.sparkSession
    path = VersionedFolder(spark, output_dir).commit(
        parsed.write.partitionBy("verdict").parquet
    )
    return spark.read.schema(parsed.schema).parquet(path)


def parse_stats(spark: SparkSession, stats_path: str, output_dir: str) -> DataFrame:
    """Write valid host samples to a typed table and quarantine rejected messages with their payload and reason."""
    parsed = _parse_topic(
        STATS, read_table(spark, stats_path, "stats_msgs"), output_dir
    )
    return parsed.select("msg_id", "series_id", "status", "epoch", "ts", "cpu", "mem")


def parse_responses(
    spark: SparkSession, responses_path: str, output_dir: str
) -> DataFrame:
    """Write valid responses to a typed table and quarantine rejected messages with their payload and reason."""
    parsed = _parse_topic(
        RESPONSES, read_table(spark, responses_path, "response_msgs"), output_dir
    )
    return parsed.select("msg_id", "series_id", "status", "response_ms", "epoch", "ts")


def fill_topic(
    spark: SparkSession,
    messages_path: str,
    topic_dir: str,
    partitions: int = 16,
    segment_messages: int = SEGMENT_MESSAGES,
) -> None:
    """Append recorded messages to a partitioned file-based topic, keyed by series, as a backlog for an aggregator."""
    topic = PartitionedTopic.create_in(spark, topic_dir, partitions, segment_messages)
    topic.append(topic.place(read_table(spark, messages_path, "response_msgs")))


def load_feed(spark: SparkSession, lines_path: str, output_dir: str) -> DataFrame:
    """Write the feed's numbered records and the count of skipped lines per series and phase."""
    lines = materialize(
        feed.parse_lines(
            repartition_if_small(read_table(spark, lines_path, "feed_lines"))
        )
    )
    records = number_records(lines.filter("is_record"), RECORDING_KEYS, "line_id")
    return replace_tables(
        output_dir,
        records=records.select(
            "line_id", *RECORDING_KEYS, "r", "epoch", "cpu", "mem", "violations", "mean"
        ),
        skipped=lines.groupBy(*RECORDING_KEYS).agg(
            count_if(~col("is_record")).alias("skipped")
        ),
    )["records"]


def export_feed(
    spark: SparkSession, lines_path: str, output_dir: str, phase: str
) -> str:
    """Export one phase of the stored feed as JSON Lines files for training and testing."""
    lines = repartition_if_small(
        filter_by_phase(read_table(spark, lines_path, "feed_lines"), phase)
    )
    return VersionedFolder(spark, output_dir).commit(lines.write.json)


def load_training_logs(
    spark: SparkSession, lines_path: str, output_dir: str
) -> DataFrame:
    """Write valid training log lines to a typed table and count header and malformed lines per log."""
    lines = read_table(spark, lines_path, "training_logs")
    kind = col("kind")
    skipped_counts = (
        training_logs.classify_lines(lines)
        .groupBy(*DETECTOR_KEYS)
        .agg(
            count_if(kind == "header").alias("headers"),
            count_if(kind == "damaged").alias("damaged"),
        )
    )
    return replace_tables(
        output_dir, records=parse_log_records(lines), skipped=skipped_counts
    )["records"]


def load_sweep_reports(
    spark: SparkSession, reports_path: str, output_dir: str
) -> DataFrame:
    """Write valid sweep report blocks to a typed table and count malformed blocks per report."""
    reports = repartition_if_small(read_table(spark, reports_path, "sweep_reports"))
    blocks = sweep_reports.split_blocks(reports)
    malformed_counts = blocks.groupBy("report_id").agg(
        count_if(~col("is_valid")).alias("damaged")
    )
    return replace_tables(
        output_dir, blocks=sweep_reports.parse_blocks(reports), damaged=malformed_counts
    )["blocks"]
