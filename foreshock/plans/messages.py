"""Queries over the response-time and host-stats topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreshock.jobs import aggregation, ingest
from foreshock.operators import incidents, lateness, seconds, service_levels
from foreshock.sources.messages import RESPONSES
from foreshock.sources.tables import load, table_path
from foreshock.sources.workspace import new_scratch_path
from foreshock.streaming.hold_times import compute_release_times


def _topic_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "response_msgs"), table_path(data_dir, "stats_msgs")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregation.read_messages(spark, *_topic_paths(data_dir))


def _load_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return RESPONSES.valid(load(spark, data_dir, "response_msgs"))


def parse_stats_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse host-stats messages into typed samples, with a rejection reason for invalid messages."""
    return ingest.parse_stats(
        spark, table_path(data_dir, "stats_msgs"), new_scratch_path(spark, "stats")
    )


def parse_response_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse response-time messages into typed responses, with a rejection reason for invalid messages."""
    return ingest.parse_responses(
        spark,
        table_path(data_dir, "response_msgs"),
        new_scratch_path(spark, "responses"),
    )


def aggregator_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-second JSON archive from all messages, including late arrivals, and read it back."""
    return aggregation.backfill(
        spark, *_topic_paths(data_dir), new_scratch_path(spark, "archive")
    )


def response_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response-time sum, count, maximum, violations and mean per series and second."""
    return seconds.aggregate_response_metrics(_load_valid_responses(spark, data_dir))


def incomplete_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-second windows that produce no record because one of the two topics has no data."""
    return seconds.find_incomplete_seconds(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages dropped by the streaming aggregator, with their lateness within each series."""
    return lateness.late_messages(_messages(spark, data_dir))


def second_close_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each one-second window's open and close times, close order and staleness at close."""
    return lateness.close_order(_messages(spark, data_dir))


def close_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message loss at aggregator delays from 2 to 60 seconds, to weigh freshness against completeness."""
    return lateness.delay_sweep(_messages(spark, data_dir))


def closing_rule_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published and dropped data per series under time-based and count-based window closing."""
    return lateness.compare_closing_rules(_messages(spark, data_dir))


def record_release_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's close and release times; it is released once both topics pass its close time."""
    return compute_release_times(
        load(spark, data_dir, "response_msgs"), load(spark, data_dir, "stats_msgs")
    )


def lane_hold_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series percentiles of time spent waiting for the slower topic, with lanes by series and by topic."""
    return aggregation.audit_holding(
        spark, *_topic_paths(data_dir), new_scratch_path(spark, "holding")
    )


def late_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late messages into the stored per-second table and return it with each row's change status."""
    return aggregation.merge_late(
        spark, *_topic_paths(data_dir), new_scratch_path(spark, "corrected")
    )


def tumbling_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, latency and load per series in 10-second, 1-minute and 1-hour tumbling windows."""
    return service_levels.tumbling_rollups(
        seconds.aggregate(_messages(spark, data_dir))
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p95 and p99 response times per series, by minute and by hour."""
    return service_levels.latency_percentiles(_load_valid_responses(spark, data_dir))


def violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seconds with violations into incidents, with their start, end and severity."""
    return incidents.violation_episodes(_load_valid_responses(spark, data_dir))


def sampler_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each host's samples and report the unmonitored traffic during them."""
    return incidents.sampler_gaps(_messages(spark, data_dir))


def latency_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide latency and violations by CPU and memory load bucket."""
    return service_levels.latency_by_load(seconds.aggregate(_messages(spark, data_dir)))


def load_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate CPU and memory load with the response time 0 to 50 seconds later."""
    return service_levels.lead_correlation(
        seconds.aggregate(_messages(spark, data_dir))
    )
