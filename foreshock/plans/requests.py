"""Queries over the client request log. Duplicate log entries are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreshock.jobs import clients
from foreshock.operators import navigation, replies, requests
from foreshock.sources.messages import STATS
from foreshock.sources.tables import load, table_path
from foreshock.sources.workspace import new_scratch_path


def _load_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "request_log")


def publish_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per successful request to the response-time topic and return the messages."""
    return clients.publish_responses(
        spark, table_path(data_dir, "request_log"), new_scratch_path(spark, "topic")
    )


def client_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts, error counts and response times per server and page type."""
    input_paths = table_path(data_dir, "request_log"), table_path(
        data_dir, "page_states"
    )
    return clients.report_run(
        spark, *input_paths, new_scratch_path(spark, "run-report")
    )


def workload_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's share of browsing, bidding, buying and other requests, by count and elapsed time."""
    return requests.workload_mix(
        _load_request_log(spark, data_dir), load(spark, data_dir, "page_states")
    )


def state_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 response times per page type."""
    return requests.state_percentiles(_load_request_log(spark, data_dir))


def state_latency_under_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate latency and error counts by page type and CPU load band."""
    return requests.latency_under_load(
        _load_request_log(spark, data_dir),
        STATS.valid(load(spark, data_dir, "stats_msgs")),
    )


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session as left, capped or aborted, and compute its duration (null if aborted)."""
    return requests.session_durations(_load_request_log(spark, data_dir))


def capped_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 requests of each session, with the number dropped by that cap."""
    return requests.cap_sessions(_load_request_log(spark, data_dir))


def running_mean_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client thread's cumulative mean response time after every request."""
    return requests.running_mean(_load_request_log(spark, data_dir))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page transition probabilities and think times per server."""
    return navigation.transition_matrix(_load_request_log(spark, data_dir))


def state_mix_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability distribution over page types for each of a session's first 25 steps."""
    return navigation.state_mix_by_step(_load_request_log(spark, data_dir))


def expected_requests_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected number of requests remaining in a session from each page type."""
    return navigation.expected_requests_left(_load_request_log(spark, data_dir))


def recovery_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether clients returned to the start page after an error, or the previous page after an empty search."""
    return navigation.recovery_steps(
        _load_request_log(spark, data_dir), load(spark, data_dir, "page_states")
    )


def image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the image URLs from each reply's HTML."""
    return replies.image_links(_load_request_log(spark, data_dir))


def extract_reply_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user IDs, maximum quantity and minimum bid from each reply."""
    return replies.parse_reply_values(_load_request_log(spark, data_dir))


def pick_item_and_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one item link and one pagination link per reply, uniformly and deterministically."""
    return replies.sample_links(_load_request_log(spark, data_dir))


def carry_forward_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing item and user IDs within each client thread."""
    return replies.forward_fill_ids(_load_request_log(spark, data_dir))
