"""Publishing and reporting jobs for load test clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foreshock.operators import requests
from foreshock.sources.storage import DeduplicatedTable, replace_table
from foreshock.sources.tables import MESSAGE_SCHEMA, read_table
from foreshock.sources.topics import Publisher


def publish_responses(
    spark: SparkSession, log_path: str, topic_dir: str, forward_to: str | None = None
) -> DataFrame:
    """Publish a message to the response-time topic for each successful request not yet published.

    The topic directory also serves as deduplication state. If forward_to is set, messages are forwarded to that topic.
    """
    schema = f"{MESSAGE_SCHEMA}, session_id string, seq bigint"
    topic = DeduplicatedTable(
        spark, topic_dir, schema, requests.REQUEST_KEYS, time="arrived_at"
    )
    topic.write(
        requests.to_response_messages(read_table(spark, log_path, "request_log"))
    )
    if forward_to:
        publisher = Publisher(spark, forward_to, receipts_dir=f"{topic_dir}/_forwarded")
        for batch_id in range(publisher.batches.next_number(), topic.next_number()):
            publisher.publish(topic.read_commits(batch_id), batch_id)
    return topic.read().select(
        *requests.REQUEST_KEYS, col("series_id").alias("message_key"), "payload"
    )


def report_run(
    spark: SparkSession, log_path: str, pages_path: str, output_dir: str
) -> DataFrame:
    """Write a table of request counts, error counts and response times per server and page type."""
    request_log = read_table(spark, log_path, "request_log")
    pages = read_table(spark, pages_path, "page_states")
    return replace_table(requests.run_report(request_log, pages), output_dir)
