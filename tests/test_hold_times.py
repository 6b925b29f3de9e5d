"""Tests that computed record release times match what the streaming aggregator publishes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from foreshock import cli
from foreshock.jobs import live
from foreshock.sources import feed
from foreshock.sources.storage import read_latest
from foreshock.sources.tables import MESSAGE_SCHEMA
from foreshock.streaming.hold_times import (
    compute_hold_percentiles,
    compute_release_times,
)
from tests.comparing import assert_same_rows
from tests.inboxes import EARLIEST
from tests.made_up import epoch_to_datetime, write_table

# The sampler for series "b" is idle from second 10 to 24, except for one synthetic malformed message.
RESPONSE_ROWS = [
    (series, second, f"80,{second}") for second in range(30) for series in "ab"
]
SAMPLE_ROWS = [
    (series, second, f"{second},5,6")
    for second in range(30)
    for series in "ab"
    if series == "a" or not 10 <= second < 25
]
SAMPLE_ROWS += [("b", 12.5, "junk")]


def make_messages(
    rows: list[tuple], after: float = -1, until: float = 99
) -> list[tuple]:
    return [
        (n, series, epoch_to_datetime(second), payload)
        for n, (series, second, payload) in enumerate(rows)
        if after < second <= until
    ]


@pytest.mark.parametrize("ordered_by", ["series", "topic"])
def test_aggregator_publishes_exactly_the_released_records(
    default_spark, responses, stats, job_dir, ordered_by
):
    spark = default_spark
    sinks = (f"{job_dir}/topic", f"{job_dir}/archive")
    message_dfs = [
        spark.createDataFrame(make_messages(rows), MESSAGE_SCHEMA)
        for rows in (RESPONSE_ROWS, SAMPLE_ROWS)
    ]
    releases = compute_release_times(*message_dfs).filter(
        col("ordered_by") == ordered_by
    )
    for span in ((-1, 12), (12, 20)):
        responses.put(*make_messages(RESPONSE_ROWS, *span))
        stats.put(*make_messages(SAMPLE_ROWS, *span))
        live.aggregate(
            spark,
            responses.path,
            stats.path,
            *sinks,
            job_dir,
            ordered_by=ordered_by,
            **EARLIEST,
        )
        released = (
            releases.filter(col("released_at") <= epoch_to_datetime(span[1]))
            .select("series_id", "epoch")
            .collect()
        )
        assert released
        assert_same_rows(
            feed.read_archive(spark, sinks[1]).select("series_id", "epoch").collect(),
            released,
        )


def test_idle_series_is_delayed_by_series_or_partition_ordering_but_not_topic_ordering(
    default_spark, tmp_path
):
    responses_path = write_table(
        tmp_path / "responses", "response_msgs", make_messages(RESPONSE_ROWS)
    )
    stats_path = write_table(
        tmp_path / "stats", "stats_msgs", make_messages(SAMPLE_ROWS)
    )
    cli.main(
        [
            "audit-holding",
            responses_path,
            stats_path,
            f"{tmp_path}/out",
            "--partitions=1000",
        ]
    )
    report = read_latest(default_spark, f"{tmp_path}/out/percentiles").filter(
        "series_id = 'b'"
    )
    actual = report.select("ordered_by", "records", "still_held", "max_ms").collect()
    # The window for second 8 closes at 13, after the malformed message, so it is held until the sample at second 25.
    assert_same_rows(
        actual,
        [
            ("series", 10, 0, 12_000),
            ("partition", 10, 0, 12_000),
            ("topic", 10, 0, 1000),
        ],
    )


def test_empty_input_returns_no_rows(default_spark):
    empty_df = default_spark.createDataFrame([], MESSAGE_SCHEMA)
    assert (
        compute_hold_percentiles(compute_release_times(empty_df, empty_df)).collect()
        == []
    )
