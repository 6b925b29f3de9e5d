"""Test the aggregator with event-time skew across series and partitions, and with backlogs read in bounded batches."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from foreshock import cli
from foreshock.jobs import live
from foreshock.sources import feed
from foreshock.streaming.micro_batches import ProgressTable
from tests.comparing import assert_same_rows
from tests.inboxes import EARLIEST, set_mtimes_in_name_order, progress
from tests.made_up import epoch_to_datetime, write_table

PAYLOADS = {"responses": "80,{}", "stats": "{},5,6"}


def make_records(series_ids: str, epochs: range) -> list[tuple]:
    return [
        (series_id, epoch, 5, 6, 80, 1, 80, 1, 80)
        for series_id in series_ids
        for epoch in epochs
    ]


@pytest.mark.parametrize(
    "session", ["default_spark", "file_by_file", "without_broadcasts"]
)
def test_no_data_loss_when_series_arrives_one_batch_late(
    request, responses, stats, job_dir, session
):
    spark = request.getfixturevalue(session)
    sinks = (f"{job_dir}/topic", f"{job_dir}/archive")
    for series in "ab":
        responses.send(*[(epoch, f"80,{epoch}") for epoch in range(100)], series=series)
    set_mtimes_in_name_order(responses.path)
    for series in "ab":
        stats.send(*[(epoch, f"{epoch},5,6") for epoch in range(100)], series=series)
        live.aggregate(
            spark,
            responses.path,
            stats.path,
            *sinks,
            job_dir,
            input_ends=series == "b",
            **EARLIEST,
        )
        # The lagging second server must not block output for the first.
        expected = (
            make_records("a", range(94))
            if series == "a"
            else make_records("ab", range(95))
        )
        assert_same_rows(feed.read_archive(spark, sinks[1]).collect(), expected)
    assert progress(spark, job_dir, "rows_in", "rows_skipped") == (400, 0)


def test_overlapping_files_yield_same_records_with_one_file_per_batch(
    file_by_file, responses, stats, job_dir
):
    sinks = f"{job_dir}/topic", f"{job_dir}/archive"
    for source, template in zip((responses, stats), PAYLOADS.values()):
        for epochs in ([*range(50), *range(51, 100, 2)], range(50, 100, 2)):
            source.send(
                *[(epoch, template.format(epoch)) for epoch in epochs], series="a"
            )
        set_mtimes_in_name_order(source.path)
    live.aggregate(
        file_by_file, responses.path, stats.path, *sinks, job_dir, **EARLIEST
    )
    assert_same_rows(
        feed.read_archive(file_by_file, sinks[1]).collect(),
        make_records("a", range(94)),
    )
    progress_df = (
        ProgressTable(file_by_file, f"{job_dir}/progress").read().orderBy("step")
    )
    assert progress_df.select("rows_in", "rows_out").collect() == [(150, 45), (50, 49)]


def test_cli_fills_topics_catches_up_and_reports_lag(default_spark, tmp_path, capsys):
    def fill_topic(topic: str, epochs: range) -> None:
        rows = [
            (-epoch, "web", epoch_to_datetime(epoch), PAYLOADS[topic].format(epoch))
            for epoch in epochs
        ]
        input_path = write_table(
            tmp_path / f"{topic}-{epochs.start}", "response_msgs", rows
        )
        cli.main(
            [
                "fill-topic",
                input_path,
                f"{tmp_path}/{topic}",
                "--partitions=1",
                "--segment-messages=8",
            ]
        )

    paths = [f"{tmp_path}/{name}" for name in (*PAYLOADS, "topic", "archive", "job")]
    for name in PAYLOADS:
        fill_topic(name, range(10))
    cli.main(["catch-up", *paths])
    fill_topic("stats", range(10, 22))
    cli.main(["lag", *paths[:2], paths[-1]])
    assert (
        "|stats|0|10|1970-01-0100:00:09|0|0|22|12|"
        in capsys.readouterr().out.replace(" ", "")
    )

    segments = [
        pq.ParquetFile(file).read().to_pydict()
        for file in (tmp_path / "stats").rglob("part-*")
    ]
    expected_offsets = [
        list(range(*bounds)) for bounds in ((0, 8), (8, 10), (10, 16), (16, 22))
    ]
    assert sorted(sorted(segment["offset"]) for segment in segments) == expected_offsets
    assert all(
        segment["offset"] == [-msg_id for msg_id in segment["msg_id"]]
        for segment in segments
    )
