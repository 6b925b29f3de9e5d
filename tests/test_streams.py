"""Streaming tests with handcrafted input: batch boundary edge cases, redelivery, restarts and crash recovery."""

from __future__ import annotations

import json
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from foreshock import cli
from foreshock.jobs import live
from foreshock.plans.streams_sql import PERIODIC_STATS_STREAM
from foreshock.sources import feed, storage, text_files
from foreshock.sources.tables import load
from foreshock.streaming.messages import (
    SampleDeduplicator,
    LatestSampleUpserter,
    SlidingRollup,
    TopicConsumer,
    ViolationNotifier,
)
from foreshock.streaming.micro_batches import ProgressTable
from foreshock.streaming.sensors import NoveltyAlarmJob, TransitionLearner
from foreshock.streaming.visits import VisitSessionizer
from tests.comparing import assert_same_rows
from tests.inboxes import EARLIEST, Inbox, set_mtimes_in_name_order, progress
from tests.made_up import epoch_to_datetime


@pytest.mark.parametrize("slow", ["responses", "stats"])
def test_one_hour_topic_lag_does_not_change_output(
    default_spark, responses, stats, job_dir, slow
):
    spark = default_spark
    sinks = (f"{job_dir}/topic", f"{job_dir}/archive")
    topics = {"responses": (responses, "80,{}"), "stats": (stats, "{},5,6")}
    for batch_id in range(3):
        for name, (inbox, payload) in topics.items():
            boundaries = (0, 400, 2000, 4010) if name == slow else (0, 4000, 4005, 4010)
            inbox.send(
                *[
                    (epoch, payload.format(epoch))
                    for epoch in range(*boundaries[batch_id : batch_id + 2])
                ]
            )
        live.aggregate(
            spark,
            responses.path,
            stats.path,
            *sinks,
            job_dir,
            input_ends=batch_id == 2,
            **EARLIEST,
        )

    expected = [("web", epoch, 5, 6, 80, 1, 80, 1, 80) for epoch in range(4005)]
    assert_same_rows(feed.read_archive(spark, sinks[1]).collect(), expected)
    published = spark.read.parquet(sinks[0]).collect()
    assert_same_rows(
        [(row.series_id, *json.loads(row.payload).values()) for row in published],
        expected,
    )
    assert progress(spark, job_dir, "rows_in", "rows_skipped") == (8020, 0)
    buffered_df = spark.read.parquet(f"{job_dir}/held")
    assert (
        buffered_df.count() == buffered_df.select("topic", "msg_id").distinct().count()
    )


def test_processing_backlog_one_file_per_batch_does_not_change_output(
    file_by_file, responses, stats, job_dir
):
    for inbox, payload, split_epoch in (
        (responses, "80,{}", 900),
        (stats, "{},5,6", 100),
    ):
        for epochs in (range(split_epoch), range(split_epoch, 1000)):
            inbox.send(*[(epoch, payload.format(epoch)) for epoch in epochs])
        set_mtimes_in_name_order(inbox.path)
    sinks = f"{job_dir}/topic", f"{job_dir}/archive"
    live.aggregate(
        file_by_file,
        responses.path,
        stats.path,
        *sinks,
        job_dir,
        input_ends=True,
        **EARLIEST,
    )
    expected = [("web", epoch, 5, 6, 80, 1, 80, 1, 80) for epoch in range(995)]
    assert_same_rows(feed.read_archive(file_by_file, sinks[1]).collect(), expected)
    progress_df = (
        ProgressTable(file_by_file, f"{job_dir}/progress").read().orderBy("step")
    )
    assert progress_df.select("rows_in", "rows_skipped").collect() == [
        (1000, 0),
        (1000, 0),
        (0, 0),
    ]


def test_text_source_reads_one_file_per_batch(file_by_file, tmp_path, job_dir):
    (tmp_path / "feed").mkdir()
    for name in "ab":
        (tmp_path / "feed" / name).write_text(f"{name}\r{name}\n")
    set_mtimes_in_name_order(f"{tmp_path}/feed")
    batches = []
    lines_df = text_files.stream_lines(file_by_file, f"{tmp_path}/feed").select("line")
    writer = lines_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=job_dir
    ).awaitTermination()
    assert batches == [[("a\ra",)], [("b\rb",)]]


def test_aggregator_handles_timestamp_split_across_batches_lag_and_crash(
    spark, responses, stats, job_dir, tmp_path, crash
):
    topic_path = str(tmp_path / "topic")
    archive_path = str(tmp_path / "archive")

    def run_aggregator(**options) -> list:
        live.aggregate(
            spark,
            responses.path,
            stats.path,
            topic_path,
            archive_path,
            job_dir,
            limit_ms=50,
            **EARLIEST,
            **options,
        )
        return feed.read_archive(spark, archive_path).collect()

    # The window for second 100 closes at t=105. The stats topic lags, and messages at t=105 span two batches.
    responses.send(
        (100, "10,100"), (101, "20,101"), (105, "5,105"), (105, "not a message")
    )
    responses.send((100, "1,99999"), series="clock is fast")
    stats.send((101, "100,40,30"))
    assert run_aggregator() == []

    responses.send((105, "50,100"), (105.5, "999,100"), (106, "5,106"))
    stats.send((102, "100,0,31"), (102, "101,7,7"), (106, "100,99,99"))
    with crash.before_writing(archive_path):
        run_aggregator()
    first_record = ("web", 100, 0, 31, 60, 2, 50, 1, 30)
    second_record = ("web", 101, 7, 7, 20, 1, 20, 0, 20)
    assert run_aggregator() == [first_record]
    assert_same_rows(run_aggregator(input_ends=True), [first_record, second_record])

    published_df = spark.read.parquet(topic_path)
    decoded = [
        (row.series_id, *json.loads(row.payload).values())
        for row in published_df.collect()
    ]
    assert_same_rows(decoded, [first_record, second_record])
    assert sorted(
        row.line_id
        for row in feed.messages_to_feed_lines(published_df, "test").collect()
    ) == [100, 101]
    assert progress(
        spark, job_dir, "rows_in", "rows_out", "skipped.invalid", "skipped.late"
    ) == (12, 2, 1, 2)

    with pytest.raises(FileExistsError, match="another job"):
        live.aggregate(
            spark,
            responses.path,
            stats.path,
            topic_path,
            archive_path,
            f"{job_dir}-fresh",
        )


def test_cli_runs_live_chain_and_reports_progress(
    spark, responses, stats, tmp_path, job_dir, capsys
):
    train_records = [
        {"timestamp": epoch, "cpu": 5, "mem": 6, "violations": 0, "mean": 9}
        for epoch in range(30)
    ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "quiet.txt").write_text(
        "\n".join(map(json.dumps, train_records))
    )
    responses.send(*[(epoch, f"9,{epoch}") for epoch in range(9)], series="default")
    stats.send(
        *[(epoch, f"{epoch},{90 if epoch == 3 else 5},6") for epoch in range(9)],
        series="default",
    )
    cli.main(
        [
            "live-chain",
            f"{tmp_path}/feed",
            responses.path,
            stats.path,
            job_dir,
            "--start=earliest",
            "--input-ends",
        ]
    )
    assert spark.read.parquet(f"{job_dir}/watch/notices").select(
        "kind", "version", "epoch"
    ).collect() == [("alarm", 1, 3)]

    cli.main(["progress", job_dir])
    output = capsys.readouterr().out.replace(" ", "")
    assert all(
        row in output
        for row in ("|train|30|0|30|", "|aggregate|18|0|4|", "|watch|4|0|4|")
    )


def test_consumer_defaults_to_latest_and_resumes_without_data_loss(
    spark, responses, stats, job_dir
):
    responses.send((1, "old"))
    live.count_messages(spark, responses.path, stats.path, job_dir)
    responses.send((2, "sent while stopped"))
    live.count_messages(spark, responses.path, stats.path, job_dir)
    counts_df = TopicConsumer(spark, job_dir, responses.path, stats.path).read()
    assert counts_df.collect() == [("responsetime", "web", 1, 1, 1)]


def test_violation_notifications_use_configured_limit(spark, responses, job_dir):
    responses.send((1, "19,100"), (1, "20,100"))
    for _ in range(2):
        live.announce_violations(
            spark, responses.path, job_dir, limit_ms=20, **EARLIEST
        )
    assert ViolationNotifier(spark, job_dir).read().collect() == [(1, "web", 100, 20)]


def test_drops_duplicate_sample_arriving_a_year_later(spark, stats, job_dir):
    for batch in ([(100, "100,1,1")], [(4e7, "100,2,2"), (4e7, "99,3,3")]):
        stats.send(*batch)
        live.dedupe_samples(spark, stats.path, job_dir, **EARLIEST)
    assert_same_rows(
        SampleDeduplicator(spark, job_dir).read().collect(),
        [("web", 100, 0, 1, 1), ("web", 99, 2, 3, 3)],
    )


def test_upsert_handles_redelivery_out_of_order_messages_and_crash(
    spark, stats, job_dir, crash
):
    newer = (1, "web", epoch_to_datetime(9), "100,2,2")
    older = (2, "web", epoch_to_datetime(8), "100,1,1")
    stats.put(newer)
    live.upsert_samples(spark, stats.path, job_dir, **EARLIEST)
    stats.put(older, newer, older)
    with patch.object(storage, "COMPACT_EVERY", 2):
        with crash.before_writing(f"{job_dir}/load/rows"):
            live.upsert_samples(spark, stats.path, job_dir)
        live.upsert_samples(spark, stats.path, job_dir)
    assert LatestSampleUpserter(spark, job_dir).read().collect() == [
        ("web", 100, 1, 2, 2, 2)
    ]
    stats.put(older, (3, "web", epoch_to_datetime(10), "100,3,3"))
    live.upsert_samples(spark, stats.path, job_dir)
    assert LatestSampleUpserter(spark, job_dir).read().collect() == [
        ("web", 100, 3, 3, 3, 3)
    ]


STATE_GROWTH_CASES = {
    "dedupe": (
        "stats_msgs",
        lambda n: (n, "web", epoch_to_datetime(n), f"{n},1,1"),
        partial(live.dedupe_samples, **EARLIEST),
    ),
    "upsert": (
        "stats_msgs",
        lambda n: (n, "web", epoch_to_datetime(n), f"{n},1,1"),
        partial(live.upsert_samples, **EARLIEST),
    ),
    "visits": (
        "request_log",
        lambda n: ("s", n, "web", 7, epoch_to_datetime(40 * n), 1, None, 1, "", False),
        live.cut_visits,
    ),
    "transitions": (
        "sensor_rows",
        lambda n: (n, "web", "train", 1, False, n, float(n), 0.0),
        lambda spark, source, job_dir: live.learn_transitions(
            spark, source, f"{job_dir}/model", job_dir
        ),
    ),
}


@pytest.mark.parametrize("stage", STATE_GROWTH_CASES)
def test_rows_read_and_written_after_restart_do_not_grow_with_history(
    default_spark, tmp_path, job_dir, stage
):
    def count_parquet_rows(*folders: str) -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for folder in folders
            for file in Path(folder).rglob("part-*")
        )

    table, make_row, run_job = STATE_GROWTH_CASES[stage]
    inbox = Inbox(tmp_path / "in", table)
    io_counts = []
    for batch_id in range(5):
        # Each batch redelivers the last row of the previous batch.
        inbox.put(*map(make_row, range(10 * batch_id, 10 * batch_id + 11)))
        count_before = count_parquet_rows(job_dir)
        with patch.object(
            DataFrameReader,
            "parquet",
            autospec=True,
            side_effect=DataFrameReader.parquet,
        ) as read_parquet_spy:
            run_job(default_spark, inbox.path, job_dir)
        io_counts.append(
            (
                sum(
                    count_parquet_rows(*call.args[1:])
                    for call in read_parquet_spy.call_args_list
                ),
                count_parquet_rows(job_dir) - count_before,
            )
        )
    assert io_counts[2] == io_counts[3] == io_counts[4] and min(io_counts[4]) > 0

    rows = (
        ProgressTable(default_spark, f"{job_dir}/progress")
        .read()
        .orderBy("finished_at")
        .collect()
    )
    assert [(row.stage, row.batch, row.rows_in) for row in rows] == [
        (stage, batch_id, 11) for batch_id in range(5)
    ]
    assert all(row.milliseconds > 0 and row.rows_out > 0 for row in rows)


def test_streaming_training_stores_deltas_instead_of_full_models(
    default_spark, tmp_path, job_dir
):
    (tmp_path / "feed").mkdir()
    for batch_id, loads in enumerate([[*range(100), *[50] * 20], [50] * 20]):
        records = [
            {"timestamp": 0, "cpu": cpu, "mem": 6, "violations": 0, "mean": 9}
            for cpu in loads
        ]
        (tmp_path / "feed" / f"{batch_id}.txt").write_text(
            "\n".join(map(json.dumps, records))
        )
        live.train(default_spark, f"{tmp_path}/feed", f"{tmp_path}/models", job_dir)
    row_counts = {
        name: storage.read_latest(default_spark, f"{job_dir}/state/{name}").count()
        for name in ("lessons", "headers", "scored")
    }
    assert row_counts == {"lessons": 3, "headers": 3, "scored": 3 * 15}


def test_open_windows_survive_crash_and_max_clock_skew(
    spark, responses, job_dir, crash
):
    responses.send((1000, "80,1060"), (1000, "10,940"), (1000, "1,939"))
    live.roll_up(spark, responses.path, job_dir, **EARLIEST)
    responses.send((1000, "70,940"))
    with crash.before_writing(f"{job_dir}/updates"):
        live.roll_up(spark, responses.path, job_dir)
    live.roll_up(spark, responses.path, job_dir)
    early_windows = [
        ("web", start, 2, 1, 0.5, 40.0, 70) for start in range(890, 950, 10)
    ]
    late_windows = [
        ("web", start, 1, 1, 1.0, 80.0, 80) for start in range(1010, 1070, 10)
    ]
    assert_same_rows(
        SlidingRollup(spark, job_dir).read().collect(), early_windows + late_windows
    )


def test_visit_stays_open_across_batches_and_ignores_duplicates(
    spark, tmp_path, job_dir
):
    log = Inbox(tmp_path / "log", "request_log")
    requests = [
        ("s", seq, "web", 7, epoch_to_datetime(epoch), 1, None, 1, "ERROR", False)
        for seq, epoch in enumerate([0, 30, 60.001])
    ]
    for batch in (requests[:1], requests):
        log.put(*batch)
        live.cut_visits(spark, log.path, job_dir)
    job = VisitSessionizer(spark, job_dir)
    select_exprs = [
        "unix_seconds(first_ts)",
        "unix_seconds(last_ts)",
        "requests",
        "errors",
    ]
    assert job.ended.read().selectExpr(select_exprs).collect() == [(0, 30, 2, 2)]
    assert_same_rows(
        job.read().selectExpr(select_exprs).collect(), [(0, 30, 2, 2), (60, 60, 1, 1)]
    )


def test_stream_trained_model_scores_stream_with_pinned_version(
    spark, tmp_path, job_dir
):
    readings = Inbox(tmp_path / "in", "sensor_rows")
    model_dir = str(tmp_path / "model")
    scoring_dir = f"{job_dir}-2"
    loads = [
        ("train", 0.0),
        ("test", 0.0),
        ("train", 50.0),
        ("test", 50.0),
        ("test", 0.0),
    ]
    rows = [
        (n, "web", phase, 1, False, n, cpu, 0.0) for n, (phase, cpu) in enumerate(loads)
    ]
    for batch in (rows[:2], rows[2:]):
        readings.put(*batch)
        live.learn_transitions(spark, readings.path, model_dir, job_dir)
    assert TransitionLearner(spark, job_dir, model_dir).read().collect() == [
        ("web", 1, 0, 240, 1)
    ]

    live.alarm_on_novelty(spark, readings.path, model_dir, scoring_dir)
    assert NoveltyAlarmJob(spark, scoring_dir, model_dir).read().collect() == [
        (4, "web", 3, 4, 1.0)
    ]

    # The stored model now learns the 50 -> 0 transition, but the scoring job stays pinned to its initial version.
    loads = [("train", 0.0), ("test", 50.0), ("test", 0.0)]
    readings.put(
        *[
            (n, "web", phase, 1, False, n, cpu, 0.0)
            for n, (phase, cpu) in enumerate(loads, start=5)
        ]
    )
    live.learn_transitions(spark, readings.path, model_dir, job_dir)
    live.alarm_on_novelty(spark, readings.path, model_dir, scoring_dir)
    assert sorted(
        row.reading_id
        for row in NoveltyAlarmJob(spark, scoring_dir, model_dir).read().collect()
    ) == [4, 7]
