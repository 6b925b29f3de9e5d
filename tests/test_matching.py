"""Tests for matching alarms and violations that arrive on separate streams."""

from __future__ import annotations

import pytest

from foreshock.jobs import live
from foreshock.plans.streams_sql import MATCH_ALARMS_FEEDBACK_STREAM
from foreshock.sources.tables import load
from foreshock.streaming.matching import AlarmMatcher
from tests.comparing import assert_same_table, run_sql
from tests.inboxes import Inbox, progress
from tests.made_up import START_EPOCH


@pytest.fixture(scope="module", autouse=True)
def start_queries(odd):
    odd.start("match_alarms_feedback_stream", "label_outcomes_by_time")


def test_each_outcome_is_written_exactly_once_as_soon_as_it_is_final(
    default_spark, tmp_path, job_dir, crash
):
    scores, feedback = (
        Inbox(tmp_path / name, "detector_log") for name in ("scores", "feedback")
    )
    job = AlarmMatcher(default_spark, job_dir)
    seen = []

    def send(inbox: Inbox, flags: dict[int, int]) -> None:
        inbox.put(
            *[
                ("web", 1, epoch, None, None, [float(flag)], flag, 9)
                for epoch, flag in flags.items()
            ]
        )

    def collect_new_outcomes(**options) -> list[tuple]:
        written = live.match_alarms(
            default_spark, scores.path, feedback.path, job_dir, **options
        ).collect()
        added = sorted(row[2:] for row in written if row not in seen)
        assert len(written) == len(seen) + len(added)
        seen[:] = written
        return added

    # The first record never raises an alarm, and no outcome is final until both streams have data.
    send(scores, {0: 1, 10: 1, 20: 1, 30: 0})
    assert collect_new_outcomes() == []
    # A non-violating record makes the alarm at 10 a false positive; the violation at 70 matches the alarm at 20.
    send(feedback, {60: 0, 70: 1, 200: 1, 400: 1})
    with crash.before_writing(f"{job_dir}/outcomes"):
        collect_new_outcomes()
    assert collect_new_outcomes() == [
        ("alarm", 10, None, None, "FP"),
        ("alarm", 20, 70, 50, "TP"),
        ("violation", 70, 20, 50, "warned"),
    ]
    # Scores reach 200 with no new alarm, so the violation at 200 was missed. The alarm at 20 is a duplicate.
    send(scores, {20: 1, 200: 0})
    assert collect_new_outcomes() == [("violation", 200, None, None, "missed")]
    assert job.remembered.read().collect() == [("web", 1, "violation", 400, False)]
    assert job.stale.read().collect() == [("web", 1, "alarm", 20)]

    send(scores, {400: 1, 401: 1})
    flushed = [
        ("alarm", 400, 400, 0, "TP"),
        ("alarm", 401, None, None, "PENDING"),
        ("violation", 400, 400, 0, "warned"),
    ]
    assert collect_new_outcomes(input_ends=True) == flushed
    assert collect_new_outcomes(input_ends=True) == []
    assert progress(default_spark, job_dir, "rows_in", "rows_out", "skipped.stale") == (
        12,
        7,
        1,
    )


def test_output_is_unchanged_when_feedback_stream_runs_ahead(
    without_broadcasts, odd_dir, tmp_path, job_dir
):
    log_df = load(without_broadcasts, odd_dir, "detector_log")
    paths = (f"{tmp_path}/scores", f"{tmp_path}/feedback")
    for operator in ("<=", ">="):
        for path, cutoff in zip(paths, (START_EPOCH + 40, START_EPOCH + 260)):
            log_df.filter(f"epoch {operator} {cutoff}").write.mode("append").parquet(
                path
            )
        matched_df = live.match_alarms(
            without_broadcasts, *paths, job_dir, input_ends=operator == ">="
        )
    assert_same_table(
        matched_df.toArrow(), run_sql(MATCH_ALARMS_FEEDBACK_STREAM, odd_dir)
    )


def test_streaming_alarm_labels_match_batch_job(odd):
    alarms = odd.frame("match_alarms_feedback_stream").query("kind == 'alarm'")
    joined = alarms.merge(
        odd.frame("label_outcomes_by_time"), on=["series_id", "model", "epoch", "gap_s"]
    )
    assert len(joined) == len(alarms) and (joined.outcome == joined.label).all()
    assert set(joined.label) == {"TP", "FP", "PENDING"}
