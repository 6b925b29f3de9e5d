"""Tests for the three online models: parity with a per-record reference on edge cases, and quality on recorded data."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

import pandas as pd
import pytest
from foreshock.models.load_models import SCORED_COLUMNS
from foreshock.models.saved_models import parse_model_specs
from foreshock.plans.feed_sql import READ_FEED_RECORDS
from foreshock.plans.messages_sql import LATE_MESSAGES, VALID_RESPONSES, VALID_STATS
from foreshock.plans.streams_sql import AGGREGATOR_STREAM
from foreshock.sources.storage import read_latest
from tests import by_hand
from tests.comparing import assert_same_rows

MODEL_QUERIES = ["train_models", "evaluate_model", "messages_to_verdicts"]


@pytest.fixture(scope="module", autouse=True)
def start_queries(odd, recorded):
    odd.start(
        *MODEL_QUERIES,
        "train_models_stream",
        "watch_feed_stream",
        "compare_trained_models",
        "trained_model_detection",
    )
    odd.start("live_chain_progress_stream")
    recorded.start(
        *MODEL_QUERIES, "evaluate_saved_models", "watch_pinned_models_stream"
    )


def group_by_series(records: pd.DataFrame) -> dict[str, pd.DataFrame]:
    flagged = records.assign(
        violation=(records["violations"] > 0) | (records["mean"] >= 70)
    )
    return dict(list(flagged.groupby("series_id")))


@pytest.fixture(scope="module")
def feed(odd) -> dict[str, dict[str, pd.DataFrame]]:
    return {
        phase: group_by_series(rows)
        for phase, rows in odd.sql(READ_FEED_RECORDS).sort_values("r").groupby("phase")
    }


@pytest.fixture(scope="module")
def trained(feed) -> dict[tuple[str, int], tuple[by_hand.LoadModel, list[tuple]]]:
    models = {
        (series, model_id): by_hand.LoadModel(model_id)
        for series in feed["train"]
        for model_id in (1, 2, 3)
    }
    return {
        key: (model, model.train(feed["train"][key[0]]))
        for key, model in models.items()
    }


def score_recordings(
    trained, recordings: dict[str, pd.DataFrame]
) -> dict[str, pd.DataFrame]:
    scored = {}
    for series, records in recordings.items():
        if (series, 1) in trained:
            scores, peaks = zip(*trained[series, 1][0].watch(records))
            alarms = [index > 0 and peak > 0.85 for index, peak in enumerate(peaks)]
            outcomes = by_hand.labels(alarms, list(records["violation"]))
            scored[series] = records.assign(
                score=scores, peak=peaks, alarm=alarms, outcome=outcomes
            )
    return scored


def versions(feed, trained, save_every: int) -> list[tuple]:
    rows = []
    for (series, model_id), (_, log) in trained.items():
        for version, offset in enumerate(range(0, len(log), save_every), start=1):
            chunk = log[offset : offset + save_every]
            last = feed["train"][series].iloc[chunk[-1][0] - 1]
            rows.append(
                (
                    series,
                    model_id,
                    version,
                    last["r"],
                    last["line_id"],
                    last["epoch"],
                    fmean(e[2] for e in chunk),
                )
            )
    return rows


def to_training_log_rows(trained) -> list[tuple]:
    return [(*key, *entry) for key, (_, log) in trained.items() for entry in log]


def reference_frozen_scores(
    feed, series: str, model_id: int, records_seen: int
) -> list[tuple[float, float]]:
    model = by_hand.LoadModel(model_id)
    model.train(feed["train"][series][:records_seen])
    return model.watch(feed["test"][series])


def write_feed_in_batches(odd, output_dir, num_batches: int):
    """Write the feed as JSON Lines, one batch per iteration, yielding each batch index."""
    lines = odd.sql("SELECT * FROM feed_lines ORDER BY line_id")
    output_dir.mkdir()
    for batch_id in range(num_batches):
        batch = lines.iloc[
            batch_id
            * len(lines)
            // num_batches : (batch_id + 1)
            * len(lines)
            // num_batches
        ]
        batch.to_json(output_dir / f"{batch_id}.json", orient="records", lines=True)
        yield batch_id


def test_training_matches_reference_model(odd, trained):
    assert_same_rows(odd.rows("train_models"), to_training_log_rows(trained))


def test_streaming_training_saves_each_model_at_end_of_input(odd, feed, trained):
    assert_same_rows(odd.rows("train_models_stream"), versions(feed, trained, 2185))


@pytest.mark.parametrize("models", ["", "4", "1@latest", "1:high"])
def test_rejects_invalid_model_specs(models):
    with pytest.raises(ValueError):
        parse_model_specs(models)


def test_frozen_model_scores_alarms_and_labels_match_reference(odd, feed, trained):
    expected = [
        (
            series,
            row.r,
            row.epoch,
            row.violation,
            row.score,
            row.peak,
            row.alarm,
            *row.outcome,
        )
        for series, records in score_recordings(trained, feed["test"]).items()
        for row in records.itertuples()
    ]
    assert_same_rows(odd.rows("evaluate_model"), expected)


def test_streaming_scores_match_batch_scores(odd, feed, trained):
    expected = [
        (series, *row)
        for series, df in score_recordings(trained, feed["test"]).items()
        for row in zip(
            df.r,
            df.epoch,
            df.violation,
            df.violation.cumsum(),
            df.peak,
            df.alarm,
            df.alarm.cumsum(),
        )
    ]
    assert_same_rows(odd.rows("watch_feed_stream"), expected)


def test_pipeline_evaluates_streaming_aggregator_output(odd, trained):
    expected = []
    for series, records in score_recordings(
        trained, group_by_series(odd.sql(AGGREGATOR_STREAM).sort_values("epoch"))
    ).items():
        violations, num_evaluated = list(records["violation"]), len(records) - 50
        if num_evaluated > 0:
            at_risk = sum(any(violations[r : r + 51]) for r in range(num_evaluated))
            metrics = by_hand.confusion_metrics(
                list(records["outcome"])[:num_evaluated]
            )
            expected.append(
                (
                    series,
                    len(records),
                    sum(violations[:num_evaluated]),
                    at_risk,
                    *metrics,
                )
            )
    assert expected
    assert_same_rows(odd.rows("messages_to_verdicts"), expected)


@pytest.mark.parametrize("threshold_pct", [0, 20, 85, 100])
def test_trained_models_are_compared_on_their_peak_scores(
    odd, feed, trained, threshold_pct
):
    outcomes = defaultdict(list)
    for (series, model_id), (model, _) in trained.items():
        if series in feed["test"]:
            records = feed["test"][series]
            alarms = [
                r > 0 and peak > threshold_pct / 100
                for r, (_, peak) in enumerate(model.watch(records))
            ]
            outcomes[model_id] += by_hand.labels(alarms, list(records["violation"]))[
                :-50
            ]
    actual = [
        (row[0], *row[3:9])
        for row in odd.rows("compare_trained_models")
        if row[1] == threshold_pct
    ]
    assert_same_rows(
        actual,
        [
            (model_id, *by_hand.confusion_metrics(labels))
            for model_id, labels in outcomes.items()
        ],
    )


def test_trained_model_is_evaluated_once_per_fault(odd, feed, trained):
    scored = score_recordings(trained, feed["test"])
    expected = []
    faults_sql = "SELECT *, coalesce(end_epoch, start_epoch + 100) AS stop FROM fault_injections WHERE executed"
    for fault in odd.sql(faults_sql).itertuples():
        if fault.series_id in scored:
            fault_df = scored[fault.series_id].query(
                f"{fault.start_epoch} <= epoch < {fault.stop}"
            )
            first_epochs = [
                min(fault_df.epoch[fault_df[flag]], default=None)
                for flag in ("alarm", "violation")
            ]
            expected += [(fault.injection_id, 1, *first_epochs)] * bool(len(fault_df))
    assert_same_rows([row[:4] for row in odd.rows("trained_model_detection")], expected)


def test_anomaly_scores_decrease_during_training(recorded):
    for _, log in recorded.frame("train_models").groupby("model"):
        assert (
            log.anomaly_score[log.r > 100].mean()
            < log.anomaly_score[log.r <= 20].mean() / 2
        )


def test_violating_records_score_higher(recorded):
    records = recorded.frame("evaluate_model")
    assert by_hand.auc(records.score, records.violation) >= 0.85


def test_pipeline_alarm_precision_exceeds_base_rate(recorded):
    totals = recorded.frame("messages_to_verdicts").sum(numeric_only=True)
    assert totals.tp / (totals.tp + totals.fp) > totals.at_risk / (
        totals.tp + totals.fp + totals.tn + totals.fn
    )


def test_threshold_sweep_counts_match_evaluation_at_same_threshold(odd):
    records = odd.frame("evaluate_model")
    evaluated = records[
        records.r <= records.groupby("series_id").r.transform("max") - 50
    ]
    [sweep_row] = (
        odd.frame("compare_trained_models")
        .query("model == 1 and threshold_pct == 85")
        .itertuples()
    )
    assert [sweep_row.tp, sweep_row.fp, sweep_row.tn, sweep_row.fn] == [
        (evaluated.label == label).sum() for label in ("TP", "FP", "TN", "FN")
    ]


def test_latest_saved_models_meet_minimum_auc_and_model_1_matches_evaluation(recorded):
    saved = recorded.frame("evaluate_saved_models")
    evaluated = recorded.frame("evaluate_model").drop(columns="lead_time")
    latest = saved[
        saved.version == saved.groupby(["series_id", "model"]).version.transform("max")
    ]
    assert len(latest) < len(saved)
    assert all(
        by_hand.auc(rows.score, rows.violation) >= 0.75
        for _, rows in latest.groupby("model")
    )
    assert_same_rows(
        latest.query("model == 1")[evaluated.columns].values.tolist(),
        evaluated.values.tolist(),
    )


def test_streaming_scoring_pins_initial_model_versions(recorded):
    saved = recorded.frame("evaluate_saved_models").sort_values("r")
    streamed = recorded.frame("watch_pinned_models_stream")
    pinned = saved[
        saved.version == saved.groupby(["series_id", "model"]).version.transform("min")
    ]
    pinned = pinned.assign(
        alarm=(pinned.r > 1)
        & (pinned.peak_score > pinned.model.map({1: 0.98, 2: 0.99, 3: 0.99}))
    )
    pinned = pinned.assign(
        alarms_so_far=pinned.groupby(["series_id", "model"]).alarm.cumsum()
    )
    assert_same_rows(streamed.values.tolist(), pinned[streamed.columns].values.tolist())


def test_pipeline_progress_accounts_for_every_row_of_each_stream(odd, feed):
    def count_rows(from_clause: str) -> int:
        return odd.sql(f"SELECT count(*) FROM {from_clause}").iloc[0, 0]

    lines = count_rows("feed_lines WHERE phase = 'train'")
    train_records = sum(map(len, feed["train"].values()))
    messages = count_rows("response_msgs") + count_rows("stats_msgs")
    published = odd.sql(AGGREGATOR_STREAM)
    dropped = (
        messages
        - count_rows(VALID_RESPONSES)
        - count_rows(VALID_STATS)
        + count_rows(f"({LATE_MESSAGES})")
    )
    scored = published.series_id.isin(feed["train"]).sum()
    expected = [
        ("train", lines, lines - train_records, train_records),
        ("aggregate", messages, dropped, len(published)),
        ("watch", len(published), len(published) - scored, scored),
    ]
    assert_same_rows(
        [row[:4] for row in odd.rows("live_chain_progress_stream")], expected
    )
    for stage in odd.frame("live_chain_progress_stream").itertuples():
        assert stage.batches >= 3 and 0 < stage.max_batch_ms < stage.busy_ms
        assert stage.ms_per_row == stage.busy_ms / stage.rows_in
