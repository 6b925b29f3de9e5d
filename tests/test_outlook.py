"""Tests for prediction intervals and overload probabilities in batch and streaming jobs."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foreshock import cli
from foreshock.jobs import learning, live
from foreshock.models.voters import summarize_distributions
from foreshock.sources.storage import read_latest
from foreshock.streaming.forecasts import Forecaster, read_forecast_quality
from tests import by_hand
from tests.comparing import assert_same_rows, assert_same_table
from tests.inboxes import feed_line, progress, write_lines


def make_wave_lines(
    series_id: str, epochs: range, baseline: int = 70, noise: int = 2
) -> list[str]:
    rng = Random(epochs.start)
    loads = [
        round(baseline + 15 * math.sin(epoch / 6) + rng.gauss(0, noise))
        for epoch in epochs
    ]
    return [
        feed_line(epoch, load, series_id=series_id)
        for epoch, load in zip(epochs, loads)
    ]


@given(
    weights=st.lists(st.integers(1, 99), min_size=1, max_size=12),
    coverage=st.floats(0.01, 0.999),
)
def test_prediction_interval_is_narrowest_equal_tailed_interval(weights, coverage):
    probs = np.array(weights) / sum(weights)
    tail_prob = (1 - coverage) / 2
    tolerance = 1e-12
    mode, confidence, low, high, interval_prob, overload_prob = (
        stat[0] for stat in summarize_distributions(probs[None], coverage, 3)
    )
    assert (mode, confidence) == (weights.index(max(weights)), max(probs))
    assert (
        sum(probs[:low]) - tolerance <= tail_prob <= sum(probs[: low + 1]) + tolerance
    )
    assert (
        sum(probs[high + 1 :]) - tolerance <= tail_prob <= sum(probs[high:]) + tolerance
    )
    assert (interval_prob, overload_prob) == pytest.approx(
        (sum(probs[low : high + 1]), sum(probs[3:]))
    )


def test_intervals_meet_nominal_coverage_unless_series_drifts(default_spark, tmp_path):
    train_path = write_lines(
        tmp_path / "train" / "feed.txt",
        make_wave_lines("same", range(3000)) + make_wave_lines("changed", range(3000)),
    )
    test_lines = make_wave_lines("same", range(5000, 7000)) + make_wave_lines(
        "changed", range(5000, 7000), noise=12
    )
    cli.main(["fit-confidence", train_path, f"{tmp_path}/models"])
    cli.main(
        [
            "outlook",
            write_lines(tmp_path / "test" / "feed.txt", test_lines),
            f"{tmp_path}/models",
            f"{tmp_path}/out",
        ]
    )
    quality = read_latest(default_spark, f"{tmp_path}/out/outlook_quality").toPandas()
    stable, drifted = (
        quality[quality.series_id == name] for name in ("same", "changed")
    )
    assert len(stable) == len(drifted) == 14 and quality.promised.min() >= 0.9
    assert (stable.coverage - stable.promised).abs().max() < 0.04 and (
        stable.brier < stable.steady_brier
    ).all()
    assert (drifted.coverage < drifted.promised - 0.1).all()


def test_streaming_forecasts_are_unaffected_by_batching_crash_and_retraining(
    without_broadcasts, tmp_path, job_dir, crash, capsys
):
    spark = without_broadcasts
    model_dir = f"{tmp_path}/models"
    lines = make_wave_lines("web", range(500, 570))
    train_lines = make_wave_lines("web", range(300)) + make_wave_lines(
        "idle", range(50)
    )
    learning.fit_confidence(
        spark, write_lines(tmp_path / "train" / "feed.txt", train_lines), model_dir
    )
    # The malformed line is synthetic test data.
    batches = [
        ["junk"],
        lines[:40]
        + make_wave_lines("idle", range(9))
        + make_wave_lines("untrained", range(3)),
        lines[40:43],
        lines[43:],
    ]
    full_feed_path = write_lines(tmp_path / "whole" / "feed.txt", sum(batches, []))
    quality_df = learning.forecast_outlook(
        spark, full_feed_path, model_dir, f"{tmp_path}/out"
    )

    for batch_id, batch_lines in enumerate(batches):
        source = write_lines(tmp_path / "live" / f"{batch_id}.txt", batch_lines)
        if batch_id == 2:
            learning.fit_confidence(spark, full_feed_path, model_dir)
            with crash.before_writing(f"{job_dir}/settled"):
                live.forecast(spark, source, model_dir, job_dir, timed=True)
        live.forecast(spark, source, model_dir, job_dir, timed=True)

    job = Forecaster(spark, job_dir, model_dir)
    expected_df = read_latest(spark, f"{tmp_path}/out/outlook")
    assert_same_rows(
        job.issued.read().collect(), expected_df.drop("actual_bucket").collect()
    )
    assert_same_rows(
        job.settled.read().collect(),
        expected_df.where("actual_bucket IS NOT NULL").collect(),
    )
    assert_same_rows(
        read_forecast_quality(spark, job_dir).collect(), quality_df.collect()
    )
    assert progress(
        spark, job_dir, "rows_in", "rows_out", "skipped.no_record", "skipped.no_model"
    ) == (83, 79, 1, 3)
    assert job.timings.read().count() == 79
    with pytest.raises(ValueError, match="other settings"):
        Forecaster(spark, job_dir, model_dir, coverage=0.5)
    cli.main(["drift", job_dir, "--worst=28"])
    assert "|web|1|7|63|" in capsys.readouterr().out.replace(" ", "")


def test_streaming_forecasts_match_batch_forecasts(odd):
    odd.start(
        "forecast_outlook_stream",
        "forecast_range_quality",
        "trained_forecast_confidence",
    )
    stream_result = odd.table("forecast_outlook_stream")
    batch_result = odd.table("trained_forecast_confidence")
    common_columns = [
        name for name in batch_result.column_names if name in stream_result.column_names
    ]
    assert_same_table(
        stream_result.select(common_columns), batch_result.select(common_columns)
    )


def test_quality_report_aggregates_settled_forecasts(odd):
    expected = []
    for key, group in odd.frame("forecast_outlook_stream").groupby(
        ["series_id", "model", "step"]
    ):
        actual_overload, prior_overload = (
            group[name] >= by_hand.bucket(80) for name in ("actual_bucket", "bucket")
        )
        coverages = (
            group.range_chance.mean(),
            group.actual_bucket.between(group.low_bucket, group.high_bucket).mean(),
        )
        mean_width = (group.high_bucket - group.low_bucket).mean() * 100 / 479
        brier_scores = ((group.overload_chance - actual_overload) ** 2).mean(), (
            actual_overload != prior_overload
        ).mean()
        expected.append(
            (
                *key,
                len(group),
                *coverages,
                mean_width,
                actual_overload.sum(),
                *brier_scores,
            )
        )
    assert_same_rows(odd.rows("forecast_range_quality"), expected)
