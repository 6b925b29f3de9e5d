"""Tests for the load forecast and violation risk models: held-out quality and no look-ahead leakage."""

from __future__ import annotations

import json
import math

import pytest

from foreshock.jobs import learning
from foreshock.models import rhythm, risk
from foreshock.plans.feed_sql import READ_FEED_RECORDS
from foreshock.sources.storage import read_latest
from foreshock.sources.tables import SCHEMAS, table_path
from tests import by_hand, made_up
from tests.comparing import assert_same_rows

FORECAST_TARGETS_SQL = """
WITH loads AS (
    SELECT reading_id, series_id, phase, least(greatest(cpu, 0), 100) AS cpu,
           row_number() OVER (PARTITION BY series_id, phase ORDER BY reading_id) AS r
    FROM sensor_rows WHERE isfinite(cpu)),
trained AS (SELECT series_id, avg(cpu) AS train_mean FROM loads WHERE phase = 'train' GROUP BY ALL)
SELECT a.reading_id, step, b.cpu AS actual, a.cpu AS current, train_mean
FROM (SELECT *, unnest(range(1, 8)) AS step FROM loads JOIN trained USING (series_id) WHERE phase = 'test') a
JOIN loads b ON b.series_id = a.series_id AND b.phase = 'test' AND b.r = a.r + step"""

HELD_OUT_SQL = f"""
SELECT series_id, r, bool_or(violations > 0 OR mean >= 70)
           OVER (PARTITION BY series_id ORDER BY r ROWS BETWEEN 1 FOLLOWING AND 50 FOLLOWING) AS violation_ahead
FROM (SELECT *, count(*) OVER (PARTITION BY series_id) AS n FROM ({READ_FEED_RECORDS}) WHERE phase = 'test')
QUALIFY r > n // 2 AND r <= n - 50"""


@pytest.fixture(scope="module", autouse=True)
def start_queries(odd, recorded):
    for results in (odd, recorded):
        results.start("learned_cpu_forecast", "learned_violation_risk")


def test_every_test_reading_is_forecast_within_range(odd):
    forecasts = odd.frame("learned_cpu_forecast")
    columns = ["reading_id", "step", "actual"]
    assert_same_rows(
        *(
            list(df[columns].itertuples(index=False))
            for df in (forecasts, odd.sql(FORECAST_TARGETS_SQL))
        )
    )
    assert forecasts.forecast.between(0, 100).all()


def test_forecast_beats_both_baselines(recorded):
    df = recorded.frame("learned_cpu_forecast").merge(
        recorded.sql(FORECAST_TARGETS_SQL)
    )
    errors = df[["forecast", "current", "train_mean"]].sub(df.actual, axis=0).abs()
    assert len(df) > 10_000
    assert errors.median().idxmin() == errors.mean().idxmin() == "forecast"


def test_forecast_job_learns_sine_wave_and_reports_errors(spark, tmp_path):
    wave = [
        (
            i,
            "a",
            "train" if i < 400 else "test",
            1,
            False,
            i,
            50 + 20 * math.sin(i / 3),
            9.0,
        )
        for i in range(600)
    ]
    learning.forecast_load(
        spark, made_up.write_table(tmp_path / "in", "sensor_rows", wave), str(tmp_path)
    )
    errors = read_latest(spark, str(tmp_path / "errors")).collect()
    assert len(errors) == 7
    assert all(
        row.model_median < 0.1 and min(row.repeat_median, row.train_mean_median) > 4
        for row in errors
    )

    model = read_latest(spark, str(tmp_path / "model"))
    readings = spark.createDataFrame(wave, SCHEMAS["sensor_rows"])
    full_run_df = read_latest(spark, str(tmp_path / "forecasts")).filter(
        "reading_id < 450"
    )
    truncated_run_df = rhythm.forecast(
        readings.filter("reading_id BETWEEN 400 AND 449"), model
    )
    assert_same_rows(
        truncated_run_df.drop("actual").collect(), full_run_df.drop("actual").collect()
    )


def test_risk_is_predicted_for_exactly_the_held_out_records(odd):
    assert_same_rows(
        [row[:3] for row in odd.rows("learned_violation_risk")],
        odd.sql(HELD_OUT_SQL).itertuples(index=False),
    )
    assert odd.frame("learned_violation_risk").risk.between(0, 1).all()


def test_risk_meets_minimum_auc_on_held_out_records(recorded):
    df = recorded.frame("learned_violation_risk")
    assert by_hand.auc(df.risk, df.violation_ahead) >= 0.8


def test_risk_job_is_deterministic_and_reports_auc(spark, odd, tmp_path):
    second_run = learning.learn_violation_risk(
        spark, table_path(odd.data_dir, "feed_lines"), str(tmp_path)
    )
    assert sorted(map(tuple, second_run.collect())) == sorted(
        odd.rows("learned_violation_risk")
    )
    first_run = odd.frame("learned_violation_risk")
    reported_auc = read_latest(spark, str(tmp_path / "quality")).first().auc
    assert reported_auc == pytest.approx(
        by_hand.auc(first_run.risk, first_run.violation_ahead)
    )


def test_features_do_not_leak_future_load_or_violations(spark):
    def collect_features(future_cpu: float, violations: int) -> list:
        rows = [
            ("a", i, future_cpu if i >= 45 else 30.0 + i % 7, 20.0, violations, 9)
            for i in range(90)
        ]
        schema = "series_id string, line_id bigint, cpu double, mem double, violations bigint, mean bigint"
        examples = risk.examples(spark.createDataFrame(rows, schema))
        return sorted(examples.filter("r <= 45").select("r", "features").collect())

    assert collect_features(future_cpu=10.0, violations=0) == collect_features(
        future_cpu=99.0, violations=1
    )


def test_risk_is_one_half_for_feed_without_violations(spark, tmp_path):
    payload = json.dumps(
        {"timestamp": 1, "cpu": 5, "mem": 5, "violations": 0, "mean": 5}
    )
    path = made_up.write_table(
        tmp_path / "in", "feed_lines", [(i, "a", "test", payload) for i in range(120)]
    )
    assert [
        row.risk
        for row in learning.learn_violation_risk(spark, path, str(tmp_path)).collect()
    ] == [0.5] * 10
