"""Tests for forecast probabilities: valid distributions, no look-ahead leakage, and calibration on the test feed."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreshock.jobs import ingest, learning
from foreshock.models import voters
from foreshock.models.confidence import COUNT_KEYS, Classifiers
from foreshock.models.saved_models import ModelStore, parse_model_specs
from foreshock.plans.feed_sql import COUNTED_PROBABILITIES
from foreshock.sources.storage import read_latest
from foreshock.sources.tables import table_path
from tests import by_hand
from tests.comparing import assert_same_rows

BUCKET = st.integers(0, 479) | st.sampled_from([0, 5, 479])
CELLS = st.lists(
    st.tuples(
        st.integers(0, 1), st.integers(0, 4), BUCKET, BUCKET, st.integers(1, 10**9)
    ),
    max_size=30,
)


@pytest.fixture(scope="module", autouse=True)
def start_queries(odd, recorded):
    for results in (odd, recorded):
        results.start("trained_forecast_confidence")
    odd.start("forecast_reliability")


def records(spark, **loads: list[float]):
    rows = [
        (series, n, float(load), 0.0)
        for series in loads
        for n, load in enumerate(loads[series])
    ]
    return spark.createDataFrame(
        rows, "series_id string, line_id bigint, cpu double, mem double"
    )


@given(cells=CELLS, trends=st.sampled_from([1, 5]), step=st.integers(1, 7))
@settings(deadline=None, max_examples=40)
def test_bucket_probabilities_are_positive_and_sum_to_one(cells, trends, step):
    counts = pa.array(
        cells, pa.struct(dict.fromkeys([*COUNT_KEYS, "pairs"], pa.int64()))
    )
    weights = voters.fit_weights(voters.build_count_table(counts, 2, trends), step)
    probs = voters.probabilities(
        counts, trends, step, weights, *np.indices((trends, 101)).reshape(2, -1)
    )
    assert probs.shape == (trends * 101, 480) and probs.min() > 0
    np.testing.assert_allclose(probs.sum(axis=1), 1)


def test_confidence_matches_true_probability_and_trend_disambiguates_load(spark):
    rng = Random(1)
    loads = {
        "coin": rng.choices([20, 60.4], [7, 3], k=2000),
        "saw": [3 * abs(n % 48 - 24) for n in range(2000)],
    }
    test_df = records(spark, coin=[20, 20], saw=loads["saw"][:14], untrained=[1, 2])
    result = (
        Classifiers.fit(records(spark, **loads))
        .forecast(test_df)
        .where("step = 1")
        .toPandas()
    )
    forecasts = result.set_index(["series_id", "r", "model"]).sort_index()
    assert set(result.series_id) == {"coin", "saw"}
    assert list(forecasts.confidence["coin", 1]) == pytest.approx([0.7, 0.7], abs=0.04)
    # Halfway down the triangle wave, the load alone cannot distinguish a falling edge from a rising one.
    assert list(forecasts.actual_probability["saw", 13]) == pytest.approx(
        [0.5, 1], abs=0.04
    )
    latest = forecasts.loc["saw", 14, 2]
    assert latest.forecast_bucket == by_hand.bucket(30) and math.isnan(
        latest.actual_probability
    )


def test_forecast_is_independent_of_future_records_and_block_size(spark, default_spark):
    rng = Random(2)
    loads = [round(40 + 9 * math.sin(n / 3) + rng.gauss(0, 1)) for n in range(300)]
    results = []
    for session, future in ((spark, loads[40:80]), (default_spark, [99] * 9)):
        forecasts = Classifiers.fit(records(session, web=loads)).forecast(
            records(session, web=loads[:40] + future)
        )
        results.append(
            sorted(
                forecasts.where("r <= 40")
                .select("model", "r", "step", "confidence")
                .collect()
            )
        )
    assert results[0] == results[1] and len(results[0]) == 40 * 14


def test_job_shares_model_store_and_reports_calibration_with_count_baseline(
    default_spark, odd, tmp_path
):
    spark = default_spark
    model_dir = f"{tmp_path}/models"
    feed_path = table_path(odd.data_dir, "feed_lines")
    train, test = (
        ingest.export_feed(spark, feed_path, f"{tmp_path}/{phase}", phase)
        for phase in ("train", "test")
    )
    with pytest.raises(FileNotFoundError):
        learning.forecast_with_confidence(spark, test, model_dir, str(tmp_path))
    learning.fit_models(spark, train, model_dir)
    learning.fit_confidence(spark, train, model_dir)
    learning.forecast_with_confidence(spark, test, model_dir, str(tmp_path))
    assert (
        ModelStore(spark, model_dir)
        .load(parse_model_specs("1"))[0]
        .where("series_id = 'busy'")
        .count()
        == 1
    )

    baseline = odd.sql(COUNTED_PROBABILITIES)
    joined = odd.frame("trained_forecast_confidence").merge(
        baseline, validate="many_to_one"
    )
    assert (
        len(joined)
        == odd.table("trained_forecast_confidence").num_rows
        == 2 * len(baseline)
    )
    expected = [
        (
            *key,
            len(rows),
            *-np.log(rows[["actual_probability", "counted_probability"]]).mean(),
            rows.confidence.mean(),
        )
        for key, rows in joined.groupby(["model", "step"])
    ]
    assert_same_rows(
        read_latest(spark, f"{tmp_path}/calibration").drop("share_right").collect(),
        expected,
    )


def test_confidence_is_calibrated_and_beats_count_baseline_on_test_feed(recorded):
    joined = recorded.frame("trained_forecast_confidence").merge(
        recorded.sql(COUNTED_PROBABILITIES)
    )
    for _, rows in joined.groupby("model"):
        assert len(rows) > 10_000
        assert rows.confidence.mean() == pytest.approx(
            (rows.forecast_bucket == rows.actual_bucket).mean(), abs=0.04
        )
    for _, rows in joined.groupby(["model", "step"]):
        assert (
            np.log(rows.actual_probability).mean()
            > np.log(rows.counted_probability).mean()
        )


def test_reliability_groups_forecasts_into_ten_confidence_bins(odd):
    forecasts = odd.frame("trained_forecast_confidence")
    expected = [
        (
            *key,
            len(rows),
            rows.confidence.mean(),
            (rows.forecast_bucket == rows.actual_bucket).mean(),
        )
        for key, rows in forecasts.groupby(
            ["model", (10 * forecasts.confidence).astype(int) * 10]
        )
    ]
    assert_same_rows(
        [(*row[:3], *row[5:]) for row in odd.rows("forecast_reliability")], expected
    )


def test_voter_probabilities_are_computed_only_for_requested_states():
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.05, (5, voters.LEVELS, voters.LEVELS)).astype(float)
    trend, level, target = np.array([[4, 0, 4, 2], [100, 0, 100, 50], [0, 100, 99, 50]])
    states, state_index = voters.distinct_states(trend, level)
    for rows, cells in zip(
        voters.compute_voter_probabilities(counts, 3, *states),
        voters.compute_voter_probabilities(counts, 3, trend, level, target),
    ):
        assert rows.sum(axis=1) == pytest.approx([1, 1, 1])
        assert list(rows[state_index, target]) == list(cells)
