"""Test confidence intervals for F1 differences against a reference bootstrap implementation."""

from __future__ import annotations

import math
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from foreshock.operators.bootstrap import f1_intervals, fleet_intervals, poisson_weight
from foreshock.plans.detectors_sql import POOLED_F1_DIFFERENCES
from tests.comparing import assert_same_rows, assert_same_table, run_sql

LABELLED_SCHEMA = (
    "series_id string, model int, version bigint, r bigint, n bigint, label string"
)
COUNTS_SCHEMA = "series_id string, candidate string, tp bigint, errors bigint"


@pytest.fixture(scope="module", autouse=True)
def start_queries(recorded):
    recorded.start(
        "saved_model_f1_intervals", "evaluate_saved_models", "fleet_rollout_intervals"
    )


def f1_by_resample(
    labelled_pdf: pd.DataFrame, weights: np.ndarray, block_size: int
) -> dict[tuple, np.ndarray]:
    """Return each candidate's F1 per resample for one series. ``weights`` has shape (resamples, blocks)."""
    scores = {}
    for candidate, rows in labelled_pdf[
        labelled_pdf.r <= labelled_pdf.r.max() - 50
    ].groupby(["model", "version"]):
        record_weights = weights[:, (rows.r - 1) // block_size]
        tp, errors = (
            record_weights @ rows.label.isin(labels).to_numpy()
            for labels in (["TP"], ["FP", "FN"])
        )
        scores[candidate] = 2 * tp / np.maximum(2 * tp + errors, 1)
    return scores


def test_weights_are_poisson_and_independent(default_spark):
    draws = (
        default_spark.range(200_000)
        .select(poisson_weight(0, "id"), poisson_weight(1, "id"))
        .toPandas()
        .to_numpy()
    )
    expected = [math.exp(-1) / math.factorial(draw) for draw in range(6)]
    assert list(np.bincount(draws[:, 0])[:6] / len(draws)) == pytest.approx(
        expected, abs=0.004
    )
    assert (
        np.abs(
            np.corrcoef([draws[1:, 0], draws[:-1, 0], draws[1:, 1]]) - np.eye(3)
        ).max()
        < 0.01
    )


def test_intervals_match_reference_bootstrap_with_same_weights(spark):
    rng = Random(4)
    series_lengths = {"long": 345, "brief": 51, "unjudged": 50, "alone": 90}
    label_weights = {
        (1, 9): [5, 1, 9, 1],
        (1, 10): [5, 1, 9, 1],
        (2, 1): [1, 5, 9, 5],
        (3, 1): [0, 0, 1, 0],
        (3, 2): [1] * 4,
    }
    rows = [
        (
            series,
            *candidate,
            r,
            n,
            rng.choices(["TP", "FP", "TN", "FN"], label_weights[candidate])[0],
        )
        for series, n in series_lengths.items()
        for candidate in list(label_weights)[: {"alone": 1, "brief": 2}.get(series)]
        for r in range(1, n + 1)
    ]
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    expected = []
    for series, records in labelled_df.toPandas().query("n > 50").groupby("series_id"):
        num_blocks = math.ceil((series_lengths[series] - 50) / 20)
        weight_keys = [
            (series, block, resample)
            for resample in range(1, 201)
            for block in range(num_blocks)
        ]
        weights_df = spark.createDataFrame(
            weight_keys, "s string, b bigint, r int"
        ).select(poisson_weight(7, "s", "b", "r"))
        weights = np.vstack(
            [
                np.ones(num_blocks, int),
                np.reshape(weights_df.collect(), (200, num_blocks)),
            ]
        )
        for (a, f1_a), (b, f1_b) in combinations(
            f1_by_resample(records, weights, 20).items(), 2
        ):
            low, high = np.sort((f1_b - f1_a)[1:])[[4, -5]]
            metrics = f1_a[0], f1_b[0], f1_b[0] - f1_a[0], low, high
            better = "b" if low > 0 else "a" if high < 0 else "undecided"
            expected.append(
                (
                    series,
                    *a,
                    *b,
                    series_lengths[series] - 50,
                    num_blocks,
                    *metrics,
                    better,
                )
            )
    assert_same_rows(
        f1_intervals(labelled_df, block_records=20, resamples=200, seed=7).collect(),
        expected,
    )
    assert {row[-1] for row in expected} == {"a", "b", "undecided"}
    assert f1_intervals(labelled_df.limit(0)).collect() == []


def test_saved_model_interval_bounds_approximate_reference_percentiles(recorded):
    actual = recorded.frame("saved_model_f1_intervals")
    actual = actual.set_index(list(actual.columns[:5]))
    num_checked = 0
    for series, records in recorded.frame("evaluate_saved_models").groupby("series_id"):
        weights = np.random.default_rng(0).poisson(
            1, (10_000, records.r.max() // 100 + 1)
        )
        weights[0] = 1
        for (a, f1_a), (b, f1_b) in combinations(
            f1_by_resample(records, weights, 100).items(), 2
        ):
            row = actual.loc[(series, *a, *b)]
            num_checked = num_checked + 1
            bounds = np.percentile(
                f1_b - f1_a, [0.5, 6, 94, 99.5], method="inverted_cdf"
            )
            assert (row.f1_a, row.f1_b) == (f1_a[0], f1_b[0])
            assert (
                bounds[0] <= row.low <= bounds[1] and bounds[2] <= row.high <= bounds[3]
            )
    assert num_checked == len(actual) > 0


def reference_fleet_intervals(
    spark, counts_pdf: pd.DataFrame, resamples: int, seed: int
) -> list[tuple]:
    """Compute expected intervals by resampling whole series with the library's Poisson weights."""
    series_ids = sorted(set(counts_pdf.series_id))
    keys_df = spark.createDataFrame(
        [(series_id, n + 1) for n in range(resamples) for series_id in series_ids],
        "s string, r int",
    )
    draws = np.reshape(
        keys_df.select(poisson_weight(seed, "s", "r")).collect(),
        (resamples, len(series_ids)),
    )
    weights = pd.DataFrame(draws, columns=series_ids)
    tail_size = resamples // 40
    expected = []
    for (a, counts_a), (b, counts_b) in combinations(
        counts_pdf.set_index("series_id").groupby("candidate"), 2
    ):
        if common_ids := sorted(set(counts_a.index) & set(counts_b.index)):
            # Weight rows, in order: each individual series, the unweighted fleet, then the resamples.
            n, weight_matrix = len(common_ids), np.vstack(
                [np.eye(len(common_ids)), np.ones(len(common_ids)), weights[common_ids]]
            )
            sums = [
                (weight_matrix @ counts.loc[common_ids, ["tp", "errors"]].to_numpy()).T
                for counts in (counts_a, counts_b)
            ]
            f1_a, f1_b = (
                2 * tp / np.maximum(2 * tp + errors, 1) for tp, errors in sums
            )
            f1_diff = f1_b - f1_a
            low, high = np.sort(f1_diff[n + 1 :])[[tail_size - 1, -tail_size]]
            better = "b" if low > 0 else "a" if high < 0 else "undecided"
            win_counts = sum(f1_diff[:n] < 0), sum(f1_diff[:n] > 0)
            expected.append(
                (a, b, n, *win_counts, f1_a[n], f1_b[n], f1_diff[n], low, high, better)
            )
    return expected


def test_high_volume_server_does_not_dominate_fleet_comparison(spark):
    rows = [
        ("busy", "old", 5000, 5000),
        ("busy", "lucky", 9000, 1000),
        ("busy", "sound", 6000, 4000),
    ]
    rows += [
        (f"web-{n}", *counts)
        for n in range(20)
        for counts in (("old", 50, 50 + n), ("lucky", 40, 60 + n))
    ]
    rows += [(f"web-{n}", "sound", 60, 40 + n) for n in range(15)] + [
        ("alone", "other", 0, 0),
        ("web-0", "mute", 0, 0),
    ]
    counts_df = spark.createDataFrame(rows, COUNTS_SCHEMA)
    actual = fleet_intervals(counts_df, resamples=200, seed=3).collect()
    assert_same_rows(
        actual, reference_fleet_intervals(spark, counts_df.toPandas(), 200, 3)
    )
    pairs = {row[:2]: row for row in actual}
    assert (
        pairs["lucky", "old"].difference < -0.2
        and pairs["lucky", "old"].better == "undecided"
    )
    assert (pairs["old", "sound"].series, pairs["old", "sound"].better) == (16, "b")
    assert pairs["mute", "old"].better == "undecided"
    assert fleet_intervals(counts_df.limit(0)).collect() == []


def test_fleet_intervals_compare_latest_and_previous_versions_per_series(
    recorded, default_spark
):
    records = recorded.frame("evaluate_saved_models")
    evaluated_pdf = records[
        records.r <= records.groupby("series_id").r.transform("max") - 50
    ]
    is_older = evaluated_pdf.version < evaluated_pdf.groupby(
        ["series_id", "model"]
    ).version.transform("max")
    candidates_pdf = evaluated_pdf.assign(
        candidate=evaluated_pdf.model.astype(str) + np.where(is_older, "@previous", ""),
        tp=evaluated_pdf.label == "TP",
        errors=evaluated_pdf.label.isin(["FP", "FN"]),
    )
    counts_pdf = candidates_pdf.groupby(["series_id", "candidate"], as_index=False)[
        ["tp", "errors"]
    ].sum()
    assert is_older.any()
    assert_same_rows(
        recorded.rows("fleet_rollout_intervals"),
        reference_fleet_intervals(default_spark, counts_pdf, 1000, 0),
    )


@pytest.mark.parametrize("tables", ["odd", "recorded"])
def test_detector_pooled_f1_differences_match_reference_sql(request, tables):
    results = request.getfixturevalue(tables)
    actual = results.table("detector_f1_intervals")
    expected = run_sql(POOLED_F1_DIFFERENCES, results.data_dir)
    assert_same_table(actual.select(expected.column_names), expected)
    assert (
        len(actual.to_pandas().query("low <= difference <= high"))
        == actual.num_rows
        > 0
    )
