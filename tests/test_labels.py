"""Tests for the labelling rule and single-pass sweep, using examples and a per-record reference implementation."""

from __future__ import annotations

from random import Random

import pytest

from foreshock.functions.detection import alarms
from foreshock.operators.detectors import DETECTOR_KEYS
from foreshock.operators.labels import label_records
from tests import by_hand
from tests.comparing import assert_same_rows

SCHEMA = "series_id string, model int, r bigint, n bigint, peak_score double, violation boolean"

# Each case spans 120 records: (scores by record, violating record, record to check, expected label, lead time).
CASES = {
    "alarm ahead of a violation": ({10: 0.9}, 30, 10, "TP", 30),
    "alarm on the violation": ({10: 0.9}, 10, 10, "TP", 50),
    "violation at the end of the look-ahead": ({10: 0.9}, 60, 10, "TP", 0),
    "violation just beyond it": ({10: 0.9}, 61, 10, "FP", None),
    "last alarm that can be refuted": ({70: 0.9}, None, 70, "FP", None),
    "look-ahead runs past the end": ({71: 0.9}, None, 71, "PENDING", None),
    "miss": ({}, 30, 10, "FN", None),
    "miss excused by a later alarm": ({20: 0.9}, 59, 10, "TN", None),
    "later alarm confirmed too late": ({20: 0.9}, 60, 10, "FN", None),
    "score equal to the threshold": ({10: 0.85}, None, 10, "TN", None),
    "first record": ({1: 1.0}, None, 1, "TN", None),
}


def random_series(seed: int) -> dict[str, tuple[list[float], list[bool]]]:
    rng, series = Random(seed), {}
    for i in range(25):
        length, high_score_rate, violation_rate = (
            rng.randint(1, 130),
            rng.random() ** 3,
            rng.random() ** 4,
        )
        scores = [
            rng.randint(0, 100 if rng.random() < high_score_rate else 30) / 100
            for _ in range(length)
        ]
        series[str(i)] = scores, [rng.random() < violation_rate for _ in range(length)]
    return series


def make_records_df(spark, series):
    rows = [
        (name, 1, r, len(scores), *record)
        for name, (scores, violations) in series.items()
        for r, record in enumerate(zip(scores, violations), start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA).withColumn(
        "alarm", alarms("r", "peak_score")
    )


def test_labels_match_example_cases(spark):
    series = {
        name: (
            [scores.get(r, 0.0) for r in range(1, 121)],
            [r == violation for r in range(1, 121)],
        )
        for name, (scores, violation, *_) in CASES.items()
    }
    labelled = label_records(make_records_df(spark, series), DETECTOR_KEYS).collect()
    actual = {
        row.series_id: (row.label, row.lead_time)
        for row in labelled
        if row.r == CASES[row.series_id][2]
    }
    assert actual == {name: case[3:] for name, case in CASES.items()}


@pytest.mark.parametrize("lookahead", [1, 7, 50])
def test_labels_match_reference_on_random_series(spark, lookahead):
    series, expected = random_series(lookahead), []
    for name, (scores, violations) in series.items():
        outcomes = by_hand.labels(
            [r > 0 and score > 0.85 for r, score in enumerate(scores)],
            violations,
            lookahead,
        )
        expected += [(name, r, *outcome) for r, outcome in enumerate(outcomes, start=1)]
    labelled = label_records(make_records_df(spark, series), DETECTOR_KEYS, lookahead)
    assert_same_rows(
        labelled.select("series_id", "r", "label", "lead_time").collect(), expected
    )
