"""Tests for per-record latency measurement in the streaming pipeline."""

from __future__ import annotations

import math
import time
from random import Random
from statistics import fmean

import pytest
from foreshock.jobs import live
from foreshock.plans.feed_sql import READ_FEED_RECORDS
from foreshock.plans.streams_sql import AGGREGATOR_STREAM
from foreshock.streaming.latency import LatencyTable, latency_percentiles
from tests.comparing import assert_same_rows
from tests.inboxes import EARLIEST
from tests.made_up import epoch_to_datetime

HOUR_MS = 3_600_000


@pytest.fixture(scope="module", autouse=True)
def start_queries(odd):
    odd.start("record_latency_stream")


def test_percentiles_use_nearest_rank_method(spark):
    rng = Random(3)
    latencies = {
        str(count): sorted(rng.randint(1, 90) * 250 for _ in range(count))
        for count in (1, 2, 20, 100, 333)
    }
    rows = [
        ("watch", series, 0, epoch_to_datetime(5), epoch_to_datetime(5 + ms / 1000))
        for series in latencies
        for ms in latencies[series]
    ]
    expected = [
        (
            "watch",
            series,
            len(ms),
            fmean(ms),
            *[ms[math.ceil(len(ms) * p / 100) - 1] for p in (50, 95, 99, 100)],
        )
        for series, ms in latencies.items()
    ]
    assert_same_rows(
        latency_percentiles(spark.createDataFrame(rows, LatencyTable.SCHEMA)).collect(),
        expected,
    )


def test_each_record_is_timed_once_and_stage_latencies_sum_to_total(odd):
    report = odd.frame("record_latency_stream")
    trained = (
        odd.sql(READ_FEED_RECORDS).query("phase == 'train'").series_id.value_counts()
    )
    published = odd.sql(AGGREGATOR_STREAM).series_id.value_counts()
    scored = published[published.index.isin(trained.index)]
    counts = {
        "train": trained,
        "aggregate": published,
        "watch": scored,
        "total": scored,
    }
    expected = [(stage, *item) for stage in counts for item in counts[stage].items()]
    assert_same_rows(
        report[["stage", "series_id", "records"]].values.tolist(), expected
    )
    assert len(report.query("0 < p50_ms <= p95_ms <= p99_ms <= max_ms")) == len(report)
    means = report.pivot(index="series_id", columns="stage", values="mean_ms").dropna()
    assert list(means["total"]) == pytest.approx(
        list(means["aggregate"] + means["watch"])
    )
