"""Detect a server's SLA violation episodes and monitoring gaps. Both can be arbitrarily long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from foreshock.defaults import VIOLATION_LIMIT_MS
from foreshock.functions.numeric import is_true, coalesce_zero
from foreshock.operators.ordering import running_max, running, total
from foreshock.operators.seconds import (
    to_metrics,
    merge_metrics,
    aggregate_response_metrics,
)
from foreshock.sources.workspace import materialize


def violation_episodes(
    responses: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS, max_gap_s: int = 5
) -> DataFrame:
    """Sessionize seconds with SLA violations into episodes, merging those at most ``max_gap_s`` apart.

    An episode's request count includes its seconds without violations. It is the difference in the series'
    cumulative count between the episode's start and end, which avoids a range join.
    """
    epoch = col("epoch")
    has_violation = col("violations") > 0
    per_second = materialize(
        aggregate_response_metrics(responses, limit_ms).drop("summation", "mean")
    )
    violating_seconds = running(
        per_second,
        ["series_id"],
        "epoch",
        requests_so_far=total("count"),
        last_slow=running_max(when(has_violation, epoch)).before(),
    ).filter(has_violation)
    is_episode_start = ~is_true(epoch - col("last_slow") <= max_gap_s)
    sessionized = running(
        materialize(violating_seconds),
        ["series_id"],
        "epoch",
        start_epoch=running_max(when(is_episode_start, epoch)),
    )
    return sessionized.groupBy("series_id", "start_epoch").agg(
        F.max(epoch).alias("end_epoch"),
        count("*").alias("violating_seconds"),
        F.sum("violations").alias("violations"),
        F.max("max").alias("peak_ms"),
        (F.max("requests_so_far") - F.min(col("requests_so_far") - col("count"))).alias(
            "requests"
        ),
    )


def sampler_gaps(messages: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS) -> DataFrame:
    """Find gaps between consecutive host samples, and count the requests and violations in each."""
    has_sample = col("samples") > 0
    sample_epoch = when(has_sample, col("epoch"))
    metrics = merge_metrics(to_metrics(messages, limit_ms))
    per_second = materialize(
        metrics.select("series_id", "epoch", "samples", "count", "violations")
    )
    with_gap_start = running(
        per_second,
        ["series_id"],
        "epoch",
        gap_start=running_max(sample_epoch + 1).before(),
    )
    in_or_after_gap = with_gap_start.filter(
        col("gap_start").isNotNull() & (~has_sample | (col("epoch") > col("gap_start")))
    )
    gaps = in_or_after_gap.groupBy("series_id", "gap_start").agg(
        (F.max(sample_epoch) - 1).alias("gap_end"),
        (F.max(sample_epoch) - col("gap_start")).alias("missing_seconds"),
        coalesce_zero(F.sum(when(~has_sample, col("count")))).alias("requests"),
        coalesce_zero(F.sum(when(~has_sample, col("violations")))).alias("violations"),
    )
    return gaps.filter(col("gap_end").isNotNull())
