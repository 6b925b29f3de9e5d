"""Aggregate messages per series and second.

Per-second metrics are mergeable partial aggregates: merging the metrics of two sets of messages gives the
metrics of their union. Backfills, micro-batches and late corrections therefore share a single aggregation,
which also combines the two topics without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    when,
)

from foreshock.defaults import VIOLATION_LIMIT_MS
from foreshock.functions.numeric import floor_div, is_true, coalesce_zero
from foreshock.sources.messages import RESPONSES, STATS, arrival_rank

SECOND_KEYS = ["series_id", "epoch"]
RECORD_COLUMNS = [
    *SECOND_KEYS,
    "cpu",
    "mem",
    "summation",
    "count",
    "max",
    "violations",
    "mean",
]
METRIC_COLUMNS = [
    "summation",
    "count",
    "violations",
    "samples",
    "max",
    "sample_rank",
    "cpu",
    "mem",
]
METRICS_SCHEMA = (
    "series_id string, epoch bigint, summation bigint, count bigint, violations bigint, samples bigint, "
    "max bigint, sample_rank decimal(38, 0), cpu int, mem int"
)


def to_metrics(messages: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS) -> DataFrame:
    """Convert each valid message from either topic to a single-message partial aggregate."""
    response_ms = col("response_ms")
    return messages.withColumns(
        {
            "summation": coalesce_zero(response_ms),
            "count": response_ms.isNotNull().cast("bigint"),
            "violations": is_true(response_ms >= limit_ms).cast("bigint"),
            "samples": response_ms.isNull().cast("bigint"),
            "max": response_ms,
            "sample_rank": when(response_ms.isNull(), arrival_rank()),
        }
    )


def merge_metrics(
    metrics: DataFrame, *extra_aggs: Column, by: Sequence[str] = SECOND_KEYS
) -> DataFrame:
    """Merge metrics into one row per second, keeping the last host sample to arrive and adding any ``extra_aggs``."""
    return metrics.groupBy(*by).agg(
        *[
            F.sum(name).alias(name)
            for name in ("summation", "count", "violations", "samples")
        ],
        *[F.max(name).alias(name) for name in ("max", "sample_rank")],
        *[max_by(name, "sample_rank").alias(name) for name in ("cpu", "mem")],
        *extra_aggs,
    )


def is_complete() -> Column:
    """Return whether a second has data from both topics."""
    return (col("count") > 0) & (col("samples") > 0)


def get_complete_records(metrics: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the aggregate records for complete seconds, with the mean rounded down to an integer."""
    complete_df = metrics.filter(is_complete()).withColumn(
        "mean", floor_div("summation", greatest("count", lit(1)))
    )
    return complete_df.select(*RECORD_COLUMNS, *extra_cols)


def aggregate(messages: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS) -> DataFrame:
    """Return one record per second that has both responses and a host sample, including all late-arriving data."""
    return get_complete_records(merge_metrics(to_metrics(messages, limit_ms)))


def aggregate_response_metrics(
    responses: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS
) -> DataFrame:
    """Aggregate response times per second, whether or not a host sample exists."""
    by_second = responses.groupBy(*SECOND_KEYS).agg(
        F.sum("response_ms").alias("summation"),
        count("*").alias("count"),
        F.max("response_ms").alias("max"),
        count_if(col("response_ms") >= limit_ms).alias("violations"),
    )
    return by_second.withColumn("mean", floor_div("summation", "count"))


def to_samples(stats: DataFrame) -> DataFrame:
    """Convert valid stats messages to the format that :func:`get_latest_samples` takes and returns."""
    return stats.withColumns(
        {"samples": lit(1).cast("bigint"), "sample_rank": arrival_rank()}
    )


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest host sample by arrival order, and the sample count, for each second."""
    return samples.groupBy(*SECOND_KEYS).agg(
        *[max_by(name, "sample_rank").alias(name) for name in ("msg_id", "cpu", "mem")],
        F.sum("samples").alias("samples"),
        F.max("sample_rank").alias("sample_rank"),
    )


def first_samples(stats: DataFrame) -> DataFrame:
    """Return the earliest host sample by arrival order for each second."""
    aggs = [
        min_by(name, "sample_rank").alias(name) for name in ("msg_id", "cpu", "mem")
    ]
    return to_samples(stats).groupBy(*SECOND_KEYS).agg(*aggs)


def find_incomplete_seconds(
    messages: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS
) -> DataFrame:
    """Return the seconds that produce no record, with the name of the missing topic."""
    incomplete_df = merge_metrics(to_metrics(messages, limit_ms)).filter(~is_complete())
    return incomplete_df.select(
        *SECOND_KEYS,
        when(col("samples") == 0, STATS.name)
        .otherwise(RESPONSES.name)
        .alias("missing_topic"),
        (col("count") + col("samples")).alias("messages"),
        "violations",
    )
