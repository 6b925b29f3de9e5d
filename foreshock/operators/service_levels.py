"""Latency and SLA metrics by time window and host load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    expr,
    least,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from foreshock.defaults import LOOKAHEAD, VIOLATION_LIMIT_MS
from foreshock.functions.detection import is_sla_violation
from foreshock.functions.numeric import floor_to, safe_divide
from foreshock.operators.histogram import estimate_percentiles
from foreshock.operators.ordering import OverlappingBlocks

LOAD_BAND_WIDTH = 10


def record_aggregates(*names: str) -> list[Column]:
    """Return the named aggregates over per-second records. Latency is averaged over requests, load over seconds."""
    aggs = {
        "seconds": "count(*)",
        "violating_seconds": "count_if(violations > 0)",
        "requests": "sum(`count`)",
        "violations": "sum(violations)",
        "violation_share": "sum(violations) / sum(`count`)",
        "max_ms": "max(`max`)",
        "avg_ms": "sum(summation) / sum(`count`)",
        "avg_cpu": "avg(cpu)",
        "max_cpu": "max(cpu)",
        "avg_mem": "avg(mem)",
    }
    return [expr(aggs[name]).alias(name) for name in names]


def _explode_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replicate each row once per window width. Partial aggregation collapses the copies before the shuffle."""
    exploded_df = df.withColumn("width_s", explode(lit(list(widths))))
    return exploded_df.withColumn("window_start", floor_to("epoch", "width_s"))


def tumbling_rollups(
    records: DataFrame, widths: Sequence[int] = (10, 60, 3600)
) -> DataFrame:
    """Roll up per-second records into tumbling windows of each width."""
    aggs = record_aggregates(
        "seconds",
        "violating_seconds",
        "requests",
        "violations",
        "max_ms",
        "avg_ms",
        "avg_cpu",
        "max_cpu",
        "avg_mem",
    )
    return (
        _explode_windows(records, widths)
        .groupBy("series_id", "width_s", "window_start")
        .agg(*aggs)
    )


def latency_percentiles(
    responses: DataFrame, widths: Sequence[int] = (60, 3600)
) -> DataFrame:
    """Estimate p50, p95 and p99 response times per series and window."""
    keys = ["series_id", "width_s", "window_start"]
    exact_aggs = count("*").alias("requests"), F.max("response_ms").alias("max_ms")
    return estimate_percentiles(
        _explode_windows(responses, widths),
        keys,
        "response_ms",
        (50, 95, 99),
        *exact_aggs,
    )


def hourly_attainment(
    records: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS
) -> DataFrame:
    """Compute the fraction of feed records that met the SLA, per series and hour."""
    is_violation = is_sla_violation("violations", "mean", limit_ms)
    by_hour = records.groupBy(
        "series_id", floor_to("epoch", 3600).alias("hour_start")
    ).agg(
        count("*").alias("records"),
        count_if(is_violation).alias("violating"),
        count_if(is_violation & (col("violations") <= 0)).alias("by_mean_only"),
    )
    return by_hour.withColumn(
        "attainment", safe_divide(col("records") - col("violating"), "records")
    )


def latency_by_load(records: DataFrame) -> DataFrame:
    """Aggregate latency and violations per CPU and memory load band, across all series."""
    bands = [
        floor_to(name, LOAD_BAND_WIDTH).alias(f"{name}_band") for name in ("cpu", "mem")
    ]
    return records.groupBy(*bands).agg(
        *record_aggregates(
            "seconds", "violating_seconds", "requests", "avg_ms", "violation_share"
        )
    )


def lead_correlation(records: DataFrame, max_lead_s: int = LOOKAHEAD) -> DataFrame:
    """Cross-correlate load with the mean response time 0 to ``max_lead_s`` seconds later, per series.

    Records are shuffled once. The exploded pairs for all leads exist only inside the partial aggregation.
    """
    blocks = OverlappingBlocks(records, ["series_id"], "epoch", after=max_lead_s)
    lookahead = collect_list(struct("epoch", "mean")).over(
        blocks.window().rangeBetween(0, max_lead_s)
    )
    pairs = blocks.with_columns(upcoming=lookahead).withColumn(
        "later", explode("upcoming")
    )

    def correlate(load_col: str) -> Column:
        # Integers that are not all equal have a variance of at least 1 / (2n); anything less is floating-point error.
        variances = var_pop(load_col), var_pop("later.mean")
        has_variance = least(*variances) * count("*") > 0.25
        corr = when(
            has_variance,
            safe_divide(
                covar_pop(load_col, "later.mean"), sqrt(variances[0] * variances[1])
            ),
        )
        return when(F.abs(corr) < 1e-9, 0.0).otherwise(corr).alias(f"{load_col}_corr")

    lead = (col("later.epoch") - col("epoch")).cast("int").alias("lead_s")
    return pairs.groupBy("series_id", lead).agg(
        count("*").alias("pairs"), correlate("cpu"), correlate("mem")
    )
