"""Approximate (single-aggregation) and exact percentiles of integer values, such as milliseconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, when

from foreshock.operators.ordering import running, total

# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def estimate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs`` and approximate ``p<percent>_ms`` per key. Tasks shuffle a bounded-size sketch per key."""
    approx_percentiles = percentile_approx(
        value, [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    ).alias("_estimates")
    estimates = {
        f"p{percent}_ms": col("_estimates")[index]
        for index, percent in enumerate(percents)
    }
    return (
        df.groupBy(*keys)
        .agg(*extra_aggs, approx_percentiles)
        .withColumns(estimates)
        .drop("_estimates")
    )


class Histogram:
    """Frequency of each ``value`` per key, with optional ``extra_aggs`` per value.

    Only the counts are shuffled, and their cumulative sums are computed in blocks. Spark's exact percentile would
    instead hold all of a key's distinct values in one task.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], value: str, *extra_aggs: Column
    ) -> None:
        counts = df.groupBy(*keys, value).agg(F.count("*").alias("_times"), *extra_aggs)
        self._ranked = running(
            counts,
            keys,
            value,
            _so_far=total("_times"),
            _in_all=total("_times").overall(),
        )
        self._keys = keys
        self._value = value

    def summarize(self, *aggs: Column) -> DataFrame:
        """Return one row per key, evaluating ``aggs`` over the key's distinct values."""
        return self._ranked.groupBy(*self._keys).agg(*aggs)

    def count(self) -> Column:
        return F.sum("_times")

    def percentile(self, percent: int) -> Column:
        """Return the nearest-rank percentile: the smallest value with at least ``percent`` percent of rows at or below it."""
        return F.min(
            when(col("_so_far") * 100 >= col("_in_all") * percent, col(self._value))
        )
