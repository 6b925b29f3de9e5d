"""Summarize timestamps as a bounded list of time spans, to check cheaply whether two datasets may overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

MAX_SPANS = 32

# Each span is an inclusive [start, end] pair in epoch seconds.
Spans = list[list[int]]


def compute_covering_spans(df: DataFrame, time_col: str) -> Spans:
    """Return spans that cover every value of ``time_col``.

    Values are bucketed by the logarithm of their distance from the median. This yields at most about 500 buckets
    and prevents a few outlier timestamps from widening the span that covers the rest.
    """
    seconds_df = df.select(col(time_col).cast("bigint").alias("second"))
    offset = (
        col("second").cast("double")
        - seconds_df.agg(percentile_approx("second", 0.5, 100)).scalar()
    )
    offsets_df = seconds_df.withColumn("offset", offset)
    buckets = offsets_df.groupBy(
        expr("round(4 * sign(offset) * log2(1 + abs(offset)))")
    )
    return merge_spans(
        [
            list(row[1:])
            for row in buckets.agg(F.min("second"), F.max("second")).collect()
        ]
    )


def merge_spans(spans: Spans) -> Spans:
    """Merge ``spans`` into at most ``MAX_SPANS`` covering spans, closing the smallest gaps first."""
    merged: Spans = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    while len(merged) > MAX_SPANS:
        right_index = min(
            range(1, len(merged)), key=lambda i: merged[i][0] - merged[i - 1][1]
        )
        merged[right_index - 1][1] = merged.pop(right_index)[1]
    return merged


def overlap(spans: Spans, other_spans: Spans) -> bool:
    return any(
        start <= other_end and other_start <= end
        for start, end in spans
        for other_start, other_end in other_spans
    )


def within_spans(time_col: str, spans: Spans) -> Column:
    return expr(
        " OR ".join(
            f"bigint({time_col}) BETWEEN {start} AND {end}" for start, end in spans
        )
    )
