"""Per-record wall-clock latency through a stream, including queueing time.

Latency starts at a record's ``intake_at``: its source file's modification time or its Kafka timestamp. It ends when the
commit containing its result is written. Neither timestamp comes from the job's own clock, so a batch replayed after a
crash stores the same timings, and job downtime shows up in the latency of the records that were waiting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, timestamp_millis, unix_micros

from foreshock.operators.ordering import running_sorted, total
from foreshock.sources.storage import AppendOnlyTable
from foreshock.sources.workspace import materialize

PERCENTILES = (50, 95, 99)


class LatencyTable(AppendOnlyTable):
    """Start and finish timestamps for a stream, with one row per record."""

    SCHEMA = "stage string, series_id string, epoch bigint, started_at timestamp, finished_at timestamp"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, self.SCHEMA)

    def add(
        self, stage: str, records_df: DataFrame, commit_number: int, finished_ms: int
    ) -> None:
        """Append timings for records that finished at ``finished_ms``, if they have an ``intake_at`` column."""
        if "intake_at" in records_df.columns:
            time_cols = {
                "started_at": col("intake_at"),
                "finished_at": timestamp_millis(lit(finished_ms)),
            }
            self.write(
                records_df.withColumns({"stage": lit(stage), **time_cols}),
                commit_number,
            )


def join_stage_timings(
    stage: str, upstream_df: DataFrame, downstream_df: DataFrame
) -> DataFrame:
    """Join upstream start times to downstream finish times for records that passed through both streams."""
    # Timings compress to about a byte per record, so without the hint Spark would broadcast millions of rows.
    starts_df = upstream_df.select("series_id", "epoch", "started_at").hint("merge")
    joined_df = starts_df.join(downstream_df.drop("started_at"), ["series_id", "epoch"])
    return joined_df.withColumn("stage", lit(stage))


def latency_percentiles(timings_df: DataFrame) -> DataFrame:
    """Return the mean, exact nearest-rank ``PERCENTILES`` and maximum latency per stage and series, in milliseconds.

    Records from the same input file and output batch have the same latency, so only distinct latencies are sorted.
    """
    keys = ["stage", "series_id"]
    latency_ms = (
        (unix_micros("finished_at") - unix_micros("started_at")) / 1000
    ).alias("ms")
    histogram_df = materialize(
        timings_df.groupBy(*keys, latency_ms).agg(count("*").alias("alike"))
    )
    cumulative_df = running_sorted(
        histogram_df,
        keys,
        ["ms"],
        so_far=total("alike"),
        records=total("alike").overall(),
    )
    return cumulative_df.groupBy(*keys, "records").agg(
        expr("sum(ms * alike) / sum(alike) AS mean_ms"),
        *[
            expr(f"min(ms) FILTER (WHERE 100 * so_far >= {pct} * records) AS p{pct}_ms")
            for pct in PERCENTILES
        ],
        F.max("ms").alias("max_ms"),
    )
