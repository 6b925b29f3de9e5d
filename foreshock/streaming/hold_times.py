"""Measure the latency added by waiting for the slower topic, using recorded messages.

The aggregator processes a message once *both* topics have delivered a later one, valid or not, in the same lane. A
closed second is *released* as soon as that holds for the message that closed it; no trigger interval can publish it
earlier. Fine-grained lanes are safe for any delivery order but stall on an idle server, while coarse lanes advance on
messages from other servers. These hold times show which ``ordered_by`` a fleet should design its topics for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from foreshock.defaults import CLOSE_DELAY
from foreshock.operators import lateness
from foreshock.operators.joins import union_all
from foreshock.operators.ordering import running_min, running_sorted
from foreshock.sources.messages import union_valid_messages
from foreshock.streaming.lanes import ARRIVAL, BY_PARTITION, LANES
from foreshock.streaming.latency import latency_percentiles

LANE_KEYS = ["ordered_by", "lane"]
SIDE_TIME_COLUMNS = ("response_us", "sample_us")


def compute_release_times(
    responses_df: DataFrame,
    stats_df: DataFrame,
    delay: int = CLOSE_DELAY,
    close_by: str = lateness.BY_TIME,
    num_partitions: int = 1,
) -> DataFrame:
    """Return ``closed_at`` and ``released_at`` per record and lane type.

    ``released_at`` is null if only a drain would release the record. If ``num_partitions`` is greater than one,
    per-partition lanes are also evaluated, assuming hash-partitioned series. Records are interleaved with their
    lane's arrivals, so a single reverse-chronological pass finds all release times.
    """
    lane_types = [
        lane_type
        for lane_type in LANES
        if lane_type != BY_PARTITION or num_partitions > 1
    ]
    lanes = array(
        *[
            struct(
                lit(lane_type).alias("ordered_by"), expr(LANES[lane_type]).alias("lane")
            )
            for lane_type in lane_types
        ]
    )

    def explode_lanes(df: DataFrame) -> DataFrame:
        partitioned_df = df.withColumn(
            "partition_no", pmod(xxhash64("series_id"), lit(num_partitions))
        )
        return (
            partitioned_df.select("*", inline(lanes))
            .filter("lane IS NOT NULL")
            .drop("partition_no")
        )

    arrival_dfs = [
        explode_lanes(messages_df)
        .selectExpr(*LANE_KEYS, f"{ARRIVAL} AS {time_col}")
        .distinct()
        .withColumn("age", -2 * col(time_col))
        for time_col, messages_df in zip(SIDE_TIME_COLUMNS, (responses_df, stats_df))
    ]
    published_df = lateness.published_seconds(
        union_valid_messages(responses_df, stats_df), delay, close_by
    )
    # Position each record just after its close time, so arrivals with the same timestamp do not release it.
    records_df = explode_lanes(published_df).withColumn(
        "age", -2 * unix_micros("closed_at") - 1
    )
    next_arrivals_df = running_sorted(
        union_all(records_df, *arrival_dfs),
        LANE_KEYS,
        ["age"],
        **{time_col: running_min(time_col) for time_col in SIDE_TIME_COLUMNS},
    )
    both_arrived = expr(
        " AND ".join(f"{time_col} IS NOT NULL" for time_col in SIDE_TIME_COLUMNS)
    )
    released_at = when(
        both_arrived, timestamp_micros(greatest(*SIDE_TIME_COLUMNS))
    ).alias("released_at")
    return next_arrivals_df.filter("closed_at IS NOT NULL").select(
        "ordered_by", "series_id", "epoch", "closed_at", released_at
    )


def compute_hold_percentiles(releases_df: DataFrame) -> DataFrame:
    """Return ``records`` and ``still_held`` counts and hold-time percentiles per lane type and series.

    Percentiles cover released records only. ``releases_df`` is read twice, so it should be materialized.
    """
    keys = ["ordered_by", "series_id"]
    still_held = count_if(isnull("released_at")).alias("still_held")
    counts_df = releases_df.groupBy(*keys).agg(count("*").alias("records"), still_held)
    timings_df = releases_df.filter("released_at IS NOT NULL").selectExpr(
        "ordered_by AS stage",
        "series_id",
        "closed_at AS started_at",
        "released_at AS finished_at",
    )
    percentiles_df = (
        latency_percentiles(timings_df)
        .drop("records")
        .withColumnRenamed("stage", "ordered_by")
    )
    return counts_df.join(percentiles_df, keys, "left")
