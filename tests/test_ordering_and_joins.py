"""Tests that block-wise operators match plain windows and joins, and distribute skewed keys across tasks."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from foreshock.operators.faults import inject_cpu_ramp
from foreshock.operators.joins import (
    LookupTable,
    accumulate_future_events,
    find_skewed_keys,
    count_rows_per_key,
    lookup,
)
from foreshock.operators.ordering import (
    BLOCK_COLUMN,
    OverlappingBlocks,
    running_max,
    latest,
    running_min,
    previous,
    running,
    running_sorted,
    tally,
    total,
    up_to,
    with_blocks,
)
from foreshock.session import BLOCK_SIZE_SETTING, BROADCAST_SETTING
from foreshock.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows


@pytest.fixture
def large(spark):
    """Return a session that plans small inputs like large ones, with no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set(BLOCK_SIZE_SETTING, "16")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def random_rows(spark) -> DataFrame:
    rng = Random(3)
    positions = [*rng.sample(range(-200, 400), 300), 10**15, -(2**63), 2**63 - 1]
    rows = [
        (rng.choice("aaab"), position, rng.choice([None] * 9 + [rng.randint(-9, 9)]))
        for position in positions
    ]
    return spark.createDataFrame(
        [*rows, ("alone", 5, None)], "key string, at bigint, value bigint"
    )


def accumulators() -> dict:
    return {
        "r": tally(),
        "sum": total("value"),
        "low": running_min("value"),
        "last": latest("value"),
        "high_before": running_max("value").before(),
        "previous": previous("value"),
        "n": tally().overall(),
    }


def with_reference_windows(df: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("at")
    return df.select(
        "*",
        row_number().over(window).alias("r"),
        F.sum(coalesce("value", lit(0))).over(window).alias("sum"),
        F.min("value").over(window).alias("low"),
        last("value", True).over(window).alias("last"),
        F.max("value").over(up_to(window, -1)).alias("high_before"),
        last("value", True).over(up_to(window, -1)).alias("previous"),
        count("*").over(Window.partitionBy("key")).alias("n"),
    )


def test_running_matches_plain_window(large):
    df = random_rows(large)
    assert_same_rows(
        running(df, ["key"], "at", **accumulators()).collect(),
        with_reference_windows(df).collect(),
    )


def test_running_resumes_from_previous_state(large):
    df = random_rows(large)
    last_expr = "max_by(value, IF(value IS NULL, NULL, at))"
    agg_exprs = [
        "count(*)",
        "sum(value)",
        "min(value)",
        last_expr,
        "max(value)",
        last_expr,
        "count(*)",
    ]
    state = (
        df.filter("at < 90")
        .groupBy("key")
        .agg(*[expr(sql).alias(n) for n, sql in zip(accumulators(), agg_exprs)])
    )
    resumed_df = running(df.filter("at >= 90"), ["key"], "at", state, **accumulators())
    assert_same_rows(
        resumed_df.collect(), with_reference_windows(df).filter("at >= 90").collect()
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_running_sorted_matches_plain_window(large, adaptive):
    large.conf.set("spark.sql.adaptive.enabled", adaptive)
    df = random_rows(large)
    result_df = running_sorted(
        df.withColumn("tie", lit("same")), ["key"], ["tie", "at"], **accumulators()
    )
    assert_same_rows(
        result_df.drop("tie").collect(), with_reference_windows(df).collect()
    )


@pytest.mark.parametrize("width", [3, None])
def test_overlapping_blocks_match_lag_and_lead_across_block_boundaries(large, width):
    df = with_reference_windows(random_rows(large)).select("key", "r", "at")
    blocks = OverlappingBlocks(df, ["key"], before=7, after=20, width=width)
    window = Window.partitionBy("key").orderBy("r")
    expected = df.select("*", lag("at", 7).over(window), lead("at", 20).over(window))
    assert_same_rows(
        blocks.with_columns(
            back=blocks.back("at", 7), ahead=blocks.ahead("at", 20)
        ).collect(),
        expected.collect(),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("counted_by", [["key"], ["key", "value"]])
def test_lookup_matches_plain_join(large, how, counted_by):
    df = random_rows(large)
    lookup_df = large.createDataFrame(
        [("a", v, -v) for v in range(-5, 12)], "key string, value bigint, found bigint"
    )
    salted_df = lookup(
        df,
        lookup_df,
        ["key", "value"],
        ["at"],
        count_rows_per_key(df, *counted_by),
        how,
    )
    assert_same_rows(
        salted_df.collect(), df.join(lookup_df, ["key", "value"], how).collect()
    )


def test_skewed_keys_share_a_fixed_number_of_salt_buckets(large):
    weights = large.range(5000).selectExpr(
        "id AS key", "IF(id = 0, 1023000000, 1000000) AS weight"
    )
    salt_counts = dict(find_skewed_keys(weights).collect())
    assert (
        len(salt_counts) == 1024
        and salt_counts.pop(0) == 4 * 12 / 2
        and set(salt_counts.values()) == {1}
    )


def test_accumulates_all_events_at_or_after_row_epoch(large):
    events_df = random_rows(large).withColumnRenamed("at", "epoch")
    rows = [
        (key, epoch, n)
        for n, epoch in enumerate([*range(-250, 450, 7), *[5] * 40])
        for key in ("a", "absent")
    ]
    df = large.createDataFrame(rows, "key string, epoch bigint, n bigint")
    events = events_df.collect()
    expected = [
        (
            *row,
            sum(
                value or 0
                for key, ts, value in events
                if key == row[0] and ts >= row[1]
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        accumulate_future_events(
            df, events_df, ["key"], ["n"], ahead=total("value")
        ).collect(),
        expected,
    )


def test_cpu_ramp_matches_readings_in_fault_intervals_of_any_length(large):
    epochs = [-(2**61), -65, -64, -1, 0, 63, 64, 4095, 4096, 10**12]
    spans = [
        (0, 64),
        (63, 65),
        (5, 5),
        (9, 2),
        (-64, 0),
        (0, 4097),
        (1, 10**12),
        (-(2**62), 2**63 - 1),
    ]
    readings = [(str(n), epoch, 0, 1.0) for n in range(len(spans)) for epoch in epochs]
    faults = [(n, str(n), "cpu", *span, False) for n, span in enumerate(spans)]
    injected_df = inject_cpu_ramp(
        large.createDataFrame(readings, ["series_id", "epoch", "reading_id", "cpu"]),
        large.createDataFrame(faults, SCHEMAS["fault_injections"]),
    )
    expected = [
        (n, ts, ts - start)
        for ts in epochs
        for n, (start, end) in enumerate(spans)
        if start <= ts < end
    ]
    assert_same_rows(
        injected_df.select("injection_id", "epoch", "secs").dropna().collect(), expected
    )


def test_skewed_key_is_distributed_across_partitions(large):
    df = large.range(6000).selectExpr(
        "IF(id % 2 = 0, -1, id % 97) AS key", "id AS at", "id AS value"
    )
    blocks = OverlappingBlocks(df, ["key"], "at", before=1)
    results = {
        "running": running(df, ["key"], "at", found=tally()),
        "neighbourhood": blocks.with_columns(found=blocks.back("value")),
        "lookup": lookup(
            df,
            large.range(-1, 97).selectExpr("id AS key", "id AS found"),
            ["key"],
            ["at"],
        ),
        "running_sorted": running_sorted(df, ["key"], ["at"], found=tally()),
    }
    for name, result_df in results.items():
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("found"))
            .collect()
        )
        assert max(row[1] for row in partition_stats) < 6000 / 4, name


def test_thousands_of_series_with_interleaved_ids_have_few_block_summaries(
    default_spark,
):
    df = default_spark.range(200_000).selectExpr(
        "id AS line_id", "id % 5000 AS series_id"
    )
    assert (
        with_blocks(df, "line_id").select("series_id", BLOCK_COLUMN).distinct().count()
        == 5000
    )
    assert (
        running(df, ["series_id"], "line_id", r=tally())
        .filter("r = line_id div 5000 + 1")
        .count()
        == 200_000
    )


@pytest.mark.parametrize(("limit", "is_small"), [(128, True), (127, False)])
def test_lookup_table_is_broadcast_only_within_size_limit(large, limit, is_small):
    large.conf.set(BROADCAST_SETTING, str(limit))
    df = large.range(90).selectExpr("id", "id % 3 AS key")
    lookup_df = large.range(2).selectExpr("id AS key", "-id AS x")
    lookup_table = LookupTable(lookup_df, row_bytes=64)
    assert lookup_table.is_small == is_small
    assert_same_rows(
        lookup_table.join_to(df, ["key"], ["id"]).collect(),
        df.join(lookup_df, "key", "left").collect(),
    )
