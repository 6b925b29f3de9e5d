"""Queries over the log of executed and planned fault injections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreshock.models import transitions
from foreshock.operators import detectors, faults, seconds
from foreshock.operators.readings import TRAIN, filter_by_phase
from foreshock.sources import feed
from foreshock.sources.messages import union_valid_messages
from foreshock.sources.tables import load, repartition_if_small

INJECTED = ["reading_id", "series_id", "epoch", "injection_id", "secs"]


def _load_fault_injections(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "fault_injections")


def inject_cpu_ramp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply planned CPU ramps to the sensor readings to produce labelled test data."""
    readings_df = load(spark, data_dir, "sensor_rows")
    return faults.inject_cpu_ramp(
        readings_df, _load_fault_injections(spark, data_dir)
    ).select(*INJECTED, "cpu_out")


def inject_memory_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply planned memory leaks to the sensor readings to produce labelled test data."""
    readings_df = load(spark, data_dir, "sensor_rows")
    return faults.inject_memory_leak(
        readings_df, _load_fault_injections(spark, data_dir)
    ).select(*INJECTED, "mem_out")


def onset_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from the start of each executed fault to its first violation."""
    records_df = feed.parse_records(
        repartition_if_small(load(spark, data_dir, "feed_lines"))
    )
    return faults.onset_delay(records_df, _load_fault_injections(spark, data_dir))


def fault_kind_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load and violations per series during CPU faults, memory leaks and normal operation."""
    messages_df = union_valid_messages(
        load(spark, data_dir, "response_msgs"), load(spark, data_dir, "stats_msgs")
    )
    return faults.impact_by_kind(
        seconds.aggregate(messages_df), _load_fault_injections(spark, data_dir)
    )


def injection_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether an alarm preceded the first violation, and by how long, per executed fault and model."""
    flagged_df = detectors.flag_alarms(load(spark, data_dir, "detector_log"))
    return faults.detection_per_fault(
        flagged_df, _load_fault_injections(spark, data_dir)
    )


def injection_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate planned CPU ramps on the training readings and measure the frozen model's detection delay."""
    readings_df = filter_by_phase(load(spark, data_dir, "sensor_rows"), TRAIN)
    injected_df = faults.inject_cpu_ramp(
        readings_df, _load_fault_injections(spark, data_dir)
    )
    return transitions.evaluate_leak_detection(
        transitions.TransitionModel.fit(readings_df), injected_df
    )
