"""Inject planned leaks from the operators' fault log into recorded load, and measure the effects of executed ones.

A fault covers the half-open interval [``start_epoch``, ``end_epoch``) of its series. Faults may overlap and be
arbitrarily long, so range joins between seconds and faults are avoided. A second is covered if and only if the
earliest-starting fault that has not yet ended has already started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    try_add,
    when,
)

from foreshock.defaults import VIOLATION_LIMIT_MS
from foreshock.functions.detection import is_sla_violation
from foreshock.functions.numeric import is_finite
from foreshock.operators.detectors import DETECTOR_KEYS
from foreshock.operators.joins import accumulate_future_events, lookup
from foreshock.operators.ordering import running_min, total
from foreshock.operators.seconds import SECOND_KEYS
from foreshock.operators.service_levels import record_aggregates
from foreshock.sources.workspace import materialize

FAULT_KINDS = ("cpu", "mem")

# Duration assumed for a leak with no recorded end time.
DEFAULT_DURATION_S = 100

# A CPU leak adds this many percentage points in its first second, and grows by one point per second.
FIRST_CPU_STEP = 2
FULL_LOAD = 100.0


def get_fault_intervals(fault_log: DataFrame, executed: bool) -> DataFrame:
    """Return either executed or planned faults that last at least one second, filling in any missing ``end_epoch``."""
    end = coalesce("end_epoch", try_add("start_epoch", lit(DEFAULT_DURATION_S)))
    faults = fault_log.filter(
        (col("executed") == executed) & (col("start_epoch") < end)
    )
    return faults.withColumn("end_epoch", end).drop("executed")


def _group_by_last_second(faults: DataFrame) -> GroupedData:
    return faults.groupBy("series_id", (col("end_epoch") - 1).alias("epoch"))


def _with_planned_leak(
    readings: DataFrame, fault_log: DataFrame, kind: str
) -> DataFrame:
    """Add the ``injection_id`` and elapsed ``secs`` of the earliest planned leak active at each reading."""
    leaks = get_fault_intervals(fault_log, executed=False).filter(col("kind") == kind)
    end_events = _group_by_last_second(leaks).agg(
        F.min(struct("start_epoch", "injection_id")).alias("leak")
    )
    joined = accumulate_future_events(
        readings, end_events, ["series_id"], ["reading_id"], leak=running_min("leak")
    )
    active_leak = when(col("leak.start_epoch") <= col("epoch"), col("leak"))
    elapsed_s = col("epoch") - active_leak["start_epoch"]
    return joined.withColumns(
        {"injection_id": active_leak["injection_id"], "secs": elapsed_s}
    ).drop("leak")


def inject_cpu_ramp(readings: DataFrame, fault_log: DataFrame) -> DataFrame:
    """Add ``cpu_out``, the load with the planned CPU leaks applied."""
    load_with_leak = least(col("cpu") + col("secs") + FIRST_CPU_STEP, lit(FULL_LOAD))
    load = when(col("secs").isNull(), col("cpu")).otherwise(load_with_leak)
    return _with_planned_leak(readings, fault_log, "cpu").withColumn(
        "cpu_out", when(is_finite("cpu"), load)
    )


def inject_memory_leak(readings: DataFrame, fault_log: DataFrame) -> DataFrame:
    """Add ``mem_out``, the load with the planned memory leaks applied. A leak doubles every second."""
    load_with_leak = least(col("mem") + F.pow(lit(2.0), "secs"), lit(FULL_LOAD))
    load = when(col("secs").isNull(), col("mem")).otherwise(load_with_leak)
    return _with_planned_leak(readings, fault_log, "mem").withColumn(
        "mem_out", when(is_finite("mem"), load)
    )


def onset_delay(
    records: DataFrame, fault_log: DataFrame, limit_ms: int = VIOLATION_LIMIT_MS
) -> DataFrame:
    """Compute the seconds from each executed fault's start to its first SLA violation, and the mean for its kind.

    A fault's record count is the number of feed records from its start onward minus the number from its end onward.
    """
    violation_epoch = F.min(
        when(is_sla_violation("violations", "mean", limit_ms), col("epoch"))
    ).alias("violating")
    per_second = materialize(
        records.groupBy(*SECOND_KEYS).agg(count("*").alias("records"), violation_epoch)
    )
    endpoints = get_fault_intervals(fault_log, executed=True).withColumn(
        "epoch", explode(array("start_epoch", "end_epoch"))
    )
    joined = accumulate_future_events(
        endpoints,
        per_second,
        ["series_id"],
        ["injection_id"],
        ahead=total("records"),
        hit=running_min("violating"),
    )
    delay = when(col("hit") < col("end_epoch"), col("hit") - col("start_epoch"))
    faults = joined.groupBy("injection_id", "series_id", "kind").agg(
        (F.max("ahead") - F.min("ahead")).alias("records"),
        F.min(delay).alias("delay_s"),
    )
    delays = materialize(faults.filter(col("records") > 0))
    avg_delays = delays.groupBy("kind").agg(avg("delay_s").alias("kind_avg_delay_s"))
    return lookup(delays, avg_delays, ["kind"], spread_by=["injection_id"]).select(
        *delays.columns, "kind_avg_delay_s"
    )


def impact_by_kind(records: DataFrame, fault_log: DataFrame) -> DataFrame:
    """Aggregate load and latency per series and fault state: CPU leak, memory leak, both or none."""
    start_aggs = [
        F.min(when(col("kind") == kind, col("start_epoch"))).alias(f"{kind}_start")
        for kind in FAULT_KINDS
    ]
    end_events = _group_by_last_second(
        get_fault_intervals(fault_log, executed=True)
    ).agg(*start_aggs)
    earliest_starts = {
        f"{kind}_start": running_min(f"{kind}_start") for kind in FAULT_KINDS
    }
    joined = accumulate_future_events(
        materialize(records), end_events, ["series_id"], ["epoch"], **earliest_starts
    )
    has_cpu_leak, has_mem_leak = (
        col(start) <= col("epoch") for start in earliest_starts
    )
    state = (
        when(has_cpu_leak & has_mem_leak, "both")
        .when(has_cpu_leak, "cpu")
        .when(has_mem_leak, "mem")
        .otherwise("none")
    )
    return joined.groupBy("series_id", state.alias("fault_state")).agg(
        *record_aggregates(
            "seconds", "violating_seconds", "avg_cpu", "avg_mem", "avg_ms"
        )
    )


def detection_per_fault(flagged: DataFrame, fault_log: DataFrame) -> DataFrame:
    """Classify each executed fault and model by the timing of the first ``alarm`` relative to the first ``violation``.

    ``flagged`` must have one row per detector and second.
    """
    flags = ("alarm", "violation")
    per_second = materialize(flagged.select(*DETECTOR_KEYS, "epoch", *flags))
    starts = get_fault_intervals(fault_log, executed=True).withColumnRenamed(
        "start_epoch", "epoch"
    )
    detector_faults = lookup(
        starts,
        per_second.select(*DETECTOR_KEYS).distinct(),
        ["series_id"],
        ["injection_id"],
        how="inner",
    )

    epoch, end = col("epoch"), col("end_epoch")
    first_epochs = {
        f"first_{flag}": running_min(when(col(flag), epoch)) for flag in flags
    }
    first_record = running_min(when(col("alarm").isNotNull(), epoch))
    joined = accumulate_future_events(
        materialize(detector_faults),
        per_second,
        DETECTOR_KEYS,
        ["injection_id"],
        first_record=first_record,
        **first_epochs,
    )
    epochs_in_fault = [
        when(col(name) < end, col(name)).alias(name) for name in first_epochs
    ]
    faults = joined.filter(col("first_record") < end).select(
        "injection_id", "model", *epochs_in_fault
    )

    warning_s = col("first_violation") - col("first_alarm")
    outcome = (
        when(warning_s >= 0, "warned")
        .when(warning_s < 0, "late")
        .when(col("first_violation").isNotNull(), "missed")
        .when(col("first_alarm").isNotNull(), "alarm_only")
        .otherwise("quiet")
    )
    return faults.withColumns({"warning_s": warning_s, "outcome": outcome})
