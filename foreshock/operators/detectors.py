"""Convert the log of the detectors under test to numbered records with alarm and violation flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, size, transform

from foreshock.defaults import ALARM_THRESHOLD, VIOLATION_LIMIT_MS
from foreshock.functions.detection import alarms, peak, is_sla_violation
from foreshock.functions.numeric import is_finite
from foreshock.operators.ordering import running_max, running, tally

DETECTOR_KEYS = ["series_id", "model"]


def deduplicate_records(
    log: DataFrame, *extra_cols: Column, limit_ms: int = VIOLATION_LIMIT_MS
) -> DataFrame:
    """Return distinct log records with ``peak_score`` and ``violation``. Score arrays are dropped before the shuffle."""
    violation = is_sla_violation("violations", "mean_ms", limit_ms).alias("violation")
    return log.select(
        *DETECTOR_KEYS,
        "epoch",
        peak("scores").alias("peak_score"),
        violation,
        *extra_cols,
    ).distinct()


def flag_alarms(
    log: DataFrame,
    *extra_cols: Column,
    threshold: float = ALARM_THRESHOLD,
    limit_ms: int = VIOLATION_LIMIT_MS,
) -> DataFrame:
    """Apply :func:`deduplicate_records`, then add ``alarm`` and per-detector row number ``r``, count ``n`` and ``last_epoch``."""
    records = deduplicate_records(log, *extra_cols, limit_ms=limit_ms)
    numbered = running(
        records,
        DETECTOR_KEYS,
        "epoch",
        r=tally(),
        n=tally().overall(),
        last_epoch=running_max("epoch").overall(),
    )
    return numbered.withColumn("alarm", alarms("r", "peak_score", threshold))


def get_raised_alarms(log: DataFrame, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Return the records that raised an alarm, with the number of scores above the threshold and the first such step."""
    crossings = transform(
        "scores", lambda score: is_finite(score) & (score > threshold)
    )
    over_threshold = size(F.filter(crossings, lambda crossed: crossed)).alias(
        "over_threshold"
    )
    first_step = (array_position(crossings, True) - 1).cast("int").alias("first_step")
    raised_alarms = flag_alarms(
        log, over_threshold, first_step, threshold=threshold
    ).filter("alarm")
    return raised_alarms.select(
        *DETECTOR_KEYS, "r", "epoch", "over_threshold", "peak_score", "first_step"
    )
