"""SLA violation and alarm predicates, and detector quality metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    format_string,
    lit,
    nullif,
)

from foreshock.defaults import ALARM_THRESHOLD, VIOLATION_LIMIT_MS
from foreshock.functions.numeric import Operand, to_column, is_true, safe_divide


def is_sla_violation(
    violation_count: Operand, mean_ms: Operand, limit_ms: int = VIOLATION_LIMIT_MS
) -> Column:
    """Return whether a one-second window had a slow request or a mean response time at or above the limit."""
    return is_true((to_column(violation_count) > 0) | (to_column(mean_ms) >= limit_ms))


def peak(scores: Operand) -> Column:
    """Return the maximum finite score in an array, or null if there is none."""
    filtered_scores = array_remove(array_remove(to_column(scores), math.nan), math.inf)
    return nullif(array_max(filtered_scores), lit(-math.inf))


def alarms(
    record_number: Operand, score: Operand, threshold: Operand = ALARM_THRESHOLD
) -> Column:
    """Flag scores above the threshold, except on the first record, which no model can predict."""
    return (to_column(record_number) > 1) & is_true(
        to_column(score) > to_column(threshold)
    )


def quality_metrics(*names: str) -> list[Column]:
    """Compute the requested metrics from the ``tp``, ``fp``, ``tn``, ``fn`` and ``lead_sum`` columns."""
    tp = col("tp")
    fp = col("fp")
    tn = col("tn")
    fn = col("fn")
    metrics = {
        "avg_lead": safe_divide("lead_sum", tp),
        "accuracy": safe_divide(tp + tn, tp + fp + tn + fn),
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
    return [metrics[name].alias(name) for name in names]


def format_alarm_message() -> Column:
    return format_string(
        "Model %s raised an alarm on %s at record %s", "model", "series_id", "r"
    )


def format_violation_message() -> Column:
    return format_string("Service level violated on %s at record %s", "series_id", "r")
