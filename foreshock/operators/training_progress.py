"""Model convergence and per-record processing time metrics from the training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from foreshock.defaults import ALARM_THRESHOLD, REPORT_INTERVAL
from foreshock.functions.numeric import truncating_div
from foreshock.operators.detectors import DETECTOR_KEYS
from foreshock.operators.histogram import Histogram
from foreshock.operators.ordering import number_records
from foreshock.sources import training_logs


def parse_log_records(lines: DataFrame) -> DataFrame:
    """Parse valid log lines into typed records, numbered per series and model."""
    records = number_records(training_logs.parse_lines(lines), DETECTOR_KEYS, "line_id")
    return records.select(
        "line_id",
        *DETECTOR_KEYS,
        "r",
        "actual",
        "predictions",
        "avg_error",
        "anomaly_score",
        "time_ms",
    )


def progress(
    records: DataFrame,
    block_size: int = REPORT_INTERVAL,
    threshold: float = ALARM_THRESHOLD,
) -> DataFrame:
    """Summarize anomaly scores and processing times per model and block of records, across all series."""
    histogram = Histogram(
        records.withColumn("block", truncating_div(col("r") - 1, block_size)),
        ["model", "block"],
        "time_ms",
        F.sum("anomaly_score").alias("score_sum"),
        count_if(col("anomaly_score") > threshold).alias("surprises"),
        F.sum("time_ms").alias("time_sum"),
    )
    return histogram.summarize(
        histogram.count().alias("records"),
        (F.sum("score_sum") / histogram.count()).alias("avg_score"),
        F.sum("surprises").alias("surprises"),
        (F.sum("time_sum") / histogram.count()).alias("avg_time_ms"),
        F.max("time_ms").alias("max_time_ms"),
        histogram.percentile(95).alias("p95_time_ms"),
    )
