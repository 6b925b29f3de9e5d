"""Queries that evaluate detectors using their logged scores and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foreshock.functions.numeric import coalesce_zero
from foreshock.jobs import judging
from foreshock.operators import bootstrap, forecast_errors, labels, sweep
from foreshock.operators.detectors import DETECTOR_KEYS, flag_alarms
from foreshock.sources.tables import load, table_path
from foreshock.sources.workspace import materialize, new_scratch_path


def _load_detector_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "detector_log")


def _load_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_records(
        flag_alarms(_load_detector_log(spark, data_dir)), DETECTOR_KEYS
    )


def _run_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep.sweep_thresholds(flag_alarms(_load_detector_log(spark, data_dir)))


def raise_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose current or look-ahead score exceeds the alarm threshold."""
    return judging.raise_alarms(
        spark, table_path(data_dir, "detector_log"), new_scratch_path(spark, "alarms")
    )


def label_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label records as true or false positives or negatives over a 50-record look-ahead, with lead time."""
    return _load_labelled_records(spark, data_dir).select(
        *DETECTOR_KEYS, "r", "epoch", "alarm", "violation", "label", "gap", "lead_time"
    )


def label_outcomes_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record by its alarm flag and whether a violation followed within 50 seconds."""
    labelled_df = labels.label_by_time(
        flag_alarms(_load_detector_log(spark, data_dir)), DETECTOR_KEYS
    )
    return labelled_df.select(*DETECTOR_KEYS, "epoch", "gap_s", "label")


def lead_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of true-positive lead times per model."""
    return labels.lead_time_distribution(_load_labelled_records(spark, data_dir))


def confusion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, mean lead time, accuracy, precision, recall and F1 per series and model."""
    return labels.confusion_stats(
        _load_labelled_records(spark, data_dir), DETECTOR_KEYS
    )


def threshold_sweep_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector at 101 thresholds and write a text report per series and model."""
    return judging.sweep_thresholds(
        spark, table_path(data_dir, "detector_log"), new_scratch_path(spark, "sweep")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models at each threshold, using only the series common to all models."""
    return sweep.compare_models(materialize(_run_threshold_sweep(spark, data_dir)))


def detector_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for fleet-wide F1 differences between logged models."""
    counts_df = bootstrap.count_hits_and_errors(
        _load_labelled_records(spark, data_dir), DETECTOR_KEYS
    )
    return bootstrap.fleet_intervals(counts_df.withColumnRenamed("model", "candidate"))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best accuracy and F1 thresholds per series and model, and compare with a no-alarm baseline."""
    return sweep.best_thresholds(_run_threshold_sweep(spark, data_dir))


def score_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and average precision per model, treating records that precede a violation as positives."""
    evaluated_df = _load_labelled_records(spark, data_dir).filter(
        (col("r") > 1) & labels.is_judged()
    )
    scored_df = evaluated_df.select(
        "model",
        coalesce_zero("peak_score").alias("score"),
        col("at_risk").alias("positive"),
    )
    return labels.compute_ranking_metrics(scored_df, ["model"])


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each logged forecast with its target record."""
    aligned_df = forecast_errors.align_forecasts(_load_detector_log(spark, data_dir))
    return aligned_df.select(
        *DETECTOR_KEYS,
        "r",
        "step",
        "epoch",
        "issued_epoch",
        "predicted",
        "actual",
        "abs_error",
    )


def horizon_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast error with a persistence baseline at each of the seven horizon steps."""
    return forecast_errors.horizon_error(_load_detector_log(spark, data_dir))


def running_horizon_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean forecast error per step at each record, to reveal model drift."""
    return forecast_errors.running_horizon_error(_load_detector_log(spark, data_dir))
