"""Ingestion, model training and evaluation queries over the per-second JSON feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from foreshock.jobs import ingest, learning
from foreshock.models import confidence
from foreshock.models.load_models import CPU_MODEL
from foreshock.operators import audits, faults, service_levels
from foreshock.operators.readings import TEST, TRAIN
from foreshock.session import run_concurrently
from foreshock.sources import feed
from foreshock.sources.tables import load, table_path, repartition_if_small
from foreshock.sources.workspace import new_scratch_path


def _load_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load(spark, data_dir, "feed_lines"))


def _export_feed_files(spark: SparkSession, data_dir: str, phase: str) -> str:
    return ingest.export_feed(
        spark,
        table_path(data_dir, "feed_lines"),
        new_scratch_path(spark, "feed"),
        phase,
    )


def _prepare_feed_and_models(
    spark: SparkSession, data_dir: str, versions: int = 1
) -> tuple[str, str]:
    """Export the test feed, fit models on the training feed and return both output directories."""
    model_dir = new_scratch_path(spark, "models")
    test_feed_dir, _ = run_concurrently(
        spark,
        lambda: _export_feed_files(spark, data_dir, TEST),
        lambda: learning.fit_models(
            spark,
            _export_feed_files(spark, data_dir, TRAIN),
            model_dir,
            versions=versions,
        ),
    )
    return test_feed_dir, model_dir


def _prepare_feed_and_classifiers(
    spark: SparkSession, data_dir: str
) -> tuple[str, str]:
    """Export the test feed, fit classifiers on the training feed and return both output directories."""
    model_dir = new_scratch_path(spark, "models")
    test_feed_dir, _ = run_concurrently(
        spark,
        lambda: _export_feed_files(spark, data_dir, TEST),
        lambda: learning.fit_confidence(
            spark, _export_feed_files(spark, data_dir, TRAIN), model_dir
        ),
    )
    return test_feed_dir, model_dir


def _compute_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = *_prepare_feed_and_classifiers(spark, data_dir), new_scratch_path(
        spark, "confidence"
    )
    return learning.forecast_with_confidence(spark, *paths)


def read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse complete feed lines into typed records, numbered per series and phase."""
    return ingest.load_feed(
        spark, table_path(data_dir, "feed_lines"), new_scratch_path(spark, "feed")
    )


def feed_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and malformed feed values per series and field."""
    return audits.audit_feed(_load_feed_lines(spark, data_dir))


def slo_attainment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of records that met the SLO per series and hour."""
    return service_levels.hourly_attainment(
        feed.parse_records(_load_feed_lines(spark, data_dir))
    )


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all three models; return each training record's score, aligned forecasts and running error."""
    output_dir = new_scratch_path(spark, "training")
    return learning.train_models(
        spark,
        _export_feed_files(spark, data_dir, TRAIN),
        f"{output_dir}/models",
        output_dir,
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test record seven steps ahead with its series' saved model, adding an alarm flag and label."""
    labelled_df = learning.evaluate_model(
        spark,
        *_prepare_feed_and_models(spark, data_dir),
        new_scratch_path(spark, "testing"),
    )
    return labelled_df.select(
        "series_id",
        "r",
        "epoch",
        "violation",
        "score",
        "peak_score",
        "alarm",
        "label",
        "lead_time",
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest two versions of all three models on the test records to inform a rollout decision."""
    paths = *_prepare_feed_and_models(spark, data_dir, versions=2), new_scratch_path(
        spark, "testing"
    )
    labelled_df = learning.evaluate_model(
        spark, *paths, models=learning.LAST_TWO_VERSIONS
    )
    return labelled_df.drop("n", "at_risk", "gap")


def saved_model_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for F1 differences between saved models or versions."""
    paths = *_prepare_feed_and_models(spark, data_dir, versions=2), new_scratch_path(
        spark, "testing"
    )
    return learning.compare_versions(spark, *paths)


def fleet_rollout_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a saved model or version outperforms another fleet-wide, not just on the busiest server."""
    paths = *_prepare_feed_and_models(spark, data_dir, versions=2), new_scratch_path(
        spark, "testing"
    )
    return learning.compare_for_fleet(spark, *paths)


def trained_forecast_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained models' forecasts with their confidence and the probability of the observed bucket."""
    return (
        _compute_forecasts(spark, data_dir)
        .filter("actual_bucket IS NOT NULL")
        .drop("counted_probability")
    )


def forecast_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trained models' calibration by confidence decile, to show when forecasts are reliable."""
    return confidence.calibration_by_decile(_compute_forecasts(spark, data_dir))


def forecast_range_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate prediction interval coverage and overload prediction quality per series."""
    return learning.forecast_outlook(
        spark,
        *_prepare_feed_and_classifiers(spark, data_dir),
        new_scratch_path(spark, "outlook"),
    )


def compare_trained_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three trained models on the test feed at 101 thresholds, for model and threshold selection."""
    return learning.sweep_models(
        spark,
        *_prepare_feed_and_models(spark, data_dir),
        new_scratch_path(spark, "sweep"),
    )


def trained_model_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the trained model alarmed before the first violation of each fault in the test feed."""
    flagged_df = evaluate_model(spark, data_dir).withColumn("model", lit(CPU_MODEL))
    flag_aggs = [bool_or(name).alias(name) for name in ("alarm", "violation")]
    per_second_df = flagged_df.groupBy("series_id", "model", "epoch").agg(*flag_aggs)
    return faults.detection_per_fault(
        per_second_df, load(spark, data_dir, "fault_injections")
    )


def messages_to_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw messages through aggregation, scoring and alarm detection to produce one verdict per series."""
    topic_paths = table_path(data_dir, "response_msgs"), table_path(
        data_dir, "stats_msgs"
    )
    training_feed_dir = _export_feed_files(spark, data_dir, TRAIN)
    return learning.messages_to_verdicts(
        spark, *topic_paths, training_feed_dir, new_scratch_path(spark, "verdicts")
    )


def learned_violation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict the risk of a violation within 50 records on held-out data."""
    return learning.learn_violation_risk(
        spark, table_path(data_dir, "feed_lines"), new_scratch_path(spark, "risk")
    )
