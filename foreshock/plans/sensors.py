"""Queries over sensor readings: data quality checks, encodings, and models fitted on the training phase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foreshock.defaults import FORECAST_STEPS
from foreshock.jobs import learning
from foreshock.models import sequence_memory, transitions
from foreshock.models.transitions import TransitionModel
from foreshock.operators import audits, readings
from foreshock.sources.tables import load, table_path
from foreshock.sources.workspace import new_scratch_path


def _all(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "sensor_rows")


def _load_train_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.filter_by_phase(_all(spark, data_dir), readings.TRAIN)


def _load_test_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.filter_by_phase(_all(spark, data_dir), readings.TEST)


def _fit_context_tree(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Fit a context tree on the sensor readings and return the input, model and output paths."""
    input_path = table_path(data_dir, "sensor_rows")
    scratch_dir = new_scratch_path(spark, "contexts")
    learning.fit_contexts(spark, input_path, f"{scratch_dir}/model")
    return input_path, f"{scratch_dir}/model", f"{scratch_dir}/result"


def profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor field per series and phase: min, max, mean, and missing and out-of-range counts."""
    return audits.profile_fields(_all(spark, data_dir))


def sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to readings and flag broken sequences, missing resets and out-of-order timestamps."""
    return audits.check_sequences(_all(spark, data_dir))


def encode_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each CPU reading as 21 contiguous active bits out of 500."""
    return readings.encode_cpu(_all(spark, data_dir))


def encode_cpu_mem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode CPU and memory load as a single sparse 1000-bit vector."""
    return readings.encode_cpu_mem(_all(spark, data_dir))


def encoding_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active-bit overlap between consecutive readings to detect sudden changes."""
    return readings.overlap_with_previous(_all(spark, data_dir))


def fit_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit CPU bucket transition probabilities per series and read them back from the saved model."""
    return learning.fit_transitions(
        spark,
        table_path(data_dir, "sensor_rows"),
        new_scratch_path(spark, "transitions"),
    )


def prequential_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of each training transition using only earlier readings in its series."""
    return transitions.prequential_probability(_load_train_readings(spark, data_dir))


def forecast_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the most probable CPU bucket one to seven steps ahead of each test reading, with its confidence."""
    return TransitionModel.fit(
        _load_train_readings(spark, data_dir), FORECAST_STEPS
    ).forecast(_load_test_readings(spark, data_dir))


def context_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next CPU bucket for each test reading from the longest context with enough training support."""
    return learning.forecast_by_context(spark, *_fit_context_tree(spark, data_dir))


def context_tree_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test reading's probability and surprisal in bits, given the longest matching context."""
    return learning.score_by_context(spark, *_fit_context_tree(spark, data_dir))


def context_order_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test log loss for each maximum context order and flag the best order per series."""
    return learning.choose_context_order(spark, *_fit_context_tree(spark, data_dir))


def score_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test reading's novelty score given the previous reading."""
    scored_df = TransitionModel.fit(_load_train_readings(spark, data_dir)).score(
        _load_test_readings(spark, data_dir)
    )
    return scored_df.select("reading_id", "series_id", "bucket", "distance", "score")


def score_two_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute second-order novelty scores for test readings, backing off to first order for unseen contexts."""
    return transitions.score_two_level(
        _load_train_readings(spark, data_dir), _load_test_readings(spark, data_dir)
    )


def score_cpu_mem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test reading's joint novelty score over CPU and memory load."""
    return transitions.score_cpu_mem(
        _load_train_readings(spark, data_dir), _load_test_readings(spark, data_dir)
    )


def lookahead_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test reading and its seven forecast steps, and flag whether any score triggers an alarm."""
    return TransitionModel.fit(
        _load_train_readings(spark, data_dir), FORECAST_STEPS
    ).look_ahead(_load_test_readings(spark, data_dir))


def learned_cpu_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast CPU load seven steps ahead from each series' learned temporal pattern, alongside the actual values."""
    return learning.forecast_load(
        spark, table_path(data_dir, "sensor_rows"), new_scratch_path(spark, "rhythm")
    )


def sequence_memory_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading by its fraction of unpredicted columns in a sparse sequence memory, with seven forecasts."""
    return sequence_memory.score_single_level(_all(spark, data_dir))


def stacked_memory_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with two stacked sequence memories, on CPU load alone and combined with memory load."""
    return sequence_memory.score_two_levels(_all(spark, data_dir))
