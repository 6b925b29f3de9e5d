"""Batch jobs that train models on a fault-free feed and evaluate them on a feed with faults."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from foreshock.defaults import (
    ALARM_THRESHOLD,
    CLOSE_DELAY,
    LOOKAHEAD,
    CHECKPOINT_INTERVAL,
    VIOLATION_LIMIT_MS,
)
from foreshock.functions.detection import format_alarm_message, alarms, is_sla_violation
from foreshock.functions.numeric import truncating_div
from foreshock.jobs import aggregation, judging
from foreshock.models import confidence, load_models, outlook, rhythm, risk
from foreshock.models.context_tree import MAX_ORDER, MIN_SUPPORT, ContextTree
from foreshock.models.load_models import MODEL, VERSION
from foreshock.models.saved_models import (
    PREVIOUS,
    ModelSpec,
    FrozenModels,
    ModelStore,
    encode,
    parse_model_specs,
)
from foreshock.models.transitions import TransitionModel
from foreshock.operators import bootstrap, labels, lateness, seconds, sweep
from foreshock.operators.readings import TEST, TRAIN, filter_by_phase
from foreshock.session import run_concurrently
from foreshock.sources import feed, training_logs
from foreshock.sources.folders import VersionedFolder, JsonDocument
from foreshock.sources.storage import replace_table, replace_tables
from foreshock.sources.tables import read_table, repartition_if_small
from foreshock.sources.workspace import materialize

log = logging.getLogger(__name__)

LAST_TWO_VERSIONS = "1,2,3,1@previous,2@previous,3@previous"


def _report_metrics(spark: SparkSession, output_dir: str, **metrics: float) -> None:
    """Log run metrics and save them to ``<output_dir>/summary``."""
    log.info("%s: %s", output_dir, metrics)
    JsonDocument(spark, f"{output_dir}/summary").save(metrics)


def train_models(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    output_dir: str,
    save_every: int = CHECKPOINT_INTERVAL,
) -> DataFrame:
    """Train and save each series' three models, logging every record's score, forecasts and running error."""
    start_time = time.monotonic()
    training = load_models.train(feed.read_records(spark, feed_dir, TRAIN), save_every)
    scored, _ = run_concurrently(
        spark,
        lambda: replace_table(
            training.scored.select(*load_models.SCORED_COLUMNS), f"{output_dir}/scores"
        ),
        lambda: ModelStore(spark, model_dir).write(training.versions),
    )
    elapsed_s = time.monotonic() - start_time
    score_count = scored.count()
    mean_ms = 1000 * elapsed_s / max(score_count, 1)
    VersionedFolder(spark, f"{output_dir}/logs").commit(
        lambda path: training_logs.write_logs(scored, mean_ms, path)
    )
    _report_metrics(spark, output_dir, scores=score_count, training_seconds=elapsed_s)
    return scored


def fit_models(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    save_every: int = CHECKPOINT_INTERVAL,
    versions: int = 1,
) -> None:
    """Fit and save the same final models as ``train_models``, but much faster by skipping scoring and logging."""
    ModelStore(spark, model_dir).write(
        load_models.fit(feed.read_records(spark, feed_dir, TRAIN), save_every, versions)
    )


def _score_feed(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    output_dir: str,
    model_specs: list[ModelSpec],
    limit_ms: int,
) -> DataFrame:
    """Score the test records with each requested model. Versions not in the store are written to ``missing``."""

    def load_frozen_models() -> FrozenModels:
        models, missing = ModelStore(spark, model_dir).load(model_specs)
        if missing_count := replace_table(missing, f"{output_dir}/missing").count():
            log.warning(
                "%s lacks %d of the chosen models; see %s/missing",
                model_dir,
                missing_count,
                output_dir,
            )
        return FrozenModels(models)

    frozen_models, records = run_concurrently(
        spark, load_frozen_models, lambda: feed.read_records(spark, feed_dir, TEST)
    )
    return frozen_models.score(encode(records)).withColumn(
        "violation", is_sla_violation("violations", "mean", limit_ms)
    )


def evaluate_model(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    output_dir: str,
    threshold: float = ALARM_THRESHOLD,
    lookahead: int = LOOKAHEAD,
    limit_ms: int = VIOLATION_LIMIT_MS,
    models: str = "1",
) -> DataFrame:
    """Score a feed with saved models; write labelled records, alarms and metrics per series, model and version."""
    start_time = time.monotonic()
    scored = _score_feed(
        spark,
        feed_dir,
        model_dir,
        output_dir,
        parse_model_specs(models, threshold),
        limit_ms,
    )
    alarm = alarms("r", "peak_score", "threshold").alias("alarm")
    flagged = scored.select(
        *VERSION,
        "r",
        "records_seen",
        "n",
        "epoch",
        "violation",
        "score",
        "peak_score",
        alarm,
    )
    labelled = replace_table(
        labels.label_records(flagged, VERSION, lookahead), f"{output_dir}/records"
    )
    replace_tables(
        output_dir,
        alarms=labelled.filter("alarm").select(
            *VERSION, "r", "epoch", "peak_score", format_alarm_message().alias("notice")
        ),
        quality=labels.confusion_stats(labelled, VERSION, lookahead),
    )
    _report_metrics(spark, output_dir, testing_seconds=time.monotonic() - start_time)
    return labelled


def compare_versions(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    output_dir: str,
    models: str = LAST_TWO_VERSIONS,
    block_records: int = bootstrap.BLOCK_RECORDS,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = 0,
    threshold: float = ALARM_THRESHOLD,
    lookahead: int = LOOKAHEAD,
    limit_ms: int = VIOLATION_LIMIT_MS,
) -> DataFrame:
    """Evaluate saved models and bootstrap 95% confidence intervals for their pairwise F1 differences, per series."""
    labelled = evaluate_model(
        spark, feed_dir, model_dir, output_dir, threshold, lookahead, limit_ms, models
    )
    intervals = bootstrap.f1_intervals(
        labelled, lookahead, block_records, resamples, seed
    )
    return replace_table(intervals, f"{output_dir}/intervals")


def compare_for_fleet(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    output_dir: str,
    resamples: int = bootstrap.RESAMPLES,
    seed: int = 0,
    threshold: float = ALARM_THRESHOLD,
    lookahead: int = LOOKAHEAD,
    limit_ms: int = VIOLATION_LIMIT_MS,
) -> DataFrame:
    """Compare the latest and previous versions of each model across the fleet, with 95% confidence intervals.

    Version numbers differ between series, so candidates use the ``watch`` job's model specs: ``2`` or ``2@previous``.
    """
    labelled = evaluate_model(
        spark,
        feed_dir,
        model_dir,
        output_dir,
        threshold,
        lookahead,
        limit_ms,
        LAST_TWO_VERSIONS,
    )
    is_previous = col("version") < F.max("version").over(Window.partitionBy(*MODEL))
    candidate = concat_ws("@", "model", when(is_previous, PREVIOUS))
    counts = bootstrap.count_hits_and_errors(labelled, VERSION, lookahead).withColumn(
        "candidate", candidate
    )
    return replace_table(
        bootstrap.fleet_intervals(counts, resamples, seed),
        f"{output_dir}/fleet_intervals",
    )


def fit_confidence(spark: SparkSession, feed_dir: str, model_dir: str) -> None:
    """Fit the classifiers that estimate forecast probabilities for models 1 and 2, and add them to the model store."""
    confidence.Classifiers.fit(feed.read_records(spark, feed_dir, TRAIN)).save(
        model_dir
    )


def forecast_with_confidence(
    spark: SparkSession, feed_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Forecast a feed seven steps ahead with saved classifiers and write a calibration report."""
    forecasts = confidence.Classifiers.load(spark, model_dir).forecast(
        feed.read_records(spark, feed_dir, TEST)
    )
    saved_forecasts = replace_table(forecasts, f"{output_dir}/forecasts")
    replace_table(confidence.calibration(saved_forecasts), f"{output_dir}/calibration")
    return saved_forecasts


def forecast_outlook(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    output_dir: str,
    coverage: float = outlook.COVERAGE,
    overload_cpu: int = outlook.OVERLOAD_CPU,
) -> DataFrame:
    """Write load prediction intervals and the overload probability for each record, and return quality metrics."""
    forecaster = outlook.IntervalForecaster(
        confidence.Classifiers.load(spark, model_dir), coverage, overload_cpu
    )
    records = encode(feed.read_records(spark, feed_dir, TEST)).withColumn(
        "is_new", lit(True)
    )
    forecasts = replace_table(
        forecaster.forecast(records).drop("is_new"), f"{output_dir}/outlook"
    )
    return replace_table(
        outlook.outlook_quality(forecaster.sums(forecasts)),
        f"{output_dir}/outlook_quality",
    )


def sweep_models(
    spark: SparkSession,
    feed_dir: str,
    model_dir: str,
    output_dir: str,
    lookahead: int = LOOKAHEAD,
    limit_ms: int = VIOLATION_LIMIT_MS,
) -> DataFrame:
    """Score a feed with all three models as ``watch`` would, write reports for 101 thresholds, and rank the models."""
    scored = _score_feed(
        spark, feed_dir, model_dir, output_dir, parse_model_specs("1,2,3"), limit_ms
    )
    return sweep.compare_models(judging.write_sweep(scored, output_dir, lookahead))


def messages_to_verdicts(
    spark: SparkSession,
    responses_path: str,
    stats_path: str,
    training_feed_dir: str,
    output_dir: str,
    threshold: float = ALARM_THRESHOLD,
    lookahead: int = LOOKAHEAD,
    limit_ms: int = VIOLATION_LIMIT_MS,
    delay: int = CLOSE_DELAY,
) -> DataFrame:
    """Train models, aggregate recorded messages as the streaming job would, score them and evaluate the alarms."""
    model_dir = f"{output_dir}/models"

    def aggregate_messages() -> str:
        metrics = seconds.to_metrics(
            aggregation.read_messages(spark, responses_path, stats_path), limit_ms
        )
        closed_windows = lateness.merge_in_time(metrics, delay).filter(
            col("closed_at").isNotNull()
        )
        return aggregation.replace_archive(
            seconds.get_complete_records(closed_windows), f"{output_dir}/archive"
        )

    archive_dir, _ = run_concurrently(
        spark,
        aggregate_messages,
        lambda: fit_models(spark, training_feed_dir, model_dir),
    )
    labelled = evaluate_model(
        spark, archive_dir, model_dir, output_dir, threshold, lookahead, limit_ms
    )
    return labels.verdicts(labelled, lookahead)


def fit_transitions(
    spark: SparkSession, readings_path: str, model_dir: str, steps: int = 1
) -> DataFrame:
    """Count CPU level transitions in the training readings, save the model and return its probabilities."""
    readings = filter_by_phase(read_table(spark, readings_path, "sensor_rows"), TRAIN)
    TransitionModel.fit(readings, steps).save(model_dir)
    return TransitionModel.load(spark, model_dir).probabilities()


def fit_contexts(
    spark: SparkSession,
    readings_path: str,
    model_dir: str,
    max_order: int = MAX_ORDER,
    min_support: int = MIN_SUPPORT,
) -> None:
    """Fit and save a context tree of the CPU level sequences that meet ``min_support`` in the training readings."""
    readings = filter_by_phase(read_table(spark, readings_path, "sensor_rows"), TRAIN)
    ContextTree.fit(readings, max_order, min_support).save(model_dir)


def forecast_by_context(
    spark: SparkSession, readings_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Forecast the next CPU level from the longest saved context ending at each test reading."""
    readings = filter_by_phase(read_table(spark, readings_path, "sensor_rows"), TEST)
    return replace_table(
        ContextTree.load(spark, model_dir).forecast(readings), output_dir
    )


def score_by_context(
    spark: SparkSession, readings_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Compute the surprisal of each test reading given the longest saved context that precedes it."""
    readings = filter_by_phase(read_table(spark, readings_path, "sensor_rows"), TEST)
    return replace_table(ContextTree.load(spark, model_dir).score(readings), output_dir)


def choose_context_order(
    spark: SparkSession, readings_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Compute the test loss by context order to find the best order for each series."""
    readings = filter_by_phase(read_table(spark, readings_path, "sensor_rows"), TEST)
    return replace_table(
        ContextTree.load(spark, model_dir).losses_by_order(readings), output_dir
    )


def forecast_load(
    spark: SparkSession, readings_path: str, output_dir: str
) -> DataFrame:
    """Fit and save a seasonal model per series, forecast the test readings, and report errors against two baselines."""
    readings = read_table(spark, readings_path, "sensor_rows")
    model = replace_table(
        rhythm.fit(filter_by_phase(readings, TRAIN)), f"{output_dir}/model"
    )
    forecasts = replace_table(
        rhythm.forecast(filter_by_phase(readings, TEST), model),
        f"{output_dir}/forecasts",
    )
    replace_table(rhythm.errors_by_step(forecasts), f"{output_dir}/errors")
    return forecasts.filter(col("actual").isNotNull()).select(
        "reading_id", "step", "actual", "forecast"
    )


def learn_violation_risk(
    spark: SparkSession, lines_path: str, output_dir: str, lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Train a violation risk model on the first half of each test feed and evaluate it on the second half.

    The last ``lookahead`` records of each half are excluded because their labels depend on records outside that half.
    """
    lines = repartition_if_small(
        filter_by_phase(read_table(spark, lines_path, "feed_lines"), TEST)
    )
    examples = materialize(
        risk.examples(materialize(feed.parse_records(lines)), lookahead)
    )
    row_number = col("r")
    midpoint = truncating_div("n", 2)
    risk.RiskModel.fit(examples.filter(row_number <= midpoint - lookahead)).save(
        spark, f"{output_dir}/model"
    )

    model = risk.RiskModel.load(spark, f"{output_dir}/model")
    holdout = examples.filter((row_number > midpoint) & labels.is_judged(lookahead))
    scored = holdout.select(
        "series_id", "r", "violation_ahead", model.risk().alias("risk")
    )
    scores_and_labels = scored.selectExpr(
        "'fleet' AS scope", "risk AS score", "violation_ahead AS positive"
    )
    replace_table(
        labels.compute_ranking_metrics(scores_and_labels, ["scope"]),
        f"{output_dir}/quality",
    )
    return scored
