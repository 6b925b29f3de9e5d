"""Entry points for the streaming jobs.

Each job stores its checkpoint, state and outputs in ``job_dir`` and resumes from there. If ``every`` is set to a
trigger interval such as "10 seconds", the job runs until stopped; otherwise it processes available data and returns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from foreshock.defaults import (
    ALARM_THRESHOLD,
    CLOSE_DELAY,
    LOOKAHEAD,
    CHECKPOINT_INTERVAL,
    VIOLATION_LIMIT_MS,
)
from foreshock.models.context_tree import SURPRISE_THRESHOLD_BITS
from foreshock.models.outlook import COVERAGE, OVERLOAD_CPU
from foreshock.operators.joins import union_all
from foreshock.operators.lateness import BY_TIME
from foreshock.operators.readings import TEST, TRAIN
from foreshock.sources import feed, kafka, text_files
from foreshock.sources.messages import RESPONSES, STATS
from foreshock.sources.partitioned import PartitionedTopic
from foreshock.sources.tables import (
    build_file_stream_reader,
    stream_table,
    with_ingestion_time,
)
from foreshock.sources.topics import EARLIEST, LATEST, subscribe
from foreshock.streaming.aggregator import Aggregator
from foreshock.streaming.chain import STAGES, Chain, chain_timings
from foreshock.streaming.forecasts import Forecaster, read_forecast_quality
from foreshock.streaming.interval_join import ALLOWED_LATENESS_S, AlarmJoin
from foreshock.streaming.lanes import BY_PARTITION, BY_SERIES
from foreshock.streaming.latency import LatencyTable, latency_percentiles
from foreshock.streaming.learning import Trainer, Watcher
from foreshock.streaming.matching import FEEDBACK_SCHEMA, SCORES_SCHEMA, AlarmMatcher
from foreshock.streaming.messages import (
    SampleDeduplicator,
    LatestSampleUpserter,
    SlidingRollup,
    TopicConsumer,
    ViolationNotifier,
)
from foreshock.streaming.micro_batches import ProgressTable, summarize_progress
from foreshock.streaming.positions import (
    ENDS_SCHEMA,
    PARTITION,
    StoredPositions,
    with_lag,
    with_status,
)
from foreshock.streaming.quality import AlarmOutcomes, PeriodicStats
from foreshock.streaming.sensors import (
    ContextAlarmJob,
    NoveltyAlarmJob,
    TransitionLearner,
)
from foreshock.streaming.triggers import TriggerMetricsTable, summarize_triggers
from foreshock.streaming.visits import VisitSessionizer

BATCH_MESSAGES = 2**26


def _messages(spark: SparkSession, topic: str, job_dir: str, start: str) -> DataFrame:
    return subscribe(spark, topic, f"{job_dir}/position", start)


def _read_feed(
    spark: SparkSession,
    source: str,
    job_dir: str,
    phase: str,
    timed: bool,
    folder_topic: bool = False,
) -> DataFrame:
    """Stream the feed from a topic or from a directory of JSON Lines files, such as the aggregator's archive."""
    if folder_topic or kafka.is_kafka(source):
        starting_offsets = EARLIEST if folder_topic else LATEST
        messages = subscribe(
            spark,
            source,
            f"{job_dir}/position",
            starting_offsets,
            numbered=True,
            timed=timed,
        )
        return feed.messages_to_feed_lines(messages, phase)
    lines = text_files.stream_lines(spark, source)
    return with_ingestion_time(lines) if timed else lines


def _read_scores_and_feedback(
    spark: SparkSession, scores_dir: str, feedback_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        build_file_stream_reader(spark).schema(SCORES_SCHEMA).parquet(scores_dir),
        build_file_stream_reader(spark).schema(FEEDBACK_SCHEMA).parquet(feedback_dir),
    )


def aggregate(
    spark: SparkSession,
    responses_topic: str,
    stats_topic: str,
    aggregate_topic: str,
    archive_dir: str,
    job_dir: str,
    limit_ms: int = VIOLATION_LIMIT_MS,
    delay: int = CLOSE_DELAY,
    max_wait_s: float = math.inf,
    max_ahead_s: float = math.inf,
    close_by: str = BY_TIME,
    ordered_by: str = BY_SERIES,
    start: str = LATEST,
    every: str | None = None,
    input_ends: bool = False,
    timed: bool = False,
) -> None:
    """Aggregate both topics into one finalized record per series and second, published and archived as JSON."""
    settings = limit_ms, delay, max_wait_s, max_ahead_s, close_by, ordered_by
    job = Aggregator(spark, job_dir, aggregate_topic, archive_dir, *settings, timed)
    job.run(job.subscribe(responses_topic, stats_topic, start), every, input_ends)


def catch_up(
    spark: SparkSession,
    responses_topic: str,
    stats_topic: str,
    aggregate_topic: str,
    archive_dir: str,
    job_dir: str,
    max_messages: int = BATCH_MESSAGES,
    limit_ms: int = VIOLATION_LIMIT_MS,
    delay: int = CLOSE_DELAY,
    close_by: str = BY_TIME,
    ordered_by: str = BY_PARTITION,
    every: str | None = None,
    input_ends: bool = False,
) -> DataFrame:
    """Aggregate two partitioned topics from their earliest offsets, in micro-batches bounded by ``max_messages``.

    Messages are never dropped because of partition lag. Returns the stored offset of each partition.
    """
    sinks = aggregate_topic, archive_dir
    job = Aggregator(
        spark,
        job_dir,
        *sinks,
        limit_ms,
        delay,
        close_by=close_by,
        ordered_by=ordered_by,
    )
    job.run(
        job.subscribe(responses_topic, stats_topic, EARLIEST, max_messages),
        every,
        input_ends,
    )
    return job.positions.read()


def show_lag(
    spark: SparkSession, responses_topic: str, stats_topic: str, job_dir: str
) -> None:
    """Show the offset, consumer lag and catch-up status per partition for a running or stopped aggregator."""

    def get_end_offsets(location: str) -> dict[int, int]:
        if kafka.is_kafka(location):
            return TriggerMetricsTable(spark, f"{job_dir}/triggers").kafka_ends(
                kafka.split_location(location)[1]
            )
        return (
            dict(enumerate(topic.end_offsets()))
            if (topic := PartitionedTopic.find(spark, location))
            else {}
        )

    locations = {RESPONSES.name: responses_topic, STATS.name: stats_topic}
    end_offsets = [
        (name, *item)
        for name, location in locations.items()
        for item in get_end_offsets(location).items()
    ]
    positions = StoredPositions.of_job(spark, job_dir)
    lags = with_lag(positions.read(), spark.createDataFrame(end_offsets, ENDS_SCHEMA))
    with_status(lags, positions.pace()).orderBy(*PARTITION).show(lags.count())


def train(
    spark: SparkSession,
    feed_source: str,
    model_dir: str,
    job_dir: str,
    save_every: int = CHECKPOINT_INTERVAL,
    every: str | None = None,
    input_ends: bool = False,
    folder_topic: bool = False,
    timed: bool = False,
) -> None:
    """Incrementally train each series' three models on the feed, saving a version at each checkpoint interval."""
    job = Trainer(spark, job_dir, model_dir, save_every)
    job.run(_read_feed(spark, feed_source, job_dir, TRAIN, timed, folder_topic), every)
    if input_ends:
        job.save_unsaved()


def watch(
    spark: SparkSession,
    feed_source: str,
    model_dir: str,
    job_dir: str,
    threshold: float = ALARM_THRESHOLD,
    lookahead: int = LOOKAHEAD,
    limit_ms: int = VIOLATION_LIMIT_MS,
    models: str = "1",
    every: str | None = None,
    input_ends: bool = False,
    folder_topic: bool = False,
    timed: bool = False,
) -> DataFrame | None:
    """Monitor the feed with the models pinned on the first run, emitting alarms, violations and quality metrics.

    If ``input_ends`` is set, write and return the final report.
    """
    job = Watcher(
        spark, job_dir, model_dir, threshold, lookahead, limit_ms, models=models
    )
    job.run(_read_feed(spark, feed_source, job_dir, TEST, timed, folder_topic), every)
    return job.finish() if input_ends else None


def forecast(
    spark: SparkSession,
    feed_source: str,
    model_dir: str,
    job_dir: str,
    coverage: float = COVERAGE,
    overload_cpu: int = OVERLOAD_CPU,
    every: str | None = None,
    folder_topic: bool = False,
    timed: bool = False,
) -> None:
    """Forecast load for each incoming record, with a confidence score, prediction interval and overload probability."""
    job = Forecaster(spark, job_dir, model_dir, coverage, overload_cpu)
    job.run(_read_feed(spark, feed_source, job_dir, TEST, timed, folder_topic), every)


def show_drift(spark: SparkSession, job_dir: str, worst: int = 20) -> None:
    """Show the series whose observed prediction interval coverage is furthest below the nominal coverage."""
    quality = read_forecast_quality(spark, job_dir)
    quality.orderBy(quality["coverage"] - quality["promised"]).show(worst)


def run_chain(
    spark: SparkSession,
    training_feed: str,
    responses_topic: str,
    stats_topic: str,
    job_dir: str,
    start: str = LATEST,
    every: str | None = None,
    input_ends: bool = False,
) -> None:
    """Train on a fault-free feed, then aggregate both topics and monitor the aggregated records."""
    chain = Chain(spark, job_dir, responses_topic, stats_topic, start)
    chain.trainer.run(
        _read_feed(spark, training_feed, chain.trainer.job_dir, TRAIN, timed=True)
    )
    chain.monitor(every, input_ends)


def show_progress(spark: SparkSession, job_dir: str) -> None:
    """Show row counts and durations of completed micro-batches for a stream, or for each stream in a chain."""
    candidate_dirs = [job_dir, *(f"{job_dir}/{stage}" for stage in STAGES)]
    stream_dirs = [
        path
        for path in candidate_dirs
        if ProgressTable(spark, f"{path}/progress").numbers()
    ]
    if not stream_dirs:
        raise FileNotFoundError(f"No stream has finished a batch in {job_dir}")
    summarize_progress(
        union_all(
            *[ProgressTable(spark, f"{path}/progress").read() for path in stream_dirs]
        )
    ).show()
    summarize_triggers(
        union_all(
            *[
                TriggerMetricsTable(spark, f"{path}/triggers").read()
                for path in stream_dirs
            ]
        )
    ).show()


def show_latency(spark: SparkSession, job_dir: str, slowest: int = 20) -> None:
    """Show the stages and series with the highest p99 latency in a timed stream or a chain."""
    timings = union_all(
        LatencyTable(spark, f"{job_dir}/timings").read(), chain_timings(spark, job_dir)
    )
    latency_percentiles(timings).orderBy("p99_ms", ascending=False).show(slowest)


def announce_violations(
    spark: SparkSession,
    responses_topic: str,
    job_dir: str,
    limit_ms: int = VIOLATION_LIMIT_MS,
    start: str = LATEST,
    every: str | None = None,
) -> None:
    """Write an SLA violation notification for each request whose response time is at least ``limit_ms``."""
    messages = _messages(spark, responses_topic, job_dir, start)
    ViolationNotifier(spark, job_dir, limit_ms).run(messages, every)


def roll_up(
    spark: SparkSession,
    responses_topic: str,
    job_dir: str,
    start: str = LATEST,
    every: str | None = None,
) -> None:
    """Aggregate traffic per series over a one-minute window that slides every ten seconds."""
    SlidingRollup(spark, job_dir).run(
        _messages(spark, responses_topic, job_dir, start), every
    )


def dedupe_samples(
    spark: SparkSession,
    stats_topic: str,
    job_dir: str,
    start: str = LATEST,
    every: str | None = None,
) -> None:
    """Deduplicate host samples by series and second."""
    SampleDeduplicator(spark, job_dir).run(
        _messages(spark, stats_topic, job_dir, start), every
    )


def upsert_samples(
    spark: SparkSession,
    stats_topic: str,
    job_dir: str,
    start: str = LATEST,
    every: str | None = None,
) -> None:
    """Upsert the latest host sample into a table keyed by series and second."""
    LatestSampleUpserter(spark, job_dir).run(
        _messages(spark, stats_topic, job_dir, start), every
    )


def count_messages(
    spark: SparkSession,
    responses_topic: str,
    stats_topic: str,
    job_dir: str,
    start: str = LATEST,
    every: str | None = None,
) -> None:
    """Count all messages from both topics, per series."""
    TopicConsumer(spark, job_dir, responses_topic, stats_topic, start).consume(
        every
    ).awaitTermination()


def cut_visits(
    spark: SparkSession,
    request_log_dir: str,
    job_dir: str,
    max_pause_s: int = 30,
    every: str | None = None,
) -> None:
    """Sessionize each client's requests into visits, using ``max_pause_s`` as the inactivity gap."""
    requests = stream_table(spark, request_log_dir, "request_log")
    VisitSessionizer(spark, job_dir, max_pause_s).run(requests, every)


def learn_transitions(
    spark: SparkSession,
    readings_dir: str,
    model_dir: str,
    job_dir: str,
    every: str | None = None,
) -> None:
    """Merge incoming training readings into the stored seven-step transition model."""
    readings = stream_table(spark, readings_dir, "sensor_rows")
    TransitionLearner(spark, job_dir, model_dir).run(readings, every)


def alarm_on_novelty(
    spark: SparkSession,
    readings_dir: str,
    model_dir: str,
    job_dir: str,
    threshold: float = ALARM_THRESHOLD,
    every: str | None = None,
) -> None:
    """Raise an alarm for each incoming test reading that the saved transition model scores as anomalous."""
    readings = stream_table(spark, readings_dir, "sensor_rows")
    NoveltyAlarmJob(spark, job_dir, model_dir, threshold).run(readings, every)


def alarm_on_context(
    spark: SparkSession,
    readings_dir: str,
    model_dir: str,
    job_dir: str,
    surprise_bits: float = SURPRISE_THRESHOLD_BITS,
    every: str | None = None,
) -> None:
    """Raise an alarm for each incoming test reading with high surprisal under the saved context tree."""
    readings = stream_table(spark, readings_dir, "sensor_rows")
    ContextAlarmJob(spark, job_dir, model_dir, surprise_bits).run(readings, every)


def settle_alarms(
    spark: SparkSession,
    log_dir: str,
    job_dir: str,
    threshold: float = ALARM_THRESHOLD,
    lateness_s: int = 0,
    every: str | None = None,
    input_ends: bool = False,
) -> None:
    """Label each alarm in the detector log as a true or false positive as its feedback arrives."""
    detector_log = stream_table(spark, log_dir, "detector_log")
    AlarmOutcomes(spark, job_dir, threshold, lateness_s=lateness_s).run(
        detector_log, every, input_ends
    )


def match_alarms(
    spark: SparkSession,
    scores_dir: str,
    feedback_dir: str,
    job_dir: str,
    threshold: float = ALARM_THRESHOLD,
    horizon_s: int = LOOKAHEAD,
    limit_ms: int = VIOLATION_LIMIT_MS,
    every: str | None = None,
    input_ends: bool = False,
) -> DataFrame:
    """Match detector scores with a separate service feedback stream to find confirmed alarms and missed violations."""
    job = AlarmMatcher(spark, job_dir, threshold, horizon_s, limit_ms)
    job.run(
        job.combine(*_read_scores_and_feedback(spark, scores_dir, feedback_dir)),
        every,
        input_ends,
    )
    return job.read()


def join_alarms(
    spark: SparkSession,
    scores_dir: str,
    feedback_dir: str,
    job_dir: str,
    threshold: float = ALARM_THRESHOLD,
    horizon_s: int = LOOKAHEAD,
    limit_ms: int = VIOLATION_LIMIT_MS,
    lateness_s: int = ALLOWED_LATENESS_S,
    every: str | None = None,
    input_ends: bool = False,
) -> DataFrame:
    """Join scores with feedback using a fleet-wide watermark, to handle out-of-order records and idle servers."""
    job = AlarmJoin(spark, job_dir, threshold, horizon_s, limit_ms, lateness_s)
    joined = job.combine(*_read_scores_and_feedback(spark, scores_dir, feedback_dir))
    job.run(joined, every)
    if input_ends:
        job.finish(joined)
    return job.read()


def report_quality(
    spark: SparkSession,
    log_dir: str,
    job_dir: str,
    threshold: float = ALARM_THRESHOLD,
    lateness_s: int = 0,
    every: str | None = None,
    input_ends: bool = False,
) -> None:
    """Report cumulative quality metrics every 60 records for each detector in the log."""
    detector_log = stream_table(spark, log_dir, "detector_log")
    PeriodicStats(spark, job_dir, threshold, lateness_s=lateness_s).run(
        detector_log, every, input_ends
    )
