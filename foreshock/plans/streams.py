"""Queries that replay recorded tables through the streaming jobs.

Each job is stopped after every replay slice and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from foreshock.jobs import ingest, learning, live
from foreshock.models.load_models import MODEL
from foreshock.models.saved_models import ModelStore
from foreshock.operators.detectors import DETECTOR_KEYS
from foreshock.operators.joins import union_all
from foreshock.operators.lateness import BY_COUNT, BY_TIME
from foreshock.operators.readings import TEST, TRAIN, filter_by_phase
from foreshock.sources import topics
from foreshock.sources.tables import load, table_path, with_ingestion_time
from foreshock.sources.workspace import new_scratch_path
from foreshock.streaming.aggregator import Aggregator
from foreshock.streaming.chain import Chain
from foreshock.streaming.forecasts import Forecaster
from foreshock.streaming.latency import latency_percentiles
from foreshock.streaming.learning import Trainer, Watcher
from foreshock.streaming.messages import (
    SampleDeduplicator,
    LatestSampleUpserter,
    SlidingRollup,
    TopicConsumer,
    ViolationNotifier,
)
from foreshock.streaming.micro_batches import MicroBatchJob
from foreshock.streaming.quality import AlarmOutcomes, PeriodicStats
from foreshock.streaming.replay import Replay
from foreshock.streaming.sensors import (
    ContextAlarmJob,
    NoveltyAlarmJob,
    TransitionLearner,
)
from foreshock.streaming.visits import VisitSessionizer

TOPICS = ("response_msgs", "stats_msgs")
ARRIVAL = "unix_micros(arrived_at)"
STREAM_ORDER = {
    "response_msgs": ARRIVAL,
    "stats_msgs": ARRIVAL,
    "feed_lines": "line_id",
    "sensor_rows": "reading_id",
    "detector_log": "epoch",
    "request_log": "unix_micros(ts)",
}


def _create_replay(
    spark: SparkSession, data_dir: str, table: str, phase: str | None = None
) -> Replay:
    df = load(spark, data_dir, table)
    source_dfs = {table: filter_by_phase(df, phase) if phase else df}
    return Replay(
        new_scratch_path(spark, "replay"), source_dfs, expr(STREAM_ORDER[table])
    )


def _run_replay(
    spark: SparkSession,
    data_dir: str,
    job: MicroBatchJob,
    table: str,
    phase: str | None = None,
) -> None:
    replay = _create_replay(spark, data_dir, table, phase)
    replay.play(lambda: job.start(replay.stream(table)))


def _fit_models(spark: SparkSession, data_dir: str, versions: int = 1) -> ModelStore:
    """Fit all models on the training feed and return a new store with the last ``versions`` versions of each."""
    scratch_dir = new_scratch_path(spark, "models")
    training_feed = ingest.export_feed(
        spark, table_path(data_dir, "feed_lines"), f"{scratch_dir}/feed", TRAIN
    )
    learning.fit_models(spark, training_feed, f"{scratch_dir}/store", versions=versions)
    return ModelStore(spark, f"{scratch_dir}/store")


def _load_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load(spark, data_dir, name) for name in TOPICS}


def _run_aggregator(spark: SparkSession, data_dir: str, close_by: str) -> Aggregator:
    job_dir = new_scratch_path(spark, "aggregator")
    job = Aggregator(
        spark,
        job_dir,
        topic=f"{job_dir}/topic",
        archive_dir=f"{job_dir}/archive",
        close_by=close_by,
    )
    replay = Replay(
        new_scratch_path(spark, "replay"), _load_topics(spark, data_dir), expr(ARRIVAL)
    )
    messages = job.subscribe(*map(replay.path, TOPICS), start=topics.EARLIEST)
    replay.play(lambda: job.start(messages))
    job.drain()
    return job


def _run_chain(spark: SparkSession, data_dir: str) -> Chain:
    replay = Replay(
        new_scratch_path(spark, "replay"), _load_topics(spark, data_dir), expr(ARRIVAL)
    )
    chain = Chain(
        spark,
        new_scratch_path(spark, "chain"),
        *map(replay.path, TOPICS),
        start=topics.EARLIEST,
    )
    training_replay = _create_replay(spark, data_dir, "feed_lines", TRAIN)
    training_replay.play(
        lambda: chain.trainer.start(
            with_ingestion_time(training_replay.stream("feed_lines"))
        )
    )
    for is_last in replay.deliveries():
        chain.monitor(input_ends=is_last)
    return chain


def aggregator_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records the streaming aggregator publishes and archives: one per series and closed second."""
    return _run_aggregator(spark, data_dir, BY_TIME).records()


def close_by_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records published with count-based window closing.

    A series' oldest one-second window closes once six are open, regardless of the time between them.
    """
    return _run_aggregator(spark, data_dir, BY_COUNT).published()


def topic_start_policy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare what "earliest" and "latest" consumers receive when they subscribe halfway and restart once."""
    topic_dfs = _load_topics(spark, data_dir)
    arrival_us = expr(ARRIVAL)
    min_us, max_us = (
        union_all(*topic_dfs.values())
        .agg(F.min(arrival_us), F.max(arrival_us))
        .fillna(0)
        .first()
    )
    subscribe_at = (min_us + max_us) // 2
    stop_at = (min_us + 3 * max_us) // 4
    replay = Replay(
        new_scratch_path(spark, "replay"),
        topic_dfs,
        arrival_us,
        cuts=[subscribe_at, stop_at],
    )
    replay.deliver()
    consumers = {
        policy: TopicConsumer(
            spark,
            new_scratch_path(spark, "consumer"),
            *map(replay.path, TOPICS),
            start=policy,
        )
        for policy in (topics.EARLIEST, topics.LATEST)
    }
    replay.play(*[consumer.consume for consumer in consumers.values()])
    return union_all(
        *[
            job.read().select(lit(policy).alias("policy"), "*")
            for policy, job in consumers.items()
        ]
    )


def request_violations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a notification for each request at or above the response-time limit."""
    job = ViolationNotifier(spark, new_scratch_path(spark, "violations"))
    _run_replay(spark, data_dir, job, "response_msgs")
    return job.read()


def sliding_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, latency and violation rate per series over a one-minute window sliding every ten seconds."""
    job = SlidingRollup(spark, new_scratch_path(spark, "rollup"))
    _run_replay(spark, data_dir, job, "response_msgs")
    return job.read()


def dedupe_samples_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate host samples by series and second, keeping the first no matter how late duplicates arrive."""
    job = SampleDeduplicator(spark, new_scratch_path(spark, "first-samples"))
    _run_replay(spark, data_dir, job, "stats_msgs")
    return job.read()


def latest_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert host load by series and second, keeping the last sample to arrive."""
    job = LatestSampleUpserter(spark, new_scratch_path(spark, "latest-samples"))
    _run_replay(spark, data_dir, job, "stats_msgs")
    return job.read()


def gap_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client thread's requests into visits, splitting on inactivity gaps of more than 30 seconds."""
    job = VisitSessionizer(spark, new_scratch_path(spark, "visits"))
    _run_replay(spark, data_dir, job, "request_log")
    return job.read()


def merge_transitions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-step transition counts after incrementally merging every batch of training readings."""
    job_dir = new_scratch_path(spark, "transitions")
    job = TransitionLearner(spark, job_dir, f"{job_dir}/model")
    _run_replay(spark, data_dir, job, "sensor_rows", TRAIN)
    return job.read()


def novelty_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm for each incoming test reading that its series' frozen model scores as anomalous."""
    job_dir = new_scratch_path(spark, "novelty")
    learning.fit_transitions(
        spark, table_path(data_dir, "sensor_rows"), f"{job_dir}/model"
    )
    job = NoveltyAlarmJob(spark, job_dir, f"{job_dir}/model")
    _run_replay(spark, data_dir, job, "sensor_rows", TEST)
    return job.read()


def context_alarms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm for each incoming test reading that is improbable given its longest matching context."""
    job_dir = new_scratch_path(spark, "contexts")
    learning.fit_contexts(
        spark, table_path(data_dir, "sensor_rows"), f"{job_dir}/model"
    )
    job = ContextAlarmJob(spark, job_dir, f"{job_dir}/model")
    _run_replay(spark, data_dir, job, "sensor_rows", TEST)
    return job.read()


def alarm_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each live alarm as a true or false positive based on the following 50 seconds."""
    job = AlarmOutcomes(spark, new_scratch_path(spark, "outcomes"))
    _run_replay(spark, data_dir, job, "detector_log")
    return job.read()


def match_alarms_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find confirmed alarms and missed violations when the feedback stream lags the score stream."""
    log_df = load(spark, data_dir, "detector_log")
    job_dir = new_scratch_path(spark, "matching")
    score_replay, feedback_replay = (
        Replay(
            new_scratch_path(spark, "replay"),
            {"log": log_df.select(*DETECTOR_KEYS, "epoch", *cols)},
            col("epoch"),
        )
        for cols in (["scores"], ["violations", "mean_ms"])
    )
    for _ in score_replay.deliveries():
        live.match_alarms(
            spark, score_replay.path("log"), feedback_replay.path("log"), job_dir
        )
        feedback_replay.deliver()
    return live.match_alarms(
        spark,
        score_replay.path("log"),
        feedback_replay.path("log"),
        job_dir,
        input_ends=True,
    )


def join_alarms_feedback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join alarms to violations and vice versa across two streams, finalizing matches on a global watermark."""
    log_df = load(spark, data_dir, "detector_log")
    job_dir = new_scratch_path(spark, "joining")
    cols_by_stream = {"scores": ["scores"], "feedback": ["violations", "mean_ms"]}
    source_dfs = {
        name: log_df.select(*DETECTOR_KEYS, "epoch", *cols)
        for name, cols in cols_by_stream.items()
    }
    replay = Replay(new_scratch_path(spark, "replay"), source_dfs, col("epoch"))
    for is_last in replay.deliveries():
        outcomes = live.join_alarms(
            spark, *map(replay.path, cols_by_stream), job_dir, input_ends=is_last
        )
    return outcomes


def periodic_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each live detector's cumulative quality metrics every 60 records."""
    job = PeriodicStats(spark, new_scratch_path(spark, "periodic"))
    _run_replay(spark, data_dir, job, "detector_log")
    return job.read()


def train_models_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model versions that streaming training saves every 2185 records per series and at end of input."""
    job_dir = new_scratch_path(spark, "training")
    job = Trainer(spark, job_dir, f"{job_dir}/models")
    _run_replay(spark, data_dir, job, "feed_lines", TRAIN)
    job.save_unsaved()
    return job.read()


def watch_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live test feed with frozen models.

    Return each record's peak score, alarm and violation flags, and running counts.
    """
    job = Watcher(
        spark, new_scratch_path(spark, "watching"), _fit_models(spark, data_dir).path
    )
    _run_replay(spark, data_dir, job, "feed_lines", TEST)
    return job.read().drop("model", "version")


def watch_pinned_models_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live test feed with pinned versions of all three models, ignoring newer versions saved mid-run."""
    job_dir = new_scratch_path(spark, "watching")
    models_df = _fit_models(spark, data_dir, versions=2).read()
    flagged_df = models_df.withColumn(
        "is_newer", col("version") > F.min("version").over(Window.partitionBy(*MODEL))
    )
    store = ModelStore(spark, f"{job_dir}/models")
    store.write(flagged_df.filter("NOT is_newer"), 0)
    replay = _create_replay(spark, data_dir, "feed_lines", TEST)
    for _ in replay.deliveries():
        job = Watcher(spark, job_dir, store.path, models="1:0.98,2:0.99,3:0.99")
        job.start(replay.stream("feed_lines")).awaitTermination()
        store.write(flagged_df.filter("is_newer"), 1)
    return job.read().drop("violations_so_far")


def forecast_outlook_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live forecast with its confidence, prediction interval, overload probability and the actual load."""
    job_dir = new_scratch_path(spark, "forecasting")
    training_feed = ingest.export_feed(
        spark, table_path(data_dir, "feed_lines"), f"{job_dir}/feed", TRAIN
    )
    learning.fit_confidence(spark, training_feed, f"{job_dir}/models")
    job = Forecaster(spark, job_dir, f"{job_dir}/models")
    _run_replay(spark, data_dir, job, "feed_lines", TEST)
    return job.settled.read()


def live_chain_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and timings for the chained training, aggregation and monitoring streams to check for lag."""
    return _run_chain(spark, data_dir).progress()


def record_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live chain's latency percentiles from ingestion to alarm decision, per stage and series."""
    return latency_percentiles(_run_chain(spark, data_dir).timings())
