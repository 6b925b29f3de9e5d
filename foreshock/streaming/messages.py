"""Streaming jobs that consume the raw topics alongside the aggregator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from foreshock.defaults import VIOLATION_LIMIT_MS
from foreshock.functions.numeric import coalesce_zero
from foreshock.operators import seconds
from foreshock.operators.joins import union_all
from foreshock.sources import topics
from foreshock.sources.messages import (
    RESPONSES,
    STATS,
    VALID,
    VALID_STATS_SCHEMA,
    Topic,
    arrival_rank,
)
from foreshock.sources.storage import MergeOnReadTable, DeduplicatedTable
from foreshock.streaming.micro_batches import BatchMetrics, MicroBatchJob
from foreshock.streaming.redelivery import get_sequence_columns, without_repeats


def _compute_batch_metrics(
    topic: Topic, batch_df: DataFrame, written_df: DataFrame
) -> BatchMetrics:
    input_count, invalid_count = (
        topic.parse(batch_df).agg(count("*"), count_if(col("status") != VALID)).first()
    )
    return BatchMetrics(input_count, written_df.count(), invalid=invalid_count)


class ViolationNotifier(MicroBatchJob):
    """Emits one notification per slow request as its message arrives."""

    stage = "violations"

    def __init__(
        self, spark: SparkSession, job_dir: str, limit_ms: int = VIOLATION_LIMIT_MS
    ) -> None:
        super().__init__(spark, job_dir)
        self._limit_ms = limit_ms
        self._notices = self._output(
            "notices",
            "msg_id bigint, series_id string, epoch bigint, response_ms bigint",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        violations_df = RESPONSES.valid(batch_df).filter(
            col("response_ms") >= self._limit_ms
        )
        return _compute_batch_metrics(
            RESPONSES, batch_df, self._notices.write(violations_df, batch_id)
        )

    def read(self) -> DataFrame:
        return self._notices.read()


class SampleDeduplicator(MicroBatchJob):
    """Keeps the first host sample per second. Deduplicates against the output table, so keys never expire."""

    stage = "dedupe"
    SCHEMA = "series_id string, epoch bigint, msg_id bigint, cpu int, mem int"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._samples = DeduplicatedTable(
            spark, f"{job_dir}/samples", self.SCHEMA, seconds.SECOND_KEYS, time="epoch"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        return _compute_batch_metrics(
            STATS,
            batch_df,
            self._samples.write(seconds.first_samples(STATS.valid(batch_df)), batch_id),
        )

    def read(self) -> DataFrame:
        return self._samples.read()


class LatestSampleUpserter(MicroBatchJob):
    """Upserts the latest host sample for each second, regardless of the order in which messages are read."""

    stage = "upsert"
    SCHEMA = "series_id string, epoch bigint, msg_id bigint, cpu int, mem int, samples bigint, sample_rank decimal(38, 0)"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        def merge_samples(existing_df: DataFrame, stats_df: DataFrame) -> DataFrame:
            return seconds.get_latest_samples(
                union_all(existing_df, seconds.to_samples(stats_df))
            )

        super().__init__(spark, job_dir)
        self._table = MergeOnReadTable(
            spark, f"{job_dir}/load", self.SCHEMA, VALID_STATS_SCHEMA, merge_samples
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        return _compute_batch_metrics(
            STATS, batch_df, self._table.merge(STATS.valid(batch_df), batch_id)
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("sample_rank")


class SlidingRollup(MicroBatchJob):
    """Aggregates traffic per series over a sliding window (by default one minute, sliding every ten seconds).

    Messages with clock skew above ``max_skew_s`` are dropped. The rest are out of order by at most twice that,
    so a watermark with that delay evicts old windows without losing messages. Spark manages the window state,
    so this job's progress metrics count window updates rather than messages.

    Messages with a sequence number are deduplicated. A number is evicted from state only once a duplicate would be
    dropped by the clock skew filter anyway.
    """

    stage = "rollup"
    MEASURES = ["requests", "violations", "violation_share", "avg_ms", "max_ms"]
    SCHEMA = (
        "series_id string, window_start bigint, requests bigint, violations bigint, violation_share double, "
        "avg_ms double, max_ms bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        window_s: int = 60,
        slide_s: int = 10,
        max_skew_s: int = 60,
        limit_ms: int = VIOLATION_LIMIT_MS,
    ) -> None:
        super().__init__(spark, job_dir)
        self._width_s = window_s
        self._slide_s = slide_s
        self._max_skew_s = max_skew_s
        self._limit_ms = limit_ms
        self._updates = self._output("updates", self.SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_within_skew = (
            F.abs(unix_seconds("arrived_at") - col("epoch")) <= self._max_skew_s
        )
        violation_count = count_if(col("response_ms") >= self._limit_ms)
        return (
            RESPONSES.valid(stream_df, *get_sequence_columns(stream_df))
            .filter(is_within_skew)
            .withColumn("ts", timestamp_seconds("epoch"))
            .withWatermark("ts", f"{2 * self._max_skew_s + 1} seconds")
            .transform(without_repeats, "ts")
            .groupBy(
                "series_id",
                window("ts", f"{self._width_s} seconds", f"{self._slide_s} seconds"),
            )
            .agg(
                count("*").alias("requests"),
                violation_count.alias("violations"),
                (violation_count / count("*")).alias("violation_share"),
                avg("response_ms").alias("avg_ms"),
                F.max("response_ms").alias("max_ms"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        if self._updates.has(batch_id):
            # The updates are already committed, but Spark only saves its window state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        update_count = self._updates.write(
            batch_df.withColumn("window_start", unix_seconds("window.start")), batch_id
        ).count()
        return BatchMetrics(update_count, update_count)

    def read(self) -> DataFrame:
        """Return the latest update per window, including open windows. Relies on request counts only increasing."""
        latest_measures = [
            max_by(name, "requests").alias(name) for name in self.MEASURES
        ]
        return (
            self._updates.read()
            .groupBy("series_id", "window_start")
            .agg(*latest_measures)
        )


class TopicConsumer(MicroBatchJob):
    """Subscribes to both topics from the earliest or latest offset and counts every message received."""

    stage = "count"
    SOURCE = ["topic", "series_id"]
    SCHEMA = (
        "topic string, series_id string, messages bigint, first_msg_id bigint, last_msg_id bigint, "
        "first_rank decimal(38, 0), last_rank decimal(38, 0)"
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        responses_topic: str,
        stats_topic: str,
        start: str = topics.LATEST,
    ) -> None:
        super().__init__(spark, job_dir)
        self._accounts = self._output("accounts", self.SCHEMA)
        subscriptions = [
            topics.subscribe(
                spark, location, f"{job_dir}/positions/{name}", start
            ).withColumn("topic", lit(name))
            for name, location in {
                RESPONSES.name: responses_topic,
                STATS.name: stats_topic,
            }.items()
        ]
        self._messages = (
            union_all(*subscriptions)
            .filter(col("series_id").isNotNull())
            .drop("payload")
        )

    def consume(self, trigger_interval: str | None = None) -> StreamingQuery:
        return self.start(self._messages, trigger_interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        per_message_df = batch_df.withColumn("rank", arrival_rank()).selectExpr(
            *self.SOURCE,
            "1L AS messages",
            *[
                f"{name} AS {prefix}_{name}"
                for name in ("msg_id", "rank")
                for prefix in ("first", "last")
            ],
        )
        counts_df = self._accounts.write(self._add_up(per_message_df), batch_id)
        return BatchMetrics(
            *counts_df.agg(coalesce_zero(F.sum("messages")), count("*")).first()
        )

    def read(self) -> DataFrame:
        return self._add_up(self._accounts.read()).drop("first_rank", "last_rank")

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self.SOURCE).agg(
            F.sum("messages").alias("messages"),
            min_by("first_msg_id", "first_rank").alias("first_msg_id"),
            max_by("last_msg_id", "last_rank").alias("last_msg_id"),
            F.min("first_rank").alias("first_rank"),
            F.max("last_rank").alias("last_rank"),
        )
