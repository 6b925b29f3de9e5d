"""Streaming jobs for sensor readings, which arrive in ``reading_id`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foreshock.defaults import ALARM_THRESHOLD, FORECAST_STEPS, STEPS
from foreshock.functions.detection import alarms
from foreshock.functions.encoding import PERCENT_ENCODER, ScalarEncoder
from foreshock.models.context_tree import SURPRISE_THRESHOLD_BITS, ContextTree
from foreshock.models.transitions import (
    COUNTS_SCHEMA,
    TransitionModel,
    count_pairs,
    load_encoder,
    transition_store,
)
from foreshock.operators.ordering import OverlappingBlocks, running, tally
from foreshock.operators.readings import (
    RECORDING_KEYS,
    TEST,
    TRAIN,
    cpu_buckets,
    filter_by_phase,
)
from foreshock.sources.folders import VersionedFolder
from foreshock.streaming.micro_batches import BatchMetrics, MicroBatchJob, TailBuffer


def _compute_batch_metrics(
    batch_df: DataFrame, processed_df: DataFrame, written_df: DataFrame
) -> BatchMetrics:
    input_count = batch_df.count()
    return BatchMetrics(
        input_count,
        written_df.count(),
        unusable=input_count - processed_df.filter("is_new").count(),
    )


class TransitionLearner(MicroBatchJob):
    """Incrementally trains the stored seven-step model on each batch. The model can be loaded at any time."""

    stage = "transitions"
    TAIL_SCHEMA = "series_id string, r bigint, bucket int"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        model_dir: str,
        encoder: ScalarEncoder = PERCENT_ENCODER,
    ) -> None:
        super().__init__(spark, job_dir)
        self._store = transition_store(spark, model_dir)
        self._encoder = encoder
        self._tail = TailBuffer(
            spark, f"{job_dir}/state", self.TAIL_SCHEMA, ["series_id"], FORECAST_STEPS
        )
        self._store.require_free_from(self._tail.batches())

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        encoder = load_encoder(self._store, batch_id - 1) if batch_id else self._encoder
        buckets_df = cpu_buckets(filter_by_phase(batch_df, TRAIN), encoder)
        numbered_df = running(
            buckets_df,
            ["series_id"],
            "reading_id",
            self._tail.last_before(batch_id),
            r=tally(),
        )
        readings_df = self._tail.extend(numbered_df, batch_id)
        blocks = OverlappingBlocks(readings_df, ["series_id"], before=FORECAST_STEPS)
        lagged_df = blocks.with_columns(
            **{f"back_{step}": blocks.back("bucket", step) for step in STEPS}
        )
        counts_df = count_pairs(lagged_df.filter("is_new"), FORECAST_STEPS)
        return _compute_batch_metrics(
            batch_df,
            readings_df,
            TransitionModel(counts_df, encoder).add_to(self._store, batch_id),
        )

    def read(self) -> DataFrame:
        """Return the stored model's transition counts, or an empty DataFrame before the first batch."""
        if not self._store.numbers():
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return TransitionModel.load(self.spark, self._store.path).counts


class NoveltyAlarmJob(MicroBatchJob):
    """Scores test readings and writes alarms, using a model snapshot pinned when the job first starts."""

    stage = "novelty"
    SCHEMA = "reading_id bigint, series_id string, r bigint, epoch bigint, score double"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        model_dir: str,
        threshold: float = ALARM_THRESHOLD,
    ) -> None:
        super().__init__(spark, job_dir)
        snapshot_dir = f"{job_dir}/pinned"
        if not transition_store(spark, snapshot_dir).numbers():
            TransitionModel.load(spark, model_dir).save(snapshot_dir)
        self._model = TransitionModel.load(spark, snapshot_dir)
        self._threshold = threshold
        self._tail = TailBuffer(
            spark,
            f"{job_dir}/state",
            f"{self.SCHEMA}, phase string, bucket int",
            RECORDING_KEYS,
            length=1,
        )
        self._alarms = self._output("alarms", self.SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        previous_df = self._tail.last_before(batch_id).withColumnRenamed(
            "bucket", "from_bucket"
        )
        scored_df = self._tail.extend(
            self._model.score(filter_by_phase(batch_df, TEST), previous_df), batch_id
        )
        alarms_df = scored_df.filter(
            col("is_new") & alarms("r", "score", self._threshold)
        )
        return _compute_batch_metrics(
            batch_df, scored_df, self._alarms.write(alarms_df, batch_id)
        )

    def read(self) -> DataFrame:
        return self._alarms.read()


class ContextAlarmJob(MicroBatchJob):
    """Writes an alarm for each test reading whose surprisal, given its longest known context, exceeds the threshold.

    The job snapshots the context tree when it first starts, and buffers one reading per tree level for each series.
    """

    stage = "contexts"
    SCHEMA = "reading_id bigint, series_id string, r bigint, epoch bigint, context_order int, surprise_bits double"
    TAIL_SCHEMA = "reading_id bigint, series_id string, phase string, r bigint, epoch bigint, bucket int"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        model_dir: str,
        surprise_bits: float = SURPRISE_THRESHOLD_BITS,
    ) -> None:
        super().__init__(spark, job_dir)
        snapshot_dir = f"{job_dir}/pinned"
        if not VersionedFolder(spark, snapshot_dir).numbers():
            ContextTree.load(spark, model_dir).save(snapshot_dir)
        self._tree = ContextTree.load(spark, snapshot_dir)
        self._surprise_bits = surprise_bits
        self._tail = TailBuffer(
            spark,
            f"{job_dir}/state",
            self.TAIL_SCHEMA,
            RECORDING_KEYS,
            max(self._tree.depth, 1),
        )
        self._alarms = self._output("alarms", self.SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        buckets_df = cpu_buckets(filter_by_phase(batch_df, TEST), self._tree.encoder)
        previous_df = self._tail.last_before(batch_id)
        numbered_df = running(
            buckets_df,
            RECORDING_KEYS,
            "reading_id",
            previous_df.select(*RECORDING_KEYS, "r"),
            r=tally(),
        )
        readings_df = self._tail.extend(numbered_df, batch_id)
        is_alarm = col("is_new") & alarms("r", "surprise_bits", self._surprise_bits)
        alarms_df = self._tree.score_numbered(readings_df).filter(is_alarm)
        return _compute_batch_metrics(
            batch_df, readings_df, self._alarms.write(alarms_df, batch_id)
        )

    def read(self) -> DataFrame:
        return self._alarms.read()
