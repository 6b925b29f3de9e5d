"""Base classes for streaming jobs that store their state in tables.

``applyInPandasWithState`` sends all of a series' rows in a micro-batch to one task, which a hot key or a large
backlog can overload. These jobs instead run the batch operators on each micro-batch and carry over a few rows of
state per series. Batch N reads only what earlier batches committed and commits under its own batch ID, so
retries after a failure are idempotent.
"""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from foreshock.functions.numeric import coalesce_zero, safe_divide
from foreshock.sources.folders import VersionedFolder, Folder
from foreshock.sources.storage import AppendOnlyTable, StateStore
from foreshock.sources.workspace import materialize
from foreshock.streaming.latency import LatencyTable
from foreshock.streaming.redelivery import HighWaterMarks
from foreshock.streaming.triggers import TriggerMetricsTable

log = logging.getLogger(__name__)


class BatchMetrics:
    """Input and output row counts for a micro-batch, with ``skipped`` row counts by reason."""

    def __init__(self, rows_in: int, rows_out: int, **skipped: int) -> None:
        self.rows_in = rows_in
        self.rows_out = rows_out
        self.skipped = skipped
        self.rows_skipped = sum(skipped.values())


class ProgressTable(VersionedFolder):
    """Stores one JSON row of metrics per micro-batch, to monitor whether a stream keeps up with its input.

    Batch N is recorded as step 2N, and an end-of-input drain after it as step 2N + 1.
    """

    SCHEMA = (
        "stage string, batch bigint, finished_at timestamp, rows_in bigint, rows_skipped bigint, rows_out bigint, "
        "skipped map<string, bigint>, milliseconds double, step bigint"
    )
    prefix = "step="

    def measure(
        self, stage: str, step: int, run_step: Callable[[], BatchMetrics]
    ) -> None:
        """Call ``run_step`` and record its metrics, unless an earlier attempt already recorded this step."""
        start_time = time.perf_counter()
        row = {"stage": stage, "batch": step // 2, **vars(run_step())}
        row["milliseconds"] = 1000 * (time.perf_counter() - start_time)
        row["finished_at"] = datetime.now(timezone.utc).isoformat()
        log.info("%s", row)
        self.commit(
            lambda path: Folder(self.spark, path).write_json("row.json", row), step
        )

    def read(self) -> DataFrame:
        self.create()
        return self.spark.read.schema(self.SCHEMA).json(self.path)


def summarize_progress(progress_df: DataFrame) -> DataFrame:
    """Aggregate :class:`ProgressTable` rows into totals, maximum batch duration and time per row for each stage."""
    count_aggs = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("rows_in", "rows_skipped", "rows_out")
    ]
    duration_aggs = [
        coalesce_zero(agg_func("milliseconds")).alias(name)
        for name, agg_func in (("busy_ms", F.sum), ("max_batch_ms", F.max))
    ]
    totals_df = progress_df.groupBy("stage").agg(
        *count_aggs, count("batch").alias("batches"), *duration_aggs
    )
    return totals_df.withColumn("ms_per_row", safe_divide("busy_ms", "rows_in"))


class MicroBatchJob(ABC):
    """A streaming job that stores its checkpoint, state, outputs and ``progress`` in subdirectories of ``job_dir``.

    If the input has sequence numbers, redelivered messages are dropped before they reach :meth:`process`.
    """

    stage: str
    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.job_dir = job_dir
        self.progress = ProgressTable(spark, f"{job_dir}/progress")
        self.triggers = TriggerMetricsTable(spark, f"{job_dir}/triggers")
        self.timings = LatencyTable(spark, f"{job_dir}/timings")
        self.marks = HighWaterMarks(spark, f"{job_dir}/marks")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval``, it processes the available input and stops."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._measured)
        )
        return writer.trigger(**trigger).start(
            queryName=self.job_dir, checkpointLocation=f"{self.job_dir}/checkpoint"
        )

    def run(self, stream_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Like :meth:`start`, but block until the query terminates and record its metrics in ``triggers``."""
        with self.recording_triggers():
            self.start(stream_df, trigger_interval).awaitTermination()

    def recording_triggers(self) -> AbstractContextManager:
        return self.triggers.recording(self.stage, self.job_dir)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        """Process one micro-batch."""

    def _measured(self, batch_df: DataFrame, batch_id: int) -> None:
        self.progress.measure(
            self.stage, 2 * batch_id, partial(self._process_new, batch_df, batch_id)
        )

    def _process_new(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        if "sender" not in batch_df.columns:
            return self.process(batch_df, batch_id)
        deduplicated_df, duplicate_count = self.marks.admit(batch_df, batch_id)
        metrics = self.process(deduplicated_df, batch_id)
        return BatchMetrics(
            metrics.rows_in + duplicate_count,
            metrics.rows_out,
            **metrics.skipped,
            redelivered=duplicate_count,
        )

    def _output(self, name: str, schema: str) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.job_dir}/{name}", schema)


class DrainingJob(MicroBatchJob):
    """A job that buffers rows pending later input. Batch N commits as step 2N, and a drain after it as step 2N + 1."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._drains = VersionedFolder(spark, f"{job_dir}/drains")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Complete any interrupted drain first, or the next batch would read partially committed state.
        if (
            step := self._drains.last_before(None)
        ) is not None and not self.progress.has(step):
            self.drain()
        return super().start(stream_df, trigger_interval)

    def run(
        self,
        stream_df: DataFrame,
        trigger_interval: str | None = None,
        input_ends: bool = False,
    ) -> None:
        super().run(stream_df, trigger_interval)
        if input_ends:
            self.drain()

    def drain(self) -> None:
        """Flush all pending rows. Call this after the query has stopped and its input has ended."""
        if (step := self.progress.next_number()) % 2:
            if Folder(self.spark, f"{self.job_dir}/checkpoint/offsets").holds(
                str(step // 2 + 1)
            ):
                raise RuntimeError(
                    f"A batch of {self.job_dir} is unfinished; run the stream before draining it"
                )
            self._drains.commit(lambda path: Folder(self.spark, path).create(), step)
            self.progress.measure(self.stage, step, partial(self.settle, step))

    @abstractmethod
    def settle(self, step: int) -> BatchMetrics:
        """Finalize pending rows during a drain."""


def get_last_n_rows(
    df: DataFrame, keys: Sequence[str], order_col: str, n: int
) -> DataFrame:
    """Return the last ``n`` rows per key. Spark applies the per-key limit before the shuffle."""
    reverse_row_number = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(order_col))
    )
    return (
        df.withColumn("_from_end", reverse_row_number)
        .where(col("_from_end") <= n)
        .drop("_from_end")
    )


class TailBuffer:
    """Stores the last ``length`` records per key, ordered by row number ``r``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        length: int,
    ) -> None:
        self._state = StateStore(spark, path, schema)
        self._keys = keys
        self._length = length

    def batches(self) -> int:
        """Return the number of batches committed to the buffer."""
        return self._state.next_number()

    def before(self, batch_id: int) -> DataFrame:
        """Return the buffer as committed before ``batch_id``."""
        return self._state.read(before=batch_id)

    def last_before(self, batch_id: int) -> DataFrame:
        return get_last_n_rows(self.before(batch_id), self._keys, "r", 1)

    def extend(self, records_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the union of the buffered rows and ``records_df`` (flagged ``is_new``), and save the new tail."""
        tail_df = self.before(batch_id)
        new_df = records_df.select(*tail_df.columns, lit(True).alias("is_new"))
        combined_df = materialize(
            new_df.unionByName(tail_df.withColumn("is_new", lit(False)))
        )
        self._state.keep(
            get_last_n_rows(combined_df, self._keys, "r", self._length), batch_id
        )
        return combined_df
