"""Store Spark's per-trigger metrics in a table alongside the job's own progress metrics.

A job only times its own processing, but latency also includes source polling, query planning and offset logging.
The end offsets of Kafka partitions are also only available from Spark.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

from foreshock.sources.folders import BatchFolder, Folder

# Maps each trigger phase to its keys in Spark's durationMs.
DURATION_METRICS = {
    "looking_ms": ("latestOffset", "getBatch"),
    "planning_ms": ("queryPlanning",),
    "working_ms": ("addBatch",),
    "logging_ms": ("walCommit", "commitOffsets"),
}

# State store size and rows dropped by the watermark. A record may be counted once per state store.
STATE_METRICS = {
    "state_rows": "numRowsTotal",
    "state_bytes": "memoryUsedBytes",
    "late_rows": "numRowsDroppedByWatermark",
}

# Listener events are asynchronous. Wait up to this long for the final events after a query terminates.
LISTENER_TIMEOUT_S = 30


class TriggerMetricsTable(BatchFolder):
    """Stores one JSON row per micro-batch. The row for a batch just before a crash may be missing."""

    SCHEMA = (
        f"stage string, started_at timestamp, {', '.join(f'{name} bigint' for name in (*DURATION_METRICS, *STATE_METRICS))}, "
        "kafka_ends array<struct<topic: string, partition_no: int, end_offset: bigint>>, batch bigint"
    )

    @contextmanager
    def recording(self, stage: str, query_name: str) -> Iterator[None]:
        """Record metrics for the named query, which must start and terminate inside the ``with`` block."""
        listener = _TriggerListener(self, stage, query_name)
        self.spark.streams.addListener(listener)
        try:
            yield
        finally:
            if listener.run_id and all(
                query.name != query_name for query in self.spark.streams.active
            ):
                listener.has_ended.wait(LISTENER_TIMEOUT_S)
            self.spark.streams.removeListener(listener)

    def add(self, stage: str, progress: dict) -> None:
        """Store a batch's metrics from its parsed ``StreamingQueryProgress`` JSON."""
        row = {
            name: sum(progress["durationMs"].get(key, 0) for key in spark_keys)
            for name, spark_keys in DURATION_METRICS.items()
        }
        row |= {
            name: sum(operator[spark_key] for operator in progress["stateOperators"])
            for name, spark_key in STATE_METRICS.items()
        }
        kafka_sources = (
            source
            for source in progress["sources"]
            if source["description"].startswith("Kafka")
        )
        end_offsets = [
            {"topic": topic, "partition_no": int(partition), "end_offset": end_offset}
            for source in kafka_sources
            for topic, offsets in (source["latestOffset"] or {}).items()
            for partition, end_offset in offsets.items()
        ]
        row |= {
            "stage": stage,
            "started_at": progress["timestamp"],
            "kafka_ends": end_offsets,
        }
        self.commit(
            lambda path: Folder(self.spark, path).write_json("row.json", row),
            progress["batchId"],
        )

    def kafka_ends(self, topic: str) -> dict[int, int]:
        """Return the end offset of each partition of a Kafka topic as of the latest batch."""
        end_offsets = (
            Folder(self.spark, self.latest()).read_json("row.json")["kafka_ends"]
            if self.numbers()
            else []
        )
        return {
            entry["partition_no"]: entry["end_offset"]
            for entry in end_offsets
            if entry["topic"] == topic
        }

    def read(self) -> DataFrame:
        self.create()
        return self.spark.read.schema(self.SCHEMA).json(self.path)


def summarize_triggers(triggers_df: DataFrame) -> DataFrame:
    """Return the mean milliseconds per trigger phase, peak state rows and total late rows for each stage."""
    duration_aggs = [F.round(avg(name)).alias(name) for name in DURATION_METRICS]
    state_aggs = F.max("state_rows").alias("max_state_rows"), F.sum("late_rows").alias(
        "late_rows"
    )
    return triggers_df.groupBy("stage").agg(
        count("*").alias("batches"), *duration_aggs, *state_aggs
    )


class _TriggerListener(StreamingQueryListener):
    def __init__(self, table: TriggerMetricsTable, stage: str, query_name: str) -> None:
        self._table = table
        self._stage = stage
        self._query_name = query_name
        self.run_id = None
        self.has_ended = threading.Event()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if event.name == self._query_name:
            self.run_id = event.runId

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if (
            event.progress.runId == self.run_id
            and "addBatch" in event.progress.durationMs
        ):
            self._table.add(self._stage, json.loads(event.progress.json))

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.runId == self.run_id:
            self.has_ended.set()
