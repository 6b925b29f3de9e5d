"""Sessionize a stream of client requests into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from foreshock.functions.replies import is_error
from foreshock.operators.requests import REQUEST_KEYS, to_visits, merge_visits
from foreshock.sources.storage import StateStore, DeduplicatedTable
from foreshock.streaming.micro_batches import BatchMetrics, MicroBatchJob

REQUEST_SCHEMA = (
    "session_id string, seq bigint, thread_id bigint, ts timestamp, error boolean"
)
VISIT_SCHEMA = "thread_id bigint, first_ts timestamp, last_ts timestamp, requests bigint, errors bigint"


class VisitSessionizer(MicroBatchJob):
    """Writes a visit once event time is more than ``max_pause_s`` past its end. Input must be ordered by ``ts``.

    ``session_window`` would sort all of a thread's requests in one task and would not expose open visits.
    """

    stage = "visits"

    def __init__(
        self, spark: SparkSession, job_dir: str, max_pause_s: int = 30
    ) -> None:
        super().__init__(spark, job_dir)
        self._max_pause_s = max_pause_s
        self._requests = DeduplicatedTable(
            spark, f"{job_dir}/requests", REQUEST_SCHEMA, REQUEST_KEYS, time="ts"
        )
        self._recent = StateStore(
            spark, f"{job_dir}/state", f"{VISIT_SCHEMA}, is_open boolean"
        )
        self.ended = self._output("visits", VISIT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            *REQUEST_KEYS, "thread_id", "ts", is_error().alias("error")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        new_requests_df = self._requests.write(batch_df.distinct(), batch_id)
        partial_visits_df = to_visits(new_requests_df).unionByName(
            self._open(before=batch_id)
        )
        max_event_time_us = partial_visits_df.agg(
            F.max(unix_micros("last_ts"))
        ).scalar()
        is_open = (
            max_event_time_us - unix_micros("last_ts") <= self._max_pause_s * 1_000_000
        )
        visits_df = self._recent.keep(
            merge_visits(partial_visits_df, self._max_pause_s).withColumn(
                "is_open", is_open
            ),
            batch_id,
        )
        closed_visits_df = self.ended.write(visits_df.filter(~col("is_open")), batch_id)
        input_count = batch_df.count()
        return BatchMetrics(
            input_count,
            closed_visits_df.count(),
            repeated=input_count - new_requests_df.count(),
        )

    def read(self) -> DataFrame:
        """Return all visits, both closed and open."""
        next_batch_id = self.ended.next_number()
        return self.ended.read(before=next_batch_id).unionByName(
            self._open(before=next_batch_id)
        )

    def _open(self, before: int) -> DataFrame:
        return self._recent.read(before).filter("is_open").drop("is_open")
