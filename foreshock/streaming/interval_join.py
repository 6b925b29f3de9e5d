"""Match alarms with service feedback using an outer interval join with a single fleet-wide watermark.

:mod:`foreshock.streaming.matching` requires each detector's records in order and waits indefinitely for an idle
detector. This job accepts out-of-order records within the allowed lateness, and finalizes an idle detector's events as
other detectors advance the watermark. Pending events live in Spark's state store, so batches do not rewrite them.

One join handles both directions: an alarm looks ahead for violations, and a violation looks ahead for alarms whose
timestamps are shifted forward by the horizon. The join key includes a time bucket, so a detector's backlog is
distributed across all tasks, and each event is compared only with two horizons' worth of events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from foreshock.defaults import ALARM_THRESHOLD, LOOKAHEAD, VIOLATION_LIMIT_MS
from foreshock.functions.detection import peak, is_sla_violation
from foreshock.functions.numeric import floor_div, is_true, coalesce_zero
from foreshock.operators.detectors import DETECTOR_KEYS
from foreshock.operators.joins import join_by_size, estimate_table_bytes, union_all
from foreshock.sources.storage import StateStore
from foreshock.sources.workspace import materialize
from foreshock.streaming.matching import (
    ALARM,
    EVENT_KEYS,
    EVENT_SCHEMA,
    VIOLATION,
    AlarmMatcher,
    choose_by_event_kind,
)
from foreshock.streaming.micro_batches import BatchMetrics, MicroBatchJob

ALLOWED_LATENESS_S = 30

# The first second of the year 9000. A heartbeat at this time flushes all pending events and is committed as LAST_TICK.
EPOCH_UPPER_BOUND = 221_845_392_000
LAST_TICK = 10**10 - 1


class AlarmJoin(MicroBatchJob):
    """Joins each alarm to the violations within ``horizon_s`` after it, and each violation to the alarms before it.

    The fleet's event time is the latest epoch of the slower stream, so either stream may run arbitrarily far ahead. A
    record may arrive up to ``lateness_s`` behind that time, and duplicates count once. Spark may drop later records,
    which ``triggers`` reports as ``late_rows``. Records not dated between 1970 and ``EPOCH_UPPER_BOUND`` are ignored.

    Each outcome is appended once, when event time has passed the event by more than the horizon plus the lateness. An
    alarm is ``FP`` if no violation was reported by then, even if its own server sent no feedback at all.
    """

    stage = "join"
    output_mode = "append"
    SCHEMA = f"{AlarmMatcher.SCHEMA}, matches int"
    DETECTORS_SCHEMA = "series_id string, model int, first_scored bigint, scored_to bigint, fed_to bigint"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        threshold: float = ALARM_THRESHOLD,
        horizon_s: int = LOOKAHEAD,
        limit_ms: int = VIOLATION_LIMIT_MS,
        lateness_s: int = ALLOWED_LATENESS_S,
    ) -> None:
        if min(horizon_s, lateness_s) < 0:
            raise ValueError(
                f"horizon_s and lateness_s must not be negative, got {horizon_s} and {lateness_s}"
            )
        super().__init__(spark, job_dir)
        self._threshold = threshold
        self._horizon_s = horizon_s
        self._limit_ms = limit_ms
        self._lateness_s = lateness_s
        self._detectors = StateStore(
            spark, f"{job_dir}/detectors", self.DETECTORS_SCHEMA
        )
        self._outcomes = self._output("outcomes", self.SCHEMA)
        self._ticks = self._output("ticks", f"{EVENT_SCHEMA}, is_event boolean")

    def combine(self, scores_df: DataFrame, feedback_df: DataFrame) -> DataFrame:
        """Build the input stream for :meth:`start`: finalized events, plus each input record's epoch as ``seen``."""
        score_records_df = _to_join_records(
            scores_df, ALARM, is_true(peak("scores") > self._threshold)
        )
        feedback_records_df = _to_join_records(
            feedback_df,
            VIOLATION,
            is_sla_violation("violations", "mean_ms", self._limit_ms),
        )

        def union_events(alarm_shift_s: int = 0) -> DataFrame:
            return self._events(score_records_df, ALARM, alarm_shift_s).union(
                self._events(feedback_records_df, VIOLATION)
            )

        seen_df = score_records_df.union(feedback_records_df).selectExpr(
            *DETECTOR_KEYS, "kind", "epoch AS seen"
        )
        return union_all(
            self._match(union_events(), union_events(self._horizon_s)), seen_df
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Spark checkpoints only the global watermark, so a stream that is ahead but idle would stall it on restart.
        if (last_commit := self._detectors.last_before(None)) is not None:
            fleet_stats = self._detectors.notes(last_commit)
            self._tick(last_commit, fleet_stats["scored_to"], fleet_stats["fed_to"])
        return super().start(stream_df, trigger_interval)

    def finish(self, stream_df: DataFrame) -> None:
        """Flush all pending events after :meth:`run` has consumed the last input. No further records are accepted.

        Unmatched alarms whose horizon extends beyond the fleet's last feedback are ``PENDING``.
        """
        self._tick(LAST_TICK, EPOCH_UPPER_BOUND, EPOCH_UPPER_BOUND)
        self.run(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        # The batch can be evaluated only once, so one aggregation summarizes its records and keeps a row per event.
        progress_aggs = (
            F.min("seen").alias("first"),
            F.max("seen").alias("last"),
            count("seen").alias("records"),
        )
        aggregated_df = materialize(
            batch_df.groupBy(*EVENT_KEYS, "partners").agg(*progress_aggs)
        )
        epoch = col("epoch")
        detectors_df = self._move_on(aggregated_df.filter("records > 0"), batch_id)
        fleet_stats = self._detectors.notes(batch_id)
        finalized_df = aggregated_df.filter("records = 0").select(
            *EVENT_KEYS, "partners"
        )
        events_df = join_by_size(
            finalized_df, detectors_df, fleet_stats["bytes"], DETECTOR_KEYS, ["epoch"]
        )

        # No model can predict a detector's first record, so it counts as neither an alarm nor a warning.
        first_scored = coalesce_zero("first_scored")
        matched_epochs = choose_by_event_kind(
            "partners", array_remove("partners", first_scored)
        )
        matched_df = events_df.filter(
            choose_by_event_kind(epoch != first_scored, lit(True))
        ).withColumns(
            {
                "matched_epoch": array_min(matched_epochs),
                "matches": size(matched_epochs),
            }
        )
        feedback_end = (
            fleet_stats["fed_to"] if self._ticks.has(LAST_TICK) else EPOCH_UPPER_BOUND
        )
        outcome = (
            when(col("matches") > 0, choose_by_event_kind(lit("TP"), lit("warned")))
            .when(
                epoch + self._horizon_s > feedback_end,
                choose_by_event_kind(lit("PENDING"), lit("missed")),
            )
            .otherwise(choose_by_event_kind(lit("FP"), lit("missed")))
        )
        outcomes_df = matched_df.withColumns(
            {"gap_s": F.abs(col("matched_epoch") - epoch), "outcome": outcome}
        )
        self._outcomes.write(outcomes_df, batch_id, written=count("*"))
        return BatchMetrics(
            fleet_stats["rows_in"], self._outcomes.notes(batch_id)["written"]
        )

    def read(self) -> DataFrame:
        return self._outcomes.read()

    def _tick(self, commit_number: int, score_epoch: int, feedback_epoch: int) -> None:
        """Advance each stream's watermark with a heartbeat (tick), a non-event record that belongs to no detector.

        Spark drops null join keys before the watermark. In a heartbeat-only batch, it would also propagate literal
        keys to events evicted from the state store. Heartbeats therefore have non-null keys that are stored with them.
        """
        epochs_expr = f"stack(2, '{ALARM}', {score_epoch}L, '{VIOLATION}', {feedback_epoch}L) AS (kind, epoch)"
        heartbeats_df = self.spark.range(1).selectExpr(
            "'' AS series_id", "0 AS model", epochs_expr, "false AS is_event"
        )
        self._ticks.write(heartbeats_df.coalesce(1), commit_number)

    def _events(self, records_df: DataFrame, kind: str, shift_s: int = 0) -> DataFrame:
        """Return the alarm or violation records, with a watermark advanced by all records and heartbeats."""
        self._ticks.create()
        heartbeats_df = self.spark.readStream.schema(self._ticks.schema).parquet(
            self._ticks.path, recursiveFileLookup=True
        )
        # The state key schema, including nullability, must stay the same whichever input is missing from a batch.
        combined_df = records_df.union(
            heartbeats_df.filter(col("kind") == kind)
        ).withColumn("kind", lit(kind))
        timestamped_df = combined_df.withColumn(
            "ts", timestamp_seconds(col("epoch") + shift_s)
        )
        # Spark treats a row exactly on the watermark as late.
        watermarked_df = timestamped_df.withWatermark(
            "ts", f"{self._lateness_s + 1} seconds"
        )
        # Referencing ``ts`` prevents this filter from being pushed down below the watermark.
        return watermarked_df.filter(when(col("is_event"), col("ts")) == col("ts"))

    def _match(self, events_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Return each event with its matching epochs in ``partners``, at most one per second of its horizon."""
        event_time_s = unix_seconds("ts")
        bucket_width = self._horizon_s + 1
        left_df = events_df.select(
            *EVENT_KEYS, "ts", floor_div(event_time_s, bucket_width).alias("span")
        )
        candidate_buckets = sequence(
            floor_div(event_time_s - self._horizon_s, bucket_width),
            floor_div(event_time_s, bucket_width),
        )
        right_df = candidates_df.select(
            *[
                col(name).alias(f"their_{name}")
                for name in (*DETECTOR_KEYS, "epoch", "ts")
            ],
            choose_by_event_kind(lit(VIOLATION), lit(ALARM)).alias("their_kind"),
            explode(candidate_buckets).alias("their_span"),
        )
        key_conditions = [
            col(name) == col(f"their_{name}")
            for name in (*DETECTOR_KEYS, "kind", "span")
        ]
        within_horizon = expr(
            f"their_ts >= ts AND their_ts <= ts + INTERVAL {self._horizon_s} SECONDS"
        )
        joined_df = left_df.join(
            right_df, [*key_conditions, within_horizon], "left_outer"
        ).drop("their_ts")
        return (
            joined_df.groupBy(*EVENT_KEYS, "ts")
            .agg(collect_set("their_epoch").alias("partners"))
            .drop("ts")
        )

    def _move_on(self, progress_df: DataFrame, batch_id: int) -> DataFrame:
        def col_if_kind(kind: str, col_name: str) -> Column:
            return when(col("kind") == kind, col(col_name))

        detectors_df = (
            union_all(progress_df, self._detectors.read(before=batch_id))
            .groupBy(*DETECTOR_KEYS)
            .agg(
                F.min(least(col_if_kind(ALARM, "first"), "first_scored")).alias(
                    "first_scored"
                ),
                F.max(greatest(col_if_kind(ALARM, "last"), "scored_to")).alias(
                    "scored_to"
                ),
                F.max(greatest(col_if_kind(VIOLATION, "last"), "fed_to")).alias(
                    "fed_to"
                ),
                F.sum("records").alias("records"),
            )
        )
        fleet_aggs = {
            name: coalesce_zero(F.max(name)) for name in ("scored_to", "fed_to")
        }
        fleet_aggs |= {
            "bytes": estimate_table_bytes("series_id"),
            "rows_in": coalesce_zero(F.sum("records")),
        }
        return self._detectors.keep(detectors_df, batch_id, **fleet_aggs)


def _to_join_records(df: DataFrame, kind: str, is_event: Column) -> DataFrame:
    flagged_df = df.select(
        *DETECTOR_KEYS, lit(kind).alias("kind"), "epoch", is_event.alias("is_event")
    )
    return flagged_df.dropna().filter(col("epoch").between(1, EPOCH_UPPER_BOUND - 1))
