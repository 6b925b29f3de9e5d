"""Match a stream of detector scores against a separate stream of service feedback.

This is a stream-stream outer interval join. Spark's watermark is global, so it would drop rows from lagging detectors
and could not distinguish a paused detector from a finished one. Instead, each detector tracks its own position in each
stream. Every record advances that position, but only alarms and violations are kept in state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from foreshock.defaults import ALARM_THRESHOLD, LOOKAHEAD, VIOLATION_LIMIT_MS
from foreshock.functions.detection import peak, is_sla_violation
from foreshock.functions.numeric import to_column, is_true, coalesce_zero
from foreshock.operators.detectors import DETECTOR_KEYS
from foreshock.operators.joins import join_by_size, estimate_table_bytes, union_all
from foreshock.operators.ordering import OverlappingBlocks
from foreshock.session import run_concurrently
from foreshock.sources.storage import StateStore
from foreshock.sources.workspace import materialize
from foreshock.streaming.micro_batches import DrainingJob, BatchMetrics

SCORES_SCHEMA = "series_id string, model int, epoch bigint, scores array<double>"
FEEDBACK_SCHEMA = (
    "series_id string, model int, epoch bigint, violations bigint, mean_ms bigint"
)

ALARM, VIOLATION = "alarm", "violation"
EVENT_KEYS = [*DETECTOR_KEYS, "kind", "epoch"]
EVENT_SCHEMA = "series_id string, model int, kind string, epoch bigint"

# Per detector: the first scored epoch, and the latest epoch in each stream after and before a step.
POSITIONS_SCHEMA = (
    "series_id string, model int, first_scored bigint, scored_to bigint, fed_to bigint, "
    "scored_before bigint, fed_before bigint"
)


class AlarmMatcher(DrainingJob):
    """Matches alarms to the earliest violation within ``horizon_s`` after, and violations to the earliest alarm before.

    Alarms are labeled ``TP`` or ``FP``, and violations ``warned`` or ``missed``. Each outcome is appended once, as soon
    as the other stream delivers a match or advances past the match window. :meth:`drain` flushes unresolved violations
    as ``missed`` and unresolved alarms as ``PENDING``. Either stream may be arbitrarily far ahead, but each must deliver
    a detector's records in ``epoch`` order. Events at or before the position reached by their stream's earlier batches,
    such as duplicates, are written to the ``stale`` table.
    """

    stage = "match"
    SCHEMA = f"{EVENT_SCHEMA}, matched_epoch bigint, gap_s int, outcome string"

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        threshold: float = ALARM_THRESHOLD,
        horizon_s: int = LOOKAHEAD,
        limit_ms: int = VIOLATION_LIMIT_MS,
    ) -> None:
        super().__init__(spark, job_dir)
        self._threshold = threshold
        self._horizon_s = horizon_s
        self._limit_ms = limit_ms
        self._places = StateStore(spark, f"{job_dir}/places", POSITIONS_SCHEMA)
        self._outcomes = self._output("outcomes", self.SCHEMA)
        self.remembered = StateStore(
            spark, f"{job_dir}/state", f"{EVENT_SCHEMA}, is_settled boolean"
        )
        self.stale = self._output("stale", EVENT_SCHEMA)

    def combine(self, scores_df: DataFrame, feedback_df: DataFrame) -> DataFrame:
        """Union the ``SCORES_SCHEMA`` and ``FEEDBACK_SCHEMA`` streams into the input for :meth:`start`."""

        def tag_records(df: DataFrame, kind: str, is_event: Column) -> DataFrame:
            return df.select(
                *DETECTOR_KEYS,
                lit(kind).alias("kind"),
                "epoch",
                is_event.alias("is_event"),
            )

        return tag_records(
            scores_df, ALARM, is_true(peak("scores") > self._threshold)
        ).union(
            tag_records(
                feedback_df,
                VIOLATION,
                is_sla_violation("violations", "mean_ms", self._limit_ms),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> BatchMetrics:
        step, epoch = 2 * batch_id, col("epoch")
        positions_df = self._move_on(batch_df, step)
        position_stats = self._places.notes(step)
        events_df = union_all(
            batch_df.filter("is_event").select(*EVENT_KEYS).dropna().distinct(),
            self.remembered.read(step),
        )
        joined_df = join_by_size(
            events_df,
            positions_df,
            position_stats["bytes"],
            DETECTOR_KEYS,
            ["epoch"],
            "inner",
        )
        # A detector's first record cannot be predicted, so it never raises an alarm.
        eligible_df = joined_df.filter(
            choose_by_event_kind(epoch != col("first_scored"), lit(True))
        )
        is_stale = col("is_settled").isNull() & is_true(
            epoch <= choose_by_event_kind("scored_before", "fed_before")
        )
        classified_df = materialize(
            self._judge(eligible_df.withColumn("is_stale", is_stale))
        )

        has_outcome = col("outcome").isNotNull()
        was_settled = is_true(col("is_settled"))
        new_outcomes_df = classified_df.filter(
            ~col("is_stale") & has_outcome & ~was_settled
        )
        # A settled event can stay in state after its own match is evicted, since it may still match other events.
        retained_df = classified_df.filter("NOT is_stale AND NOT is_passed").withColumn(
            "is_settled", was_settled | has_outcome
        )
        run_concurrently(
            self.spark,
            lambda: self._outcomes.write(new_outcomes_df, step, written=count("*")),
            lambda: self.stale.write(
                classified_df.filter("is_stale"), step, written=count("*")
            ),
            lambda: self.remembered.keep(retained_df, step),
        )
        outcome_count, stale_count = (
            table.notes(step)["written"] for table in (self._outcomes, self.stale)
        )
        return BatchMetrics(position_stats["rows_in"], outcome_count, stale=stale_count)

    def settle(self, step: int) -> BatchMetrics:
        state_df = self.remembered.read(before=step)
        null_match_columns = {"matched_epoch": lit(None), "gap_s": lit(None)}
        outcome = choose_by_event_kind(lit("PENDING"), lit("missed"))
        pending_df = state_df.filter("NOT is_settled").withColumns(
            {**null_match_columns, "outcome": outcome}
        )
        self._outcomes.write(pending_df, step, written=count("*"))
        self.remembered.keep(state_df.withColumn("is_settled", lit(True)), step)
        return BatchMetrics(0, self._outcomes.notes(step)["written"])

    def read(self) -> DataFrame:
        return self._outcomes.read()

    def _move_on(self, batch_df: DataFrame, step: int) -> DataFrame:
        score_epoch, feedback_epoch = (
            when(col("kind") == kind, col("epoch")) for kind in (ALARM, VIOLATION)
        )
        positions_df = (
            union_all(batch_df, self._places.read(before=step))
            .groupBy(*DETECTOR_KEYS)
            .agg(
                coalesce(F.min("first_scored"), F.min(score_epoch)).alias(
                    "first_scored"
                ),
                F.max(greatest(score_epoch, "scored_to")).alias("scored_to"),
                F.max(greatest(feedback_epoch, "fed_to")).alias("fed_to"),
                F.max("scored_to").alias("scored_before"),
                F.max("fed_to").alias("fed_before"),
                count("kind").alias("records"),
            )
        )
        return self._places.keep(
            positions_df,
            step,
            bytes=estimate_table_bytes("series_id"),
            rows_in=coalesce_zero(F.sum("records")),
        )

    def _judge(self, events_df: DataFrame) -> DataFrame:
        """Add each event's match, current ``outcome`` and ``is_passed`` (the other stream is past its match window).

        Both streams are ordered, so later batches cannot produce an earlier match.
        """
        horizon, epoch = self._horizon_s, col("epoch")
        blocks = OverlappingBlocks(
            events_df, DETECTOR_KEYS, "epoch", before=horizon, after=horizon
        )

        def get_earliest_epoch(kind: str, start_offset: int, end_offset: int) -> Column:
            candidate_epoch = when((col("kind") == kind) & ~col("is_stale"), epoch)
            return F.min(candidate_epoch).over(
                blocks.window().rangeBetween(start_offset, end_offset)
            )

        matched_df = blocks.with_columns(
            matched_epoch=choose_by_event_kind(
                get_earliest_epoch(VIOLATION, 0, horizon),
                get_earliest_epoch(ALARM, -horizon, 0),
            ),
            is_passed=is_true(
                choose_by_event_kind(
                    col("fed_to") - epoch >= horizon, col("scored_to") >= epoch
                )
            ),
        )
        matched_label = choose_by_event_kind(lit("TP"), lit("warned"))
        unmatched_label = choose_by_event_kind(lit("FP"), lit("missed"))
        outcome = when(col("matched_epoch").isNotNull(), matched_label).when(
            col("is_passed"), unmatched_label
        )
        return matched_df.withColumns(
            {"gap_s": F.abs(col("matched_epoch") - epoch), "outcome": outcome}
        )


def choose_by_event_kind(
    alarm_value: Column | str, violation_value: Column | str
) -> Column:
    return when(col("kind") == ALARM, to_column(alarm_value)).otherwise(
        to_column(violation_value)
    )
