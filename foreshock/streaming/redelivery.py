"""Deduplicate redelivered messages using publisher-assigned sequence numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, when

from foreshock.functions.numeric import is_true, coalesce_zero
from foreshock.operators.joins import join_by_size, estimate_table_bytes, union_all
from foreshock.sources.storage import StateStore
from foreshock.sources.workspace import materialize

SOURCE = ["sender", "series_id"]
HAS_SEQUENCE_NUMBER = "sender IS NOT NULL AND series_id IS NOT NULL AND seq IS NOT NULL"


def get_sequence_columns(messages: DataFrame) -> list[str]:
    """Return the columns that identify duplicates, or an empty list if the topic has no sequence numbers."""
    return [name for name in ("sender", "seq") if name in messages.columns]


def without_repeats(messages: DataFrame, time: str) -> DataFrame:
    """Deduplicate a stream by sequence number, for jobs that aggregate before ``foreachBatch``.

    The ``time`` column must have a watermark and be identical across redeliveries. Spark keeps each sequence number
    in state until the watermark passes its event time.
    """
    if not get_sequence_columns(messages):
        return messages
    keyed_df = messages.withColumn(
        "unnumbered", when(~expr(HAS_SEQUENCE_NUMBER), col("msg_id"))
    )
    return keyed_df.dropDuplicates([*SOURCE, "seq", "unnumbered", time]).drop(
        "unnumbered"
    )


class HighWaterMarks(StateStore):
    """Tracks the highest sequence number, delivery count and duplicate count per sender and series.

    Topics preserve message order within a series, so a sequence number at or below the high-water mark is a duplicate.
    One row per key is therefore enough to detect duplicates, however late they arrive. Sequence numbers may have gaps.
    """

    SCHEMA = "sender string, series_id string, last_seq bigint, delivered bigint, duplicates bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, self.SCHEMA)

    def admit(self, batch_df: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """Return the first delivery of each new message and the duplicate count. Unsequenced rows are always kept."""
        previous_commit = self.last_before(batch_id)
        sequenced_df = batch_df.filter(HAS_SEQUENCE_NUMBER)
        marks_df = self.read_commits(previous_commit)
        previous_stats = {"bytes": 0, "repeats": 0} | self.notes(previous_commit)
        joined_df = join_by_size(
            sequenced_df,
            marks_df.select(*SOURCE, "last_seq"),
            previous_stats["bytes"],
            SOURCE,
            ["seq"],
        )
        delivery_number = row_number().over(
            Window.partitionBy(*SOURCE, "seq").orderBy("msg_id")
        )
        unseen_df = joined_df.filter(
            ~is_true(col("seq") <= col("last_seq"))
        ).withColumn("delivery", delivery_number)
        first_deliveries_df = unseen_df.filter("delivery = 1").select(*batch_df.columns)
        deduplicated_df = materialize(
            first_deliveries_df.union(batch_df.filter(f"NOT ({HAS_SEQUENCE_NUMBER})"))
        )

        changes_df = union_all(
            sequenced_df.selectExpr(
                *SOURCE, "seq AS last_seq", "1L AS delivered", "1L AS duplicates"
            ),
            deduplicated_df.filter(HAS_SEQUENCE_NUMBER).selectExpr(
                *SOURCE, "-1L AS duplicates"
            ),
            marks_df,
        )
        count_aggs = [F.sum(name).alias(name) for name in ("delivered", "duplicates")]
        updated_marks_df = changes_df.groupBy(*SOURCE).agg(
            F.max("last_seq").alias("last_seq"), *count_aggs
        )
        self.keep(
            updated_marks_df,
            batch_id,
            bytes=estimate_table_bytes("series_id", 96),
            repeats=coalesce_zero(F.sum("duplicates")),
        )
        return (
            deduplicated_df.drop("sender", "seq"),
            self.notes(batch_id)["repeats"] - previous_stats["repeats"],
        )
