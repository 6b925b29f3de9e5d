"""Jobs that aggregate retained messages into per-second records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, unix_micros, when

from foreshock.defaults import CLOSE_DELAY, VIOLATION_LIMIT_MS
from foreshock.operators import lateness, seconds
from foreshock.operators.joins import union_all
from foreshock.sources import feed
from foreshock.sources.folders import VersionedFolder
from foreshock.sources.listings import Listing
from foreshock.sources.messages import (
    RESPONSES,
    STATS,
    VALID_MESSAGE_SCHEMA,
    union_valid_messages,
)
from foreshock.sources.storage import (
    AppendOnlyTable,
    MergeOnReadTable,
    SnapshotTable,
    DeduplicatedTable,
    replace_table,
)
from foreshock.sources.tables import read_table
from foreshock.streaming.hold_times import (
    compute_hold_percentiles,
    compute_release_times,
)

# Maps each topic's flag (whether the window had on-time messages from it) to that topic's message count column.
ON_TIME_FLAG_COLUMNS = {"responses_in_time": "count", "sample_in_time": "samples"}
CORRECTED_SCHEMA = f"{seconds.METRICS_SCHEMA}, late_count bigint, responses_in_time boolean, sample_in_time boolean"
ARRIVALS_SCHEMA = "series_id string, epoch bigint, arrived_at timestamp"


def read_messages(
    spark: SparkSession, responses_path: str, stats_path: str
) -> DataFrame:
    responses = read_table(spark, responses_path, "response_msgs")
    stats = read_table(spark, stats_path, "stats_msgs")
    return union_valid_messages(responses, stats)


def replace_archive(records: DataFrame, archive_dir: str) -> str:
    """Replace the archive with ``records`` and return the directory of the new version."""
    return VersionedFolder(records.sparkSession, archive_dir).commit(
        lambda path: feed.write_archive(records, path)
    )


def backfill(
    spark: SparkSession,
    responses_path: str,
    stats_path: str,
    archive_dir: str,
    limit_ms: int = VIOLATION_LIMIT_MS,
) -> DataFrame:
    """Rebuild the JSON archive from all retained messages, including late arrivals."""
    records = seconds.aggregate(
        read_messages(spark, responses_path, stats_path), limit_ms
    )
    return feed.read_archive(spark, replace_archive(records, archive_dir))


def audit_holding(
    spark: SparkSession,
    responses_path: str,
    stats_path: str,
    output_dir: str,
    delay: int = CLOSE_DELAY,
    close_by: str = lateness.BY_TIME,
    partitions: int = 1,
) -> DataFrame:
    """Compute how long the streaming aggregator would buffer each record for the slower topic, per ordering scope."""
    responses = read_table(spark, responses_path, "response_msgs")
    stats = read_table(spark, stats_path, "stats_msgs")
    releases = replace_table(
        compute_release_times(responses, stats, delay, close_by, partitions),
        f"{output_dir}/releases",
    )
    return replace_table(
        compute_hold_percentiles(releases), f"{output_dir}/percentiles"
    )


def merge_late(
    spark: SparkSession,
    responses_path: str,
    stats_path: str,
    table_dir: str,
    limit_ms: int = VIOLATION_LIMIT_MS,
    delay: int = CLOSE_DELAY,
) -> DataFrame:
    """Merge late messages into a stored per-second table, giving the same metrics as if all had arrived on time.

    The first run stores the metrics for on-time messages, then merges in the late ones. Later runs are incremental:
    they read only new or modified files and merge only previously unseen messages. Old files may be expired or
    rewritten, and new messages may be inserted out of arrival order.
    """

    def merge_messages(existing: DataFrame, messages: DataFrame) -> DataFrame:
        updates = _with_on_time_flags(seconds.to_metrics(messages, limit_ms))
        flag_aggs = [bool_or(flag).alias(flag) for flag in ON_TIME_FLAG_COLUMNS]
        return seconds.merge_metrics(
            union_all(existing, updates),
            F.sum("late_count").alias("late_count"),
            *flag_aggs,
        )

    table = MergeOnReadTable(
        spark,
        table_dir,
        CORRECTED_SCHEMA,
        f"{VALID_MESSAGE_SCHEMA}, late_count bigint",
        merge_messages,
    )
    listings = [
        Listing(spark, f"{table_dir}/files/{topic.name}")
        for topic in (RESPONSES, STATS)
    ]
    seen = DeduplicatedTable(
        spark,
        f"{table_dir}/seen",
        VALID_MESSAGE_SCHEMA,
        ["topic", "msg_id"],
        "arrived_at",
    )
    history = _ArrivalHistory(spark, table_dir)
    # Complete any interrupted run first, reusing its file listing.
    for run_id in range(history.runs(), listings[0].next_number() + 1):
        unread = [
            listing.unread(path, "stats_msgs", run_id)
            for listing, path in zip(listings, (responses_path, stats_path))
        ]
        new_messages = seen.write(union_valid_messages(*unread), run_id)
        flagged_messages = lateness.with_late_count(
            new_messages, history.extend(new_messages, run_id), delay
        )
        if not run_id:
            table.rows.write(
                merge_messages(
                    table.rows.read_commits(), flagged_messages.filter("late_count = 0")
                ),
                number=0,
            )
        table.merge(
            flagged_messages if run_id else flagged_messages.filter("late_count = 1"),
            run_id,
        )
        history.close(run_id)

    was_complete = col("responses_in_time") & col("sample_in_time")
    action = (
        when(col("late_count") == 0, "unchanged")
        .when(was_complete, "updated")
        .otherwise("inserted")
    )
    return seconds.get_complete_records(
        table.read(), "late_count", action.alias("action")
    )


class _ArrivalHistory:
    """Tracks the first and last arrival time per one-second window, which is enough to detect late messages.

    Arrivals before the slower topic's high-water mark are also summarized as the maximum epoch per series. Topics are
    appended in arrival order, so a run needs only the summary; the full history is read only for out-of-order inserts.
    """

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._all = AppendOnlyTable(spark, f"{table_dir}/arrivals", ARRIVALS_SCHEMA)
        self._summary = SnapshotTable(spark, f"{table_dir}/clocks", ARRIVALS_SCHEMA)

    def runs(self) -> int:
        return self._summary.next_number()

    def extend(self, messages: DataFrame, run_id: int) -> DataFrame:
        """Store the arrival times of new ``messages`` and return them with the history needed to determine lateness."""
        prev_ends = self._all.notes(self._all.last_before(run_id)).get("ends", {})
        bounds = (
            messages.groupBy("topic")
            .agg(*[unix_micros(agg("arrived_at")) for agg in (F.min, F.max)])
            .collect()
        )
        topic_ends = prev_ends | {
            topic: max(max_us, prev_ends.get(topic, max_us))
            for topic, _, max_us in bounds
        }
        new_arrivals = self._all.write(
            lateness.first_and_last_arrivals(messages), run_id, ends=topic_ends
        )
        if all(
            min_us >= min(prev_ends.values(), default=min_us) for _, min_us, _ in bounds
        ):
            return new_arrivals.union(self._summary.read(before=run_id))
        return new_arrivals.union(self._all.read(before=run_id))

    def close(self, run_id: int) -> None:
        """Mark a run as complete by writing its summary snapshot."""
        watermark_us = min(self._all.notes(run_id)["ends"].values(), default=0)
        arrivals = self._summary.read(before=run_id).union(
            self._all.read_commits(run_id)
        )
        before_watermark = unix_micros("arrived_at") < watermark_us
        max_epochs = (
            arrivals.filter(before_watermark)
            .groupBy("series_id")
            .agg(F.max("epoch").alias("epoch"))
        )
        self._summary.write(
            lateness.as_already_there(max_epochs).union(
                arrivals.filter(~before_watermark)
            ),
            run_id,
        )


def _with_on_time_flags(metrics: DataFrame) -> DataFrame:
    """Add the per-topic on-time flags. Assumes each row's messages were either all on time or all late."""
    on_time = col("late_count") == 0
    return metrics.withColumns(
        {
            flag: on_time & (col(count) > 0)
            for flag, count in ON_TIME_FLAG_COLUMNS.items()
        }
    )
