"""Parquet tables with overwrite, append or merge semantics, where each write is a single commit."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from foreshock.functions.numeric import floor_div
from foreshock.session import run_concurrently
from foreshock.sources import time_spans
from foreshock.sources.folders import BatchFolder, VersionedFolder, Folder
from foreshock.sources.workspace import materialize

HOUR_S = 3600

# Compact after this many incremental commits, so read and write costs do not grow with the commit count.
COMPACT_EVERY = 64

# Each hour is rebalanced across write tasks by minute; Spark splits large partitions and coalesces small ones.
FILE_SPAN_S = 60

# Number of hash partitions for series. Partitioning by series would create millions of tiny files.
SHARDS = 16


def shard_id_for(series_id: Column | str) -> Column:
    return pmod(xxhash64(series_id), lit(SHARDS)).cast("int")


def _hour_bucket(time: str) -> Column:
    return floor_div(col(time).cast("bigint"), HOUR_S).alias("hour")


def _collect_distinct_hours(rows: DataFrame, time: str) -> set[int]:
    return {row.hour for row in rows.select(_hour_bucket(time)).distinct().collect()}


class _ParquetCommits(VersionedFolder):
    """A versioned folder whose commits contain Parquet files with one declared schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(
        self, rows: DataFrame, number: int | None = None, **metadata: object
    ) -> DataFrame:
        """Write ``rows`` unless the commit already exists, and return the committed rows.

        A metadata value may be an aggregate expression. It is observed during the write, so it needs no extra job.
        """
        metrics = [
            value.alias(name)
            for name, value in metadata.items()
            if isinstance(value, Column)
        ]

        def save(path: str) -> dict | None:
            observation = Observation()
            self._save(
                self._conform(rows.observe(observation, *metrics) if metrics else rows),
                path,
            )
            return observation.get if metrics else None

        return self._load([self.commit(save, number, **metadata)])

    def read_commits(self, *numbers: int | None) -> DataFrame:
        return self._load(
            self.path_of(number) for number in numbers if number is not None
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _conform(self, rows: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]
        return rows.selectExpr(*casts)

    def _load(self, paths: Iterable[str]) -> DataFrame:
        if paths := list(paths):
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        null_exprs = [f"NULL AS `{name}`" for name in self.schema.names]
        return self._conform(self.spark.range(1).selectExpr(*null_exprs)).limit(0)


class SnapshotTable(_ParquetCommits):
    """A table where each write replaces the previous snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_commits(self.last_before(before))


class StateStore(SnapshotTable):
    """State computed by one batch, persisted for writing that batch's outputs and for use by the next batch."""

    def keep(self, rows: DataFrame, number: int, **metadata: object) -> DataFrame:
        """Write ``rows`` and return the committed rows. The previous state is retained in case the batch is retried."""
        committed_df = self.write(rows, number, **metadata)
        self.drop_own_commits(keep=[self.last_before(number), number])
        return committed_df


class AppendOnlyTable(_ParquetCommits, BatchFolder):
    """A table where each write appends rows."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_commits(*self.numbers(before))


class DeduplicatedTable(AppendOnlyTable):
    """An append-only table that deduplicates incoming rows on ``keys`` against all earlier writes.

    Rows with equal keys must have the same value in the ``time`` column, and commit numbers must be contiguous. Each
    commit's metadata records its own time spans and those of a *range* of commits that ends with it. New rows are
    checked only against overlapping commits, and non-overlapping ranges are skipped in one step, so write cost does
    not grow with the table's history, even on a cold start.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys, self._time = list(keys), time

    def write(self, rows: DataFrame, number: int | None = None) -> DataFrame:
        """Append and return the rows with unseen keys. ``rows`` must not itself contain duplicates."""
        number = self.next_number() if number is None else number
        rows = materialize(rows)
        spans = time_spans.compute_covering_spans(rows, self._time)
        if commits := list(self._overlapping(spans, number)):
            rows = rows.join(
                self.read_commits(*commits).filter(
                    time_spans.within_spans(self._time, spans)
                ),
                self._keys,
                "anti",
            )
        range_spans, end = spans, number
        while end > _commit_range_start(number + 1):
            range_spans = range_spans + self.notes(end - 1)["run_spans"]
            end = _commit_range_start(end)
        return super().write(
            rows, number, spans=spans, run_spans=time_spans.merge_spans(range_spans)
        )

    def _overlapping(self, spans: time_spans.Spans, end: int) -> Iterator[int]:
        while end:
            metadata = self.notes(end - 1)
            if time_spans.overlap(metadata["spans"], spans):
                yield end - 1
            end = (
                end - 1
                if time_spans.overlap(metadata["run_spans"], spans)
                else _commit_range_start(end)
            )


def _commit_range_start(end: int) -> int:
    """Return the start of the commit range before ``end``. Its length is the largest power of two dividing ``end``."""
    return end & (end - 1)


class IncrementalSumTable(_ParquetCommits):
    """Per-key sums of all non-key columns. Writes store deltas, which are periodically compacted into totals."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)

    def add(self, rows: DataFrame, number: int, **metadata: object) -> DataFrame:
        """Add ``rows`` to the table as of commit ``number - 1``, and return the rows stored in the new commit."""
        base_commit = self.notes(number - 1)["since"] if number else 0
        if number - base_commit < COMPACT_EVERY:
            return self.write(rows, number, since=base_commit, **metadata)
        return self.replace(
            self._totals(self.read(number).unionByName(self._conform(rows))),
            number,
            **metadata,
        )

    def replace(
        self, totals_df: DataFrame, number: int, **metadata: object
    ) -> DataFrame:
        return self.write(totals_df, number, since=number, **metadata)

    def read(self, before: int | None = None) -> DataFrame:
        numbers = self._current(before)
        partial_sums_df = self.read_commits(*numbers)
        return self._totals(partial_sums_df) if len(numbers) > 1 else partial_sums_df

    def _current(self, before: int | None) -> range:
        last_commit = self.last_before(before)
        return (
            range(0)
            if last_commit is None
            else range(self.notes(last_commit)["since"], last_commit + 1)
        )

    def _totals(self, rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self._keys
        ]
        return rows.groupBy(*self._keys).agg(*sum_exprs)


class ShardedSumTable(IncrementalSumTable):
    """An incremental sum table partitioned by series shard. Its keys must include ``series_id``."""

    def parts_in(self, shards: Collection[int], before: int) -> DataFrame:
        """Return the partial sums that :meth:`read` aggregates for ``shards``, without opening other shards' files."""
        commits = [
            Folder(self.spark, self.path_of(number)) for number in self._current(before)
        ]
        if len(shards) == SHARDS:
            return self._load(commit.path for commit in commits)
        partitions = [
            (commit.path, shard)
            for commit in commits
            for shard in map(int, commit.names("shard="))
        ]
        return self._load(
            f"{path}/shard={shard}" for path, shard in partitions if shard in shards
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        sharded_df = rows.withColumn("shard", shard_id_for("series_id"))
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


class HourlyPartitionedTable(_ParquetCommits):
    """A table of per-second rows where a write overwrites only the hour partitions present in its input.

    Each commit has a manifest that maps every hour in the table to the commit containing its rows.
    """

    LISTING = "_hours.json"

    def read(self) -> DataFrame:
        return self._load_hours(self._listing())

    def split_by(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the stored rows into the hour partitions that occur in ``rows`` and all remaining partitions."""
        manifest = self._listing()
        hours = _collect_distinct_hours(rows, "epoch") if manifest else set()
        affected_hours = {
            hour: manifest.pop(hour) for hour in map(str, hours) if hour in manifest
        }
        return self._load_hours(affected_hours), self._load_hours(manifest)

    def write(self, rows: DataFrame, number: int | None = None) -> None:
        number = self.next_number() if number is None else number
        previous_manifest = self._listing()

        def write_hours(path: str) -> None:
            hourly_df = self._conform(rows).select(
                "*",
                _hour_bucket("epoch"),
                floor_div("epoch", FILE_SPAN_S).alias("span"),
            )
            hourly_df.hint("rebalance", "span").drop("span").write.partitionBy(
                "hour"
            ).parquet(path)
            commit_dir = Folder(self.spark, path)
            commit_dir.write_json(
                self.LISTING,
                previous_manifest | dict.fromkeys(commit_dir.names("hour="), number),
            )

        self.commit(write_hours, number)
        self.drop_own_commits(
            keep={*previous_manifest.values(), self.next_number() - 1}
        )

    def _listing(self) -> dict[str, int]:
        return (
            Folder(self.spark, self.latest()).read_json(self.LISTING)
            if self.numbers()
            else {}
        )

    def _load_hours(self, manifest: dict[str, int]) -> DataFrame:
        return self._load(
            f"{self.path_of(number)}/hour={hour}" for hour, number in manifest.items()
        )


class MergeOnReadTable:
    """A table of per-second rows that merges each message exactly once, even if it is redelivered.

    A merge only appends new messages to a journal. Reads apply the uncompacted journal entries to the stored
    ``rows``, and those entries are periodically compacted into the affected hour partitions. Commit N of ``rows``
    includes the first N commits of the journal. ``combine(stored, messages)`` returns the updated rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        message_schema: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        self.rows = HourlyPartitionedTable(spark, f"{path}/rows", schema)
        self._journal = DeduplicatedTable(
            spark, f"{path}/journal", message_schema, ["topic", "msg_id"], "arrived_at"
        )
        self._combine = combine

    def merge(self, messages_df: DataFrame, number: int | None = None) -> DataFrame:
        """Merge and return the messages that have not been seen before."""
        number = self._journal.next_number() if number is None else number
        new_messages_df = self._journal.write(
            messages_df.select(*self._journal.schema.names).distinct(), number
        )
        if len(uncompacted_commits := self._recent(number + 1)) >= COMPACT_EVERY:
            self.rows.write(self._apply(uncompacted_commits)[0], number + 1)
        return new_messages_df

    def read(self) -> DataFrame:
        updated_df, unaffected_df = self._apply(
            self._recent(self._journal.next_number())
        )
        return unaffected_df.unionByName(updated_df)

    def _recent(self, end: int) -> range:
        return range(self.rows.last_before(None) or 0, end)

    def _apply(self, journal_commits: range) -> tuple[DataFrame, DataFrame]:
        journal_df = self._journal.read_commits(*journal_commits)
        affected_df, unaffected_df = self.rows.split_by(journal_df)
        return self._combine(affected_df, journal_df), unaffected_df


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        VersionedFolder(spark, path).commit(rows.write.parquet)
    )


def replace_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Run :func:`replace_table` concurrently for several tables, writing each to a subfolder named after it."""
    writes = [
        partial(replace_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    ]
    return dict(
        zip(tables, run_concurrently(next(iter(tables.values())).sparkSession, *writes))
    )


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table version written to ``path`` by :func:`replace_table`."""
    return spark.read.parquet(VersionedFolder(spark, path).latest())
