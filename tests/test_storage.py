"""Tests for table commits, the shared folder and supporting storage formats."""

from __future__ import annotations

from types import SimpleNamespace
from unittest.mock import patch

import pytest

from foreshock.sources import storage, time_spans
from foreshock.sources.storage import (
    AppendOnlyTable,
    HourlyPartitionedTable,
    SnapshotTable,
    StateStore,
    IncrementalSumTable,
    DeduplicatedTable,
    read_latest,
    replace_table,
)
from foreshock.sources.tables import SCHEMAS, read_table
from foreshock.sources.workspace import new_scratch_path, get_shared_folder


def ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_failed_write_preserves_previous_table_version(spark, tmp_path, crash):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    with crash.before_writing(path):
        replace_table(spark.range(5, 9), path)
    assert ids(read_latest(spark, path)) == [0, 1]
    assert ids(replace_table(spark.range(3, 4), path)) == [3]


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id bigint")
    assert ids(table.read()) == []
    for batch_id in (0, 1, 1):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table.read()) == ids(spark.read.parquet(str(tmp_path))) == [0, 1]
    assert ids(table.read(before=1)) == [0]


def test_deduplicated_table_drops_existing_keys_and_reads_only_overlapping_commits(
    spark, tmp_path
):
    def open_table() -> DeduplicatedTable:
        return DeduplicatedTable(spark, str(tmp_path), "id bigint", ["id"], time="id")

    for start, end in [
        (-1, 2),
        (20, 22),
        (0, 0),
        (-1, 3),
        *[(i, i + 1) for i in range(30, 34)],
    ]:
        open_table().write(spark.range(start, end, numPartitions=1))
    table = open_table()
    with patch.object(
        table, "read_commits", wraps=table.read_commits
    ) as read_commits_spy:
        with patch.object(table, "notes", wraps=table.notes) as notes_spy:
            assert ids(table.write(spark.range(21, 23))) == [22]
    read_commits_spy.assert_called_once_with(1)
    assert [call.args[0] for call in notes_spy.call_args_list] == [7, 6, 5, 3, 2, 1, 0]
    assert ids(table.read()) == [-1, 0, 1, 2, 20, 21, 22, 30, 31, 32, 33]


def test_spans_cover_outlier_timestamps_without_covering_gaps(spark):
    epochs_df = spark.range(3000).selectExpr(
        "if(id < 2000, id, id * id * id * (id % 2 * 2 - 1)) AS epoch"
    )
    spans = time_spans.compute_covering_spans(epochs_df, "epoch")
    assert len(spans) <= time_spans.MAX_SPANS and not time_spans.overlap(
        spans, [[2000, 10**9]]
    )
    assert epochs_df.filter(time_spans.within_spans("epoch", spans)).count() == 3000


def test_sums_are_stored_as_deltas_and_compacted_periodically(spark, tmp_path):
    with patch.object(storage, "COMPACT_EVERY", 3):
        for batch_id, expected_count in enumerate([2, 2, 2, 5, 2]):
            table = IncrementalSumTable(
                spark, str(tmp_path), "id bigint, n bigint", ["id"]
            )
            assert (
                table.add(
                    spark.range(batch_id, batch_id + 2).selectExpr("id", "1 AS n"),
                    batch_id,
                ).count()
                == expected_count
            )
    assert dict(table.read().collect()) == {0: 1, 1: 2, 2: 2, 3: 2, 4: 2, 5: 1}
    assert dict(table.read(before=2).collect()) == {0: 1, 1: 2, 2: 1}


def test_only_changed_hourly_partitions_are_rewritten(spark, tmp_path):
    table = HourlyPartitionedTable(spark, str(tmp_path), "epoch bigint")
    table.write(spark.createDataFrame([(-1,), (0,), (3600,)], "epoch bigint"))
    new_df = spark.createDataFrame([(3599,)], "epoch bigint")
    table.write(table.split_by(new_df)[0].union(new_df))
    assert ids(table.read()) == [-1, 0, 3599, 3600]
    assert [path.name for path in tmp_path.glob("version-*1/hour=*")] == ["hour=0"]

    for _ in range(2):
        table.write(new_df)
    assert table.numbers() == [0, 2, 3]
    assert ids(table.read()) == [-1, 3599, 3600]


def test_state_store_prunes_only_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").write(spark.range(1), 0)
    state = StateStore(spark, str(tmp_path), "id bigint")
    for batch_id in range(4):
        state.keep(spark.range(1), batch_id)
    assert state.numbers() == [0, 2, 3]


def test_read_table_supports_arbitrary_partition_columns(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "start", "browse", 2025)], f"{SCHEMAS['page_states']}, year int"
    )
    pages_df.write.partitionBy("year", "state").parquet(str(tmp_path / "pages"))
    assert read_table(spark, str(tmp_path / "pages"), "page_states").collect() == [
        (1, "start", "browse")
    ]


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    first = new_scratch_path(spark, "trial")
    second = new_scratch_path(spark, "trial")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
