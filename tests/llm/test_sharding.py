from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql.functions import expr

from foreshock.llm import queries
from foreshock.llm.sharding import RANGES_PER_SHARD, assign_shards, write_shards
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    generate_prose,
    recorded,
    with_conflicting_columns,
)


def assert_balanced_and_gapless(assignments: list, num_shards: int) -> None:
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    target_size = shard_sizes.total() / num_shards
    tolerance = max(target_size / RANGES_PER_SHARD, *[row.size for row in assignments])
    assert set(shard_sizes) <= set(range(num_shards))
    assert all(
        abs(shard_sizes[shard] - target_size) <= tolerance
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_recorded_corpus_is_balanced_without_python_udfs_or_shuffling_text(
    default_spark, corpus_dir, capsys
):
    manifest_df = queries.balanced_shards(default_spark, corpus_dir)
    assert [dtype for _, dtype in manifest_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assignments = manifest_df.collect()
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "bytes")
        for doc_id, text, *_ in recorded(corpus_dir, "documents")
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    assert_balanced_and_gapless(assignments, 8)
    manifest_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert not any(
        "Python" in node or ") Exchange" in node and "text#" in node
        for node in plan_nodes
    )


def test_splits_oversized_ranges_but_not_small_duplicate_groups(small, as_if_large):
    rows = [(i, generate_prose(0 if i % 3 == 0 else i // 3, 12)) for i in range(3000)]
    assignments = assign_shards(documents(small, rows), 5).collect()
    assert_balanced_and_gapless(assignments, 5)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_prose(0, 12)
    ]
    assert_same_rows(
        assign_shards(documents(as_if_large, rows[::-1]), 5).collect(), assignments
    )


def test_large_duplicate_groups_stay_colocated_when_ranges_are_split(small):
    rows = [(i, f"{i % 40:02} " * 30) for i in range(2000)] + [
        (i, str(i // 9)) for i in range(2000, 2900)
    ]
    assignments = assign_shards(documents(small, rows), 8, max_range_bytes=20).collect()
    assert_balanced_and_gapless(assignments, 8)
    assert len({(row.text, row.shard) for row in assignments}) == len(
        {text for _, text in rows}
    )


def test_single_row_ranges_match_sharding_by_global_sort(small):
    input_df = documents(small, [(i, generate_prose(i, 3 + i % 9)) for i in range(400)])
    sorted_rows = input_df.orderBy(expr("xxhash64(0, text)")).collect()
    sizes = [len(row.text.encode()) + 1 for row in sorted_rows]
    expected = []
    next_slot = Counter()
    for row, size, end_offset in zip(sorted_rows, sizes, accumulate(sizes)):
        shard = int((end_offset - size / 2) / sum(sizes) * 3)
        expected.append((row.doc_id, shard, next_slot[shard]))
        next_slot[shard] += 1
    assert_same_rows(
        assign_shards(input_df, 3, max_range_bytes=2)
        .select("doc_id", "shard", "slot")
        .collect(),
        expected,
    )


def test_splits_skewed_group_of_identical_rows_deterministically(small, as_if_large):
    rows = [(None, "same")] * 2000 + [(i, f"t{i}") for i in range(1000)]
    assignments = assign_shards(documents(small, rows), 4).collect()
    assert len(assignments) == len(rows)
    assert_balanced_and_gapless(assignments, 4)
    assert_same_rows(
        assign_shards(documents(as_if_large, rows[::-1]), 4).collect(), assignments
    )


def test_parquet_round_trip_preserves_edge_case_rows(small, tmp_path):
    input_df = with_conflicting_columns(
        documents(
            small,
            edge_case_documents() + [(i, generate_prose(i, 900)) for i in range(200)],
        )
    )
    sharded_df = assign_shards(input_df, 3)
    assert sharded_df.columns[-3:] == ["size", "shard", "slot"] and len(
        sharded_df.columns
    ) == 5 + len(CONFLICTING_COLUMNS)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=16)
    written_rows = small.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced_and_gapless(written_rows, 3)
    assert_same_rows(
        [row[:7] for row in written_rows], [row[:7] for row in input_df.collect()]
    )
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[0] + len(slots)))


def test_empty_and_single_document_inputs(small):
    assert assign_shards(documents(small, []), 8).collect() == []
    assert_balanced_and_gapless(
        assign_shards(documents(small, [(1, None)]), 8).collect(), 8
    )
