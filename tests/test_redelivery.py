"""Tests for message redelivery, the watch job's final report, and model sets too large to broadcast."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from foreshock.sources.storage import read_latest
from foreshock.sources.tables import MESSAGE_SCHEMA, SEQUENCED_MESSAGE_SCHEMA
from foreshock.streaming.redelivery import HighWaterMarks
from tests.comparing import assert_same_rows
from tests.inboxes import progress
from tests.made_up import epoch_to_datetime

RECORD_SCHEMA = (
    "key binary, value binary, headers array<struct<key: string, value: binary>>, partition int, offset bigint, "
    "timestamp timestamp"
)


def make_messages_df(
    spark: SparkSession, payloads: list[str], series_id: str = "web"
) -> DataFrame:
    return spark.createDataFrame(
        [
            (msg_id, series_id, epoch_to_datetime(0), payload)
            for msg_id, payload in enumerate(payloads)
        ],
        MESSAGE_SCHEMA,
    )


def test_high_water_marks_deduplicate_per_sender_and_keep_unsequenced_messages(
    default_spark, tmp_path
):
    batches = [(1, "a", 7), (2, "a", 7), (3, None, None)], [
        (4, "a", 7),
        (5, "a", 90),
        (6, "b", 1),
        (7, None, None),
    ]
    high_water_marks = HighWaterMarks(default_spark, str(tmp_path))
    results = []
    for batch_id in (0, 1, 1):
        rows = [
            (msg_id, "web", epoch_to_datetime(0), "", sender, seq)
            for msg_id, sender, seq in batches[batch_id]
        ]
        new_df, duplicate_count = high_water_marks.admit(
            default_spark.createDataFrame(rows, SEQUENCED_MESSAGE_SCHEMA), batch_id
        )
        results.append(
            (sorted(row.msg_id for row in new_df.collect()), duplicate_count)
        )
    assert results == [([1, 3], 1), ([5, 6, 7], 1), ([5, 6, 7], 1)]
    assert_same_rows(
        high_water_marks.read().collect(),
        [("a", "web", 90, 4, 2), ("b", "web", 1, 1, 0)],
    )
