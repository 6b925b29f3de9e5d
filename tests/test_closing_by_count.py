"""Test count-based closing of one-second windows against a sequential reference aggregator."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col
from foreshock.operators import seconds
from foreshock.operators.ordering import nth_lowest_before
from tests.comparing import assert_same_rows
from tests.inboxes import EARLIEST, progress
from tests.made_up import epoch_to_datetime


def reference_closed_seconds(
    messages: list[tuple[int, int]], delay: int
) -> list[tuple]:
    """Return (epoch, close time, accepted message count) per closed window, given (arrival time, epoch) pairs."""
    open_counts, closed_windows = defaultdict(int), []
    for arrival_time, batch in groupby(sorted(messages), lambda message: message[0]):
        min_epoch = min(open_counts) if len(open_counts) == delay - 1 else None
        for _, epoch in batch:
            if min_epoch is None or epoch >= min_epoch:
                open_counts[epoch] += 1
        while len(open_counts) >= delay:
            closed_windows.append(
                (min(open_counts), arrival_time, open_counts.pop(min(open_counts)))
            )
    return closed_windows


@pytest.mark.parametrize("n", [1, 5, 20])
def test_nth_lowest_before_matches_sorted_reference(spark, n):
    rng = Random(n)
    rows = [
        (key, position, rng.randint(0, 60) - position // 9)
        for key in "ab"
        for position in rng.sample(range(-150, 150), 120)
    ]
    expected = []
    for key, position, value in rows:
        preceding_values = sorted(
            other[2] for other in rows if other[0] == key and other[1] < position
        )
        expected.append(
            (
                key,
                position,
                value,
                preceding_values[n - 1] if len(preceding_values) >= n else None,
            )
        )
    actual_df = nth_lowest_before(
        spark.createDataFrame(rows, ["key", "at", "value"]), ["key"], "at", "value", n
    )
    assert_same_rows(actual_df.collect(), expected)


def test_sort_count_does_not_grow_with_open_window_count(spark, capsys):
    df = spark.range(100).selectExpr("id % 3 AS key", "id AS epoch", "id % 7 AS value")

    def count_sorts(n: int) -> int:
        nth_lowest_before(df, ["key"], -col("epoch"), "value", n).explain()
        return capsys.readouterr().out.count("Sort [")

    assert count_sorts(5) == count_sorts(1)
