"""Tests for the context tree, using an in-memory trie of all contexts as the reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from foreshock.functions.encoding import ScalarEncoder
from foreshock.jobs import live
from foreshock.models.context_tree import ContextTree
from foreshock.sources.tables import SCHEMAS
from foreshock.streaming.sensors import ContextAlarmJob
from tests.comparing import assert_same_rows
from tests.inboxes import Inbox

# One bucket per integer load value.
DIGIT_ENCODER = ScalarEncoder(0, 9, active_bits=1, width=10)


def readings(spark, **loads: list[int]):
    pairs = [(series, load) for series in loads for load in loads[series]]
    rows = [
        (n, series, "test", 1, False, n, float(load), 0.0)
        for n, (series, load) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, SCHEMAS["sensor_rows"])


def trie(loads: list[int], max_order: int, min_support: int) -> dict[tuple, Counter]:
    successors = defaultdict(Counter)
    for i, load in enumerate(loads):
        for order in range(min(max_order, i) + 1):
            successors[tuple(reversed(loads[i - order : i]))][load] += 1
    return {
        context: counts
        for context, counts in successors.items()
        if counts.total() >= min_support or not context
    }


def rank_by_count(counts: Counter) -> list[tuple[int, int]]:
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def walk(successors: dict[tuple, Counter], loads: list[int]) -> tuple:
    matches = [
        context
        for order in range(len(loads) + 1)
        if (context := tuple(loads[::-1][:order])) in successors
    ]
    if not matches:
        return 0, 0, None, None
    counts = successors[matches[-1]]
    bucket, count = rank_by_count(counts)[0]
    return len(matches[-1]), counts.total(), bucket, count / counts.total()


@pytest.mark.parametrize(
    ("session", "max_order", "min_support"),
    [("spark", 0, 5), ("spark", 30, 2), ("without_broadcasts", 4, 5)],
)
def test_saved_tree_nodes_and_forecasts_match_reference_trie(
    request, tmp_path, session, max_order, min_support
):
    def generate_loads(length: int) -> dict[str, list[int]]:
        regular = [i % 7 if rng.random() < 0.97 else 9 for i in range(length)]
        return {"regular": regular, "noise": rng.choices(range(3), k=length)}

    spark = request.getfixturevalue(session)
    rng = Random(max_order)
    train = generate_loads(300) | {"short": [4, 2]}
    test = generate_loads(90) | {"short": [4], "untrained": [1, 1]}
    ContextTree.fit(
        readings(spark, **train), max_order, min_support, DIGIT_ENCODER
    ).save(str(tmp_path))
    tree = ContextTree.load(spark, str(tmp_path))

    tries = {
        series: trie(train.get(series, []), max_order, min_support) for series in test
    }
    nodes = [
        (name, context, counts.total(), rank_by_count(counts))
        for name in tries
        for context, counts in tries[name].items()
    ]
    assert_same_rows(tree.nodes.collect(), nodes)
    expected = [
        (name, *walk(tries[name], test[name][: end + 1]))
        for name in test
        for end in range(len(test[name]))
    ]
    assert_same_rows(
        tree.forecast(readings(spark, **test)).collect(),
        [(n, *row) for n, row in enumerate(expected)],
    )
    assert max(row[1] for row in expected) == max_order


def test_higher_order_tree_predicts_periodic_peaks_that_order_two_misses(default_spark):
    loads = [1, 1, 1, 1, 1, 8] * 12
    df = readings(default_spark, web=loads)
    correct = {}
    for order in (2, 5):
        forecasts = sorted(
            ContextTree.fit(df, order, encoder=DIGIT_ENCODER).forecast(df).collect()
        )
        correct[order] = Counter(
            load
            for row, load in zip(forecasts, loads[1:])
            if row.forecast_bucket == load
        )
    assert correct == {2: {1: 59}, 5: {1: 59, 8: 12}}


def test_level_probabilities_for_a_context_sum_to_one(without_broadcasts):
    spark = without_broadcasts
    loads = Random(1).choices(range(3), k=200)
    tree = ContextTree.fit(readings(spark, web=loads), 2, encoder=DIGIT_ENCODER)
    test_loads = [load for level in range(10) for load in (0, 1, level)]
    probs = [
        row.chances
        for row in tree.chances(readings(spark, web=test_loads)).collect()
        if row[0] % 3 == 2
    ]
    assert (
        list(map(sum, zip(*probs))) == pytest.approx([1, 1, 1])
        and min(map(min, probs)) > 0
    )


def test_selects_full_order_for_periodic_series_and_order_zero_for_noise(default_spark):
    def generate_readings(seed: int):
        return readings(
            default_spark,
            rhythm=[1, 1, 1, 8] * 50,
            noise=Random(seed).choices(range(4), k=400),
        )

    tree = ContextTree.fit(generate_readings(1), 3, encoder=DIGIT_ENCODER)
    selected_df = (
        tree.losses_by_order(generate_readings(2))
        .filter("chosen")
        .select("series_id", "max_order")
    )
    assert dict(selected_df.collect()) == {"rhythm": 3, "noise": 0}
    # Every level and pair of levels is common in the training data; only the missing peak is anomalous.
    scores = tree.score(
        readings(default_spark, rhythm=[1, 1, 1, 8, 1, 1, 1, 1])
    ).collect()
    assert [row.reading_id for row in scores if row.surprise_bits > 5] == [7]


def test_streaming_context_persists_across_batches_crash_and_model_update(
    default_spark, tmp_path, job_dir, crash
):
    spark = default_spark
    inbox = Inbox(tmp_path / "readings", "sensor_rows")
    model_dir = f"{tmp_path}/model"
    ContextTree.fit(
        readings(spark, web=[1, 1, 1, 8] * 50), 3, encoder=DIGIT_ENCODER
    ).save(model_dir)
    input_rows = readings(spark, web=[1, 1, 1, 8, 1, 1, 1, 1]).collect()
    inbox.put(*input_rows[:7])
    with crash.before_writing(f"{job_dir}/alarms"):
        live.alarm_on_context(spark, inbox.path, model_dir, job_dir, 5)
    ContextTree(ContextTree.load(spark, model_dir).nodes.limit(0)).save(model_dir)
    inbox.put(*input_rows[7:])
    live.alarm_on_context(spark, inbox.path, model_dir, job_dir, 5)
    assert ContextAlarmJob(spark, job_dir, model_dir).read().drop(
        "surprise_bits"
    ).collect() == [(7, "web", 8, 7, 3)]


def test_empty_training_data_and_missing_saved_model(default_spark, tmp_path):
    tree = ContextTree.fit(readings(default_spark))
    assert tree.forecast(readings(default_spark, web=[3])).collect() == [
        (0, "web", 0, 0, None, None)
    ]
    assert tree.losses_by_order(readings(default_spark, web=[3])).collect() == []
    with pytest.raises(FileNotFoundError):
        ContextTree.load(default_spark, str(tmp_path))
