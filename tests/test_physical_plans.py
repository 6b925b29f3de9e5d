"""Tests for Spark physical plans: column pruning, predicate pushdown, scan counts and join strategies."""

from __future__ import annotations

import re

import pytest

from foreshock.plans.catalogue import QUERIES


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def get_executed_plan(name: str) -> str:
        result_df = QUERIES[name](spark, odd_dir)
        result_df.collect()
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def extract_final_plan(plan: str) -> str:
    return plan.split("== Initial Plan ==")[0]


def test_session_durations_prunes_html_column(plan_of):
    assert all(
        "html" not in schema
        for schema in re.findall(r"ReadSchema: .*", plan_of("session_durations"))
    )


def test_html_column_is_not_shuffled(plan_of):
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of("recovery_steps"))
    assert shuffle_inputs and all("html" not in columns for columns in shuffle_inputs)


def test_phase_filter_is_pushed_down(plan_of):
    filters = re.findall(r"PushedFilters: .*", plan_of("score_novelty"))
    assert filters and all("EqualTo(phase" in pushed for pushed in filters)


@pytest.mark.parametrize(
    "name", ["label_outcomes", "tune_threshold", "horizon_error", "latency_percentiles"]
)
def test_input_is_scanned_once(plan_of, name):
    assert extract_final_plan(plan_of(name)).count("Scan parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "inject_cpu_ramp",
        "injection_detection",
        "load_lead_correlation",
        "compare_models",
    ],
)
def test_range_and_threshold_queries_avoid_cartesian_and_nested_loop_joins(
    plan_of, name
):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))
