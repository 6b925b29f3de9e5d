"""Markov chain analysis of client page navigation.

Spark aggregates the request log into one Markov chain per server, with one row per pair of page types. Chain
size depends on the number of page types rather than on traffic volume, so each chain is solved in a single task.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, unix_micros, when

from foreshock.defaults import STEP_CAP
from foreshock.functions.numeric import safe_divide
from foreshock.functions.replies import NO_MATCH_MARKER, contains, is_error
from foreshock.operators.ordering import OverlappingBlocks
from foreshock.operators.requests import REQUEST_KEYS, deduplicate_requests

START_PAGE = "start"


def _get_transitions(log_df: DataFrame) -> DataFrame:
    """Return each request, with ``to_state`` and ``gap_ms`` set if the session's next step hit the same server."""
    blocks = OverlappingBlocks(
        deduplicate_requests(log_df, "series_id", "state", "ts"),
        ["session_id"],
        "seq",
        after=1,
    )
    has_transition = (blocks.ahead("seq") - 1 == col("seq")) & (
        blocks.ahead("series_id") == col("series_id")
    )
    return blocks.with_columns(
        to_state=when(has_transition, blocks.ahead("state")),
        gap_ms=when(
            has_transition, (unix_micros(blocks.ahead("ts")) - unix_micros("ts")) / 1000
        ),
    )


def transition_matrix(log_df: DataFrame) -> DataFrame:
    """Compute the count, probability and mean time gap of each page type transition, per server."""
    transitions = (
        _get_transitions(log_df)
        .where(col("to_state").isNotNull())
        .withColumnRenamed("state", "from_state")
    )
    counts = transitions.groupBy("series_id", "from_state", "to_state").agg(
        F.count("*").alias("moves"), avg("gap_ms").alias("avg_gap_ms")
    )
    probability = safe_divide(
        "moves", F.sum("moves").over(Window.partitionBy("series_id", "from_state"))
    )
    return counts.select(
        "series_id",
        "from_state",
        "to_state",
        "moves",
        probability.alias("probability"),
        "avg_gap_ms",
    )


def _build_markov_chains(log_df: DataFrame) -> DataFrame:
    """Count each server's ``requests`` per transition and add the transition probability as ``chance``.

    Requests with no transition are flagged ``stopped`` and use their own ``state`` as ``to_state``, because a null
    would make pandas cast the ids to floats.
    """
    is_terminal = col("to_state").isNull().alias("stopped")
    counts = (
        _get_transitions(log_df)
        .groupBy(
            "series_id",
            "state",
            is_terminal,
            coalesce("to_state", "state").alias("to_state"),
        )
        .agg(
            F.count("*").alias("requests"), count_if(col("seq") == 1).alias("openings")
        )
    )
    probability = safe_divide(
        "requests", F.sum("requests").over(Window.partitionBy("series_id", "state"))
    )
    # Repartition explicitly: Spark would coalesce this small result into one task, but each chain costs a Python call.
    repartitioned_df = counts.repartition(
        log_df.sparkSession.sparkContext.defaultParallelism, "series_id"
    )
    return repartitioned_df.withColumn(
        "chance", when(col("stopped"), 0.0).otherwise(probability)
    )


def state_mix_by_step(log_df: DataFrame, num_steps: int = STEP_CAP) -> DataFrame:
    """Compute the probability of each page type at each of a new session's first ``num_steps`` steps."""

    def propagate_probabilities(key: tuple, chain: pd.DataFrame) -> pd.DataFrame:
        chain = chain.sort_values(["state", "to_state", "stopped"])
        states, source_index = np.unique(chain["state"], return_inverse=True)
        target_index = np.searchsorted(states, chain["to_state"])
        transition_probs = chain["chance"].to_numpy()
        probs = np.zeros((num_steps, len(states)))
        probs[0] = np.bincount(source_index, chain["openings"]) / max(
            chain["openings"].sum(), 1
        )
        for step in range(1, num_steps):
            probs[step] = np.bincount(
                target_index,
                probs[step - 1][source_index] * transition_probs,
                len(states),
            )
        step_index, state_index = np.nonzero(probs)
        return pd.DataFrame(
            {
                "series_id": key[0],
                "step": step_index + 1,
                "state": states[state_index],
                "probability": probs[probs > 0],
            }
        )

    schema = "series_id string, step int, state bigint, probability double"
    return (
        _build_markov_chains(log_df)
        .groupBy("series_id")
        .applyInPandas(propagate_probabilities, schema)
    )


def expected_requests_left(log_df: DataFrame) -> DataFrame:
    """Compute a session's expected number of remaining requests from each page type, including the current one.

    Uses state elimination: states are removed one at a time, least connected first, and their outgoing transitions
    are redistributed to their predecessors. This is exact, builds no matrix, and its runtime is independent of
    session length. Every logged session ends, so every state has a nonzero exit probability.
    """

    def solve_chain(key: tuple, chain: pd.DataFrame) -> pd.DataFrame:
        totals = (
            chain.assign(stops=chain["requests"] * chain["stopped"])
            .groupby("state")[["requests", "stops"]]
            .sum()
        )
        visits = totals["requests"].to_dict()
        stops = totals["stops"].to_dict()
        transitions = {state: Counter() for state in visits}
        predecessors = {state: set() for state in visits}
        for row in chain[chain["state"] != chain["to_state"]].itertuples():
            transitions[row.state][row.to_state] = row.requests
            predecessors[row.to_state].add(row.state)

        elimination_order = sorted(
            visits, key=lambda state: len(transitions[state]) * len(predecessors[state])
        )
        exit_weights = {}
        for state in elimination_order:
            exit_weights[state] = stops[state] + transitions[state].total()
            for source in [
                source for source in predecessors[state] if source not in exit_weights
            ]:
                factor = transitions[source].pop(state) / exit_weights[state]
                visits[source] += factor * visits[state]
                stops[source] += factor * stops[state]
                for target in transitions[state].keys() - {source}:
                    transitions[source][target] += factor * transitions[state][target]
                    predecessors[target].add(source)

        expected = {}
        for state in reversed(elimination_order):
            downstream_requests = sum(
                count * expected[target] for target, count in transitions[state].items()
            )
            expected[state] = max(
                (visits[state] + downstream_requests) / exit_weights[state], 1.0
            )
        return totals.assign(
            series_id=key[0], expected_requests=pd.Series(expected)
        ).reset_index()

    schema = "series_id string, state bigint, requests bigint, stops bigint, expected_requests double"
    return (
        _build_markov_chains(log_df)
        .groupBy("series_id")
        .applyInPandas(solve_chain, schema)
    )


def recovery_steps(log_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Check whether clients returned to the start page after an error, or the previous page after an empty search."""
    cause = (
        when(is_error(), "error")
        .when(contains(NO_MATCH_MARKER), "no_match")
        .alias("cause")
    )
    blocks = OverlappingBlocks(
        deduplicate_requests(log_df, "state", cause),
        ["session_id"],
        "seq",
        before=1,
        after=1,
    )
    failures = blocks.with_columns(
        last_state=when(blocks.back("seq") + 1 == col("seq"), blocks.back("state")),
        next_state=when(blocks.ahead("seq") - 1 == col("seq"), blocks.ahead("state")),
    ).where(col("cause").isNotNull())
    start_state = (
        pages.where(col("state_name") == START_PAGE).agg(F.min("state")).scalar()
    )
    expected_state = when(col("cause") == "error", start_state).otherwise(
        col("last_state")
    )
    matches_expected = (col("expected_state") == col("next_state")).alias("followed")
    return failures.withColumn("expected_state", expected_state).select(
        *REQUEST_KEYS,
        "state",
        "cause",
        "expected_state",
        "next_state",
        matches_expected,
    )
