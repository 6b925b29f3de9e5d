"""Significance testing between detectors, using a paired block bootstrap of the F1 difference.

Labels are autocorrelated, since one violation affects the 50 records before it, so whole blocks of records are
resampled. Each resample weights each block by a Poisson(1) draw (Chamandy et al., 2012), which unlike sampling with
replacement is independent of the other blocks. The draw is derived from a hash of the block and the resample, so it is
the same for all candidates, is reproducible across runs, and lets a long series be resampled in parallel tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    get,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foreshock.defaults import LOOKAHEAD
from foreshock.functions.numeric import truncating_div
from foreshock.operators.labels import is_judged
from foreshock.sources.workspace import materialize

BLOCK_RECORDS = 100
RESAMPLES = 1000
CONFIDENCE_LEVEL = 0.95

# Number of consecutive blocks of a series resampled by one task, which shuffles one aggregated row per resample.
BLOCKS_PER_TASK = 1024

# The Poisson(1) CDF scaled by 2^53, truncated where it is effectively 1 in double precision.
UNIFORM_BITS = 53
POISSON_BOUNDS = [
    round(cdf * 2**UNIFORM_BITS)
    for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(17))
]


def poisson_weight(seed: int, *keys: str) -> Column:
    """Return a deterministic Poisson(1) draw that depends only on ``seed`` and the ``keys`` columns."""
    uniform = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - UNIFORM_BITS)
    return sum(((uniform >= bound).cast("int") for bound in POISSON_BOUNDS), lit(0))


def f1_intervals(
    labelled: DataFrame,
    lookahead: int = LOOKAHEAD,
    block_records: int = BLOCK_RECORDS,
    resamples: int = RESAMPLES,
    seed: int = 0,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute both F1 scores and a confidence interval for ``f1_b - f1_a`` per series and candidate pair.

    ``labelled`` has every record of a series, ``r`` of ``n``, with its ``label`` for each ``model`` and ``version``.
    ``better`` names a candidate only if the interval ``low`` to ``high`` excludes 0. F1 is 0 without a true positive.
    """
    if min(block_records, resamples) < 1 or not 0 < confidence < 1:
        raise ValueError(
            "block_records and resamples must be 1 or more, and level between 0 and 1"
        )
    blocks = materialize(
        _count_by_block(labelled.filter(is_judged(lookahead)), block_records)
    )
    candidate_indices = range(max(blocks.agg(F.max(size("counts"))).first()[0] or 0, 2))

    def compute_f1_scores(weight: Column) -> Column:
        def weighted_sum(name: str, index: int) -> Column:
            return F.sum(weight * get("counts", index)[name])

        return array(
            *[
                _f1(weighted_sum("tp", index), weighted_sum("errors", index))
                for index in candidate_indices
            ]
        )

    observed = blocks.groupBy("series_id").agg(
        F.sum("records").alias("judged"),
        count("*").alias("blocks"),
        compute_f1_scores(lit(1)).alias("f1"),
    )
    num_partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = blocks.repartition(
        num_partitions, "series_id", truncating_div("block", BLOCKS_PER_TASK)
    )
    replicated = repartitioned.withColumn(
        "resample", explode(sequence(lit(1), lit(resamples)))
    )
    weighted = replicated.withColumn(
        "weight", poisson_weight(seed, "series_id", "block", "resample")
    )
    resampled = weighted.groupBy("series_id", "resample").agg(
        compute_f1_scores(col("weight")).alias("f1")
    )
    bootstrap_scores = resampled.groupBy("series_id").agg(
        collect_list("f1").alias("resampled")
    )

    series = observed.join(bootstrap_scores, "series_id").join(
        blocks.filter("block = 0"), "series_id"
    )
    pairs_sql = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(candidate_indices, 2)
    )
    pairs = series.selectExpr("*", f"inline(array({pairs_sql}))").filter(
        "b < size(counts)"
    )
    tail_rank = _tail(resamples, confidence)
    intervals = pairs.withColumn(
        "spread", expr("sort_array(transform(resampled, f -> f[b] - f[a]))")
    ).selectExpr(
        "series_id",
        *[
            f"counts[{side}].{name} AS {name}_{side}"
            for side in "ab"
            for name in ("model", "version")
        ],
        "judged",
        "blocks",
        "f1[a] AS f1_a",
        "f1[b] AS f1_b",
        "f1[b] - f1[a] AS difference",
        f"element_at(spread, {tail_rank}) AS low",
        f"element_at(spread, {-tail_rank}) AS high",
    )
    return intervals.withColumn("better", _pick_winner())


def count_hits_and_errors(
    labelled: DataFrame, keys: Sequence[str], lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Count true positives (``tp``) and ``errors`` (FP + FN) per key, over the records with final labels."""
    return labelled.filter(is_judged(lookahead)).groupBy(*keys).agg(*_outcomes())


def fleet_intervals(
    counts: DataFrame,
    resamples: int = RESAMPLES,
    seed: int = 0,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute each candidate pair's F1 over all series that ran both, and a confidence interval for ``f1_b - f1_a``.

    ``counts`` is the output of :func:`count_hits_and_errors` by series and ``candidate``, for a few candidates. Whole
    series are resampled, so one busy server cannot dominate the result, and three series or fewer are inconclusive at
    the default confidence level. ``won_a`` and ``won_b`` count the series on which each has the higher F1.
    """
    if resamples < 1 or not 0 < confidence < 1:
        raise ValueError("resamples must be 1 or more, and level between 0 and 1")
    pair_keys = ["candidate_a", "candidate_b"]
    sorted_counts = sort_array(collect_list(struct("candidate", "tp", "errors"))).alias(
        "counts"
    )
    exploded = (
        counts.groupBy("series_id")
        .agg(sorted_counts)
        .selectExpr("*", "posexplode(counts) AS (place, a)")
    )
    paired = exploded.selectExpr(
        "series_id", "a", "explode(slice(counts, place + 2, size(counts))) AS b"
    )
    pairs = materialize(
        paired.selectExpr(
            "*", *[f"{side}.candidate AS candidate_{side}" for side in "ab"]
        )
    )

    def pooled_f1(side: str, weight: Column) -> Column:
        return _f1(
            F.sum(weight * col(f"{side}.tp")), F.sum(weight * col(f"{side}.errors"))
        )

    f1_a, f1_b = (_f1(col(f"{side}.tp"), col(f"{side}.errors")) for side in "ab")
    observed = pairs.groupBy(*pair_keys).agg(
        count("*").alias("series"),
        count_if(f1_a > f1_b).alias("won_a"),
        count_if(f1_b > f1_a).alias("won_b"),
        *[pooled_f1(side, lit(1)).alias(f"f1_{side}") for side in "ab"],
    )
    repartitioned = pairs.repartition(
        int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "series_id"
    )
    replicated = repartitioned.withColumn(
        "resample", explode(sequence(lit(1), lit(resamples)))
    )
    weighted = replicated.withColumn(
        "weight", poisson_weight(seed, "series_id", "resample")
    )
    gain = (pooled_f1("b", col("weight")) - pooled_f1("a", col("weight"))).alias("gain")
    sorted_gains = sort_array(collect_list("gain"))
    tail_rank = _tail(resamples, confidence)
    bound_cols = [
        element_at(sorted_gains, index).alias(name)
        for name, index in (("low", tail_rank), ("high", -tail_rank))
    ]
    bounds = (
        weighted.groupBy(*pair_keys, "resample")
        .agg(gain)
        .groupBy(*pair_keys)
        .agg(*bound_cols)
    )
    return (
        observed.withColumn("difference", expr("f1_b - f1_a"))
        .join(bounds, pair_keys)
        .withColumn("better", _pick_winner())
    )


def _f1(tp: Column, errors: Column) -> Column:
    return when(tp > 0, 2 * tp / (2 * tp + errors)).otherwise(0.0)


def _tail(resamples: int, confidence: float) -> int:
    """Return the rank, from either end, of the resample that bounds the confidence interval."""
    return max(round(resamples * (1 - confidence) / 2), 1)


def _pick_winner() -> Column:
    return when(col("low") > 0, "b").when(col("high") < 0, "a").otherwise("undecided")


def _outcomes() -> list[Column]:
    return [
        expr("count_if(label = 'TP') AS tp"),
        expr("count_if(label IN ('FP', 'FN')) AS errors"),
    ]


def _count_by_block(labelled: DataFrame, block_records: int) -> DataFrame:
    """Aggregate to one row per series and ``block``, with the candidates' ``counts`` sorted by model and version."""
    block = truncating_div(col("r") - 1, block_records).alias("block")
    record_count = count("*").alias("records")
    by_candidate = labelled.groupBy("series_id", block, "model", "version").agg(
        record_count, *_outcomes()
    )
    counts = sort_array(collect_list(struct("model", "version", "tp", "errors"))).alias(
        "counts"
    )
    return by_candidate.groupBy("series_id", "block").agg(
        F.max("records").alias("records"), counts
    )
