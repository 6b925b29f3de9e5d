"""Evaluate alarms against the violations that follow them.

The *hit* of record ``r`` is the first violating record in ``r..r + lookahead``. An alarm with a hit is a
true positive. One without is a false positive, or pending while its look-ahead window extends past the last record.
A record with a hit but no alarm is a false negative, unless a later alarm is confirmed before the record's
look-ahead window ends. Every other record is a true negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, when

from foreshock.defaults import LOOKAHEAD
from foreshock.functions.detection import quality_metrics
from foreshock.functions.numeric import is_true, coalesce_zero, safe_divide
from foreshock.operators.ordering import OverlappingBlocks, running_sorted, total, up_to

LABEL_COUNTS = ["tp", "fp", "tn", "fn"]
CONFUSION_SUMS = [*LABEL_COUNTS, "lead_sum"]


def next_violation(blocks: OverlappingBlocks, position_col: str = "r") -> Column:
    """Return the position of the first violation at or after each row, within its block and overlap."""
    return F.min(when(col("violation"), col(position_col))).over(
        up_to(blocks.window(reverse=True))
    )


def label_records(
    flagged: DataFrame, keys: Sequence[str], lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Label records that have ``r``, ``n``, ``alarm`` and ``violation``.

    Adds ``label``, ``at_risk`` for records with a hit and, for true positives, ``gap`` to the hit and
    ``lead_time`` (``lookahead - gap``). All are computed in one backward pass.
    """
    r = col("r")
    alarm = col("alarm")
    at_risk = col("at_risk")
    blocks = OverlappingBlocks(flagged, keys, after=lookahead)
    with_hit = blocks.rows.withColumn("_hit", next_violation(blocks))
    confirmed_at = F.min(when(alarm, col("_hit"))).over(
        up_to(blocks.window(reverse=True))
    )
    trimmed = blocks.trim(with_hit.withColumn("_confirmed_at", confirmed_at))
    label = (
        when(alarm & at_risk, "TP")
        .when(alarm & (r + lookahead > col("n")), "PENDING")
        .when(alarm, "FP")
        .when(at_risk & ~is_true(col("_confirmed_at") < r + lookahead), "FN")
        .otherwise("TN")
    )
    gap = when(alarm & at_risk, col("_hit") - r).cast("int")
    labelled = trimmed.withColumn("at_risk", is_true(col("_hit") <= r + lookahead))
    labelled = labelled.withColumns(
        {"label": label, "gap": gap, "lead_time": lookahead - gap}
    )
    return labelled.drop("_hit", "_confirmed_at")


def label_by_time(
    flagged: DataFrame, keys: Sequence[str], horizon_s: int = LOOKAHEAD
) -> DataFrame:
    """Add ``gap_s`` and ``label`` using a horizon in seconds. Later alarms do not suppress false negatives.

    The records need ``epoch``, ``alarm``, ``violation`` and the ``last_epoch`` of their key.
    """
    blocks = OverlappingBlocks(flagged, keys, "epoch", after=horizon_s)
    gap_s = col("_hit") - col("epoch")
    label = (
        when(gap_s <= horizon_s, when(col("alarm"), "TP").otherwise("FN"))
        .when(col("last_epoch") - col("epoch") < horizon_s, "PENDING")
        .when(col("alarm"), "FP")
        .otherwise("TN")
    )
    with_hit = blocks.with_columns(_hit=next_violation(blocks, "epoch"))
    return with_hit.withColumns(
        {"gap_s": when(gap_s <= horizon_s, gap_s).cast("int"), "label": label}
    ).drop("_hit")


def is_judged(lookahead: int = LOOKAHEAD) -> Column:
    """Return whether a record's look-ahead window is complete, which makes its label final."""
    return col("r") <= col("n") - lookahead


def confusion_aggregates(is_final: Column) -> list[Column]:
    """Return aggregates for the confusion matrix counts and total lead time of the records where ``is_final`` is true."""
    counts = [
        count_if(is_final & (col("label") == name.upper())).alias(name)
        for name in LABEL_COUNTS
    ]
    return [
        *counts,
        coalesce_zero(F.sum(when(is_final, col("lead_time")))).alias("lead_sum"),
    ]


def confusion_stats(
    labelled: DataFrame, keys: Sequence[str], lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Compute the confusion matrix and quality metrics per key, excluding the last ``lookahead`` records."""
    is_final = is_judged(lookahead)
    totals = labelled.groupBy(*keys).agg(
        count_if(is_final).alias("judged"), *confusion_aggregates(is_final)
    )
    metrics = quality_metrics("avg_lead", "accuracy", "precision", "recall", "f1")
    return totals.select(*keys, "judged", *LABEL_COUNTS, *metrics)


def verdicts(labelled: DataFrame, lookahead: int = LOOKAHEAD) -> DataFrame:
    """Summarize violations, at-risk records and alarm quality for each series with at least one final label."""
    is_final = is_judged(lookahead)
    totals = (
        labelled.filter(is_final)
        .groupBy("series_id")
        .agg(
            F.max("n").alias("records"),
            count_if("violation").alias("violating"),
            count_if("at_risk").alias("at_risk"),
            *confusion_aggregates(is_final),
        )
    )
    return totals.select("*", *quality_metrics("avg_lead", "accuracy")).drop("lead_sum")


def lead_time_distribution(
    labelled: DataFrame, lookahead: int = LOOKAHEAD
) -> DataFrame:
    """Count each model's true positives by the number of records between alarm and violation."""
    true_positives = labelled.filter(is_judged(lookahead) & col("gap").isNotNull())
    counts = true_positives.groupBy("model", "gap", "lead_time").agg(
        count("*").alias("alarms")
    )
    by_gap_desc = Window.partitionBy("model").orderBy(desc("gap"))
    total_alarms = F.sum("alarms").over(up_to(by_gap_desc, Window.unboundedFollowing))
    return counts.withColumn(
        "share_at_least", F.sum("alarms").over(up_to(by_gap_desc)) / total_alarms
    )


def compute_ranking_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact AUC and average precision of ``score`` against the ``positive`` label, per key.

    Both are derived from cumulative counts over the distinct scores, which avoids pairwise comparison of records.
    """
    score_counts = scored.groupBy(*keys, "score").agg(
        count_if("positive").alias("hits"), count_if(~col("positive")).alias("others")
    )
    with_sort_key = score_counts.withColumn("rank", -col("score"))
    ranked = running_sorted(
        with_sort_key,
        keys,
        ["rank"],
        hits_so_far=total("hits"),
        others_so_far=total("others"),
    )
    positives = col("hits").cast("double")
    negatives = col("others").cast("double")
    concordant_pairs = F.sum(negatives * (col("hits_so_far") - positives / 2))
    precision = safe_divide("hits_so_far", col("hits_so_far") + col("others_so_far"))
    return ranked.groupBy(*keys).agg(
        F.sum("hits").alias("positives"),
        F.sum("others").alias("negatives"),
        safe_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias("auc"),
        safe_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )
