"""Logistic regression that predicts the risk of an upcoming SLA violation from recent load trends.

One model is trained for the whole fleet, since a single server has few violations to learn from. The features
compare a server's load with its own history, so servers with different baselines can be pooled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, least, lit, rint, when

from foreshock.defaults import LOOKAHEAD, VIOLATION_LIMIT_MS
from foreshock.functions.detection import is_sla_violation
from foreshock.functions.numeric import clip, is_true, coalesce_zero
from foreshock.operators.ordering import OverlappingBlocks, running, tally, total, up_to
from foreshock.sources.folders import JsonDocument

# Window sizes, in records, of the short, medium and long moving averages.
SHORT, MIDDLE, LONG = 4, 16, 40

FEATURES = {
    "load": "cpu",
    "above_usual": "least(greatest(cpu_short - cpu_usual, -10), 25)",
    "lately_above_usual": "least(greatest(cpu_middle - cpu_usual, -10), 15)",
    "rise": "greatest(cpu_short - cpu_long, 0)",
    "relief": "greatest(cpu_middle - cpu - 10, 0)",
    "memory_rise": "mem - mem_long",
}

REGULARIZATION = 0.01

# Partial gradients are summed in nondeterministic order. Rounding the weights makes fits reproducible.
WEIGHT_DECIMALS = 6


def examples(
    records: DataFrame, lookahead: int = LOOKAHEAD, limit_ms: int = VIOLATION_LIMIT_MS
) -> DataFrame:
    """Build one example per feed record: ``features`` from the load so far and the label ``violation_ahead``."""
    tenths = [
        rint(clip(name, 0.0, 100.0) * 10).cast("bigint").alias(f"{name}_tenths")
        for name in ("cpu", "mem")
    ]
    rows = records.select(
        "series_id",
        "line_id",
        *tenths,
        is_sla_violation("violations", "mean", limit_ms).alias("violation"),
    )
    sums = {f"{name}_sum": total(f"{name}_tenths") for name in ("cpu", "mem")}
    numbered = running(
        rows, ["series_id"], "line_id", r=tally(), n=tally().overall(), **sums
    )
    blocks = OverlappingBlocks(numbered, ["series_id"], before=LONG, after=lookahead)

    def moving_average(name: str, window_size: int) -> Column:
        return (
            (
                col(f"{name}_sum")
                - coalesce_zero(blocks.back(f"{name}_sum", window_size))
            )
            / least("r", lit(window_size))
            / 10
        )

    next_violation = F.min(when(col("violation"), col("r"))).over(
        up_to(blocks.window(reverse=True), -1)
    )
    averaged = blocks.with_columns(
        cpu=col("cpu_tenths") / 10,
        mem=col("mem_tenths") / 10,
        cpu_usual=col("cpu_sum") / col("r") / 10,
        cpu_short=moving_average("cpu", SHORT),
        cpu_middle=moving_average("cpu", MIDDLE),
        cpu_long=moving_average("cpu", LONG),
        mem_long=moving_average("mem", LONG),
        violation_ahead=is_true(next_violation <= col("r") + lookahead),
    )
    features = array(*map(expr, FEATURES.values())).alias("features")
    return averaged.select("series_id", "r", "n", "violation_ahead", features)


@dataclass(frozen=True)
class RiskModel:
    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, training: DataFrame) -> RiskModel:
        """Fit on the output of :func:`examples`. With fewer than two classes, the model always predicts 0.5."""
        if len(training.select("violation_ahead").distinct().collect()) < 2:
            return cls(0.0, (0.0,) * len(FEATURES))
        vectors = training.select(
            array_to_vector(col("features")).alias("features"),
            col("violation_ahead").cast("double").alias("label"),
        )
        fitted = LogisticRegression(regParam=REGULARIZATION, maxIter=30, tol=1e-5).fit(
            vectors
        )
        weights = tuple(
            round(float(weight), WEIGHT_DECIMALS)
            for weight in fitted.coefficients.toArray()
        )
        return cls(round(fitted.intercept, WEIGHT_DECIMALS), weights)

    def risk(self) -> Column:
        """Return the probability of an upcoming violation, computed from the ``features`` column."""
        terms = (
            col("features")[index] * weight for index, weight in enumerate(self.weights)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        JsonDocument(spark, path).save(
            {"intercept": self.intercept, **dict(zip(FEATURES, self.weights))}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        saved = JsonDocument(spark, path).load()
        return cls(saved["intercept"], tuple(saved[name] for name in FEATURES))
