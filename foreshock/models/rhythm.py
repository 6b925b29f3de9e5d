"""Per-series linear autoregressive model of CPU load, with one set of weights per forecast step.

Spark aggregates the normal equations over all readings of a series, using integer tenths of a percent so that the
sums do not depend on partitioning. Only these small per-series aggregates are passed to NumPy to be solved.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    percentile_approx,
    posexplode,
    when,
)

from foreshock.defaults import FORECAST_STEPS, STEPS
from foreshock.functions.numeric import clip, is_finite
from foreshock.operators.joins import count_rows_per_key, lookup
from foreshock.operators.ordering import OverlappingBlocks, number_records
from foreshock.operators.readings import RECORDING_KEYS

LAGS = 16
TENTHS = 10

LAG_COLUMNS = [f"back_{lag}" for lag in range(1, LAGS + 1)]

# Intercept term, current load, and each lag's difference from the current load (0 before the start of the recording).
FEATURES = ["100D", "cpu", *[f"coalesce({name} - cpu, 0D)" for name in LAG_COLUMNS]]

# Shrinks the weights toward zero, so a series with few readings falls back to a "no change" forecast.
RIDGE_PENALTY = 1000.0

# The model only applies within this many standard deviations of the training mean, plus one percentage point.
IN_RANGE_STDDEVS = 2.0

MODEL_SCHEMA = "series_id string, mean_cpu double, low double, high double, weights array<array<double>>"


def _with_lags_and_leads(readings: DataFrame) -> DataFrame:
    """Return the finite readings, clipped to 0..100, with ``LAGS`` lag columns and ``FORECAST_STEPS`` lead columns."""
    loads = readings.where(is_finite("cpu")).select(
        "reading_id", *RECORDING_KEYS, clip("cpu", 0.0, 100.0).alias("cpu")
    )
    blocks = OverlappingBlocks(
        number_records(loads, RECORDING_KEYS, "reading_id"),
        RECORDING_KEYS,
        before=LAGS,
        after=FORECAST_STEPS,
    )
    return blocks.with_columns(
        **{
            name: blocks.back("cpu", lag)
            for lag, name in enumerate(LAG_COLUMNS, start=1)
        },
        **{f"ahead_{step}": blocks.ahead("cpu", step) for step in STEPS},
    )


def fit(readings: DataFrame) -> DataFrame:
    """Fit a ridge regression for each series that has a finite reading, returning one ``MODEL_SCHEMA`` row each."""
    terms = [*FEATURES, *[f"ahead_{step} - cpu" for step in STEPS]]
    term_columns = [f"term_{index}" for index in range(len(terms))]
    rows = _with_lags_and_leads(readings).selectExpr(
        "series_id",
        *[
            f"CAST(rint(({term}) * {TENTHS}) AS BIGINT) AS {name}"
            for term, name in zip(terms, term_columns)
        ],
    )
    equations = rows.select(
        "*",
        posexplode(array(*term_columns[: len(FEATURES)])).alias("equation", "factor"),
    )
    load = col(term_columns[1])
    is_complete = f"{term_columns[-1]} IS NOT NULL"
    sums = [f"sum(IF({is_complete}, factor * {name}, 0))" for name in term_columns]
    normal_equations = equations.groupBy("series_id", "equation").agg(
        expr(f"array({', '.join(sums)})").alias("sums"),
        count("*").alias("readings"),
        F.sum(load).alias("load_sum"),
        F.sum(load * load).alias("load_squares"),
    )

    def solve_ridge(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(pdf.sort_values("equation")["sums"].tolist()).astype(float)
        num_features, stats = len(matrix), pdf.iloc[0]
        weights = np.linalg.lstsq(
            matrix[:, :num_features] + RIDGE_PENALTY * np.eye(num_features),
            matrix[:, num_features:],
            rcond=None,
        )[0]
        mean = stats["load_sum"] / stats["readings"] / TENTHS
        variance = max(
            stats["load_squares"] / stats["readings"] / TENTHS**2 - mean**2, 0.0
        )
        margin = IN_RANGE_STDDEVS * variance**0.5 + 1
        return pd.DataFrame(
            [(key[0], mean, mean - margin, mean + margin, weights.T.tolist())]
        )

    return normal_equations.groupBy("series_id").applyInPandas(
        solve_ridge, MODEL_SCHEMA
    )


def forecast(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``forecast`` for each reading and step, with the ``actual`` load where available.

    The model does not extrapolate to loads outside the training range, such as those during a leak. For these, the
    forecast is the current load, and they are clipped to the range when used as lags in later forecasts.
    """
    rows = lookup(
        _with_lags_and_leads(readings),
        model,
        ["series_id"],
        ["reading_id"],
        count_rows_per_key(readings, "series_id"),
        "inner",
    )
    rows = rows.withColumns(
        {
            name: expr(f"least(greatest(coalesce({name}, cpu), low), high)")
            for name in LAG_COLUMNS
        }
    )
    steps = rows.select("*", posexplode("weights").alias("index", "weight"))
    change = expr(
        " + ".join(
            f"weight[{index}] * {feature}" for index, feature in enumerate(FEATURES)
        )
    )
    is_in_range = col("cpu").between(col("low"), col("high"))
    return steps.withColumn(
        "guess", col("cpu") + when(is_in_range, change).otherwise(0.0)
    ).select(
        "reading_id",
        (col("index") + 1).alias("step"),
        get(array(*[f"ahead_{step}" for step in STEPS]), "index").alias("actual"),
        clip("guess", 0.0, 100.0).alias("forecast"),
        "cpu",
        "mean_cpu",
    )


def errors_by_step(forecasts: DataFrame) -> DataFrame:
    """Compute mean and median absolute error per step for the model and the last-value and training-mean baselines."""
    metrics = [count("actual").alias("forecasts")]
    for name, prediction_column in {
        "model": "forecast",
        "repeat": "cpu",
        "train_mean": "mean_cpu",
    }.items():
        error = F.abs(col(prediction_column) - col("actual"))
        metrics += [
            avg(error).alias(f"{name}_mean"),
            percentile_approx(error, 0.5, 1000).alias(f"{name}_median"),
        ]
    return forecasts.groupBy("step").agg(*metrics)
