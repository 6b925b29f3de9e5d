"""Forecasts with a calibrated confidence: per series, model and step, a multinomial classifier over all buckets.

Model 1 uses the encoded load, and model 2 adds its trend, as in :mod:`foreshock.models.load_models`. Classifiers are
fitted by aggregation: Spark counts load transitions per fold, where the folds are alternating segments of a series.
Several estimators, from fine to coarse, derive probabilities from these counts. They are mixed with the weights under
which each fold best predicts the other (deleted interpolation, Jelinek and Mercer, 1980). Fitting the weights on
held-out records is what calibrates the confidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    expr,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foreshock.defaults import FORECAST_STEPS, STEPS
from foreshock.functions.numeric import truncating_div
from foreshock.models.load_models import (
    CPU_MODEL,
    TREND_BANDS,
    TREND_RECORDS,
    TWO_LEVEL_MODEL,
    trend_band,
)
from foreshock.models.saved_models import encode
from foreshock.models.voters import (
    BUCKET_TO_LEVEL,
    distinct_states,
    fit_weights,
    baseline_probabilities,
    probabilities,
    build_count_table,
)
from foreshock.operators.ordering import OverlappingBlocks
from foreshock.session import block_size
from foreshock.sources.storage import SnapshotTable
from foreshock.sources.workspace import materialize

# Number of trend bands that each forecasting model distinguishes.
TREND_BANDS_BY_MODEL = {CPU_MODEL: 1, TWO_LEVEL_MODEL: TREND_BANDS}

# Adjacent records are too correlated to validate each other, so the folds alternate in segments of this length.
FOLDS, FOLD_RECORDS = 2, 32

COUNT_KEYS = ["fold", "trend", "bucket", "later"]
CLASSIFIER_SCHEMA = (
    "series_id string, step int, weights array<array<double>>, "
    "counts array<struct<fold: int, trend: int, bucket: int, later: int, pairs: bigint>>"
)
FORECAST_SCHEMA = (
    "series_id string, model int, r bigint, step int, actual_bucket int, actual_probability double, "
    "forecast_bucket int, confidence double, counted_probability double"
)


@dataclass(frozen=True)
class Classifiers:
    """One row per series and step: transition counts (bounded in number by the encoder) and each model's weights."""

    rows: DataFrame

    @classmethod
    def fit(cls, records: DataFrame) -> Classifiers:
        """Fit classifiers on feed records. A series with a single record still gets classifiers, with empty counts."""
        fold = (truncating_div("r", FOLD_RECORDS) % FOLDS).cast("int").alias("fold")
        pairs = _with_trend_and_leads(records).select(
            "*", fold, posexplode("ahead").alias("index", "later")
        )
        pair_counts = pairs.groupBy(
            "series_id", (col("index") + 1).alias("step"), *COUNT_KEYS
        ).agg(count("*").alias("pairs"))
        counts_array = sort_array(
            collect_list(when(col("later").isNotNull(), struct(*COUNT_KEYS, "pairs")))
        )
        num_partitions = get_shuffle_partitions(records.sparkSession)
        step_counts = (
            pair_counts.repartition(num_partitions, "series_id", "step")
            .groupBy("series_id", "step")
            .agg(counts_array.alias("counts"))
        )

        def fit_batch_weights(steps: pa.Array, counts: pa.Array) -> pa.Array:
            weights = [
                [
                    fit_weights(
                        build_count_table(row_counts.values, FOLDS, num_trends), step
                    )
                    for num_trends in TREND_BANDS_BY_MODEL.values()
                ]
                for step, row_counts in zip(steps.to_pylist(), counts)
            ]
            return pa.array(weights, pa.list_(pa.list_(pa.float64())))

        return cls(
            step_counts.withColumn(
                "weights",
                arrow_udf(fit_batch_weights, "array<array<double>>")("step", "counts"),
            )
        )

    def save(self, model_dir: str) -> None:
        _store(self.rows.sparkSession, model_dir).write(self.rows)

    @staticmethod
    def are_saved(spark: SparkSession, model_dir: str) -> bool:
        return bool(_store(spark, model_dir).numbers())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Classifiers:
        if not cls.are_saved(spark, model_dir):
            raise FileNotFoundError(f"No classifiers have been saved in {model_dir}")
        return cls(_store(spark, model_dir).read())

    def forecast(self, records: DataFrame) -> DataFrame:
        """Return the most probable bucket and its ``confidence`` per model, step and record of each fitted series.

        Where the target record exists, also return its bucket, the probability that the model assigned to it, and the
        baseline ``counted_probability`` from plain transition counts. Each task gets a block of one series' records
        and a copy of that series' classifiers, so the records are shuffled before they fan out by model and step.
        """
        spark = records.sparkSession
        block_keys = ["series_id", "block"]
        features = materialize(
            _with_trend_and_leads(records).withColumn(
                "block", truncating_div("r", block_size(spark))
            )
        )
        block_classifiers = self.rows.join(
            features.select(*block_keys).distinct().toDF(*block_keys), "series_id"
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(FORECAST_SCHEMA))

        def forecast_block(block: pa.Table, classifiers: pa.Table) -> pa.Table:
            tables, (bucket, trend) = [], (
                block[name].to_numpy() for name in ("bucket", "trend")
            )
            steps = classifiers["step"].to_pylist()
            for step, weights, counts in zip(
                steps, classifiers["weights"], classifiers["counts"]
            ):
                actual = pc.list_element(block["ahead"], step - 1)
                target = actual.fill_null(0).to_numpy()
                is_missing = actual.is_null().to_numpy()
                baseline_probs = pa.array(
                    baseline_probabilities(counts.values, bucket, target),
                    mask=is_missing,
                )
                for (model, num_trends), model_weights in zip(
                    TREND_BANDS_BY_MODEL.items(), weights.as_py()
                ):
                    states, state_index = distinct_states(
                        trend % num_trends, BUCKET_TO_LEVEL[bucket]
                    )
                    probs = probabilities(
                        counts.values, num_trends, step, model_weights, *states
                    )
                    base_columns = (
                        block["series_id"],
                        np.full(len(block), model),
                        block["r"],
                        np.full(len(block), step),
                        actual,
                    )
                    forecast_columns = (
                        probs.argmax(axis=1)[state_index],
                        probs.max(axis=1)[state_index],
                    )
                    columns = [
                        *base_columns,
                        pa.array(probs[state_index, target], mask=is_missing),
                        *forecast_columns,
                        baseline_probs,
                    ]
                    tables.append(pa.table(columns, schema=arrow_schema))
            return pa.concat_tables([arrow_schema.empty_table(), *tables])

        left, right = (
            df.repartition(get_shuffle_partitions(spark), *block_keys).groupBy(
                *block_keys
            )
            for df in (features, block_classifiers)
        )
        return left.cogroup(right).applyInArrow(forecast_block, FORECAST_SCHEMA)


def calibration_by_decile(forecasts: DataFrame) -> DataFrame:
    """Compute :func:`calibration` per 10% confidence bin, to check high- and low-confidence forecasts separately."""
    return calibration(
        forecasts,
        expr("int(least(floor(10 * confidence), 9) * 10) AS confidence_from_pct"),
    )


def calibration(forecasts: DataFrame, by: Column | str = "step") -> DataFrame:
    """Compute log loss, count-based baseline log loss, mean confidence and accuracy per model and ``by`` column."""
    return (
        forecasts.where("actual_bucket IS NOT NULL")
        .groupBy("model", by)
        .agg(
            count("*").alias("forecasts"),
            avg(-log("actual_probability")).alias("log_loss"),
            avg(-log("counted_probability")).alias("counted_log_loss"),
            avg("confidence").alias("mean_confidence"),
            avg((col("forecast_bucket") == col("actual_bucket")).cast("int")).alias(
                "share_right"
            ),
        )
    )


def _store(spark: SparkSession, model_dir: str) -> SnapshotTable:
    """Return the classifier table, stored in a hidden directory that readers of the saved model versions skip."""
    return SnapshotTable(spark, f"{model_dir}/_classifiers", CLASSIFIER_SCHEMA)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing it explicitly stops Spark from coalescing partitions that are small in bytes but expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def trend_and_lead_columns(blocks: OverlappingBlocks) -> dict[str, Column]:
    """Build the columns for a record's ``trend`` band and its lead buckets (``ahead``), null past the series' end."""
    return {
        "trend": trend_band(col("bucket") - blocks.back("bucket", TREND_RECORDS)).cast(
            "int"
        ),
        "ahead": array(*[blocks.ahead("bucket", step) for step in STEPS]),
    }


def _with_trend_and_leads(records: DataFrame) -> DataFrame:
    numbered = encode(records).select("series_id", "r", "bucket")
    blocks = OverlappingBlocks(
        numbered, ["series_id"], before=TREND_RECORDS, after=FORECAST_STEPS
    )
    return blocks.with_columns(**trend_and_lead_columns(blocks))
