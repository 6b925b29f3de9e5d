"""Prediction intervals and overload probabilities derived from the classifiers' distributions.

A single bucket rarely has more than a few percent probability, so the prediction interval is the actionable output.
Records are packed into blocks and joined to their series' classifiers, which avoids shuffling the classifier table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foreshock.defaults import FORECAST_STEPS, STEPS
from foreshock.functions.encoding import PERCENT_ENCODER
from foreshock.functions.numeric import truncating_div, safe_divide
from foreshock.models.confidence import (
    TREND_BANDS_BY_MODEL,
    Classifiers,
    trend_and_lead_columns,
    get_shuffle_partitions,
)
from foreshock.models.load_models import TREND_RECORDS
from foreshock.models.voters import (
    LEVEL_CENTRES,
    BUCKET_TO_LEVEL,
    LEVELS,
    distinct_states,
    probabilities,
    summarize_distributions,
)
from foreshock.operators.joins import LookupTable
from foreshock.operators.ordering import OverlappingBlocks
from foreshock.session import block_size
from foreshock.sources.buckets import BucketedTable
from foreshock.sources.workspace import materialize_with_metric

COVERAGE = 0.9
OVERLOAD_CPU = 80

# Lookback for a new record: the records whose forecasts target it, plus those needed to compute their trends.
HISTORY_RECORDS = FORECAST_STEPS + TREND_RECORDS

BLOCK_KEYS = ["series_id", "block"]
HORIZON_KEYS = ["series_id", "model", "step"]

ISSUED_SCHEMA = (
    "series_id string, model int, step int, r bigint, epoch bigint, bucket int, forecast_bucket int, "
    "confidence double, low_bucket int, high_bucket int, range_chance double, overload_chance double"
)
SETTLED_SCHEMA = f"{ISSUED_SCHEMA}, actual_bucket int"
SUMS_SCHEMA = (
    "series_id string, model int, step int, forecasts bigint, in_range bigint, range_chances double, widths bigint, "
    "overloads bigint, squared_errors double, steady_errors bigint"
)


class IntervalForecaster:
    """Forecast a prediction interval and an overload probability per record and step from frozen ``classifiers``.

    An overload is a load of ``overload_cpu`` percent or more. The interval excludes at most half of ``1 - coverage``
    in each tail. Streaming jobs pass a ``keep_in`` directory, where a classifier table that is too large to broadcast
    is written once, bucketed by series.
    """

    def __init__(
        self,
        classifiers: Classifiers,
        coverage: float = COVERAGE,
        overload_cpu: int = OVERLOAD_CPU,
        keep_in: str | None = None,
    ) -> None:
        if not 0 < coverage < 1 or overload_cpu not in range(LEVELS):
            raise ValueError(
                f"Expected a coverage between 0 and 1 and a whole percent, got {coverage}, {overload_cpu}"
            )
        self._coverage = coverage
        self._overload = int(LEVEL_CENTRES[int(overload_cpu)])
        row_bytes = 256 + 56 * size("counts")
        table = LookupTable(classifiers.rows, row_bytes)
        self._table = (
            BucketedTable(table, "series_id", row_bytes, keep_in)
            if keep_in and not table.is_small
            else table
        )

    def forecast(self, records: DataFrame) -> DataFrame:
        """Return the forecasts made at encoded records flagged ``is_new``, and the earlier forecasts that target them.

        Only the former are ``is_new`` in the result. ``actual_bucket`` is null until a forecast's target record
        arrives. To resume from a previous batch, also pass the last ``HISTORY_RECORDS`` records of each series.
        """
        forecasts = self._apply(
            self._with_classifiers(_build_forecast_blocks(records))
        ).where("step >= first_new")
        return forecasts.withColumn("is_new", col("first_new") == 0).drop("first_new")

    def sums(self, forecasts: DataFrame) -> DataFrame:
        """Aggregate ``forecasts`` that have actuals by ``HORIZON_KEYS`` into additive sums for :func:`outlook_quality`."""
        actual_overload, baseline_overload = (
            (col(name) >= self._overload).cast("int")
            for name in ("actual_bucket", "bucket")
        )
        return (
            forecasts.where("actual_bucket IS NOT NULL")
            .groupBy(*HORIZON_KEYS)
            .agg(
                count("*").alias("forecasts"),
                expr(
                    "count_if(actual_bucket BETWEEN low_bucket AND high_bucket) AS in_range"
                ),
                F.sum("range_chance").alias("range_chances"),
                expr("sum(high_bucket - low_bucket) AS widths"),
                F.sum(actual_overload).alias("overloads"),
                F.sum((col("overload_chance") - actual_overload) ** 2).alias(
                    "squared_errors"
                ),
                count_if(actual_overload != baseline_overload).alias("steady_errors"),
            )
        )

    def _with_classifiers(self, blocks: DataFrame) -> DataFrame:
        """Join each block to its series' classifiers.

        A series has at most two partial blocks, which are joined directly. It can have any number of full blocks, so
        the classifiers are replicated to each of those to avoid skew.
        """
        spark = blocks.sparkSession
        is_full = size("records") == block_size(spark)
        blocks, has_full = materialize_with_metric(blocks, bool_or(is_full))
        joined_partial_blocks = self._table.join_to(
            blocks.where(~is_full), ["series_id"], ["block"], "inner"
        )
        if not has_full:
            return joined_partial_blocks
        full_blocks = blocks.where(is_full)
        block_classifiers = self._table.join_to(
            full_blocks.select(*BLOCK_KEYS).toDF(*BLOCK_KEYS),
            ["series_id"],
            ["block"],
            "inner",
        )
        return joined_partial_blocks.unionByName(
            full_blocks.repartition(get_shuffle_partitions(spark), *BLOCK_KEYS).join(
                block_classifiers.hint("merge"), BLOCK_KEYS
            )
        )

    def _apply(self, joined_blocks: DataFrame) -> DataFrame:
        schema = f"{SETTLED_SCHEMA}, first_new int"
        coverage = self._coverage
        overload_bucket = self._overload
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def forecast_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for series_id, step, weights, counts, records in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                (r, epoch, bucket, trend, lead_buckets, first_new), step = (
                    records.values.flatten(),
                    step.as_py(),
                )
                actual = pc.list_element(lead_buckets, step - 1)
                level = BUCKET_TO_LEVEL[bucket.to_numpy()]
                for (model, num_trends), model_weights in zip(
                    TREND_BANDS_BY_MODEL.items(), weights.as_py()
                ):
                    states, state_index = distinct_states(
                        trend.to_numpy() % num_trends, level
                    )
                    probs = probabilities(
                        counts.values, num_trends, step, model_weights, *states
                    )
                    key_columns = [
                        pa.repeat(value, len(r)) for value in (series_id, model, step)
                    ]
                    forecast_columns = [
                        stat[state_index]
                        for stat in summarize_distributions(
                            probs, coverage, overload_bucket
                        )
                    ]
                    yield pa.record_batch(
                        [
                            *key_columns,
                            r,
                            epoch,
                            bucket,
                            *forecast_columns,
                            actual,
                            first_new,
                        ],
                        schema=arrow_schema,
                    )

        return joined_blocks.select(
            "series_id", "step", "weights", "counts", "records"
        ).mapInArrow(forecast_batches, schema)


def outlook_quality(sums: DataFrame) -> DataFrame:
    """Compute forecast quality metrics from :meth:`IntervalForecaster.sums`.

    If the observed ``coverage`` is well below the predicted coverage (``promised``), the series has drifted since
    training. ``brier`` is the mean squared error of the overload probability, and ``steady_brier`` is the same metric
    for a persistence (no-change) baseline.
    """
    return sums.select(
        *HORIZON_KEYS,
        "forecasts",
        safe_divide("range_chances", "forecasts").alias("promised"),
        safe_divide("in_range", "forecasts").alias("coverage"),
        PERCENT_ENCODER.decode(safe_divide("widths", "forecasts")).alias("width_pct"),
        "overloads",
        safe_divide("squared_errors", "forecasts").alias("brier"),
        safe_divide("steady_errors", "forecasts").alias("steady_brier"),
    )


def _build_forecast_blocks(records: DataFrame) -> DataFrame:
    """Group the records that have forecasts to generate or evaluate into blocks.

    ``first_new`` is the offset from a record to the first new record at or after it.
    """
    spark = records.sparkSession
    projected = records.select("series_id", "r", "epoch", "bucket", "is_new")
    blocks = OverlappingBlocks(
        projected, ["series_id"], before=TREND_RECORDS, after=FORECAST_STEPS
    )
    is_new_flags = array("is_new", *[blocks.ahead("is_new", step) for step in STEPS])
    features = blocks.with_columns(
        **trend_and_lead_columns(blocks),
        first_new=(array_position(is_new_flags, True) - 1).cast("int"),
    )
    block_records = features.where("first_new >= 0").withColumn(
        "block", truncating_div("r", block_size(spark))
    )
    records_array = collect_list(
        struct("r", "epoch", "bucket", "trend", "ahead", "first_new")
    ).alias("records")
    return (
        block_records.repartition(get_shuffle_partitions(spark), *BLOCK_KEYS)
        .groupBy(*BLOCK_KEYS)
        .agg(records_array)
    )
